"""Parse line-oriented text formats, validating each line so that a malformed one never fails a load.

Spark's CSV reader does not report line numbers and casts leniently, so lines are validated here
against a declared pattern for each field.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.text import (
    DECIMAL,
    IDENTIFIER_DIGITS,
    ISO_DATE,
    matches,
    parse_strictly,
)
from tallyworks.operators.per_row import with_computed
from tallyworks.sources.files import explode_lines, with_lines, with_records

_DEFAULT_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": DECIMAL,
    "date": ISO_DATE,
}
_NUMBER = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TOKEN_PATTERN = r"[^ \t]+"


@dataclass(frozen=True)
class Field:
    """A field's name, Spark type and optional regex that its text must fully match.

    In formats with named columns, the field is read from the ``source`` column, which defaults to ``name``.
    """

    name: str
    data_type: str = "string"
    pattern: str | None = None
    source: str | None = None

    def parse(self, text: Column) -> Column:
        """Cast the text to the field's type, returning null if it is invalid."""
        return (
            parse_strictly(text, self.pattern, self.data_type)
            if self.pattern
            else text.try_cast(self.data_type)
        )


@dataclass(frozen=True)
class Layout:
    """Schema and format options for delimited records. Whitespace is never trimmed.

    Setting ``quote`` enables CSV parsing: a quoted field may contain delimiters, line breaks and doubled
    quotes, and an unquoted empty field is null. A record that fails to decode is invalid, except that
    invalid UTF-8 bytes become U+FFFD when neither ``strict`` nor ``quote`` is set.
    """

    fields: Sequence[Field]
    delimiter: str = ","
    encoding: str = "utf-8"
    header_lines: int = 0
    quote: str | None = None
    strict: bool = False

    @classmethod
    def from_schema(
        cls,
        schema: str,
        delimiter: str,
        encoding: str = "utf-8",
        ids: Sequence[str] = (),
        **options,
    ) -> "Layout":
        """Build a layout from a DDL schema such as 'id long, name string', using each type's default pattern.

        Columns listed in ``ids`` must contain only digits.
        """
        types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(schema)
        }
        patterns = {
            name: (
                IDENTIFIER_DIGITS
                if name in ids
                else _DEFAULT_TYPE_PATTERNS.get(types[name])
            )
            for name in types
        }
        return cls(
            [Field(name, types[name], patterns[name]) for name in types],
            delimiter,
            encoding,
            **options,
        )

    @property
    def names(self) -> list[str]:
        """The field names in order."""
        return [field.name for field in self.fields]


def parse_delimited(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per non-empty record, with the file's other columns, line_no, line, ``is_good`` and the fields.

    ``line_no`` counts records, including the header. All fields are null if a record does not match the layout.
    Rows of ``files_df`` may also be file chunks, with their record offset in ``records_before``.
    """
    delimiter = re.escape(layout.delimiter)
    quote = re.escape(layout.quote or "")
    if quote:
        # Quoting only opens at the start of a field, so a stray quote cannot consume the following records.
        quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        field_pattern = rf"(?:{quoted_pattern})?+(?:(?!{delimiter}|\r\n)[^\n])*+"
        records_df = with_records(
            files_df,
            rf"({field_pattern}(?:{delimiter}{field_pattern})*+)(?:\r?\n|\z)",
            layout.encoding,
        )
        parts = F.regexp_extract_all(
            F.concat(F.lit(layout.delimiter), "line"),
            F.lit(f"{delimiter}({field_pattern})"),
        )
    else:
        records_df = with_lines(files_df, layout.encoding, layout.strict)
        parts = F.split("line", delimiter)

    def get_field_text(index: int) -> Column:
        part = F.get("_parts", index)
        if not quote:
            return part
        unescaped = F.replace(
            F.substring(part, 2, F.length(part) - 2),
            F.lit(2 * layout.quote),
            F.lit(layout.quote),
        )
        return F.when(matches(part, quoted_pattern), unescaped).when(
            ~part.startswith(layout.quote) & (part != ""), part
        )

    if "records_before" in files_df.columns:
        lines_df = records_df.select(
            "*", F.posexplode("lines").alias("line_no", "line")
        )
        lines_df = lines_df.withColumn(
            "line_no", F.expr("records_before + line_no + 1")
        ).drop("lines", "records_before")
    else:
        lines_df = explode_lines(records_df)
    lines_df = lines_df.filter(
        f"line_no > {layout.header_lines} AND line IS DISTINCT FROM ''"
    )
    values = {
        field.name: field.parse(get_field_text(index))
        for index, field in enumerate(layout.fields)
    }
    n_empty = (
        F.size("_parts") - F.size(F.array_remove("_parts", "")) if quote else F.lit(0)
    )
    parsed_df = with_computed(
        lines_df.withColumn("_parts", parts),
        _n_fields=F.size("_parts"),
        _n_empty=n_empty,
        **values,
    )
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in layout.names)
    validated_df = parsed_df.withColumn(
        "is_good",
        F.expr(f"_n_fields <=> {len(layout.fields)} AND {null_count_sql} = _n_empty"),
    )
    field_cols = [
        F.expr(f"if(is_good, `{name}`, NULL) AS `{name}`") for name in layout.names
    ]
    return validated_df.select(*lines_df.columns, "is_good", *field_cols)


def convert_columns(
    df: DataFrame, fields: Sequence[Field], passthrough_cols: Sequence[Column]
) -> DataFrame:
    """Return ``passthrough_cols``, ``is_good`` and the typed fields, which are all null if any conversion fails.

    Null inputs are valid. Strings must match the field's pattern, and other types must cast to the field's type.
    """
    source_cols = [field.source or field.name for field in fields]
    source_types = [dtype for _, dtype in df.select(*source_cols).dtypes]
    values = {
        field.name: (
            field.parse(df[source])
            if dtype == "string"
            else df[source].try_cast(field.data_type)
        )
        for field, source, dtype in zip(fields, source_cols, source_types)
    }
    converted_df = with_computed(
        df, _values=F.struct(*(value.alias(name) for name, value in values.items()))
    )
    cast_checks = (
        df[source].isNull() | F.col("_values")[name].isNotNull()
        for source, name in zip(source_cols, values)
    )
    is_valid = reduce(and_, cast_checks, F.lit(True))
    field_cols = (
        F.when(is_valid, F.col("_values")[name]).alias(name) for name in values
    )
    return converted_df.select(
        *passthrough_cols, is_valid.alias("is_good"), *field_cols
    )


def parse_matrix(files_df: DataFrame) -> DataFrame:
    """Parse lines of whitespace-separated numbers into ``features``, ``target_value`` and ``is_good``.

    The last number is the target. Each file's first non-blank line sets its expected column count.
    """
    first_line = F.get(F.filter("lines", lambda line: line.rlike(_TOKEN_PATTERN)), 0)
    with_width_df = with_lines(files_df).withColumn(
        "_width", F.regexp_count(first_line, F.lit(_TOKEN_PATTERN))
    )
    lines_df = explode_lines(with_width_df).filter(F.col("line").rlike(_TOKEN_PATTERN))
    tokenized_df = lines_df.withColumn(
        "_parts", F.regexp_extract_all("line", F.lit(_TOKEN_PATTERN), 0)
    )
    is_numeric = matches(F.col("line"), rf"[ \t]*+(?:{_NUMBER}(?:[ \t]++|\z))++")
    validated_df = tokenized_df.withColumn(
        "is_good", is_numeric & (F.size("_parts") == F.col("_width"))
    )
    numeric_cols = {
        "features": F.expr(
            "if(is_good, CAST(slice(_parts, 1, _width - 1) AS array<double>), NULL)"
        ),
        "target_value": F.expr("if(is_good, double(element_at(_parts, -1)), NULL)"),
    }
    return validated_df.withColumns(numeric_cols).drop("_parts", "_width")


@dataclass(frozen=True)
class LoadResult:
    """The typed rows and rejected lines of a load."""

    rows: DataFrame
    rejected: DataFrame


def write_parsed_lines(parsed_df: DataFrame, target: str) -> LoadResult:
    """Write parsed lines in a single pass, overwriting any previous load.

    The ``<target>/lines/state=loaded`` partition holds the typed rows. ``<target>/lines/state=rejected``
    holds each invalid line's text, file ID and line number.
    """
    output_df = parsed_df.withColumns(
        {
            "line": F.expr("if(is_good, NULL, line)"),
            "state": F.expr("if(is_good, 'loaded', 'rejected')"),
        }
    ).drop("is_good")
    output_path = f"{target}/lines"
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        output_path, "overwrite", partitionBy="state"
    )
    written_df = parsed_df.sparkSession.read.schema(output_df.schema).parquet(
        output_path
    )
    return LoadResult(
        rows=written_df.filter("state = 'loaded'").drop("state", "line"),
        rejected=written_df.filter("state = 'rejected'").select(
            "file_id", "line_no", "line"
        ),
    )
