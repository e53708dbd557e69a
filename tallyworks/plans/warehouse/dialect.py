"""Translate stored procedures and table constraints into the target database's SQL dialect."""

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.keyed import first_per_key
from tallyworks.operators.lookup import lookup_join
from tallyworks.operators.per_row import with_computed
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

_PROCEDURE_KEYS = ("schema_name", "proc_name")
_WORD = r"\p{L}\p{N}_"
_BLANK = r"[^\S\n]"
_WORD_BOUNDARY = f"(?:(?<=[{_WORD}])(?![{_WORD}])|(?<![{_WORD}])(?=[{_WORD}]))"

_HEADING = r'(?i)\A\s*procedure\s+"?%s"?(?:\s*(\([A-Za-z0-9_,\s]*\)))?\s+(?:is|as)\s'
_NAMED_END = (
    rf"(?i)(?:\G|(?<!{_BLANK})){_BLANK}*+(?<![{_WORD}])end{_BLANK}+%s{_WORD_BOUNDARY}"
)
_FUNCTION_TEMPLATE = "CREATE OR REPLACE FUNCTION %s.%s%s\nRETURNS VOID \nAS $function$\nDECLARE\n%s$function$ LANGUAGE plpgsql;"

# (pattern, replacement) pairs for statements the target does not support; matched only at the start of a line.
_STATEMENT_REWRITES = (
    (
        rf"DBMS_OUTPUT\.PUT_LINE{_BLANK}*\(([{_WORD}{_BLANK}|']*)\)",
        "RAISE NOTICE '%',$2",
    ),
    (
        rf"(INSERT{_BLANK}+INTO{_BLANK}+[{_WORD}-]*\.[{_WORD}-]*){_BLANK}+NOLOGGING",
        "$2",
    ),
    ("DBMS_STATS", "--DBMS_STATS"),
)

# Capture the part of each key constraint that the target supports, without trailing index and storage options.
_NAME = r"(?:CONSTRAINT \w+ )?"
_COLUMNS = r"\([\w\s,-]+\)"
_KEY_CONSTRAINT_PATTERNS = {
    "primary": rf"\A{_NAME}(PRIMARY KEY {_COLUMNS})",
    "unique": rf"\A{_NAME}(UNIQUE {_COLUMNS})",
    "foreign": rf"\A({_NAME}FOREIGN KEY {_COLUMNS}\s+REFERENCES \S+ {_COLUMNS}(?: ON DELETE (?:CASCADE|SET NULL))?)",
}


def convert_procedure_to_function(
    schema: Column, name: Column, source: Column
) -> Column:
    """Convert a stored procedure to a void PL/pgSQL function; return null if its header cannot be parsed."""
    escaped_name = F.regexp_replace(name, r"[\p{Punct}\s]", r"\\$0")
    header_pattern = F.format_string(_HEADING, escaped_name)
    parameters = F.coalesce(
        F.nullif(F.call_function("regexp_extract", source, header_pattern), F.lit("")),
        F.lit("()"),
    )
    body = F.regexp_replace(
        F.regexp_replace(source, header_pattern, ""),
        F.format_string(_NAMED_END, escaped_name),
        "end",
    )
    for pattern, replacement in _STATEMENT_REWRITES:
        body = F.regexp_replace(
            body, f"(?imd)^({_BLANK}*+){pattern}", f"$1{replacement}"
        )
    return F.when(
        F.rlike(source, header_pattern),
        F.format_string(_FUNCTION_TEMPLATE, schema, name, parameters, body),
    )


@job
def stored_procedure_migration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assemble every stored procedure from its source lines and translate it into a function.

    Lines are deduplicated by line number, keeping the first, and blank lines are dropped. Functions are
    written to one script per schema in ``<target>/functions``. Procedures with an unsupported header,
    e.g. one with default values, get a null ``function_text`` and are listed in ``<target>/untranslated``.
    """
    lines = first_per_key(
        read_table(spark, data_dir, "procedure_lines"),
        [*_PROCEDURE_KEYS, "line_no"],
        "row_no",
    )
    line = F.struct("line_no", F.concat("line_text", F.lit("\n")).alias("text"))
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.col("line_text").rlike(r"\S"), line))
    )
    sources = lines.groupBy(*_PROCEDURE_KEYS).agg(
        F.array_join(sorted_lines["text"], "").alias("source")
    )
    function_text = convert_procedure_to_function(*map(F.col, sources.columns)).alias(
        "function_text"
    )
    functions = checkpoint(sources.select(*_PROCEDURE_KEYS, function_text))

    target = target or new_scratch_path(spark, "procedures")
    _write_schema_scripts(
        functions, "function_text", ["proc_name"], f"{target}/functions"
    )
    functions.filter("function_text IS NULL").select(*_PROCEDURE_KEYS).write.json(
        f"{target}/untranslated", "overwrite"
    )
    log.info(
        "procedures that could not be translated are listed in %s/untranslated", target
    )
    return functions


@job
def table_constraint_migration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Translate table constraints without their storage options, deferring unique and foreign keys.

    Primary key and check constraints stay in the table definition. The others become ALTER statements to run
    after all tables are created, written to one script per schema in ``<target>/constraints``.
    """
    source_constraints = read_table(spark, data_dir, "table_constraints").filter(
        "constraint_text IS NOT NULL"
    )
    tables = read_table(spark, data_dir, "warehouse_objects").filter(
        "obj_kind = 'table'"
    )
    uppercase_names = [
        _ascii_upper(name).alias(name) for name in ("schema_name", "obj_name")
    ]
    cleaned_text = F.btrim(
        F.replace("constraint_text", F.lit('"')), F.lit(string.whitespace)
    )
    constraints = with_computed(
        lookup_join(
            source_constraints, tables.select("obj_id", *uppercase_names), ["obj_id"]
        ),
        text=cleaned_text,
    )

    key_clauses = {
        kind: F.nullif(F.regexp_extract("text", pattern, 1), F.lit(""))
        for kind, pattern in _KEY_CONSTRAINT_PATTERNS.items()
    }
    kind = F.coalesce(
        *(F.when(clause.isNotNull(), name) for name, clause in key_clauses.items()),
        F.lit("other"),
    )
    clause = F.coalesce(
        *key_clauses.values(), F.regexp_replace("text", r"\)\s+ENABLE", ")")
    )
    statement = F.format_string(
        "ALTER TABLE %s.%s ADD %s;", "schema_name", "obj_name", "new_clause"
    )
    translated = constraints.withColumns({"kind": kind, "new_clause": clause}).drop(
        "text", "constraint_text"
    )
    deferred_statement = F.when(F.col("kind").isin("unique", "foreign"), statement)
    translated = checkpoint(
        translated.withColumn("alter_statement", deferred_statement)
    )

    output_dir = f"{target or new_scratch_path(spark, 'constraints')}/constraints"
    _write_schema_scripts(
        translated,
        "alter_statement",
        ["obj_name", F.desc("kind"), "constraint_id"],
        output_dir,
    )
    return translated.select(
        "constraint_id", "obj_id", "kind", "new_clause", "alter_statement"
    )


def _write_schema_scripts(
    df: DataFrame, statement_col: str, order_by: list[Column | str], output_dir: str
) -> None:
    """Write one script per schema to ``<output_dir>/schema_name=<schema>``, as part files to read in name order."""
    ordered = (
        df.dropna(subset=statement_col)
        .orderBy("schema_name", *order_by)
        .select("schema_name", statement_col)
    )
    ordered.write.option("partitionOverwriteMode", "static").partitionBy(
        "schema_name"
    ).mode("overwrite").text(output_dir)


def _ascii_upper(col_name: str) -> Column:
    return F.translate(col_name, string.ascii_lowercase, string.ascii_uppercase)
