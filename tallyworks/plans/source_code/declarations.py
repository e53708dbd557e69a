"""Generating declare sections; the precompiler recognizes only variables and types declared inside one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.source_code.pieces import (
    DECLARED_NAME,
    HEADING,
    extract_declared_name,
    has_extension,
    so_far,
    stripped,
)
from tallyworks.plans.source_code.scans import extract_host_variables

BEGIN_DECLARE = "EXEC SQL BEGIN DECLARE SECTION;"
END_DECLARE = "EXEC SQL END DECLARE SECTION;"
# Plain C files define this, so that a shared header can hide its SQL from them.
PLAIN_C_MACRO = "__INCLUDE_IN_C__"

# A declaration starts with two or more words, where the first is not a keyword for another kind of statement.
_DECLARATION = (
    r"\A(?!(?:return|goto|else|do|case|typedef|EXEC)\b)\w++[\s*]++\w[\w\s*]*+[,;=\[]"
)
_STRUCT_OPENING = r"\A(?:typedef\s+)?struct\b[\w\s]*\{\z"


def add_declare_sections(segments: DataFrame) -> DataFrame:
    """Add missing declare sections for everything embedded SQL uses, plus an ``n_declared`` count column."""
    return _declare_in_place(_declare_parameters(_with_host_variables(segments))).drop(
        "hosts"
    )


def merge_adjacent_sections(text: Column) -> Column:
    """Merge consecutive declare sections in a file's text."""
    return F.regexp_replace(text, rf"{END_DECLARE}\s*{BEGIN_DECLARE}\s*", "")


def _with_host_variables(segments: DataFrame) -> DataFrame:
    """Add ``hosts``: the variables in a signature or declaration that are referenced by SQL in its scope."""
    code = F.col("code")
    declarators = F.when(F.col("function") != "", F.col("parameters")).when(
        code.rlike(_DECLARATION), code
    )
    pc_segments = segments.filter(has_extension("pc"))
    names = F.explode(F.regexp_extract_all(declarators, F.lit(DECLARED_NAME))).alias(
        "name"
    )
    declared = pc_segments.select("file_id", "scope", "piece_no", names)

    # A reference can resolve to either function scope or file scope (-1).
    references = pc_segments.select(
        "file_id", "scope", F.explode(extract_host_variables(code)).alias("name")
    )
    references = references.withColumn(
        "scope", F.expr("explode(array(scope, -1))")
    ).distinct()
    host_vars = declared.join(references, ["file_id", "scope", "name"]).groupBy(
        "file_id", "piece_no"
    )
    return segments.join(
        host_vars.agg(F.collect_set("name").alias("hosts")),
        ["file_id", "piece_no"],
        "left",
    )


def _declare_parameters(segments: DataFrame) -> DataFrame:
    """Rename parameters used by SQL and copy them to locals, since declare sections cannot contain parameters."""
    parameters = F.transform(F.split("parameters", ","), stripped)

    def is_host_variable(parameter: Column) -> Column:
        return F.array_contains("hosts", extract_declared_name(parameter))

    def as_pointer(parameter: Column) -> Column:
        return F.regexp_replace(parameter, r"(\w+)\s*\[[^\]]*\]\z", "*$1")

    def rename_parameter(parameter: Column) -> Column:
        return F.when(
            is_host_variable(parameter), F.concat(as_pointer(parameter), F.lit("_in"))
        ).otherwise(parameter)

    def declare_local_copy(parameter: Column) -> Column:
        return F.format_string(
            "    %s = %s_in;\n", as_pointer(parameter), extract_declared_name(parameter)
        )

    function_start = F.format_string(
        f"%s(%s)\n{{\n    {BEGIN_DECLARE}\n%s    {END_DECLARE}",
        F.regexp_extract("code", HEADING, 1),
        F.array_join(F.transform(parameters, rename_parameter), ", "),
        F.array_join(
            F.transform(F.filter(parameters, is_host_variable), declare_local_copy), ""
        ),
    )
    has_host_params = (F.col("function") != "") & F.col("hosts").isNotNull()
    return segments.withColumn(
        "text", F.when(has_host_params, function_start).otherwise(F.col("text"))
    )


def _declare_in_place(segments: DataFrame) -> DataFrame:
    """Wrap host variables, and top-level structs in .pc files and SQL headers, in declare sections."""
    code = F.col("code")
    boundary = F.regexp_extract("code", r"\AEXEC\s+SQL\s+(BEGIN|END)\s+DECLARE", 1)
    outside_section = (
        ~F.last(F.nullif(boundary, F.lit("")), ignorenulls=True)
        .over(so_far())
        .eqNullSafe("BEGIN")
    )
    is_variable = (
        outside_section & (F.col("function") == "") & F.col("hosts").isNotNull()
    )

    is_top_level = (
        outside_section
        & (F.col("depth") == 0)
        & (has_extension("pc") | F.col("is_sql_header"))
    )
    opens_struct = code.rlike(_STRUCT_OPENING)
    preceding = (
        Window.partitionBy("file_id")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_struct = F.last(
        F.when(F.col("depth") == 0, opens_struct), ignorenulls=True
    ).over(preceding)

    def add_guard(statement: str) -> Column:
        return F.when(has_extension("pc"), statement).otherwise(
            f"#ifndef {PLAIN_C_MACRO}\n{statement}\n#endif"
        )

    newline = F.concat(F.lit("\n"), F.regexp_extract("lead", r"\n([ \t]*+)\z", 1))
    prefix = F.when(
        is_variable | (is_top_level & opens_struct),
        F.concat(add_guard(BEGIN_DECLARE), newline),
    )
    suffix = F.when(
        is_variable | (is_top_level & ends_struct),
        F.concat(newline, add_guard(END_DECLARE)),
    )
    return segments.withColumns(
        {
            "text": F.concat_ws("", prefix, "text", suffix),
            "n_declared": F.when(outside_section, F.array_size("hosts")),
        }
    )
