"""Converting a C source tree with embedded SQL for a stricter precompiler.

The target precompiler does not evaluate conditionals, recognizes only variables and types in declare
sections, and reads only headers included with EXEC SQL INCLUDE; its C compiler requires prototypes.
Each step below transforms the segments DataFrame, so it processes the whole tree at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import matches, null_to_empty
from tallyworks.operators.dependencies import with_dependants
from tallyworks.operators.lookup import lookup_join
from tallyworks.operators.rewriting import RewriteRule, ScopedRules, apply_rewrite_rules
from tallyworks.parallel import ensure_min_partitions
from tallyworks.plans.source_code.declarations import (
    PLAIN_C_MACRO,
    add_declare_sections,
    merge_adjacent_sections,
)
from tallyworks.plans.source_code.pieces import (
    BLOCK_COMMENT,
    LINE_COMMENT,
    LITERAL,
    OLD_STYLE_HEADING,
    split_into_segments,
    extract_declared_name,
    has_extension,
    concat_segments,
    resolve_conditionals,
    stripped,
    with_headings,
    with_structure,
)
from tallyworks.plans.source_code.rewrite import (
    EMPTY_CHARACTER,
    INCLUDE_RULES,
    SQL_STATEMENT,
    STATEMENT_RULES,
    UPPER_CASE_EXEC,
)
from tallyworks.plans.source_code.tree import (
    ENCODING,
    read_sources,
    filter_decoded,
    write_sources,
)
from tallyworks.registry import job
from tallyworks.sources.files import with_text
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

# Headers that the target platform lacks, and headers it needs included explicitly for these usage patterns.
OBSOLETE_HEADERS = r"oci\.h|oraca\.h|sys/ldr\.h|sys/access\.h"
NEEDED_HEADERS = {"sys/stat.h": r"struct\s+stat\b", "string.h": r"\bstrerror\s*\("}

_DROP_OBSOLETE_INCLUDES = RewriteRule(
    rf"(?:#include\s+<(?:{OBSOLETE_HEADERS})>|EXEC\s+SQL\s+INCLUDE\s+oraca\s*;)[ \t]*\n?",
    "",
)
_STRIP_CURRENT_DIR_PREFIX = RewriteRule(r'(#include\s+")\./', "$1")
# If a file needs a header but does not include it, insert it after the first system include.
_ADD_MISSING_INCLUDES = [
    RewriteRule(
        rf"(?s)\A(?=.*?{usage})(?!.*?#include\s+<{header}>)(.*?#include\s+<[^\n]*\n)",
        f"$1#include <{header}>\n",
    )
    for header, usage in NEEDED_HEADERS.items()
]
_ATTACH_COLONS = ScopedRules(
    SQL_STATEMENT, [RewriteRule(rf"({LITERAL})|(?<=[\s=(,])(:)\s+(?=\w)", "$1$2")]
)
_DEFINE_LONG_MACROS = RewriteRule(
    r"(?m)^[ \t]*#define[ \t]+((?:[^\n]*\\\n)++[^\n]*)", "EXEC SQL DEFINE $1;"
)

_TEXT_RULES = (
    EMPTY_CHARACTER,
    UPPER_CASE_EXEC,
    _DROP_OBSOLETE_INCLUDES,
    _STRIP_CURRENT_DIR_PREFIX,
    *_ADD_MISSING_INCLUDES,
)
_EMBEDDED_RULES = (
    *STATEMENT_RULES,
    *INCLUDE_RULES,
    _ATTACH_COLONS,
    _DEFINE_LONG_MACROS,
)

_FUNCTION_CALL = r"(?<!\w)(\w++)\s*+\("
_COUNTERS = (
    "n_conditionals",
    "n_unresolved",
    "n_includes",
    "n_declared",
    "n_prototypes",
)


def _rewrite_texts(sources: DataFrame) -> DataFrame:
    """Apply the rewrites that need no parsing; the embedded SQL rules apply to .pc files only."""
    general = apply_rewrite_rules(sources, "text", _TEXT_RULES).withColumn(
        "embedded", F.when(has_extension("pc"), F.col("text"))
    )
    rewritten = apply_rewrite_rules(general, "embedded", _EMBEDDED_RULES)
    return rewritten.select(
        "file_id",
        "file_path",
        "is_sql_header",
        F.coalesce("embedded", "text").alias("text"),
    )


def _normalize_statements(segments: DataFrame) -> DataFrame:
    """Strip line comments inside SQL and convert K&R function signatures to ANSI style."""
    prefix, names, types = (
        F.regexp_extract("code", rf"\A{OLD_STYLE_HEADING}", group)
        for group in (1, 2, 3)
    )

    def find_declaration(name: Column) -> Column:
        declarations = F.filter(
            F.split(types, ";"),
            lambda decl: extract_declared_name(decl) == stripped(name),
        )
        return stripped(F.get(declarations, 0))

    parameters = F.transform(F.split(names, ","), find_declaration)
    is_knr = (
        (F.col("depth") == 0)
        & matches(F.col("code"), OLD_STYLE_HEADING)
        & F.forall(parameters, F.isnotnull)
    )
    ansi_signature = F.when(
        is_knr, F.format_string("%s(%s)\n{", prefix, F.array_join(parameters, ", "))
    )
    without_comments = F.regexp_replace(
        "text", f"({BLOCK_COMMENT}|{LITERAL})|{LINE_COMMENT}", "$1"
    )
    sql_text = F.when(F.col("code").rlike(r"\AEXEC\s+SQL"), without_comments)
    updates = {
        "text": F.coalesce("modern", sql_text, "text"),
        "code": F.coalesce("modern", "code"),
    }
    return (
        segments.withColumn("modern", ansi_signature)
        .withColumns(updates)
        .drop("modern")
    )


def _resolve_includes(segments: DataFrame) -> DataFrame:
    """Add ``included``, the name in a quoted #include, and ``header``, its resolved path in the source tree."""
    name = F.nullif(
        F.regexp_extract("text", r'\A#\s*include\s*"([^"]+)"', 1), F.lit("")
    )
    resolved = """array_join(aggregate(split(file_path || '/../' || included, '/'), CAST(array() AS array<string>),
        (path, step) -> CASE WHEN step = '.' THEN path
                             WHEN step = '..' AND size(path) > 0 THEN slice(path, 1, size(path) - 1)
                             ELSE array_append(path, step) END), '/')"""
    return segments.withColumn("included", name).withColumn("header", F.expr(resolved))


def _convert_includes(segments: DataFrame, sql_headers: DataFrame) -> DataFrame:
    """Rewrite each SQL header include in the form required by the including file's type."""
    joined = lookup_join(
        segments, sql_headers.withColumn("n_includes", F.lit(1)), ["header"], "left"
    )

    sql_include = F.format_string('EXEC SQL INCLUDE "%s";', "included")
    text = (
        F.when(F.col("n_includes").isNull(), F.col("text"))
        .when(has_extension("pc"), sql_include)
        .when(
            has_extension("c"),
            F.format_string(f"#define {PLAIN_C_MACRO} TRUE\n%s", "text"),
        )
        .otherwise(
            F.format_string(
                f"#ifndef {PLAIN_C_MACRO}\n%s\n#else\n%s\n#endif", sql_include, "text"
            )
        )
    )
    return joined.withColumn("text", text).drop("included", "header")


def _add_prototypes(segments: DataFrame, original: DataFrame) -> DataFrame:
    """For each function called before its definition in the same file, insert a prototype above its first caller."""
    non_headers = original.filter(~has_extension("h"))
    references = non_headers.withColumn(
        "function", F.explode(F.regexp_extract_all("code", F.lit(_FUNCTION_CALL)))
    )
    first_callers = references.groupBy("file_id", "function").agg(
        F.min_by("scope", "piece_no").alias("caller")
    )
    signatures = non_headers.filter("function != ''").join(
        first_callers, ["file_id", "function"]
    )
    forward_refs = signatures.filter("caller BETWEEN 0 AND piece_no - 1")
    prototype = F.concat(F.lit("/*ESQL*/"), F.regexp_replace("code", r"\s*\{\z", ";\n"))
    prototypes = forward_refs.groupBy("file_id", F.col("caller").alias("piece_no")).agg(
        F.array_join(F.sort_array(F.collect_set(prototype)), "").alias("prototypes"),
        F.size(F.collect_set(prototype)).alias("n_prototypes"),
    )
    joined = segments.join(prototypes, ["file_id", "piece_no"], "left")
    return joined.withColumn(
        "text", F.concat(null_to_empty(F.col("prototypes")), "text")
    )


def convert_sources(
    sources: DataFrame, is_sql_header: Column, undefined_macros: Sequence[str] = ()
) -> DataFrame:
    """Return the converted ``text`` and change counts for each decoded source file.

    ``is_sql_header`` flags the headers that define types used by SQL; headers containing SQL are
    flagged automatically. Headers that transitively include a SQL header are included in the same
    way. Conditionals on ``undefined_macros`` are resolved.
    """
    prepared = checkpoint(
        _rewrite_texts(sources.withColumn("is_sql_header", is_sql_header))
    )
    is_sql_related = F.col("is_sql_header") | F.col("text").rlike(r"EXEC\s+SQL")
    flagged = prepared.withColumn("is_sql_header", has_extension("h") & is_sql_related)

    segments = with_structure(
        resolve_conditionals(split_into_segments(flagged), undefined_macros)
    )
    segments = checkpoint(_resolve_includes(_normalize_statements(segments)))
    includes = (
        segments.filter(has_extension("h"))
        .selectExpr("file_path AS node", "header AS parent")
        .dropna()
    )
    headers = with_dependants(
        flagged.filter("is_sql_header").selectExpr("file_path AS node"), includes
    )
    segments = checkpoint(
        with_headings(_convert_includes(segments, headers.toDF("header")))
    )

    files = concat_segments(
        _add_prototypes(add_declare_sections(segments), segments), *_COUNTERS
    )
    return files.withColumn("text", merge_adjacent_sections(F.col("text")))


@job
def source_full_conversion(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    sql_headers: Sequence[str] = (),
    undefined_macros: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Convert all .pc, .c and .h files for the target database and write the new tree to ``<target>/files``.

    The result has per-file counts of conditionals resolved, conditionals left because their macro is
    unknown, SQL headers included, host variables declared and prototypes added.
    """
    sources = read_sources(spark, data_dir, source_dir, ["pc", "c", "h"])
    return _convert_tree(
        sources, F.col("file_path").isin(*sql_headers), undefined_macros, target
    )


@job
def source_tree_conversion(
    spark: SparkSession,
    data_dir: str,
    undefined_macros: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Convert the applications in the source_tree table, using its ``is_sql_header`` flag."""
    files = read_table(spark, data_dir, "source_tree").filter(
        F.col("file_path").rlike(r"\.(pc|c|h)\z")
    )
    sources = with_text(
        ensure_min_partitions(files.filter("file_bytes IS NOT NULL")), ENCODING
    )
    return _convert_tree(sources, F.col("is_sql_header"), undefined_macros, target)


def _convert_tree(
    sources: DataFrame,
    is_sql_header: Column,
    undefined_macros: Sequence[str],
    target: str | None,
) -> DataFrame:
    sources = checkpoint(sources)
    converted = checkpoint(
        convert_sources(filter_decoded(sources), is_sql_header, undefined_macros)
    )
    all_files = converted.unionByName(
        sources.filter("text IS NULL"), allowMissingColumns=True
    )
    write_sources(
        all_files, target or new_scratch_path(sources.sparkSession, "converted")
    )
    return converted.withColumnRenamed("text", "new_text")
