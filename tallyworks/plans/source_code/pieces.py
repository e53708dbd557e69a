"""C sources as a DataFrame of segments, so that nesting can be computed with running sums.

A segment is a preprocessor directive or the code up to the next ';', '{' or '}'. ``lead`` is its
leading whitespace and comments, ``text`` the segment itself and ``code`` that text without comments
and literals. Concatenating ``lead`` and ``text`` in ``piece_no`` order reconstructs the file. Window
partitions span at most one file, which already fit in a single column value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

LINE_COMMENT = r"//[^\n]*+"
BLOCK_COMMENT = r"/\*(?s:.*?)(?:\*/|\z)"
LITERAL = r""""(?:[^"\\\n]|\\(?s:.))*+"|'(?:[^'\\\n]|\\(?s:.))*+'"""
# The last identifier before a comma, a semicolon, an initializer or array bounds.
DECLARED_NAME = r"(?:\A|,)[\w\s*]*?(\w++)\s*+(?=[,;=\[]|\z)"
# A function signature. Capture groups: everything before the parenthesis, the name, and the parameters.
HEADING = r"(?s)\A([\w\s*]*?(\w++)\s*+)\((.*)\)\s*\{\z"
# A K&R function signature, where the parameter types follow the parentheses.
OLD_STYLE_HEADING = r"([\w\s*]++)\((\s*+\w++(?:\s*+,\s*+\w++)*+\s*+)\)((?:\s*+\w[\w\s*\[\]]++;)++)\s*+\{"

_COMMENT = f"{LINE_COMMENT}|{BLOCK_COMMENT}"
_DIRECTIVE = rf"""#(?:[^\n\\/"']++|{_COMMENT}|{LITERAL}|\\\n|[^\n])*+"""
_INITIALISER = rf"""=\s*+\{{(?:[^;/"']++|{_COMMENT}|{LITERAL}|[^;])*+"""
_STATEMENT = rf"""(?:[^;{{}}=/"'\n]++|{_COMMENT}|{LITERAL}|{_INITIALISER}|\n(?![ \t]*+#)|[=/"'])*+[;{{}}]?"""
_SEGMENT = (
    rf"(?!\z)((?:\s++|{_COMMENT})*+)({_DIRECTIVE}|{OLD_STYLE_HEADING}|{_STATEMENT})"
)


def has_extension(extension: str) -> Column:
    """Check whether ``file_path`` has the given extension."""
    return F.col("file_path").endswith(f".{extension}")


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(" \t\n"))


def extract_declared_name(declarator: Column) -> Column:
    """Extract the identifier from a parameter or a single declaration."""
    return F.regexp_extract(declarator, DECLARED_NAME, 1)


def so_far(*partition_cols: str) -> WindowSpec:
    """Return a cumulative window up to and including the current segment, per file and ``partition_cols``."""
    return (
        Window.partitionBy("file_id", *partition_cols)
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def split_into_segments(sources: DataFrame) -> DataFrame:
    """Split each file's ``text`` into one row per segment; an empty file yields one empty segment."""
    leads, texts = (
        F.regexp_extract_all("text", F.lit(_SEGMENT), group) for group in (1, 2)
    )
    exploded = F.posexplode_outer(
        F.arrays_zip(leads.alias("lead"), texts.alias("text"))
    )
    segments = (
        sources.select("*", exploded.alias("piece_no", "piece"))
        .drop("text")
        .select("*", "piece.*")
        .drop("piece")
    )
    code = F.regexp_replace("text", f"{_COMMENT}|{LITERAL}", " ")
    return segments.fillna({"piece_no": 0, "lead": "", "text": ""}).withColumn(
        "code", code
    )


def concat_segments(segments: DataFrame, *count_cols: str) -> DataFrame:
    """Reassemble each file's ``text`` from its segments and sum the ``count_cols``."""
    return segments.groupBy("file_id", "file_path").agg(
        F.expr(
            "array_join(sort_array(collect_list((piece_no, lead || text AS whole))).whole, '') AS text"
        ),
        *(F.expr(f"int(coalesce(sum({name}), 0)) AS {name}") for name in count_cols),
    )


def resolve_conditionals(
    segments: DataFrame, undefined_macros: Sequence[str]
) -> DataFrame:
    """Keep only the live branch of each statically known preprocessor conditional, including nested ones.

    Resolves '#if 1', '#if 0', and '#if NAME' for names in ``undefined_macros``. Any other name may be
    defined by a system header or the compiler, so its conditional is kept, as are those with '#elif' or no
    '#endif'. ``n_conditionals`` counts the resolved conditionals and ``n_unresolved`` the remaining '#if NAME'.
    """
    parsed = segments.withColumns(
        {
            "keyword": F.regexp_extract("code", r"\A#\s*(if|elif|else|endif)", 1),
            "macro": F.nullif(
                F.regexp_extract("code", r"\A#\s*if\s+([01]|[A-Za-z]\w*)\s*\z", 1),
                F.lit(""),
            ),
        }
    )

    # An '#if' and its '#else' and '#endif' share a nesting level, with no other '#if' at that level between them.
    level_delta = F.expr(
        "CASE keyword WHEN 'if' THEN 1 WHEN 'endif' THEN -1 ELSE 0 END"
    )
    with_level = parsed.withColumn(
        "level", F.sum(level_delta).over(so_far()) - F.least(level_delta, F.lit(0))
    )
    grouped = with_level.withColumn(
        "conditional", F.count_if(F.col("keyword") == "if").over(so_far("level"))
    )
    window = Window.partitionBy("file_id", "level", "conditional")

    def has_directive(keyword: str) -> Column:
        return F.bool_or(F.col("keyword") == keyword).over(window)

    is_true = F.max(
        F.when(F.col("macro").isin("0", "1", *undefined_macros), F.col("macro") == "1")
    ).over(window)
    is_supported = (
        (F.col("keyword") != "") & has_directive("endif") & ~has_directive("elif")
    )
    evaluated = grouped.withColumns(
        {"holds": F.when(is_supported, is_true), "has_else": has_directive("else")}
    )

    # Track dead branch depth with a running sum and drop segments inside any dead branch.
    dead_delta = F.expr("""CASE WHEN holds IS NULL THEN 0
                WHEN keyword = 'if' THEN int(NOT holds)
                WHEN keyword = 'else' THEN if(holds, 1, -1)
                ELSE -int(holds = has_else) END""")
    live = evaluated.withColumn(
        "dead", F.sum(dead_delta).over(so_far()) - dead_delta
    ).filter("dead = 0")
    updates = {
        name: F.expr(f"if(holds IS NULL, {name}, '')") for name in ("text", "code")
    }
    trimmed_lead = F.regexp_replace("lead", r"\n[ \t]*+\z", "")
    updates["lead"] = F.when(F.col("holds").isNull(), F.col("lead")).otherwise(
        trimmed_lead
    )
    resolved = F.expr("int(keyword = 'if' AND holds IS NOT NULL) AS n_conditionals")
    unresolved = F.expr("int(macro IS NOT NULL AND holds IS NULL) AS n_unresolved")
    return live.withColumns(updates).select(*segments.columns, resolved, unresolved)


def with_structure(segments: DataFrame) -> DataFrame:
    """Add each segment's starting brace ``depth`` and ``scope``, the ``piece_no`` of its outermost opening brace.

    At file level the scope is -1, except that a segment opening a block belongs to that block's scope.
    """
    depth_delta = F.expr(
        "if(code LIKE '#%', 0, int(code LIKE '%{') - int(code LIKE '%}'))"
    )
    with_depth = segments.withColumn(
        "depth", F.sum(depth_delta).over(so_far()) - depth_delta
    )
    opens_scope = (F.col("depth") == 0) & (depth_delta == 1)
    scope_start = F.max(F.when(opens_scope, F.col("piece_no"))).over(so_far())
    return with_depth.withColumn(
        "scope", F.when(opens_scope | (F.col("depth") > 0), scope_start).otherwise(-1)
    )


def with_headings(segments: DataFrame) -> DataFrame:
    """Add the ``function`` name and ``parameters`` of each function signature; empty for other segments."""
    top_level_code = F.when(F.col("depth") == 0, F.col("code")).otherwise("")
    name, parameters = (
        F.regexp_extract(top_level_code, HEADING, group) for group in (2, 3)
    )
    return segments.withColumns({"function": name, "parameters": parameters})
