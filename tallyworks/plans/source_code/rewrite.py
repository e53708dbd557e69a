"""Rewriting embedded SQL for another database using ordered regex rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.rewriting import RewriteRule, ScopedRules, apply_rewrite_rules
from tallyworks.plans.source_code.tree import (
    read_sources,
    filter_decoded,
    write_sources,
)
from tallyworks.registry import job
from tallyworks.workspace import checkpoint, new_scratch_path

EMPTY_CHARACTER = RewriteRule(r"=\s*''", "= 0 /*ESQL*/")
UPPER_CASE_EXEC = RewriteRule(r"exec\s+sql", "EXEC SQL")

SQL_STATEMENT = r"EXEC\s+SQL[^;]++;"

# Syntax differences in the target database's precompiler.
STATEMENT_RULES = (
    ScopedRules(
        SQL_STATEMENT,
        [
            RewriteRule(r"(?<!\s)\s*+(?:from\s*dual|FROM\s*DUAL)", " "),
            RewriteRule("(into|INTO):", "$1 :"),
        ],
    ),
    RewriteRule(
        r"EXEC\s+SQL\s+(?:delete|DELETE)\s+(?!(?:from|FROM)(?!\w))(?=\w)",
        "EXEC SQL DELETE FROM ",
    ),
)
INCLUDE_RULES = (
    RewriteRule(
        r"EXEC\s+SQL\s+INCLUDE\s+SQLCA", "EXEC SQL INCLUDE sqlca", first_only=True
    ),
    RewriteRule(r"#include\s+<sqlca\.h>", "EXEC SQL INCLUDE sqlca;", first_only=True),
    RewriteRule(r"#include\s+<oci\.h>\s*\n", "", first_only=True),
)


@job
def source_sql_rewrite(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rewrite the embedded SQL of all .pc files, count the changes, and write the new tree to ``<target>/files``."""
    rules = [EMPTY_CHARACTER, UPPER_CASE_EXEC, *STATEMENT_RULES, *INCLUDE_RULES]
    rewritten = checkpoint(
        apply_rewrite_rules(
            read_sources(spark, data_dir, source_dir, ["pc"]), "text", rules
        )
    )
    write_sources(rewritten, target or new_scratch_path(spark, "rewritten"))
    return filter_decoded(rewritten).selectExpr(
        "file_id", "file_path", "text AS new_text", "n_changes"
    )
