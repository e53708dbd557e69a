"""Regex scans of source files. Matching is deliberately text-based: string literals get no special treatment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.source_code.tree import (
    read_sources,
    filter_decoded,
    filter_undecodable,
)
from tallyworks.registry import job
from tallyworks.sources.files import report_skipped
from tallyworks.workspace import checkpoint, new_scratch_path

_LINE_COMMENT = r"//[^\n]*+\n"
_BLOCK_COMMENT = r"(?s)/\*.*?\*/"
_SQL_STATEMENT = r"EXEC\s+SQL\s[^;]++;"
_HOST_VARIABLE = r"[\s=(,]:\s*([A-Za-z_]\w*)"


@dataclass(frozen=True)
class AuditRule:
    """Flags each ``passage`` match that contains ``evidence``, whose first capture group is the reported snippet."""

    passage: str
    evidence: str
    ignores_comments: bool = False

    def snippets(self, text: Column) -> Column:
        """Return the matching snippets in order of appearance."""
        search_text = (
            F.regexp_replace(text, _BLOCK_COMMENT, "")
            if self.ignores_comments
            else text
        )
        candidates = F.regexp_extract_all(search_text, F.lit(self.passage), 0)
        return F.array_remove(
            F.transform(
                candidates, lambda match: F.regexp_extract(match, self.evidence, 1)
            ),
            "",
        )


# Constructs that may not convert correctly and need manual review first.
AUDIT_RULES = {
    "nested_if": AuditRule(r"(?s)#if\s+\w.*?#endif", r"(?s)\A(#if.*?#if.*)"),
    "nested_comment": AuditRule(_BLOCK_COMMENT, r"(?s)\A(/\*(?!/\*).*?/\*.*\*/)"),
    "sql_line_comment": AuditRule(r"(?s)EXEC\s+SQL.+?;", r"(//[^\n]*+)\n"),
    "remote_table": AuditRule(
        r"(?s)EXEC\s+SQL.+?;", r"(?<!\w)(\w++@\w++)[;\s)]", ignores_comments=True
    ),
}


def strip_comments(text: Column) -> Column:
    """Remove line comments, including their trailing newlines, and then block comments."""
    return F.regexp_replace(
        F.regexp_replace(text, _LINE_COMMENT, ""), _BLOCK_COMMENT, ""
    )


def extract_host_variables(code: Column) -> Column:
    """Extract all host variable references from embedded SQL; ``code`` must have its comments stripped."""
    # Concatenating the statements is safe: each ends in a semicolon, which no reference can span.
    statements = F.array_join(F.regexp_extract_all(code, F.lit(_SQL_STATEMENT), 0), "")
    return F.regexp_extract_all(statements, F.lit(_HOST_VARIABLE), 1)


@job
def source_pattern_audit(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Find nested conditionals and comments, and line comments or remote tables in embedded SQL.

    Files that cannot be decoded are listed in ``<target>/skipped``.
    """
    sources = checkpoint(read_sources(spark, data_dir, source_dir, ["pc", "c"]))
    report_skipped(
        filter_undecodable(sources), target or new_scratch_path(spark, "source-audit")
    )
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            rule.snippets(F.col("text")).alias("snippets"),
        )
        for name, rule in AUDIT_RULES.items()
    ]
    by_rule = filter_decoded(sources).select(
        "file_id", "file_path", F.inline(F.array(*results))
    )
    findings = by_rule.select("*", F.posexplode("snippets").alias("place", "snippet"))
    return findings.selectExpr(
        "file_id", "rule_name", "place + 1 AS finding_no", "file_path", "snippet"
    )


@job
def source_strip_comments(
    spark: SparkSession, data_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Strip comments and blank lines from each source file and count the characters removed."""
    sources = filter_decoded(
        read_sources(spark, data_dir, source_dir, ["pc", "c", "h"])
    )
    cleaned = sources.withColumn(
        "clean_text", F.regexp_replace(strip_comments(F.col("text")), r"\n\s*\n", "\n")
    )
    return cleaned.withColumn(
        "chars_removed", F.length("text") - F.length("clean_text")
    ).drop("text")


@job
def source_host_variables(
    spark: SparkSession, data_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Count the references to each host variable per file; these variables need a declare section."""
    sources = filter_decoded(read_sources(spark, data_dir, source_dir, ["pc"]))
    names = extract_host_variables(strip_comments(F.col("text")))
    references = sources.select("file_id", F.explode(names).alias("variable_name"))
    return references.groupBy("file_id", "variable_name").agg(
        F.count("*").cast("int").alias("n_refs")
    )
