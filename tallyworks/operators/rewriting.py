"""Apply ordered regex replacement rules to text columns and count the replacements."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RewriteRule:
    """Replace every match of a Java regex, or only the first. ``replacement`` may reference capture groups."""

    pattern: str
    replacement: str
    first_only: bool = False

    def apply(self, text: Column) -> tuple[Column, Column]:
        """Return the rewritten text and the number of replacements."""
        pattern = self.pattern
        replacement = self.replacement
        if self.first_only:
            # Spark always replaces all matches, so make the first match consume the remaining text.
            pattern = f"(?:{pattern})(?<rest>(?s:.*))"
            replacement = replacement + "${rest}"
        return F.regexp_replace(text, pattern, replacement), F.regexp_count(
            text, F.lit(pattern)
        )


@dataclass(frozen=True)
class ScopedRules:
    """Apply ``rules`` only inside the matches of ``scope``."""

    scope: str
    rules: Sequence[RewriteRule]

    def apply(self, text: Column) -> tuple[Column, Column]:
        """Return the rewritten text and the number of replacements."""
        unmatched = F.split(text, self.scope)
        matches = F.regexp_extract_all(text, F.lit(self.scope), 0)
        segments = F.zip_with(
            unmatched,
            matches,
            lambda prefix, match: F.concat_ws("", prefix, self._in(match)[0]),
        )
        return F.array_join(segments, ""), F.aggregate(
            matches, F.lit(0), lambda acc, match: acc + self._in(match)[1]
        )

    def _in(self, text: Column) -> tuple[Column, Column]:
        total = F.lit(0)
        for rule in self.rules:
            text, count = rule.apply(text)
            total += count
        return text, total


def apply_rewrite_rules(
    df: DataFrame, text_col: str, rules: Sequence[RewriteRule | ScopedRules]
) -> DataFrame:
    """Apply ``rules`` sequentially and add the replacement count as ``n_changes``. Null text stays null."""
    df = df.withColumn("n_changes", F.lit(0))
    for rule in rules:
        text, count = rule.apply(F.col(text_col))
        df = df.withColumns({text_col: text, "n_changes": F.col("n_changes") + count})
    return df
