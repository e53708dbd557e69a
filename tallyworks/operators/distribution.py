"""Discrete distributions stored as long-format DataFrames, one distribution per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ordered import (
    WindowAggregate,
    group_max,
    group_sum,
    running_count,
    running_max,
    running_sum,
    scan,
)
from tallyworks.workspace import checkpoint

# Approximate limit on mixture terms per task, which also bounds the partial sums a task holds.
MIXED_TERMS = 2_500_000

_MAX_VALUE_COLUMNS = 16


@dataclass(frozen=True)
class Distribution:
    """One weighted set of values per key: ``table`` has the columns ``keys``, ``x`` and ``w``.

    There is one row per key and value. Weights may be counts, which keep quantiles exact, or
    probabilities; ``x`` may be a struct for a joint distribution. ``compact`` declares that each
    key has a bounded number of distinct values, as on a rating scale. Otherwise, ordered
    aggregations over a large key are split across tasks.
    """

    table: DataFrame
    keys: Sequence[str]
    compact: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        value: Column,
        weight: Column | None = None,
        *,
        compact: bool = False,
    ) -> Distribution:
        """Build a histogram of ``value`` per key by counting rows or, if given, summing ``weight``."""
        total = F.count("*") if weight is None else F.sum(weight)
        return cls(
            rows.groupBy(*keys, value.alias("x")).agg(total.alias("w")), keys, compact
        )

    @classmethod
    def from_cumulative(
        cls, cdf: DataFrame, keys: Sequence[str], *, compact: bool = False
    ) -> Distribution:
        """Build a distribution from the cumulative probability ``cum_p`` at each ``x``."""
        # Duplicate each row so that the first copy's running max covers only smaller values of x.
        exploded = cdf.select(
            *keys,
            "x",
            "cum_p",
            F.explode(F.array(F.lit(False), F.lit(True))).alias("_is_top"),
        )
        max_cum_p = running_max(F.expr("if(_is_top, cum_p, 0)"))
        lagged = scan(
            exploded, keys, ["x", "_is_top"], small_groups=compact, _below=max_cum_p
        ).filter("NOT _is_top")
        return cls(
            lagged.select(*keys, "x", F.expr("cum_p - _below AS w")), keys, compact
        )

    @classmethod
    def from_log_weights(
        cls, table: DataFrame, keys: Sequence[str], *, compact: bool = False
    ) -> Distribution:
        """Build a distribution from ``log_w`` (null for zero weight), scaled to a maximum of 1 to avoid underflow."""
        with_max = scan(
            table, keys, ["x"], small_groups=compact, _peak=group_max("log_w")
        )
        return cls(
            with_max.select(*keys, "x", F.expr("coalesce(exp(log_w - _peak), 0) AS w")),
            keys,
            compact,
        )

    def checkpointed(self) -> Distribution:
        """Return a checkpointed copy that can be reused without recomputation."""
        return replace(self, table=checkpoint(self.table))

    def cumulative(self, **extra_aggregates: WindowAggregate) -> DataFrame:
        """Return the table with the cumulative weight ``cum_w``, the ``total`` weight and probabilities.

        ``p`` is P(X = x), ``cum_before`` is P(X < x) and ``cum_p`` is P(X <= x).
        All three are null when the total weight is zero.
        """
        cdf = self._scan(
            self.table,
            ["x"],
            cum_w=running_sum("w"),
            total=group_sum("w"),
            **extra_aggregates,
        )
        return cdf.selectExpr(
            "*",
            "try_divide(w, total) AS p",
            "try_divide(cum_w - w, total) AS cum_before",
            "try_divide(cum_w, total) AS cum_p",
        )

    def normalized(self, total: float = 1.0) -> Distribution:
        """Rescale each key's weights to sum to ``total``. Fails if a key has zero total weight."""
        weight = F.coalesce(
            F.col("p") * total,
            F.raise_error("cannot normalise a distribution of zero weight"),
        )
        return replace(
            self, table=self.cumulative().select(*self.keys, "x", weight.alias("w"))
        )

    def mapped(self, value: Column) -> Distribution:
        """Return the distribution of an expression of ``x``, such as a shift, a scaling or one field's marginal."""
        return Distribution.of(
            self.table, self.keys, value, F.col("w"), compact=self.compact
        )

    def given(self, condition: Column) -> Distribution:
        """Return the conditional distribution over the values that satisfy ``condition``."""
        return replace(self, table=self.table.filter(condition)).normalized()

    def completed(self, values: Sequence) -> Distribution:
        """Reindex every key to exactly ``values``, filling missing weights with 0."""
        entries = [
            F.struct(
                F.lit(value).alias("x"),
                F.sum(F.when(F.col("x") == value, F.col("w")).otherwise(0)).alias("w"),
            )
            for value in values
        ]
        packed = self.table.groupBy(*self.keys).agg(F.array(*entries).alias("_entries"))
        return Distribution(
            packed.select(*self.keys, F.inline("_entries")), self.keys, compact=True
        )

    def summary(self, **statistics: Column) -> DataFrame:
        """Return one row per key with the named statistics; see `mean`, `percentile` and related functions."""
        cdf = self.cumulative(moment=group_sum(F.col("x") * F.col("w")))
        return cdf.groupBy(*self.keys).agg(
            *(statistic.alias(name) for name, statistic in statistics.items())
        )

    def share_up_to(self, queries: DataFrame, value_col: str) -> DataFrame:
        """Return ``queries`` with each key's ``total`` weight and the CDF ``cum_p`` evaluated at ``value_col``.

        Query rows are unioned and sorted with the values, which avoids a range join.
        """
        merged = queries.withColumn("x", F.col(value_col)).unionByName(
            self.table, allowMissingColumns=True
        )
        weight = F.coalesce("w", F.lit(0))
        cdf = self._scan(
            merged,
            ["x", F.asc_nulls_last("w")],
            cum_w=running_sum(weight),
            total=group_sum(weight),
        )
        return cdf.filter("w IS NULL").select(
            *queries.columns, "total", F.expr("try_divide(cum_w, total) AS cum_p")
        )

    def maximum_of(self, n_draws: int) -> DataFrame:
        """Return ``cum_p`` and ``p`` for the maximum of ``n_draws`` independent draws."""
        cum_p = F.pow("cum_p", n_draws)
        cum_before = F.pow("cum_before", n_draws)
        return self.cumulative().select(
            *self.keys, "x", cum_p.alias("cum_p"), (cum_p - cum_before).alias("p")
        )

    def most_likely(self, percent: float) -> DataFrame:
        """Return the smallest set of values covering ``percent`` of the weight, with ``rank``, ``p`` and ``cum_p``.

        Values are ranked by descending weight, with ties broken by descending value.
        """
        aggregates = {
            "rank": running_count(),
            "cum_w": running_sum("w"),
            "total": group_sum("w"),
        }
        ranked = self._scan(self.table, [F.desc("w"), F.desc("x")], **aggregates)
        top_values = ranked.filter(
            ~_reaches_percentile(F.col("cum_w") - F.col("w"), percent)
        )
        return top_values.select(
            *self.keys,
            "x",
            "rank",
            F.expr("w / total AS p"),
            F.expr("cum_w / total AS cum_p"),
        )

    def paired_with(self, other: Distribution) -> Distribution:
        """Return the per-key joint distribution of independent draws from both, as struct(first, second).

        Follow with `mapped` for a sum or difference. The result has a row for every combination
        of distinct values, so both sides must be compact; `convolution` has no such restriction.
        """
        if not (self.compact and other.compact):
            raise ValueError(
                "only compact distributions can be paired; convolution.sum_of adds wide ones"
            )
        first = self.normalized().table.withColumnsRenamed(
            {"x": "first", "w": "_first_w"}
        )
        second = other.normalized().table.withColumnsRenamed(
            {"x": "second", "w": "_second_w"}
        )
        pairs = first.join(second, list(self.keys))
        table = pairs.select(
            *self.keys,
            F.expr("(first, second) AS x"),
            F.expr("_first_w * _second_w AS w"),
        )
        return replace(self, table=table)

    def mixed_by(
        self, shares: DataFrame, keys: Sequence[str], share: Column
    ) -> Distribution:
        """Build one mixture per value of ``keys``; each row of ``shares`` adds a component weighted by ``share``.

        A task holds a partial sum per mixture and value, so the partition count is derived from the
        number of terms. When there are few distinct values, they are pivoted into columns of one row.
        """
        components = self.normalized().checkpointed().table
        values = components.select("x").distinct().limit(_MAX_VALUE_COLUMNS + 1)
        values = checkpoint(
            values.agg(F.sort_array(F.collect_list(F.struct("x"))).alias("_values"))
        )
        values = F.broadcast(
            values.selectExpr("posexplode(_values) AS (_slot, _value)")
        )
        n_values = values.count()
        should_pivot = 0 < n_values <= _MAX_VALUE_COLUMNS
        if should_pivot:
            weight_cols = [f"_w{i}" for i in range(n_values)]
            grouped = (
                components.withColumn("_value", F.struct("x"))
                .join(values, "_value")
                .groupBy(*self.keys)
            )
            components = grouped.agg(
                *(
                    F.expr(f"max(if(_slot = {i}, w, NULL)) AS {w}")
                    for i, w in enumerate(weight_cols)
                )
            )
        else:
            n_values = (
                components.groupBy(*self.keys).count().agg(F.max("count")).first()[0]
                or 0
            )

        shares = shares.select(
            *dict.fromkeys([*keys, *self.keys]), share.alias("_share")
        )
        n_tasks = shares.count() * n_values / MIXED_TERMS
        cores = shares.sparkSession.sparkContext.defaultParallelism
        n_partitions = cores * math.ceil(n_tasks / cores) if n_tasks > 1 else None
        terms = LookupTable(components, self.keys).join(
            shares, n_partitions=n_partitions
        )
        if not should_pivot:
            return Distribution.of(
                terms, keys, F.col("x"), F.expr("w * _share"), compact=self.compact
            ).normalized()
        sums = terms.groupBy(*keys).agg(
            F.array(*(F.expr(f"sum({w} * _share)") for w in weight_cols)).alias("_sums")
        )
        entries = sums.select(*keys, F.posexplode("_sums").alias("_slot", "w")).filter(
            "w IS NOT NULL"
        )
        table = entries.join(values, "_slot").select(*keys, "_value.x", "w")
        return replace(
            Distribution(table, keys, compact=True).normalized(), compact=self.compact
        )

    def _scan(
        self,
        rows: DataFrame,
        order: Sequence[Column | str],
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        return scan(rows, self.keys, order, small_groups=self.compact, **aggregates)


def mean() -> Column:
    """Return an aggregate for the weighted mean."""
    return F.max(F.expr("moment / total"))


def variance(around: float | None = None) -> Column:
    """Return an aggregate for the population variance, or the mean squared deviation from ``around``."""
    center = F.expr("moment / total") if around is None else F.lit(around)
    return F.sum(F.col("p") * F.pow(F.col("x") - center, 2))


def mode() -> Column:
    """Return an aggregate for the value with the highest weight, taking the largest value on ties."""
    return F.max(F.struct("w", "x"))["x"]


def percentile(percent: float) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` of the weight at or below it."""
    return F.min(F.when(_reaches_percentile(F.col("cum_w"), percent), F.col("x")))


def credible_interval(percent: float) -> tuple[Column, Column]:
    """Return aggregates for the bounds of the central interval covering ``percent`` of the weight."""
    return percentile((100 - percent) / 2), percentile((100 + percent) / 2)


def probability_that(condition: Column) -> Column:
    """Return an aggregate for the probability that a value satisfies ``condition``."""
    return F.sum(F.when(condition, F.col("w")).otherwise(0)) / F.sum("w")


def _reaches_percentile(weight: Column, percent: float) -> Column:
    """Check whether ``weight`` is at least the given percentage of ``total``. Exact for counts."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentage lies between 0 and 100, not at {percent}")
    fraction = Fraction(percent).limit_denominator(10_000) / 100
    return weight * fraction.denominator >= F.col("total") * fraction.numerator
