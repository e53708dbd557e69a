"""Equal-width histograms, histogram differences and contingency tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.distribution import Distribution
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ordered import group_max, scan
from tallyworks.workspace import checkpoint


def equal_width_histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Compute the count and density of ``value_col`` in equal-width bins over its range, including empty bins.

    The last bin includes the maximum value. A single distinct value gets a range of width 1
    centered on it. The result is empty if there are no non-null values.
    """
    values = df.select(F.col(value_col).cast("double").alias("x")).filter(
        "x IS NOT NULL"
    )
    total, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    width = (high - low) / n_bins

    bin_no = F.least(
        F.floor((F.col("x") - low) * n_bins / (high - low)), F.lit(n_bins - 1)
    )
    empty_bins = df.sparkSession.range(
        0, n_bins if total else 0, numPartitions=1
    ).selectExpr("id", "0 AS n")
    counts = (
        values.select(bin_no.alias("id"), F.lit(1).alias("n"))
        .union(empty_bins)
        .groupBy("id")
        .sum("n")
    )
    start = F.col("id") * width + low
    return counts.toDF("id", "n").select(
        F.col("id").cast("int").alias("bin_no"),
        start.alias("bin_start"),
        (start + width).alias("bin_end"),
        "n",
        (F.col("n") / (total * width)).alias("density"),
    )


def histogram_difference(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_subtracted: Column,
    *,
    compact: bool = False
) -> DataFrame:
    """Subtract the count of rows matching ``is_subtracted`` from the count of other rows, per key and value.

    Unlike with ``exceptAll``, the difference may be negative. ``is_subset`` is true when a key has no
    negative difference, meaning the subtracted histogram is contained in the other.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count_if(is_subtracted).alias("n_subtracted"),
        F.count_if(~is_subtracted).alias("n_other"),
    )
    counts = counts.withColumn("difference", F.expr("n_other - n_subtracted"))
    flagged = scan(
        counts,
        keys,
        [value_col],
        small_groups=compact,
        _exceeds=group_max(F.expr("difference < 0")),
    )
    return flagged.withColumn("is_subset", ~F.col("_exceeds")).drop("_exceeds")


def contingency_table(counts: Distribution, levels: Sequence) -> DataFrame:
    """Compute the joint distribution of key and value, with marginals, their product and conditionals.

    ``levels`` lists the possible values. Each key gets a row for every level observed under any key,
    so the joint distribution can be compared with the one expected under independence.
    """
    cells = checkpoint(counts.completed(levels).cumulative())
    value_totals = (
        cells.groupBy("x")
        .agg(F.sum("w").alias("value_total"))
        .filter("value_total > 0")
    )
    marginal = LookupTable(value_totals, ["x"], everything=F.sum("value_total"))
    grand_total = F.lit(marginal.totals["everything"]).cast("double")
    p_key = F.col("total") / grand_total
    p_value = F.col("value_total") / grand_total
    return marginal.join(cells).select(
        *counts.keys,
        "x",
        (F.col("w") / grand_total).alias("p_joint"),
        p_key.alias("p_key"),
        p_value.alias("p_value"),
        (p_key * p_value).alias("p_independent"),
        F.col("p").alias("p_value_given_key"),
        F.expr("w / value_total AS p_key_given_value"),
    )
