"""Operators for daily time series and piecewise linear curves.

A daily series has at most one row per key and calendar day. This bounds its length, so these
windows cannot be skewed, and chained windows share a single shuffle on the key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ordered import running_max, running_min, scan


def compound_growth(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    level: Column,
    growth_factor: Column,
    initial_value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, equal to ``level`` if non-null and otherwise the previous result times ``growth_factor``.

    ``initial_value`` is used as the previous result on the first day of each series.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    segmented_df = df.withColumn("_stretch", F.count(level).over(window))
    cumulative_product = F.product(F.coalesce(level, growth_factor)).over(
        window.partitionBy(*keys, "_stretch")
    )
    value = cumulative_product * F.when(
        F.col("_stretch") == 0, initial_value
    ).otherwise(1.0)
    return segmented_df.withColumn(output_col, value).drop("_stretch")


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    start_date: date | None = None,
) -> DataFrame:
    """Fill missing days between the first and last date of each series using linear interpolation.

    ``is_filled`` flags the added rows. Dates before ``start_date`` are not returned, but their values
    are still used to interpolate later dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    intervals_df = df.select(
        *keys,
        date_col,
        value_col,
        F.lead(value_col).over(window).alias("_next"),
        F.coalesce(F.datediff(F.lead(date_col).over(window), date_col), F.lit(1)).alias(
            "_days"
        ),
        F.greatest(
            F.datediff(F.lit(start_date).cast("date"), date_col), F.lit(0)
        ).alias("_skipped"),
    )
    daily_df = intervals_df.filter("_skipped < _days").withColumn(
        "_step", F.expr("explode(sequence(_skipped, _days - 1))")
    )
    return daily_df.select(
        *keys,
        F.date_add(date_col, "_step").alias(date_col),
        F.expr(
            f"if(_step = 0, `{value_col}`, `{value_col}` + (_next - `{value_col}`) * _step / _days)"
        ).alias(value_col),
        F.expr("_step > 0").alias("is_filled"),
    )


def rebased(keys: Sequence[str], date_col: str, value_col: str) -> Column:
    """Divide each series by its first value to make series comparable. Return null if the first value is 0."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.try_divide(value_col, F.first(value_col).over(window))


def interpolate(
    knots: DataFrame,
    query_points: DataFrame,
    keys: Sequence[str],
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``y`` to ``query_points`` (keys, x, ...) by linear interpolation between their key's ``knots`` (keys, x, y).

    Out-of-range points take the nearest endpoint's value. Swap x and y for an inverse lookup. Query
    points and knots are sorted together to find each point's neighbouring knots without a range join.
    """
    combined_df = query_points.unionByName(
        knots.select(*keys, "x", F.struct("x", "y").alias("_knot")),
        allowMissingColumns=True,
    )
    # On equal x, a knot sorts before the query point, so it counts only as the lower neighbour.
    asc_order = [F.asc("x"), F.asc_nulls_last("_knot")]
    desc_order = [F.desc("x"), F.desc_nulls_first("_knot")]
    combined_df = scan(
        combined_df,
        keys,
        asc_order,
        small_groups=small_groups,
        _low=running_max("_knot"),
    )
    combined_df = scan(
        combined_df,
        keys,
        desc_order,
        small_groups=small_groups,
        _high=running_min("_knot"),
    )
    interpolation_expr = (
        "_low.y + (_high.y - _low.y) * ((x - _low.x) / (_high.x - _low.x))"
    )
    return combined_df.filter("_knot IS NULL").select(
        *query_points.columns,
        F.expr(f"coalesce({interpolation_expr}, _low.y, _high.y) AS y"),
    )
