"""Deduplication by key and row filtering for incremental loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a ranking window, so duplicates are combined before the shuffle.
    """
    return _pick_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, "max_by", order_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    # One aggregate per column allows hash aggregation for numbers and dates; a struct would force a sort.
    sort_key = ", ".join(f"`{name}`" for name in order_by)
    aggregates = [
        F.expr(f"{agg_func}(`{name}`, ({sort_key})) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates)


def filter_incremental_rows(
    incoming: DataFrame,
    last_rows: DataFrame,
    key: str,
    day_col: str,
    run_col: str,
    history_after: Column,
) -> DataFrame:
    """Return the incoming rows that a sequence of append-only runs would insert, computed in one pass.

    Each run, identified by the date in ``run_col``, appends the days after the key's last stored day. A key
    with no stored rows takes the days after ``history_after``, a non-decreasing expression of the run date.
    ``incoming`` has at most one row per key, run and day, so the date range bounds the rows per key.
    ``last_rows`` holds each key's last stored row, which the result includes as the struct ``last_stored``.
    """
    last_stored = last_rows.select(key, F.struct("*").alias("last_stored"))
    stored_day = F.col("last_stored")[day_col]
    candidates = incoming.join(last_stored, key, "left").filter(
        stored_day.isNull() | (F.col(day_col) > stored_day)
    )

    # Any run that writes rows writes its latest day, so a run's high-water mark is the latest day
    # across all earlier runs. Days too old for a key's initial load cannot advance it.
    earlier_runs = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(run_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_eligible = stored_day.isNotNull() | (F.col(day_col) > history_after)
    watermark = F.coalesce(
        F.max(F.when(is_eligible, F.col(day_col))).over(earlier_runs),
        stored_day,
        history_after,
    )
    return (
        candidates.withColumn("_mark", watermark)
        .filter(F.col(day_col) > F.col("_mark"))
        .drop("_mark")
    )
