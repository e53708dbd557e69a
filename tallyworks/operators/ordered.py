"""Running totals and row numbers over groups of any size.

A standard window processes each group in a single task. Here, rows are first range-partitioned by
group and sort order, so a large group or an entire table spans many similarly sized partitions.
Each partition is aggregated independently, then merged with a small table of partial aggregates
from the group's other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.operators.lookup import find_skewed_keys
from tallyworks.workspace import checkpoint


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of ``value``, either cumulative or over the entire group."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    running: bool


def running_sum(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the sum up to and including the current row."""
    return WindowAggregate(F.sum, _null_safe_add, value, running=True)


def running_count() -> WindowAggregate:
    """Return an aggregate for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the maximum non-null value up to and including the current row."""
    return WindowAggregate(F.max, F.greatest, value, running=True)


def running_min(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the minimum non-null value up to and including the current row."""
    return WindowAggregate(F.min, F.least, value, running=True)


def group_sum(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the sum over the entire group."""
    return WindowAggregate(F.sum, _null_safe_add, value, running=False)


def group_max(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the maximum non-null value in the entire group."""
    return WindowAggregate(F.max, F.greatest, value, running=False)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    small_groups: bool = False,
    **folds: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate in ``folds``, grouped by ``keys`` and sorted by ``order``.

    ``order`` should break all ties between distinct rows. Set ``small_groups`` to use a standard
    window when group size has a known bound, such as one row per calendar day.
    """
    if small_groups:
        return _apply_window_aggregates(rows, keys, order, folds)

    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Use a single struct as the join key so that null keys match, or a constant if there are no keys.
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
    )

    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = _unbounded_frame(window)
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    carryover_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in folds.items()))
        .select(
            "_slice",
            "_group",
            F.count("*").over(full_frame).alias("_slices"),
            *(
                agg.aggregate(name)
                .over(preceding_frame if agg.running else full_frame)
                .alias(f"_carried_{name}")
                for name, agg in folds.items()
            ),
        )
        .filter("_slices > 1")
    )
    partial_df = _apply_window_aggregates(
        partitioned_df, ["_slice", *keys], order, folds
    ).join(F.broadcast(carryover_df), ["_slice", "_group"], "left")
    merged_columns = {
        name: (agg.merge if agg.running else F.coalesce)(
            F.col(f"_carried_{name}"), F.col(name)
        )
        for name, agg in folds.items()
    }
    return partial_df.withColumns(merged_columns).drop(*carryover_df.columns)


def scan_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **folds: WindowAggregate,
) -> DataFrame:
    """Compute the same result as `scan` for a materialized table whose groups are mostly small.

    Small groups use a standard window with a single shuffle. Only skewed groups are range-partitioned.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return _apply_window_aggregates(rows, keys, order, folds)
    join_condition = F.struct(*keys) == F.col("_key")
    unskewed_df, skewed_df = (
        rows.join(F.broadcast(skewed_keys), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_window_aggregates(unskewed_df, keys, order, folds).unionByName(
        scan(skewed_df, keys, order, **folds)
    )


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = _unbounded_frame(window)
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                running_frame if agg.running else full_frame
            )
            for name, agg in folds.items()
        }
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)
