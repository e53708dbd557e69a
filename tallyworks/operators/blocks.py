"""Cogroup DataFrames by key, splitting skewed keys into blocks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.lookup import MIN_SALT_BUCKET_ROWS, LookupTable
from tallyworks.parallel import (
    run_concurrently,
    get_shuffle_partitions,
    repartition_by_keys,
)
from tallyworks.workspace import checkpoint


def cogroup_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    max_left: int,
    max_right: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``compute`` to pairs of blocks, covering each left/right row pair with the same key exactly once.

    Rows are counted per key first, and a side that exceeds its limit is salted into blocks. Without
    ``max_right``, each call receives all right rows for its key, so the caller must bound their
    number. As in a join, null keys never match. ``compute`` is never called with an empty side.

    The left rows are split into at least ``n_tasks`` blocks, by default one per shuffle partition. The
    right rows are replicated for each block, so lower ``n_tasks`` when they are large.
    """
    spark = left.sparkSession
    left, right = run_concurrently(
        spark, checkpoint, [left.dropna(subset=key), right.dropna(subset=key)]
    )
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        F.expr("count_if(is_left) AS _left"), F.expr("count_if(NOT is_left) AS _right")
    )
    key_counts = LookupTable(
        counts,
        [key],
        all_left=F.sum("_left"),
        most_left=F.max("_left"),
        most_right=F.max("_right"),
    )
    n_left_rows, largest_left_group, largest_right_group = (
        total or 0 for total in key_counts.totals.values()
    )

    # A key within the row limit can still be large enough to cause skew.
    max_left = min(
        max_left,
        max(
            n_left_rows // (n_tasks or get_shuffle_partitions(spark)),
            MIN_SALT_BUCKET_ROWS,
        ),
    )
    max_right = max_right or max(largest_right_group, 1)
    keys = [key]
    if largest_left_group > max_left or largest_right_group > max_right:
        n_blocks = {
            "_left_block": f"ceil(_left / {max_left})",
            "_right_block": f"ceil(_right / {max_right})",
        }
        left = _assign_block_pairs(
            left, key_counts, n_blocks, own="_left_block", other="_right_block"
        )
        right = _assign_block_pairs(
            right, key_counts, n_blocks, own="_right_block", other="_left_block"
        )
        keys += n_blocks

    def compute_pair(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not (left_rows.num_rows and right_rows.num_rows):
            return pa.table({})
        return compute(
            left_rows.drop_columns(keys[1:]), right_rows.drop_columns(keys[1:])
        )

    left_groups, right_groups = (
        repartition_by_keys(df, *keys, n_rows=n_left_rows).groupBy(*keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(compute_pair, schema)


def _assign_block_pairs(
    df: DataFrame,
    key_counts: LookupTable,
    n_blocks: dict[str, str],
    own: str,
    other: str,
) -> DataFrame:
    """Salt each checkpointed row into one block on its own side and replicate it for every block on the other side."""
    joined_df = key_counts.join(
        df.withColumn("_place", F.monotonically_increasing_id())
    )
    return joined_df.filter("_left > 0 AND _right > 0").select(
        *df.columns,
        F.expr(f"pmod(xxhash64(_place), {n_blocks[own]}) AS {own}"),
        F.expr(f"explode(sequence(0, {n_blocks[other]} - 1)) AS {other}"),
    )
