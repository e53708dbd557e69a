"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyworks.parallel import get_shuffle_partitions
from tallyworks.workspace import checkpoint

# Skewed keys are split into salt buckets, sized so that this many fit in an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Lower bound on the target bucket size, since smaller keys are not worth salting.
MIN_SALT_BUCKET_ROWS = 1_000


class LookupTable:
    """A checkpointed table with few rows per key that chooses a join strategy from its estimated size.

    If it fits within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling the
    other side. Otherwise both sides are shuffled and the other side's skewed keys are salted.
    Adaptive query execution is not sufficient: it only splits a skewed partition when both sides
    come directly from a shuffle, which is not the case after an aggregation on the join key.

    ``totals`` are additional aggregates over the table, computed in the same pass as its size.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **totals: Column):
        self.table = checkpoint(table)
        self.keys = list(keys)
        stats = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(table.schema)), *totals.values()
        ).first()
        self.n_rows: int = stats[0]
        self.n_bytes: int = stats[1] or 0
        self.totals = dict(zip(totals, stats[2:]))

    def join(
        self, rows: DataFrame, how: str = "inner", n_partitions: int | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` must be inner, left, left_semi or left_anti.

        If ``n_partitions`` is set, the rows are spread over that many partitions regardless of their size in bytes.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        if self.n_bytes <= _get_broadcast_threshold(rows.sparkSession):
            partitioned_df = (
                rows.repartition(n_partitions, *rows.columns) if n_partitions else rows
            )
            return partitioned_df.join(F.broadcast(self.table), self.keys, how)
        return _salted_join(rows, self.table, self.keys, how, n_partitions)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use lookup table. See `LookupTable`."""
    return LookupTable(table, keys).join(rows, how)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: 8 bytes per column, plus fixed overhead and variable-length data."""
    size_exprs = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"3L * coalesce(octet_length(string(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    if setting[-1].isdigit():
        return int(setting)
    return int(setting[:-1]) * 1024 ** ("kmgtp".index(setting[-1]) + 1)


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame | None:
    """Return each skewed key (``_key``) with its salt bucket count (``_pieces``), or None if there is no skew.

    A skewed key holds more than a fixed fraction of the rows, so the result is bounded regardless of
    input size. ``_key`` is a struct so that null keys also match in joins.
    """
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    n_buckets = SALT_BUCKETS_PER_PARTITION * (
        n_partitions or get_shuffle_partitions(rows.sparkSession)
    )
    bucket_size = max((total_rows or 0) // n_buckets, MIN_SALT_BUCKET_ROWS)
    if (max_key_rows or 0) <= bucket_size:
        return None
    buckets_per_key = F.ceil(F.col("_rows") / bucket_size).alias("_pieces")
    return checkpoint(
        key_counts.filter(F.col("_rows") > bucket_size).select(
            F.struct(*keys).alias("_key"), buckets_per_key
        )
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    n_partitions: int | None,
) -> DataFrame:
    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if n_partitions:
            left, right = (df.repartition(n_partitions, *on) for df in (left, right))
        return left.join(right.hint("merge"), on, how)

    skewed_keys = find_skewed_keys(rows, keys, n_partitions)
    if skewed_keys is None:
        return sort_merge_join(rows, table, keys)

    # Derive the salt from row position so that exact duplicates also spread across buckets.
    # Checkpointing fixes those positions, keeping the salt deterministic across task retries.
    rows = checkpoint(rows)
    key_struct = F.struct(*keys).alias("_key")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = (
            df.select("*", key_struct)
            .join(F.broadcast(skewed_keys), "_key", "left")
            .fillna(1, "_pieces")
        )
        return joined_df.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_pieces")

    salted_rows = add_salt(
        rows.withColumn("_salt", F.monotonically_increasing_id()),
        "pmod(xxhash64(_salt), _pieces)",
    )
    replicated_table = add_salt(table, "explode(sequence(0, _pieces - 1))")
    return sort_merge_join(salted_rows, replicated_table, [*keys, "_salt"]).drop(
        "_salt"
    )
