"""Repartitioning and concurrency helpers for inputs that would otherwise leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

_ROWS_PER_PARTITION = 20_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before expensive per-group work.

    Adaptive query execution coalesces partitions by byte size, which is a poor proxy for compute cost.
    An explicit partition count prevents this. Pass ``n_rows`` to avoid nearly empty partitions.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if n_rows is not None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(n_partitions, max(cores, n_rows // _ROWS_PER_PARTITION))
    return df.repartition(n_partitions, *keys)


def repartition_by_group_index(df: DataFrame, index_column: str) -> DataFrame:
    """Assign groups to partitions round-robin by their zero-based index.

    Hash partitioning, as in `repartition_by_keys`, would leave a third of the partitions empty.
    """
    indexed = df.withColumn(index_column, df[index_column].cast("int"))
    return indexed.repartitionById(
        get_shuffle_partitions(df.sparkSession), indexed[index_column]
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    Large scans already have more partitions than cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
