"""Host load statistics. Samples polled more than once are deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import timestamp_ntz_literal
from tallyworks.functions.numbers import is_finite
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.dominance import compare_members
from tallyworks.operators.grids import estimate_kernel_density
from tallyworks.operators.lookup import lookup_join
from tallyworks.registry import job
from tallyworks.sources.tables import read_table

GAUGES = (
    "mem_total",
    "mem_used",
    "mem_actual_used",
    "mem_actual_free",
    "cpu_sys",
    "cpu_user",
    "cpu_idle",
)

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def _read_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = read_table(spark, data_dir, "host_metrics").filter(is_finite("cpu_user"))
    return metrics.select("cluster_name", "hostname", "ctime", "cpu_user").distinct()


@job
def host_trailing_window(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Return each host's gauges for the last ``seconds`` of data, with its cluster's time range and peak CPU load."""
    metrics = read_table(spark, data_dir, "host_metrics").select(
        "hostname", "ctime", "cluster_name", *GAUGES
    )
    max_time = metrics.agg(F.max("ctime")).first()[0]
    recent = (
        metrics.filter(
            F.col("ctime")
            > timestamp_ntz_literal(max_time - timedelta(seconds=seconds))
        )
        if max_time
        else metrics
    )
    cluster_stats = recent.groupBy("cluster_name").agg(
        F.min("ctime").alias("first_time"),
        F.max("ctime").alias("last_time"),
        F.max(F.when(is_finite("cpu_user"), F.col("cpu_user"))).alias("peak_cpu_user"),
    )
    return lookup_join(recent.distinct(), cluster_stats, ["cluster_name"]).select(
        *metrics.columns, *cluster_stats.columns[1:]
    )


@job
def approximate_cpu_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate CPU load percentiles per cluster, using a mergeable sketch to avoid a sort."""
    probabilities = [percent / 100 for percent in percents]
    percentiles = (
        _read_cpu_samples(spark, data_dir)
        .groupBy("cluster_name")
        .agg(
            F.count("*").alias("n_samples"),
            F.percentile_approx("cpu_user", probabilities, _SKETCH_ACCURACY).alias(
                "loads"
            ),
        )
    )
    exploded = percentiles.select("*", F.posexplode("loads").alias("place", "cpu_user"))
    return exploded.select(
        "cluster_name",
        F.lit(list(percents))[F.col("place")].alias("pct"),
        "n_samples",
        "cpu_user",
    )


@job
def pmf_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load imbalance as the probability of lower, equal or higher CPU load for each host pair in a cluster."""
    loads = Distribution.of(
        _read_cpu_samples(spark, data_dir),
        ["cluster_name", "hostname"],
        F.col("cpu_user"),
    )
    return compare_members(loads).withColumnsRenamed(
        {"first": "host_a", "second": "host_b"}
    )


@job
def pmf_max_of_k(spark: SparkSession, data_dir: str, n_samples: int = 12) -> DataFrame:
    """Compute each host's peak CPU load distribution over ``n_samples`` independent samples (one minute by default)."""
    loads = Distribution.of(
        _read_cpu_samples(spark, data_dir), ["hostname"], F.col("cpu_user")
    )
    return loads.maximum_of(n_samples).withColumnRenamed("x", "cpu_user")


@job
def kde_pmf(spark: SparkSession, data_dir: str, n_points: int = 101) -> DataFrame:
    """Compute a kernel density estimate of each host's CPU load over its observed range."""
    return estimate_kernel_density(
        _read_cpu_samples(spark, data_dir), ["hostname"], "cpu_user", n_points
    )
