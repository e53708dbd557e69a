"""Monitor each host's CPU curve over the five minutes up to its latest sample, and flag inactive hosts.

The stored curves are the only state. Newer samples evict older ones. An inactive host's samples expire once
no late sample could make them visible again, leaving only its last timestamp and cluster.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.clock import from_unix_micros, to_unix_micros
from tallyworks.registry import job
from tallyworks.sources.stores import KeyedTable
from tallyworks.streaming.feeds import stream_table
from tallyworks.streaming.sinks import upsert_into
from tallyworks.workspace import new_scratch_path

WINDOW_MICROS = 300_000_000

CURVE_SCHEMA = """hostname string, cluster_name string, last_time timestamp_ntz, ctimes array<timestamp_ntz>,
    cpu_users array<double>"""

_HOST_AGGREGATES = (
    "max(sighting) AS latest",
    "bool_or(NOT sighting.is_stored) AS touched",
    "collect_set(struct(ctime, cpu_user)) FILTER (WHERE ctime IS NOT NULL) AS arrived",
    "flatten(collect_list(kept)) AS kept",
)


def curve_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each host's last timestamp and its samples in the window ending at that time."""
    return KeyedTable(spark, path, CURVE_SCHEMA, ["hostname"])


def follow_curves(samples: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain each host's curve, deduplicating samples and including late ones that can still fall in a window."""
    valid_samples = samples.select(
        "hostname", "cluster_name", "ctime", "cpu_user"
    ).filter("ctime IS NOT NULL")
    return upsert_into(
        valid_samples, table, lambda batch_df: _update_curves(batch_df, table)
    )


def monitor_view(table: KeyedTable) -> DataFrame:
    """Return the stored curves and their peak load, as of the latest sample across all hosts.

    A host that recently became inactive still has samples stored in case it resumes; the view hides them.
    """
    curves = table.read()
    last_time = to_unix_micros(F.col("last_time"))
    max_time = curves.agg(F.max(last_time)).first()[0] or 0
    curve_cols = {
        name: F.expr(f"if(is_silent, array(), {name})")
        for name in ("ctimes", "cpu_users")
    }
    peak = F.expr(
        "array_max(filter(cpu_users, load -> abs(load) < double('inf'))) AS peak_cpu_user"
    )
    flagged = curves.withColumn(
        "is_silent", last_time <= max_time - WINDOW_MICROS
    ).withColumns(curve_cols)
    return flagged.select(
        "hostname", "cluster_name", "last_time", "is_silent", *curve_cols, peak
    )


@job
def stream_host_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Stream the samples into a CPU curve of each host's last five minutes, and flag inactive hosts."""
    store = store or new_scratch_path(spark, "host-monitor")
    table = curve_table(spark, f"{store}/table")
    arrival = to_unix_micros(F.col("stored_at"))
    stream_table(
        spark,
        data_dir,
        "host_metrics",
        arrival,
        lambda df: follow_curves(df, table),
        store,
        live,
    )
    return monitor_view(table)


def _update_curves(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return updated curves for the hosts that are in the batch or have stored samples.

    Every host with stored samples is included, so the table's last change always contains all stored samples.
    """
    curves = table.last_change()
    batch_hosts = batch_df.groupBy("hostname", "cluster_name").agg(
        F.max("ctime").alias("last_time")
    )
    last_times = batch_hosts.select("last_time").union(curves.select("last_time"))
    # A late sample can reactivate a host that recently became inactive, and its window can then start up
    # to two window lengths before the latest sample overall. Older samples can never become visible again.
    cutoff = last_times.agg(_subtract_windows(F.max("last_time"), 2)).scalar()

    stored_hosts = table.read().select(
        *batch_hosts.columns, F.lit(True).alias("is_stored")
    )
    start = F.greatest(_subtract_windows(F.col("last_time"), 1), cutoff).alias("start")
    host_state = F.struct("last_time", "is_stored", "cluster_name", start).alias(
        "sighting"
    )
    host_states = stored_hosts.union(
        batch_hosts.withColumn("is_stored", F.lit(False))
    ).select("hostname", host_state)
    new_points = batch_df.filter(F.col("ctime") > cutoff).drop("cluster_name")
    stored_points = curves.selectExpr(
        "hostname",
        "zip_with(ctimes, cpu_users, (ctime, cpu_user) -> (ctime, cpu_user)) AS kept",
    )

    combined = host_states.unionByName(
        new_points, allowMissingColumns=True
    ).unionByName(stored_points, allowMissingColumns=True)
    hosts = (
        combined.groupBy("hostname")
        .agg(*map(F.expr, _HOST_AGGREGATES))
        .filter("touched OR size(kept) > 0")
    )
    merged = _evict_expired_points(
        hosts.selectExpr("hostname", "latest.*", "concat(kept, arrived) AS points")
    )
    return merged.withColumns(
        {"ctimes": F.col("points.ctime"), "cpu_users": F.col("points.cpu_user")}
    )


def _evict_expired_points(hosts: DataFrame) -> DataFrame:
    """Filter each host's ``points`` to those after its ``start``, sort them and keep the first per timestamp."""
    in_window = "filter(points, point -> point.ctime > start)"
    sorted_points = F.expr(
        f"array_sort({in_window}, (a, b) -> int(a.ctime > b.ctime) - int(a.ctime < b.ctime))"
    )
    deduped_points = F.expr(
        "filter(points, (point, place) -> place = 0 OR point.ctime > points[place - 1].ctime)"
    )
    return hosts.withColumn("points", sorted_points).withColumn(
        "points", deduped_points
    )


def _subtract_windows(timestamp: Column, n_windows: int) -> Column:
    return from_unix_micros(to_unix_micros(timestamp) - n_windows * WINDOW_MICROS)
