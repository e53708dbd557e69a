"""Streaming views of host metrics. Late samples are always included, and duplicates are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.clock import (
    from_unix_seconds,
    to_unix_micros,
    to_unix_seconds,
)
from tallyworks.functions.numbers import is_finite
from tallyworks.operators.keyed import last_per_key
from tallyworks.registry import job
from tallyworks.sources.stores import AppendTable, KeyedTable, in_touched_periods
from tallyworks.streaming.feeds import StreamWriterFactory, stream_table
from tallyworks.streaming.sinks import upsert_into
from tallyworks.workspace import new_scratch_path

TICK_SECONDS = 5
WINDOW_SECONDS, SLIDE_SECONDS = 300, 60
# Samples and ticks are partitioned by ``hour``, the start of the hour in Unix seconds.
_HOUR_SECONDS = 3_600

SNAPSHOT_SCHEMA = """hostname string, ctime timestamp_ntz, cluster_name string, is_master boolean, mem_total long,
    mem_used long, mem_actual_used long, mem_actual_free long, cpu_sys double, cpu_user double, cpu_idle double"""
WINDOW_SCHEMA = """hostname string, window_start timestamp_ntz, window_end timestamp_ntz, n_samples long,
    avg_cpu_user double, max_cpu_user double"""
SAMPLE_SCHEMA = "hostname string, ctime timestamp_ntz, load double, hour long"
TICK_SCHEMA = """cluster_name string, tick long, master_cpu double, segment_avg_cpu double,
    hosts array<struct<hostname: string, ctime: timestamp_ntz, is_master: boolean, cpu_user: double>>, hour long"""

_SLIDE_AGGREGATES = (
    "bool_or(touches) AS touched",
    "count_if(NOT touches) AS n_samples",
    "count(load) AS n_loads",
    "sum(load) AS total",
    "max(load) AS peak",
)
_WINDOW_AGGREGATES = (
    "bool_or(touched) AS touched",
    "sum(n_samples) AS n_samples",
    "try_divide(sum(total), sum(n_loads)) AS avg_cpu_user",
    "max(peak) AS max_cpu_user",
)


def snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each host's latest sample."""
    return KeyedTable(spark, path, SNAPSHOT_SCHEMA, ["hostname"])


def sample_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of deduplicated CPU load samples."""
    return AppendTable(spark, path, SAMPLE_SCHEMA, partition_by=["hour"])


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of CPU load per host and sliding window."""
    return KeyedTable(spark, path, WINDOW_SCHEMA, ["hostname", "window_start"])


def tick_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of CPU load per cluster and tick, with the per-host samples in ``hosts``."""
    return KeyedTable(
        spark,
        path,
        TICK_SCHEMA,
        ["cluster_name", "tick", "hour"],
        partition_by=["hour"],
    )


def stream_latest_samples(samples: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each host's latest sample as a whole row. The streaming state is one row per host."""
    return upsert_into(
        last_per_key(samples.select(*table.schema.names), ["hostname"], "ctime"), table
    )


def follow_windows(
    samples: DataFrame, seen: AppendTable, table: KeyedTable
) -> DataStreamWriter:
    """Maintain each host's sample count, mean load and peak load over sliding windows.

    Each batch appends its new samples to ``seen`` and recomputes the affected windows from that
    table. The stream is stateless and has no watermark, so late samples are never dropped. A batch
    reads only the hourly partitions around its own samples.
    """
    slide = _floor_to_step(to_unix_seconds(F.col("ctime")), SLIDE_SECONDS)
    overlap = WINDOW_SECONDS - SLIDE_SECONDS
    hour_bounds = [
        _floor_to_step(slide + offset, _HOUR_SECONDS) for offset in (-overlap, overlap)
    ]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        hour_filter = in_touched_periods(batch_df, "hour", *hour_bounds)
        seen.insert_absent(batch_df.distinct(), ["hostname", "ctime"], hour_filter)
        stored = (
            seen.read()
            .filter(hour_filter)
            .select("hostname", "ctime", "load", F.lit(False).alias("touches"))
        )
        markers = batch_df.select("hostname", "ctime", F.lit(None), F.lit(True))
        slides = (
            stored.union(markers)
            .groupBy("hostname", slide.alias("slide"))
            .agg(*map(F.expr, _SLIDE_AGGREGATES))
        )
        start = F.explode(
            F.sequence(F.col("slide") - overlap, "slide", F.lit(SLIDE_SECONDS))
        )
        # Pre-aggregation leaves one row per host and slide. Shuffle before exploding each into its five windows.
        exploded = slides.repartition("hostname").withColumn("start", start)
        windows = exploded.groupBy("hostname", "start").agg(
            *map(F.expr, _WINDOW_AGGREGATES)
        )
        start_ts, end_ts = (
            from_unix_seconds(F.col("start") + offset) for offset in (0, WINDOW_SECONDS)
        )
        table.upsert(
            windows.filter("touched").withColumns(
                {"window_start": start_ts, "window_end": end_ts}
            )
        )

    load = F.when(is_finite("cpu_user"), F.col("cpu_user"))
    hour = _floor_to_step(slide, _HOUR_SECONDS)
    return samples.select(
        "hostname", "ctime", load.alias("load"), hour.alias("hour")
    ).writeStream.foreachBatch(upsert_batch)


def follow_ticks(samples: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain the master's load and the mean load of the other hosts per cluster and tick.

    The stored ticks are the only state: each batch is merged with the ticks it affects. Deduplicating
    to each host's latest sample is idempotent, so duplicate rows and replayed batches are safe.
    """
    host_cols = ["hostname", "ctime", "is_master", "cpu_user"]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # One array per field shuffles less data than an array of structs.
        stored = table.read(*table.keys, *(f"hosts.{name}" for name in host_cols))
        pruned = stored.filter(in_touched_periods(batch_df, "hour"))
        affected_ticks = pruned.join(
            batch_df.select(*table.keys).distinct(), table.keys, "left_semi"
        )
        combined = batch_df.unionByName(
            affected_ticks.select(*table.keys, F.inline(F.arrays_zip(*host_cols)))
        )
        ticks = (
            last_per_key(combined, [*table.keys, "hostname"], "ctime")
            .groupBy(*table.keys)
            .agg(
                F.expr("avg(cpu_user) FILTER (WHERE is_master) AS master_cpu"),
                F.expr("avg(cpu_user) FILTER (WHERE NOT is_master) AS segment_avg_cpu"),
                F.sort_array(F.collect_list(F.struct(*host_cols))).alias("hosts"),
            )
        )
        table.upsert(ticks)

    tick = _floor_to_step(to_unix_seconds(F.col("ctime")), TICK_SECONDS)
    tick_samples = samples.filter(is_finite("cpu_user")).select(
        "cluster_name", tick.alias("tick"), *host_cols
    )
    return tick_samples.withColumn(
        "hour", _floor_to_step(F.col("tick"), _HOUR_SECONDS)
    ).writeStream.foreachBatch(upsert_batch)


def _floor_to_step(seconds: Column, step: int) -> Column:
    return seconds - F.pmod(seconds, step)


def _stream_metrics(
    spark: SparkSession,
    data_dir: str,
    writer_factory: StreamWriterFactory,
    store: str,
    live: bool,
) -> None:
    stream_table(
        spark,
        data_dir,
        "host_metrics",
        to_unix_micros(F.col("stored_at")),
        writer_factory,
        store,
        live,
    )


@job
def stream_host_latest(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Stream the samples into a snapshot of every host's current state; inactive hosts keep their last sample."""
    store = store or new_scratch_path(spark, "host-stream")
    table = snapshot_table(spark, f"{store}/table")
    _stream_metrics(
        spark,
        data_dir,
        lambda samples: stream_latest_samples(samples, table),
        store,
        live,
    )
    return table.read()


@job
def stream_host_sliding_window(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Aggregate streamed samples into each host's CPU load over five-minute windows that slide every minute."""
    store = store or new_scratch_path(spark, "host-stream")
    seen = sample_table(spark, f"{store}/samples")
    table = window_table(spark, f"{store}/table")
    _stream_metrics(
        spark,
        data_dir,
        lambda samples: follow_windows(samples, seen, table),
        store,
        live,
    )
    return table.read()


@job
def stream_cluster_cpu(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Aggregate streamed samples into cluster CPU load per five-second tick: master, other hosts and their mean."""
    store = store or new_scratch_path(spark, "host-stream")
    table = tick_table(spark, f"{store}/table")
    _stream_metrics(
        spark, data_dir, lambda samples: follow_ticks(samples, table), store, live
    )
    segments = F.filter("hosts", lambda host: ~host["is_master"])
    segment_cols = segments["hostname"].alias("segment_hosts"), segments[
        "cpu_user"
    ].alias("segment_cpus")
    ticks = table.read(*table.keys, "master_cpu", "segment_avg_cpu", *segment_cols)
    return ticks.withColumn("tick", from_unix_seconds(F.col("tick"))).drop("hour")
