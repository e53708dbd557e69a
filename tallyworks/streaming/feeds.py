"""Read an input table in place as a stream.

Directory tables use Spark's file source with a byte limit per micro-batch. The checkpoint tracks
processed files, so each run reads only new ones. A single-file table is treated as a backfill dump
and is replayed in slices in arrival order.

Rewritten or compacted files are picked up as new, so their rows are delivered again. Every job's
writes are therefore idempotent and independent of row order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.operators.overall import create_small_dataframe
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.tables import SCHEMAS, read_table, table_path

POLL_SECONDS = 5
BATCH_BYTES_PER_CORE = 128 << 20
# Split a full table load into at least this many batches, so an interruption loses only part of the work.
BACKFILL_BATCHES = 3

StreamWriterFactory = Callable[[DataFrame], DataStreamWriter]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
    max_age: str = "36500d",
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, oldest first.

    Each batch reads up to ``batch_bytes`` (default: `BATCH_BYTES_PER_CORE` per core), but at least one
    file. Spark ignores and stops tracking files more than ``max_age`` older than the newest. Files
    deleted before they are read are skipped, since their rows arrive in the replacement file.
    """
    limits = {
        "maxBytesPerTrigger": batch_bytes or _default_batch_bytes(spark),
        "maxFileAge": max_age,
    }
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=True, **limits
    )
    return reader.parquet(str(folder))


def catch_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``, processes all available data and then terminates."""
    return (
        writer.option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
        .start()
    )


def keep_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Like `catch_up`, but poll for new data every `POLL_SECONDS` until the query is stopped."""
    polling_writer = writer.trigger(processingTime=f"{POLL_SECONDS} seconds")
    return polling_writer.option("checkpointLocation", str(checkpoint)).start()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival: Column,
    follow: StreamWriterFactory,
    store: str,
    live: bool = False,
) -> None:
    """Stream the rows added to a table since the last run on ``store``; if ``live``, run until stopped.

    ``arrival`` is a numeric column that orders the rows of a backfill dump. A directory can replace the dump
    between runs: the query always has both sources, one of them idle, so its checkpoint and state stay valid.
    """
    source = Folder(spark, table_path(data_dir, table))
    schema = SCHEMAS[table]
    slices_dir = Folder(spark, f"{store}/slices")
    slices_dir.make_folder()
    if source.is_file():
        file_stream = read_file_stream(spark, f"{source.path}/*", schema)
        backfill_df = _assign_backfill_slices(
            read_table(spark, data_dir, table), arrival
        )
        for slice_id in range(1, BACKFILL_BATCHES + 1):
            slices_dir.write_text(f"{source.version()}-{slice_id}", str(slice_id))
    else:
        batch_bytes = (
            None
            if live
            else min(
                _default_batch_bytes(spark), source.n_bytes() // BACKFILL_BATCHES + 1
            )
        )
        file_stream = read_file_stream(spark, source.path, schema, batch_bytes)
        backfill_df = create_small_dataframe(spark, [], f"{schema}, slice long")

    # Each batch reads one slice ID, so only a single row is broadcast.
    slice_stream = (
        spark.readStream.schema("slice long")
        .option("maxFilesPerTrigger", 1)
        .csv(slices_dir.path)
    )
    stream = file_stream.unionByName(
        backfill_df.join(F.broadcast(slice_stream), "slice").drop("slice")
    )
    (keep_up if live else catch_up)(
        follow(stream), f"{store}/progress"
    ).awaitTermination()


def _default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _assign_backfill_slices(rows: DataFrame, arrival: Column) -> DataFrame:
    # Null bounds would let Spark constant-fold the slice column, turning the join on it into a nested loop join.
    lower, upper = (
        F.lit(bound or 0).cast("double")
        for bound in rows.agg(F.min(arrival), F.max(arrival)).first()
    )
    slice_id = F.width_bucket(arrival, lower, upper, F.lit(BACKFILL_BATCHES))
    return rows.withColumn("slice", F.least(slice_id, F.lit(BACKFILL_BATCHES)))
