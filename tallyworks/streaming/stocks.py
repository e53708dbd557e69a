"""Continuous ingestion of daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators.keyed import first_per_key
from tallyworks.registry import job
from tallyworks.sources.stores import KeyedTable, in_touched_periods
from tallyworks.streaming.feeds import stream_table
from tallyworks.workspace import new_scratch_path

BAR_SCHEMA = """code string, tran_date date, bar_no long, open_price double, close_price double,
    high_price double, low_price double, volume double, quarter date"""


def bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the first bar per stock and day, partitioned by ``quarter`` start date."""
    return KeyedTable(
        spark,
        path,
        BAR_SCHEMA,
        ["code", "tran_date", "quarter"],
        partition_by=["quarter"],
    )


def stream_bars(bars: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the first downloaded bar for each stock and day. Late bars fill gaps; corrections are ignored.

    The first bar has the lowest ``bar_no``, even if a correction's file arrives earlier. Batches are deduplicated
    against the target table, so the stream is stateless and replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stored = (
            table.read()
            .filter(in_touched_periods(batch_df, "quarter"))
            .selectExpr(*table.keys, "bar_no AS stored_no")
        )
        first_bars = first_per_key(batch_df, table.keys, "bar_no").join(
            stored, table.keys, "left"
        )
        table.upsert(first_bars.filter("stored_no IS NULL OR bar_no < stored_no"))

    valid_bars = bars.filter("tran_date IS NOT NULL").withColumn(
        "quarter", F.trunc("tran_date", "quarter")
    )
    return valid_bars.select(*table.schema.names).writeStream.foreachBatch(upsert_batch)


@job
def stream_stock_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Stream the downloaded bars into a table with exactly one row per stock and day."""
    store = store or new_scratch_path(spark, "bar-stream")
    table = bar_table(spark, f"{store}/table")
    stream_table(
        spark,
        data_dir,
        "stock_bars",
        F.col("bar_no"),
        lambda bars: stream_bars(bars, table),
        store,
        live,
    )
    return table.read().drop("quarter")
