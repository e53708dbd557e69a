"""Streaming sinks that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.sources.stores import KeyedTable


def upsert_into(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Upsert each batch's updated groups, taken from a streaming aggregation or computed by ``transform``.

    Each row holds a group's full new value rather than a delta, so replaying a batch after a
    restart is idempotent.
    """
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda df, _batch_id: table.upsert(transform(df))
    )
