"""Incrementally update per-item Beta posteriors from a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.plans.ratings.scale import is_like, filter_valid_ratings
from tallyworks.registry import job
from tallyworks.sources.stores import KeyedTable, in_touched_periods
from tallyworks.streaming.feeds import stream_table
from tallyworks.workspace import new_scratch_path, release_staged, stage

# A bitmap of 64-bit words tracks processed lines. Spans of 2^26 lines map round-robin to a fixed set of partitions.
_BITMAP_WORD_INDEX = "shiftright(line_no, 6)"
_BITMAP_MASK = "shiftleft(1L, int(line_no & 63))"
_BITMAP_SPAN = "int(shiftright(line_no, 26) & 255)"


def belief_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-item ``alpha`` and ``beta``; rows with a ``span`` hold the processed-line bitmap."""
    schema = "item_id long, alpha long, beta long, word long, bits long, span int"
    return KeyedTable(
        spark, path, schema, ["span", "word", "item_id"], partition_by=["span"]
    )


def read_beliefs(table: KeyedTable) -> DataFrame:
    """Return each item's current Beta posterior."""
    posteriors = table.read().filter("span IS NULL")
    return posteriors.selectExpr(
        "item_id", "alpha", "beta", "alpha / (alpha + beta) AS posterior_mean"
    )


def stream_beliefs(ratings: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Update each item's posterior with every like and dislike, starting from a uniform prior.

    A bitmap tracks each processed ``line_no`` and is written in the same upsert as the posteriors.
    Ratings redelivered by a replayed batch or a compacted file therefore have no effect.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stored_bitmap = (
            table.read()
            .filter(in_touched_periods(batch_df, "span"))
            .select("word", "bits")
        )
        deduped = (
            batch_df.repartition("word")
            .dropDuplicates(["word", "bit"])
            .join(stored_bitmap, "word", "left")
        )
        new_ratings = stage(deduped.fillna(0, "bits").filter("(bits & bit) = 0"))
        bitmap_updates = new_ratings.groupBy("span", "word").agg(
            F.expr("bit_or(bits | bit) AS bits")
        )
        deltas = new_ratings.groupBy("item_id").agg(
            F.count_if("liked").alias("likes"), F.count("*").alias("n_ratings")
        )
        posteriors = deltas.join(read_beliefs(table), "item_id", "left").selectExpr(
            "item_id",
            "coalesce(alpha, 1) + likes AS alpha",
            "coalesce(beta, 1) + n_ratings - likes AS beta",
        )
        table.upsert(posteriors.unionByName(bitmap_updates, allowMissingColumns=True))
        release_staged(new_ratings)

    bitmap_cols = {
        "span": F.expr(_BITMAP_SPAN),
        "word": F.expr(_BITMAP_WORD_INDEX),
        "bit": F.expr(_BITMAP_MASK),
    }
    valid_ratings = (
        filter_valid_ratings(ratings)
        .withColumns(bitmap_cols)
        .select("item_id", is_like().alias("liked"), *bitmap_cols)
    )
    return valid_ratings.writeStream.foreachBatch(upsert_batch)


@job
def stream_rating_posterior(
    spark: SparkSession, data_dir: str, store: str | None = None, live: bool = False
) -> DataFrame:
    """Stream the ratings into a Beta posterior for each item's probability of being liked."""
    store = store or new_scratch_path(spark, "rating-stream")
    table = belief_state_table(spark, f"{store}/tallies")
    stream_table(
        spark,
        data_dir,
        "ratings",
        F.col("line_no"),
        lambda df: stream_beliefs(df, table),
        store,
        live,
    )
    return read_beliefs(table)
