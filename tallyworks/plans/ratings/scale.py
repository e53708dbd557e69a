"""Rating scale constants and helpers shared by all rating jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.distribution import Distribution
from tallyworks.sources.tables import read_table

RATINGS = (1, 2, 3, 4, 5)
MIN_LIKE_RATING = 4


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop null and out-of-range ratings. Duplicates are kept."""
    return ratings.filter(F.col("rating").between(RATINGS[0], RATINGS[-1]))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings table, keeping only valid ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def is_like() -> Column:
    """Return a predicate for ratings that count as a like. Assumes the rating is valid."""
    return F.col("rating") >= MIN_LIKE_RATING


def rating_counts(ratings: DataFrame, key: str) -> Distribution:
    """Count occurrences of each rating per user or item. Valid ratings yield at most five rows, even for a hot key."""
    return Distribution.of(ratings, [key], F.col("rating"), compact=True)


def counts_by_occupation(user_counts: Distribution, viewers: DataFrame) -> Distribution:
    """Sum per-user rating counts by occupation, excluding users with no known occupation."""
    counts_with_occupation = user_counts.table.join(
        viewers.filter("occupation IS NOT NULL"), "user_id"
    )
    return Distribution.of(
        counts_with_occupation, ["occupation"], F.col("x"), F.col("w"), compact=True
    )
