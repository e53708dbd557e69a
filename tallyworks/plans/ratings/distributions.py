"""Rating distributions by item, occupation, user and time period."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.probability import odds
from tallyworks.operators.histograms import contingency_table, histogram_difference
from tallyworks.operators.ordered import group_max
from tallyworks.plans.ratings.scale import (
    RATINGS,
    counts_by_occupation,
    rating_counts,
    read_ratings,
)
from tallyworks.registry import job
from tallyworks.sources.tables import read_table


@job
def item_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating counts, PMF, CDF, log weights relative to the mode, and odds."""
    cdf = rating_counts(read_ratings(spark, data_dir), "item_id").cumulative(
        peak=group_max("w")
    )
    return cdf.select(
        "item_id",
        F.col("x").alias("rating"),
        F.col("w").alias("n_ratings"),
        "p",
        "cum_before",
        "cum_p",
        F.expr("ln(w / peak) AS log_weight"),
        odds(F.col("p")).alias("odds"),
    )


@job
def joint_marginal_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the joint distribution of occupation and rating with the one expected under independence."""
    user_counts = rating_counts(read_ratings(spark, data_dir), "user_id")
    table = contingency_table(
        counts_by_occupation(user_counts, read_table(spark, data_dir, "viewers")),
        RATINGS,
    )
    return table.withColumnsRenamed(
        {
            "x": "rating",
            "p_key": "p_occupation",
            "p_value": "p_rating",
            "p_value_given_key": "p_rating_given_occupation",
            "p_key_given_value": "p_occupation_given_rating",
        }
    )


@job
def pmf_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's expected rating PMF as a mixture of the rating distributions of the items they rated."""
    ratings = read_ratings(spark, data_dir)
    mixture = rating_counts(ratings, "item_id").mixed_by(
        ratings.select("user_id", "item_id"), ["user_id"], F.lit(1)
    )
    return mixture.table.selectExpr("user_id", "x AS rating", "w AS p")


@job
def histogram_subtract(
    spark: SparkSession, data_dir: str, late_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Diff each item's rating counts before and after ``late_from`` (UTC), flagging items where no count decreased."""
    timestamped_ratings = read_ratings(spark, data_dir).filter("rated_at IS NOT NULL")
    is_early = F.col("rated_at") < int(
        datetime.combine(late_from, time(), UTC).timestamp()
    )
    difference = histogram_difference(
        timestamped_ratings, ["item_id"], "rating", is_early, compact=True
    )
    column_renames = {
        "n_subtracted": "n_early",
        "n_other": "n_late",
        "is_subset": "early_is_subset",
    }
    return difference.withColumnsRenamed(column_renames)
