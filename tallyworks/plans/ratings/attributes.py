"""Information gain and ID3 decision trees for predicting ratings from viewer attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.learning.id3 import compute_information_gain, fit_id3
from tallyworks.plans.ratings.scale import read_ratings
from tallyworks.registry import job
from tallyworks.sources.tables import read_table

ATTRIBUTES = ("gender", "occupation", "decade")


def _read_rating_counts_with_attributes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join rating counts to viewer attributes, pre-aggregating to at most five rows per user to avoid join skew."""
    by_user = read_ratings(spark, data_dir).groupBy(
        "user_id", F.col("rating").alias("label")
    )
    counts = by_user.agg(F.count("*").alias("n"), F.min("line_no").alias("first_seen"))
    viewers = read_table(spark, data_dir, "viewers").withColumn(
        "decade", F.expr("floor(age / 10)")
    )
    return counts.join(viewers, "user_id")


@job
def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain, in bits, of gender, occupation and age decade with respect to the rating."""
    return compute_information_gain(
        _read_rating_counts_with_attributes(spark, data_dir), ATTRIBUTES
    )


@job
def id3_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ID3 decision tree that predicts ratings from viewer attributes and return one row per node."""
    return fit_id3(_read_rating_counts_with_attributes(spark, data_dir), ATTRIBUTES)
