"""Market basket analysis of items rated or liked together. Each basket holds one user's distinct items."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.learning.itemsets import (
    Baskets,
    apriori,
    fp_growth,
    build_baskets,
    build_conditional_pattern_bases,
    generate_association_rules,
)
from tallyworks.plans.ratings.scale import is_like, read_ratings
from tallyworks.registry import job
from tallyworks.sources.tables import read_table


def _min_support_count(min_support: float, n_baskets: int) -> int:
    return math.ceil(Fraction(str(min_support)) * n_baskets)


def _build_rated_baskets(
    spark: SparkSession, data_dir: str, min_support: float
) -> Baskets:
    ratings = read_table(spark, data_dir, "ratings")
    return build_baskets(
        ratings,
        "user_id",
        "item_id",
        lambda n_baskets: _min_support_count(min_support, n_baskets),
    )


def _build_liked_baskets(
    spark: SparkSession, data_dir: str, min_support: float, min_count: int
) -> Baskets:
    likes = read_ratings(spark, data_dir).filter(is_like())

    def compute_support_threshold(n_baskets: int) -> int:
        return max(_min_support_count(min_support, n_baskets), min_count)

    return build_baskets(
        likes, "user_id", "item_id", compute_support_threshold, merge_identical=True
    )


@job
def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.5
) -> DataFrame:
    """Use Apriori to find itemsets rated by at least a ``min_support`` fraction of users, ignoring rating values."""
    baskets = _build_rated_baskets(spark, data_dir, min_support)
    return apriori(baskets).select(
        "item_ids",
        F.size("item_ids").alias("n_items"),
        "n_baskets",
        (F.col("n_baskets") / baskets.n_baskets).alias("support"),
    )


@job
def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.5,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Generate association rules between sets of rated items, with their support and confidence."""
    baskets = _build_rated_baskets(spark, data_dir, min_support)
    return generate_association_rules(apriori(baskets), min_confidence).select(
        "antecedent",
        "consequent",
        (F.col("n_baskets") / baskets.n_baskets).alias("support"),
        "confidence",
    )


@job
def frequent_patterns_by_count(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, min_count: int = 3
) -> DataFrame:
    """Use FP-growth to find frequent sets of liked items. Identical baskets are deduplicated before counting."""
    return fp_growth(_build_liked_baskets(spark, data_dir, min_support, min_count))


@job
def conditional_pattern_bases(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, min_count: int = 3
) -> DataFrame:
    """Return each frequently liked item's conditional pattern base: its prefix paths of more frequent items."""
    return build_conditional_pattern_bases(
        _build_liked_baskets(spark, data_dir, min_support, min_count)
    )
