"""Save and load fitted models as Parquet tables, so that training and scoring can run in separate jobs.

Each model is stored in a directory. Saving to the same path overwrites it.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.learning.boosting import Stump
from tallyworks.operators.learning.naive_bayes import WordModel
from tallyworks.operators.learning.tree import Tree
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.overall import create_small_dataframe

_STUMP_SCHEMA = """round_no int, feature string, threshold double, side string, alpha double,
    weighted_error double, training_error double"""


def stumps_to_dataframe(spark: SparkSession, stumps: Sequence[Stump]) -> DataFrame:
    """Convert a boosted ensemble to a DataFrame with one row per stump."""
    return create_small_dataframe(
        spark,
        [(round_no, *astuple(stump)) for round_no, stump in enumerate(stumps, 1)],
        _STUMP_SCHEMA,
    )


def save_stumps(spark: SparkSession, stumps: Sequence[Stump], path: str) -> None:
    """Save a boosted ensemble."""
    stumps_to_dataframe(spark, stumps).coalesce(1).write.parquet(
        f"{path}/stumps", "overwrite"
    )


def load_stumps(spark: SparkSession, path: str) -> list[Stump]:
    """Load a saved ensemble for use with `boosting.ensemble_score`."""
    return [
        Stump(*row[1:])
        for row in sorted(spark.read.parquet(f"{path}/stumps").collect())
    ]


def save_word_model(model: WordModel, path: str) -> None:
    """Save a naive Bayes model."""
    classes = [(index, *entry) for index, entry in enumerate(model.class_sizes.items())]
    sizes = create_small_dataframe(
        model.counts.table.sparkSession,
        classes,
        "place int, label string, n_documents long",
    )
    model.counts.table.write.parquet(f"{path}/words", "overwrite")
    sizes.coalesce(1).write.parquet(f"{path}/classes", "overwrite")


def load_word_model(spark: SparkSession, path: str) -> WordModel:
    """Load a saved naive Bayes model, keeping its vocabulary as a DataFrame."""
    sizes = {
        label: size
        for _, label, size in sorted(spark.read.parquet(f"{path}/classes").collect())
    }
    return WordModel.of(spark.read.parquet(f"{path}/words"), sizes)


def save_tree(tree: Tree, path: str) -> None:
    """Save a regression or model tree."""
    schema = "features array<string>, regressors array<string>, crown_depth int"
    layout = create_small_dataframe(
        tree.nodes.sparkSession,
        [(tree.features, list(tree.regressors), len(tree.crown))],
        schema,
    )
    tree.nodes.write.parquet(f"{path}/nodes", "overwrite")
    layout.write.parquet(f"{path}/layout", "overwrite")


def load_tree(spark: SparkSession, path: str) -> Tree:
    """Load a saved tree, keeping its nodes as a DataFrame."""
    features, regressors, n_top_levels = spark.read.parquet(f"{path}/layout").first()
    nodes = spark.read.parquet(f"{path}/nodes")
    levels = (
        nodes.filter(F.col("block").isNull() & (F.length("node_path") == depth))
        for depth in range(n_top_levels)
    )
    return Tree(
        nodes,
        features,
        regressors,
        [LookupTable(level, ["node_path"]) for level in levels],
    )
