"""Batch scoring jobs that train a model on one table, save it and score another table.

By default, models are trained on 80% of the samples and score the remaining 20%.
Every row of the scoring table is returned, with null predictions if any feature the model uses is not finite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.learning.boosting import boost_stumps, ensemble_score
from tallyworks.operators.learning.leaves import SplitLimits
from tallyworks.operators.learning.model_store import (
    load_stumps,
    load_tree,
    save_stumps,
    save_tree,
)
from tallyworks.operators.learning.tree_growth import grow_tree
from tallyworks.plans.models.samples import FEATURES, is_held_out
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path


def _rows(
    spark: SparkSession, data_dir: str, table: str | None, held_out: bool
) -> DataFrame:
    if table:
        return read_table(spark, data_dir, table)
    return read_table(spark, data_dir, "samples").filter(is_held_out() == held_out)


@job
def stored_stumps_scoring(
    spark: SparkSession,
    data_dir: str,
    training_table: str | None = None,
    scored_table: str | None = None,
    id_column: str = "sample_id",
    features: Sequence[str] = FEATURES,
    label: str = "outcome",
    max_rounds: int = 10,
    store: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Train and save boosted decision stumps, then classify every row of another table, labelled or not.

    Training labels must be -1 or 1. If ``refit`` is false, the model previously saved in ``store`` is used
    with the features it was trained on.
    """
    store = store or new_scratch_path(spark, "stumps")
    if refit:
        train_df = _rows(spark, data_dir, training_table, held_out=False).filter(
            is_finite(*features)
        )
        save_stumps(
            spark,
            boost_stumps(
                train_df.filter(F.col(label).isin(-1, 1)), features, label, max_rounds
            ),
            store,
        )
    stumps = load_stumps(spark, store)
    can_score = (
        is_finite(*sorted({stump.feature for stump in stumps}))
        if stumps
        else F.lit(False)
    )
    score = F.when(can_score, ensemble_score(stumps))
    scoring_df = _rows(spark, data_dir, scored_table, held_out=True)
    return scoring_df.select(
        id_column, score.alias("score"), F.signum(score).cast("int").alias("predicted")
    )


@job
def stored_tree_scoring(
    spark: SparkSession,
    data_dir: str,
    training_table: str | None = None,
    scored_table: str | None = None,
    id_column: str = "sample_id",
    features: Sequence[str] = ("x0",),
    label: str = "y_curve",
    min_rows: int = 20,
    store: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Train and save a regression tree, then score every row of another table, labelled or not.

    If ``refit`` is false, the tree previously saved in ``store`` is used with the features it was trained on.
    """
    store = store or new_scratch_path(spark, "tree")
    if refit:
        train_df = _rows(spark, data_dir, training_table, held_out=False).filter(
            is_finite(*features, label)
        )
        save_tree(
            grow_tree(
                train_df,
                features,
                label,
                limits=SplitLimits(min_gain=1.0, min_rows=min_rows),
            ),
            store,
        )
    tree = load_tree(spark, store)
    scoring_df = _rows(spark, data_dir, scored_table, held_out=True).select(
        id_column, *tree.features
    )
    can_score = F.coalesce(is_finite(*tree.features), F.lit(False)) & F.lit(
        not tree.nodes.isEmpty()
    )
    predictions = tree.forecast(scoring_df.filter(can_score)).unionByName(
        scoring_df.filter(~can_score), allowMissingColumns=True
    )
    return predictions.select(id_column, "leaf", "prediction")
