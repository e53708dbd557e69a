"""Regression trees with mean, median or linear leaf models. Node paths encode the branches from the root as L and R."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import correlation
from tallyworks.operators.learning.leaves import LeafModel, SplitLimits
from tallyworks.operators.learning.row_leaves import MedianLeaf, RowLeaf
from tallyworks.operators.learning.row_trees import predict_with_leaves, grow_row_tree
from tallyworks.operators.learning.tree_growth import grow_tree
from tallyworks.operators.overall import with_global_aggregates
from tallyworks.parallel import run_concurrently
from tallyworks.plans.models.samples import FEATURES, is_held_out, read_samples
from tallyworks.registry import job

LEAF_MODELS = {"mean": LeafModel(), "line": LeafModel(["x0"])}


@job
def regression_tree(
    spark: SparkSession, data_dir: str, min_gain: float = 1.0, min_rows: int = 4
) -> DataFrame:
    """Fit a mean-leaf regression tree for y on all features, using exact split search."""
    tree = grow_tree(
        read_samples(spark, data_dir, *FEATURES, "y"),
        FEATURES,
        "y",
        limits=SplitLimits(min_gain, min_rows),
    )
    return tree.describe().selectExpr(
        "node_path", "feature", "threshold", "n_rows", "coefficients[0] AS mean_y"
    )


@job
def pruned_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a full-depth regression tree for y_curve, then prune it against the holdout set."""
    samples = read_samples(spark, data_dir, "x0", "y_curve")
    tree = grow_tree(
        samples.filter(~is_held_out()),
        ["x0"],
        "y_curve",
        limits=SplitLimits(min_gain=-math.inf, min_rows=1),
    )
    return tree.pruned(samples.filter(is_held_out()), "y_curve").drop("feature")


@job
def model_tree(
    spark: SparkSession,
    data_dir: str,
    leaf: LeafModel = LEAF_MODELS["line"],
    min_gain: float = 1.0,
    min_rows: int = 10,
) -> DataFrame:
    """Fit y_curve as a piecewise linear function of x0. ``leaf`` overrides the leaf model or error metric."""
    samples = read_samples(spark, data_dir, "x0", "y_curve")
    tree = grow_tree(samples, ["x0"], "y_curve", leaf, SplitLimits(min_gain, min_rows))
    return tree.describe().selectExpr(
        "node_path",
        "threshold",
        "n_rows",
        "coefficients[0] AS intercept",
        "coalesce(get(coefficients, 1), 0) AS slope",
    )


@job
def custom_leaf_tree(
    spark: SparkSession,
    data_dir: str,
    leaf: RowLeaf = MedianLeaf(),
    min_gain: float = 1.0,
    min_rows: int = 4,
) -> DataFrame:
    """Fit an outlier-robust tree for y using median leaves and absolute error. ``leaf`` accepts any ``RowLeaf``."""
    tree = grow_row_tree(
        read_samples(spark, data_dir, *FEATURES, "y"),
        FEATURES,
        "y",
        leaf,
        SplitLimits(min_gain, min_rows),
    )
    return tree.describe().selectExpr(
        "node_path",
        "feature",
        "threshold",
        "n_rows",
        "coefficients[0] AS median_y",
        "error AS abs_error",
    )


@job
def custom_leaf_forecast(
    spark: SparkSession,
    data_dir: str,
    leaf: RowLeaf = MedianLeaf(),
    min_gain: float = 1.0,
    min_rows: int = 4,
) -> DataFrame:
    """Predict the holdout set with a tree of ``leaf`` models (median by default) and report the mean absolute error."""
    samples = read_samples(spark, data_dir, *FEATURES, "y")
    tree = grow_row_tree(
        samples.filter(~is_held_out()),
        FEATURES,
        "y",
        leaf,
        SplitLimits(min_gain, min_rows),
    )
    predictions = predict_with_leaves(tree, leaf, samples.filter(is_held_out())).drop(
        *FEATURES
    )
    return with_global_aggregates(
        predictions, mean_abs_error=F.expr("avg(abs(y - prediction))")
    )


@job
def tree_forecast_comparison(
    spark: SparkSession, data_dir: str, min_gain: float = 1.0, min_rows: int = 20
) -> DataFrame:
    """Compare mean-leaf and linear-leaf trees by the correlation of their holdout predictions with the target."""
    samples = read_samples(spark, data_dir, "x0", "y_curve")

    def evaluate_leaf_model(model_name: str) -> DataFrame:
        train_df = samples.filter(~is_held_out())
        tree = grow_tree(
            train_df,
            ["x0"],
            "y_curve",
            LEAF_MODELS[model_name],
            SplitLimits(min_gain, min_rows),
        )
        predictions = tree.forecast(samples.filter(is_held_out()))
        predictions = predictions.select(
            "sample_id", F.lit(model_name).alias("leaf_model"), "y_curve", "prediction"
        )
        return with_global_aggregates(
            predictions, correlation=correlation(F.col("prediction"), F.col("y_curve"))
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate_leaf_model, LEAF_MODELS)
    )
