"""Classifier training, prediction and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import error_rate, is_finite
from tallyworks.operators.learning.boosting import (
    evaluate_all_stumps,
    boost_stumps,
    ensemble_score,
)
from tallyworks.operators.learning.features import fit_scalers
from tallyworks.operators.learning.logistic import (
    fit_logistic_regression,
    predicted_probability,
)
from tallyworks.operators.learning.model_store import stumps_to_dataframe
from tallyworks.operators.learning.neighbours import (
    find_exact_neighbours,
    predict_majority_label,
)
from tallyworks.operators.learning.roc import roc_curve
from tallyworks.operators.overall import create_small_dataframe, with_global_aggregates
from tallyworks.operators.splits import is_in_first_n
from tallyworks.plans.models.samples import FEATURES, is_held_out, read_samples
from tallyworks.registry import job
from tallyworks.sources.tables import read_table

NEIGHBOUR_FEATURES = ("x1", "x2", "x4")
BOUNDARY_FEATURES = ("x1", "x2")


def _read_binary_samples(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return read_samples(spark, data_dir, *features, "outcome").filter(
        "outcome IN (-1, 1)"
    )


@job
def knn_holdout_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Classify the first 10% of the samples by their k nearest neighbours in the rest, and report the error rate.

    Features are min-max scaled first so that large-magnitude features do not dominate the distance.
    """
    samples = read_samples(spark, data_dir, *NEIGHBOUR_FEATURES, "category")
    scalers = fit_scalers(samples, NEIGHBOUR_FEATURES)
    vector = F.array(
        *(F.coalesce(scaler.to_unit_range(), F.lit(0.0)) for scaler in scalers)
    )
    points = samples.select(
        F.col("sample_id").alias("id"),
        vector.alias("vector"),
        F.col("category").alias("label"),
    )
    is_test = is_in_first_n(points, "id", scalers[0].n_rows // 10)

    test_df = points.filter(is_test)
    votes = predict_majority_label(
        find_exact_neighbours(test_df, points.filter(~is_test), k)
    )
    predictions = test_df.join(votes, "id").selectExpr(
        "id AS sample_id",
        "label AS category",
        "predicted",
        "sqrt(array_max(sq_distances)) AS third_distance",
    )
    return with_global_aggregates(
        predictions, error_rate=error_rate("predicted", "category")
    )


@job
def decision_stump_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of every candidate decision stump to show which features separate the classes on their own."""
    stumps = evaluate_all_stumps(
        _read_binary_samples(spark, data_dir, *FEATURES), FEATURES, "outcome"
    )
    return create_small_dataframe(
        spark,
        stumps,
        "feature string, step_no int, side string, threshold double, error double",
    )


@job
def adaboost_train(
    spark: SparkSession, data_dir: str, max_rounds: int = 40
) -> DataFrame:
    """Train an AdaBoost ensemble and return one row per decision stump, with the training error after each round."""
    stumps = boost_stumps(
        _read_binary_samples(spark, data_dir, *FEATURES),
        FEATURES,
        "outcome",
        max_rounds,
    )
    return stumps_to_dataframe(spark, stumps)


@job
def adaboost_holdout_classify(
    spark: SparkSession, data_dir: str, max_rounds: int = 10
) -> DataFrame:
    """Train AdaBoost on 80% of the samples, classify the held-out 20%, and report the error rate."""
    samples = _read_binary_samples(spark, data_dir, *FEATURES)
    stumps = boost_stumps(
        samples.filter(~is_held_out()), FEATURES, "outcome", max_rounds
    )
    test_df = samples.filter(is_held_out() & F.lit(bool(stumps)))
    scored = test_df.select(
        "sample_id", "outcome", ensemble_score(stumps).alias("score")
    )
    predictions = scored.withColumn("predicted", F.signum("score").cast("int"))
    return with_global_aggregates(
        predictions, error_rate=error_rate("predicted", "outcome")
    )


@job
def roc_curve_auc(spark: SparkSession, data_dir: str, score: str = "x1") -> DataFrame:
    """Compute the full ROC curve and AUC for a score column, with outcome 1 as the positive class."""
    return roc_curve(
        read_samples(spark, data_dir, score, "outcome"),
        "sample_id",
        F.col(score),
        F.col("outcome") == 1,
    )


@job
def adaboost_roc_auc(
    spark: SparkSession,
    data_dir: str,
    table: str = "samples",
    id_column: str = "sample_id",
    features: Sequence[str] = FEATURES,
    label: str = "outcome",
    max_rounds: int = 10,
) -> DataFrame:
    """Train AdaBoost on a table labelled -1 or 1, and evaluate the ensemble's scores with a ROC curve."""
    samples = read_table(spark, data_dir, table).filter(
        is_finite(*features) & F.col(label).isin(-1, 1)
    )
    score = ensemble_score(boost_stumps(samples, features, label, max_rounds))
    # Round so that floating-point differences caused by summation order do not affect the ranking.
    return roc_curve(
        samples, id_column, F.round(score, 9), F.col(label) == 1, score.alias("score")
    )


@job
def logistic_regression(
    spark: SparkSession, data_dir: str, n_cycles: int = 500, rate: float = 0.001
) -> DataFrame:
    """Fit logistic regression by full-batch gradient ascent and return the linear decision boundary's weights."""
    samples = _read_binary_samples(spark, data_dir, *BOUNDARY_FEATURES)
    weights = fit_logistic_regression(
        samples, BOUNDARY_FEATURES, F.col("outcome") == 1, n_cycles, rate
    )
    return create_small_dataframe(
        spark,
        zip(["const", *BOUNDARY_FEATURES], weights or []),
        "term string, weight double",
    )


@job
def logistic_decision_boundary(
    spark: SparkSession, data_dir: str, n_cycles: int = 500, rate: float = 0.001
) -> DataFrame:
    """Return each sample's predicted probability and class, and the fitted decision boundary's x2 at its x1."""
    samples = _read_binary_samples(spark, data_dir, *BOUNDARY_FEATURES)
    weights = (
        fit_logistic_regression(
            samples, BOUNDARY_FEATURES, F.col("outcome") == 1, n_cycles, rate
        )
        or [0.0] * 3
    )
    probability = predicted_probability(BOUNDARY_FEATURES, weights)
    predictions = samples.select(
        "sample_id",
        "outcome",
        probability.alias("probability"),
        F.when(probability > 0.5, 1).otherwise(-1).alias("predicted"),
        F.try_divide(-(F.col("x1") * weights[1] + weights[0]), F.lit(weights[2])).alias(
            "boundary_x2"
        ),
    )
    return with_global_aggregates(
        predictions, error_rate=error_rate("predicted", "outcome")
    )
