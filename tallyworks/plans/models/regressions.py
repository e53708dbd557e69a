"""Linear regression jobs: ordinary least squares, locally weighted, ridge and forward stagewise."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import squared_error
from tallyworks.operators.learning.linear import (
    Moments,
    fit_least_squares,
    compute_moments,
    fit_ridge,
    fit_stagewise_path,
)
from tallyworks.operators.learning.local_planes import predict_locally_weighted
from tallyworks.operators.learning.local_regression import smooth
from tallyworks.operators.overall import create_small_dataframe, with_global_aggregates
from tallyworks.parallel import run_concurrently
from tallyworks.plans.models.samples import FEATURES, is_held_out, read_samples
from tallyworks.registry import job

MIN_LOG_PENALTY = -10


def _moments(spark: SparkSession, data_dir: str) -> Moments | None:
    return compute_moments(read_samples(spark, data_dir, *FEATURES, "y"), FEATURES, "y")


@job
def ols_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS intercept and feature weights with RSS and MSE, or no rows if the solution is not unique."""
    moments = _moments(spark, data_dir)
    fit = moments and fit_least_squares(moments)
    weights = zip(["const", *FEATURES], [fit.intercept, *fit.weights]) if fit else []
    rows = [
        (term, weight, moments.n_rows, fit.rss, fit.rss / moments.n_rows)
        for term, weight in weights
    ]
    return create_small_dataframe(
        spark, rows, "term string, weight double, n_rows long, rss double, mse double"
    )


@job
def locally_weighted_regression(
    spark: SparkSession, data_dir: str, bandwidth: float = 0.03
) -> DataFrame:
    """Smooth y_curve over x0 with locally weighted linear regression and report the residual sum of squares."""
    smoothed = smooth(
        read_samples(spark, data_dir, "x0", "y_curve"), "x0", "y_curve", bandwidth
    )
    return with_global_aggregates(
        smoothed.drop("x0"), rss=F.sum(squared_error("prediction", "y_curve"))
    ).drop("y_curve")


@job
def multivariate_local_regression(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES[:4],
    y: str = "y",
    bandwidth: float = 1.0,
) -> DataFrame:
    """Predict the 20% holdout set with multivariate locally weighted linear regression and report the RSS."""
    samples = read_samples(spark, data_dir, *features, y)
    predictions = predict_locally_weighted(
        samples.filter(~is_held_out()),
        samples.filter(is_held_out()),
        features,
        y,
        bandwidth,
    )
    return with_global_aggregates(
        predictions.drop(*features), rss=F.sum(squared_error("prediction", y))
    )


@job
def smoothing_bandwidth_errors(
    spark: SparkSession, data_dir: str, bandwidths: Sequence[float] = (0.01, 1, 10)
) -> DataFrame:
    """Return the smoothed curve's RSS per bandwidth. Small bandwidths overfit; large ones approach a linear fit."""
    samples = read_samples(spark, data_dir, "x0", "y_curve")

    def evaluate_bandwidth(bandwidth: float) -> tuple[float, int, float | None]:
        error = squared_error("prediction", "y_curve")
        return (
            bandwidth,
            *smooth(samples, "x0", "y_curve", bandwidth)
            .agg(F.count(error), F.sum(error))
            .first(),
        )

    return create_small_dataframe(
        spark,
        run_concurrently(spark, evaluate_bandwidth, bandwidths),
        "bandwidth double, n_rows long, rss double",
    )


@job
def ridge_path(spark: SparkSession, data_dir: str, n_steps: int = 30) -> DataFrame:
    """Compute the ridge regularisation path, multiplying the penalty by e at each step."""
    moments = _moments(spark, data_dir)
    penalties = (
        [math.exp(MIN_LOG_PENALTY + step) for step in range(n_steps)] if moments else []
    )
    rows = [
        (step, feature, penalty, weight)
        for step, penalty in enumerate(penalties)
        for feature, weight in zip(FEATURES, fit_ridge(moments, penalty))
    ]
    return create_small_dataframe(
        spark, rows, "step_no int, feature string, penalty double, weight double"
    )


@job
def stagewise_regression(
    spark: SparkSession, data_dir: str, n_steps: int = 100
) -> DataFrame:
    """Return the weights after each forward stagewise step of 0.01. Features whose weight stays zero can be dropped."""
    moments = _moments(spark, data_dir)
    path = fit_stagewise_path(moments, n_steps, step_size=0.01) if moments else []
    rows = [
        (step, *feature_weight)
        for step, weights in enumerate(path, 1)
        for feature_weight in zip(FEATURES, weights)
    ]
    return create_small_dataframe(
        spark, rows, "step_no int, feature string, weight_hundredths int"
    )
