"""Locally weighted linear regression at many query points, for any number of features.

Weighting every training row for every query is quadratic, so the weighted sums use the series expansions in
`kernel_cells`. Each local model is fitted twice, with and without the highest-order terms, and the prediction
is accepted if the two agree. The remaining points, in sparse regions of the data, fall back to finer levels:
first cells a third as wide with a larger cutoff radius, then direct evaluation of the training rows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import to_matrix
from tallyworks.operators.learning.gauss_series import GaussSeries
from tallyworks.operators.learning.kernel_cells import (
    ApproximationLevel,
    compute_kernel_sums,
)
from tallyworks.workspace import stage

# Above this many features, cells small enough for a series of practical length would not contain multiple rows.
MAX_SERIES_FEATURES = 8

_MIN_WEIGHT = 1e-12
_MIN_VARIANCE = 1e-9
# Maximum total weight of rows beyond the cutoff radius: for the first level, and for the stricter fallback levels.
_SLIGHT_WEIGHT, _NO_WEIGHT = 1e-7, 1e-32
# A series has not converged if its last terms change a point's weight or variance by more than this fraction.
_CONVERGENCE_THRESHOLD = 0.05


class _LocalFits(NamedTuple):
    """Per-point total weight, minimum variance in any direction, squared distance to the mean, and prediction."""

    weight: np.ndarray
    variance: np.ndarray
    away: np.ndarray
    height: np.ndarray


def predict_locally_weighted(
    train_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str],
    target: str,
    bandwidth: float,
    tolerance: float = 0.002,
    with_cost: bool = False,
) -> DataFrame:
    """Add a ``prediction`` of ``target`` to ``query_df`` using Gaussian-weighted least squares around each point.

    The prediction is null if nearby rows have negligible weight or do not determine a unique fit. Series are
    used only if their estimated error is within ``tolerance`` standard deviations of ``target``. ``with_cost``
    adds ``n_evaluations``, the number of rows and cells for which the point's kernel was evaluated.
    """
    n_rows, mean, stddev = (
        value or 0
        for value in train_df.agg(
            F.count("*"), F.avg(target), F.stddev_pop(target)
        ).first()
    )
    scaled_features = (
        F.array(*(F.col(name) / bandwidth for name in features))
        .cast("array<double>")
        .alias("place")
    )
    scaled_train_df = train_df.select(
        scaled_features,
        ((F.col(target) - mean) / (stddev or 1)).cast("double").alias("y"),
    )
    pending_df = query_df.select(
        F.struct("*").alias("row"), scaled_features, F.lit(0).cast("long").alias("cost")
    )
    pending_df = stage(pending_df.withColumn("point", F.monotonically_increasing_id()))

    levels = [(_NO_WEIGHT,)]
    if len(features) <= MAX_SERIES_FEATURES:
        series = GaussSeries(len(features))
        levels = [
            (_SLIGHT_WEIGHT, series, series.cell_width),
            (_NO_WEIGHT, series, series.cell_width / 3),
            *levels,
        ]

    resolved_dfs = []
    for max_tail_weight, *series_args in levels:
        level = ApproximationLevel(
            len(features),
            math.sqrt(2 * math.log(max(n_rows, 1) / max_tail_weight)),
            *series_args
        )
        fit_col = _local_fit_column(
            level, max_tail_weight, tolerance, _MIN_VARIANCE / bandwidth**2
        )
        fits_df = compute_kernel_sums(scaled_train_df, pending_df, level).select(
            "point", "n_evaluations", fit_col.alias("fit")
        )
        joined_df = pending_df.join(fits_df, "point", "left").withColumn(
            "cost", F.expr("cost + coalesce(n_evaluations, 0)")
        )
        joined_df = stage(joined_df.drop("n_evaluations"))
        is_resolved = F.coalesce(
            "fit.is_sure", F.lit(max_tail_weight == _NO_WEIGHT)
        ) | F.lit(not series_args)
        resolved_dfs.append(joined_df.filter(is_resolved))
        pending_df = joined_df.filter(~is_resolved).drop("fit")
        if pending_df.isEmpty():
            break
    prediction = (F.col("fit.height") * stddev + mean).alias("prediction")
    cost_cols = [F.col("cost").alias("n_evaluations")] if with_cost else []
    return reduce(DataFrame.union, resolved_dfs).select("row.*", prediction, *cost_cols)


def _local_fit_column(
    level: ApproximationLevel,
    max_tail_weight: float,
    tolerance: float,
    min_variance: float,
) -> Column:
    """Build a struct from ``sums`` with the nullable prediction (``height``) and a reliability flag (``is_sure``)."""

    @F.arrow_udf("height double, is_sure boolean")
    def fit(flat_sums: pa.Array) -> pa.Array:
        sums = to_matrix(flat_sums).reshape(len(flat_sums), 2, level.n_features + 1, -1)
        is_reliable = np.isfinite(sums).all(axis=(1, 2, 3))
        sums = np.where(is_reliable[:, None, None, None], sums, 0)
        full_fit, truncated_fit = (
            _fit_planes(sums[:, i], min_variance) for i in (0, 1)
        )

        for value, truncated_value, min_value in zip(
            full_fit, truncated_fit, (_MIN_WEIGHT, min_variance)
        ):
            error = np.abs(value - truncated_value)
            is_reliable &= (
                error <= _CONVERGENCE_THRESHOLD * np.maximum(value, min_value)
            ) & (2 * error <= np.abs(value - min_value))
        stability = (
            np.maximum(full_fit.weight, _MIN_WEIGHT)
            * np.maximum(full_fit.variance, min_variance)
            / (1 + full_fit.away)
        )
        is_reliable &= 10 * max_tail_weight * level.reach**2 <= tolerance * stability
        is_degenerate = (full_fit.weight < _MIN_WEIGHT) | (
            full_fit.variance < min_variance
        )
        is_reliable &= is_degenerate | (
            np.abs(full_fit.height - truncated_fit.height) <= tolerance
        )
        return pa.StructArray.from_arrays(
            [pa.array(full_fit.height, mask=is_degenerate), is_reliable],
            ["height", "is_sure"],
        )

    return fit("sums")


def _fit_planes(sums: np.ndarray, min_variance: float) -> _LocalFits:
    """Fit a plane per point from weighted sums of the outer product of (1, x) and (1, x, y), with x relative to it."""
    weight = sums[:, 0, 0]
    moments = sums / np.where(weight > 0, weight, 1)[:, None, None]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :-1, None] * means[:, None]
    variances, eigenvectors = np.linalg.eigh(covariances[..., :-1])
    mean_offset, cov_xy = (
        np.einsum("pi,pij->pj", vector, eigenvectors)
        for vector in (means[:, :-1], covariances[..., -1])
    )
    prediction = means[:, -1] - (
        mean_offset * cov_xy / np.maximum(variances, min_variance)
    ).sum(axis=1)
    return _LocalFits(
        weight, variances[:, 0], np.square(mean_offset).sum(axis=1), prediction
    )
