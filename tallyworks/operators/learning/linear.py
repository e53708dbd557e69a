"""Least squares, ridge and forward stagewise regression.

All three depend on the data only through means and cross products, so fitting takes one aggregation
followed by local linear algebra on a matrix sized by the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.numbers import double_sql

_TIE_TOLERANCE = 1e-9
# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Means and centred cross products of the features and the target, with the target last."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray


def compute_moments(
    df: DataFrame, features: Sequence[str], target: str
) -> Moments | None:
    """Compute the moments of finite-valued columns in one pass, or return None for empty input.

    Values are shifted by the first row before summing. This avoids catastrophic cancellation with
    large offsets and gives a constant column a scatter of exactly 0.
    """
    columns = [*features, target]
    origin = df.select(*columns).first()
    if origin is None:
        return None
    shifted = [
        f"(`{name}` - {double_sql(value)})" for name, value in zip(columns, origin)
    ]
    upper_idx = np.triu_indices(len(columns))
    terms = [*shifted, *(f"{shifted[i]} * {shifted[j]}" for i, j in zip(*upper_idx))]
    n_rows, *sums = df.selectExpr(
        "count(*)", *(f"sum({term})" for term in terms)
    ).first()

    offset = np.array(sums[: len(columns)]) / n_rows
    products = np.zeros((len(columns), len(columns)))
    products[upper_idx] = products.T[upper_idx] = sums[len(columns) :]
    return Moments(
        n_rows,
        np.array(origin, float) + offset,
        products - n_rows * np.outer(offset, offset),
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``rss`` is the residual sum of squares."""

    intercept: float
    weights: list[float]
    rss: float


def fit_least_squares(moments: Moments) -> LinearFit | None:
    """Fit ordinary least squares with an intercept, or return None if the solution is not unique."""
    scale = np.sqrt(np.diag(moments.scatter)[:-1].clip(0))
    if moments.n_rows <= len(scale) or not scale.all():
        return None
    correlations = moments.scatter[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
        return None
    xty = moments.scatter[:-1, -1]
    weights = np.linalg.solve(correlations, xty / scale) / scale
    return LinearFit(
        intercept=float(moments.mean[-1] - weights @ moments.mean[:-1]),
        weights=weights.tolist(),
        rss=max(float(moments.scatter[-1, -1] - weights @ xty), 0.0),
    )


def fit_ridge(moments: Moments, penalty: float) -> list[float]:
    """Return the L2-regularised weights for features that are centred and divided by their variance."""
    gram, xty = _scale_by_variance(moments)
    ridge_gram = gram + penalty * np.eye(len(gram))
    scale = np.sqrt(np.diag(ridge_gram))
    return (
        np.linalg.solve(ridge_gram / np.outer(scale, scale), xty / scale) / scale
    ).tolist()


def fit_stagewise_path(
    moments: Moments, n_steps: int, step_size: float
) -> list[list[int]]:
    """Return the weights after each step, in units of ``step_size``, on the same scale as `fit_ridge`.

    Each step decrements or increments one weight, whichever minimises the squared error. Ties go to
    the earlier feature, then to the decrement.
    """
    gram, xty = _scale_by_variance(moments)
    directions = np.array([-1, 1])
    step_counts = np.zeros(len(gram), int)
    path = []
    for _ in range(n_steps):
        gradient = 2 * (gram @ (step_counts * step_size) - xty)
        rss_delta = (
            np.outer(gradient, directions) * step_size
            + np.diag(gram)[:, None] * step_size**2
        )
        feature_idx, direction_idx = divmod(
            np.argmax(rss_delta <= rss_delta.min() + _TIE_TOLERANCE), 2
        )
        step_counts[feature_idx] += directions[direction_idx]
        path.append(step_counts.tolist())
    return path


def _scale_by_variance(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X and X'y for centred features divided by their variance; constant features become 0."""
    variance = np.diag(moments.scatter)[:-1] / moments.n_rows
    inv_variance = np.divide(
        1, variance, out=np.zeros_like(variance), where=variance > 0
    )
    return (
        moments.scatter[:-1, :-1] * np.outer(inv_variance, inv_variance),
        moments.scatter[:-1, -1] * inv_variance,
    )
