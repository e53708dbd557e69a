"""Leaf models and stopping criteria for regression trees.

Each group of rows is summarised by additive sufficient statistics, so every candidate split of a node
can be evaluated from cumulative sums, whether these come from one task or from many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SplitLimits:
    """Stopping criteria: a split must reduce the error by ``min_gain`` and leave ``min_rows`` on each side."""

    min_gain: float = 1.0
    min_rows: int = 4
    max_depth: float = float("inf")


@dataclass(frozen=True)
class SufficientStats:
    """Statistics for groups of rows, stacked along the first axis; columns are the regressors, then the target.

    ``n_points`` counts a group's distinct feature vectors and ``scatter`` holds its centred cross products.
    """

    n_points: np.ndarray
    n_rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray, origin: np.ndarray) -> SufficientStats:
        """Build from rows of: point count, row count, then column and cross-product sums relative to ``origin``."""
        n_cols = origin.shape[-1]
        n_rows = sums[:, 1]
        col_sums = sums[:, 2 : 2 + n_cols]
        offset = col_sums / np.maximum(n_rows, 1)[:, None]
        scatter = (
            sums[:, 2 + n_cols :].reshape(-1, n_cols, n_cols)
            - col_sums[:, :, None] * offset[:, None, :]
        )
        return cls(sums[:, 0], n_rows, origin + offset, scatter)


class LeafModel:
    """Least-squares model on a subset of the features. With no regressors, a leaf predicts its mean.

    Override `fit` to change the model and `error` to change the loss.
    """

    def __init__(self, regressors: Sequence[str] = ()):
        self.regressors = list(regressors)

    def fit(self, stats: SufficientStats) -> np.ndarray:
        """Return each group's intercept and slopes, or NaN if it has no unique solution."""
        if not self.regressors:
            return stats.mean
        gram = stats.scatter[:, :-1, :-1]
        xty = stats.scatter[:, :-1, -1:]
        gram_diag = np.diagonal(gram, axis1=1, axis2=2)
        is_full_rank = (gram_diag > 0).all(axis=1) & (
            np.linalg.det(gram) > 1e-12 * gram_diag.prod(axis=1)
        )
        is_solvable = is_full_rank & (stats.n_points > len(self.regressors))
        slopes = np.full(gram_diag.shape, np.nan)
        slopes[is_solvable] = np.linalg.solve(gram[is_solvable], xty[is_solvable])[
            ..., 0
        ]
        return np.column_stack(
            [stats.mean[:, -1] - (slopes * stats.mean[:, :-1]).sum(axis=1), slopes]
        )

    def error(self, stats: SufficientStats) -> np.ndarray:
        """Return each group's residual sum of squares, or NaN if it cannot be fitted."""
        residual_coefs = np.column_stack(
            [-self.fit(stats)[:, 1:], np.ones(len(stats.mean))]
        )
        return np.maximum(
            np.einsum("ni,nij,nj->n", residual_coefs, stats.scatter, residual_coefs), 0
        )

    def split_error(
        self,
        upper_stats: SufficientStats,
        lower_stats: SufficientStats,
        limits: SplitLimits,
    ) -> np.ndarray:
        """Return the combined error of both sides of each split, or infinity if the split is invalid."""
        total_error = self.error(upper_stats) + self.error(lower_stats)
        is_valid = (
            np.minimum(upper_stats.n_rows, lower_stats.n_rows)
            >= max(limits.min_rows, 1)
        ) & ~np.isnan(total_error)
        return np.where(is_valid, total_error, np.inf)
