"""Leaf models fitted on a node's raw rows, for errors that cannot be computed from aggregated sums."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.operators.learning.median_splits import (
    absolute_errors,
    shortlist_min_errors,
    find_median_splits,
    find_median_splits_distributed,
)


class RowLeaf(ABC):
    """A leaf model and its error function, over features ``x`` (one row per sample) and targets ``y``."""

    @abstractmethod
    def fit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Fit the model and return its coefficients, which must have the same length for every node."""

    @abstractmethod
    def error(self, x: np.ndarray, y: np.ndarray) -> float:
        """Return the training error on these rows. NaN rejects any split that would produce them as a child."""

    @abstractmethod
    def predict(self, coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Predict the target for each row of ``x`` using the corresponding row of ``coefficients``."""

    def running_errors(
        self, x: np.ndarray, y: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the `error` for each prefix length in ``sizes``. Override to reuse computation across prefixes."""
        return np.array([self.error(x[:size], y[:size]) for size in sizes], float)

    def candidate_splits(
        self, x: np.ndarray, y: np.ndarray, min_rows: int
    ) -> list[tuple[float, int, float]]:
        """Return valid splits as (error, feature number, threshold), sorted by feature number and threshold.

        Splits that cannot be selected may be omitted. Override to reuse computation across features.
        """
        splits = []
        for feature_no in range(x.shape[1]):
            order = np.argsort(x[:, feature_no], kind="stable")
            sorted_x, sorted_y = x[order], y[order]
            values = sorted_x[:, feature_no]
            sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
            if len(sizes := sizes[np.minimum(sizes, len(y) - sizes) >= min_rows]):
                suffix_errors = self.running_errors(
                    sorted_x[::-1], sorted_y[::-1], len(y) - sizes
                )
                errors = np.fmin(
                    self.running_errors(sorted_x, sorted_y, sizes) + suffix_errors,
                    np.inf,
                )
                splits += [
                    (errors[i], feature_no, values[sizes[i] - 1])
                    for i in shortlist_min_errors(errors)
                ]
        return splits


class SharedLeaf(RowLeaf):
    """A leaf model that also supports distributed split search, for nodes too large for one task."""

    @abstractmethod
    def shared_splits(
        self, df: DataFrame, min_rows: int, task_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the nodes and candidate splits for rows with ``node_path``, a unique ``row_no``, ``x`` and ``y``.

        Nodes have ``node_path``, ``n_rows``, ``coefficients`` and ``error``. Candidates have ``node_path``,
        ``feature_no``, ``threshold`` and ``split_error``; those that cannot be selected may be omitted.
        """


class MedianLeaf(SharedLeaf):
    """A leaf model that predicts the median and uses total absolute error, making it robust to outliers."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.median(y, keepdims=True)

    def error(self, x: np.ndarray, y: np.ndarray) -> float:
        return np.abs(y - np.median(y)).sum()

    def predict(self, coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
        return coefficients[:, 0]

    def running_errors(
        self, x: np.ndarray, y: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        return absolute_errors(y - np.median(y), sizes)

    def candidate_splits(
        self, x: np.ndarray, y: np.ndarray, min_rows: int
    ) -> list[tuple[float, int, float]]:
        # The pruning bounds only hold for absolute error, so use the generic search if a subclass overrides it.
        if type(self).running_errors is not MedianLeaf.running_errors:
            return super().candidate_splits(x, y, min_rows)
        return find_median_splits(x, y, min_rows)

    def shared_splits(
        self, df: DataFrame, min_rows: int, task_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        return find_median_splits_distributed(df, min_rows, task_rows)
