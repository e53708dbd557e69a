"""Prune candidate splits using bounds on their absolute error, so that only a few need running medians.

A node's rows are aggregated into counts and sums by feature bucket and target bin. These give the exact error
of any bucket range around every bin edge, and hence an upper bound on the best split's error. Excluding
the rows of the bin that contains a median gives a lower bound for every split within a bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix, to_matrix

# Splits whose errors differ by no more than this are tied: the earlier feature wins, then the lower threshold.
TIE_TOLERANCE = 1e-6

_ROUNDING_TOLERANCE = 1e-8
_DISTRIBUTED_BUCKETS = 128
_SAMPLE_ROWS = 8_192
_TASK_HISTOGRAMS = 64


class ErrorBounds:
    """Bounds from ``counts`` and ``sums`` by feature, bucket and target bin; bin i spans ``edges`` i to i + 1."""

    def __init__(
        self, counts: np.ndarray, sums: np.ndarray, edges: np.ndarray, min_rows: int
    ):
        prefix_sums = [
            np.cumulative_sum(stat, axis=1, include_initial=True)
            for stat in (counts, sums)
        ]
        suffix_sums = [stat[:, -1:] - stat for stat in prefix_sums]
        (left_upper, left_lower), (right_upper, right_lower) = (
            _errors_at_edges(*side, edges) for side in (prefix_sums, suffix_sums)
        )
        is_valid = (
            np.minimum(prefix_sums[0].sum(axis=2), suffix_sums[0].sum(axis=2))
            >= min_rows
        )
        self._edges = edges
        self._floors = (left_lower[:, :-1], right_lower[:, 1:])
        self._limit = (
            (left_upper + right_upper).min(initial=np.inf, where=is_valid)
            + 2 * TIE_TOLERANCE
            + _ROUNDING_TOLERANCE * left_upper[0, -1]
        )

    def beside(
        self, left_sign_sum: np.ndarray | int = 0, right_sign_sum: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return a lower bound on the error on both sides of each bucket, minus each side's median times sign sum."""
        sides = zip(self._floors, (left_sign_sum, right_sign_sum))
        return sum(
            (lower_bounds - np.multiply.outer(sign_sum, self._edges)).min(axis=2)
            for lower_bounds, sign_sum in sides
        )

    def admit(self, lower_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the splits that could be the best, or tied with it, given their error lower bounds."""
        return ~(np.isfinite(lower_bounds) & (lower_bounds > self._limit))


def _errors_at_edges(
    counts: np.ndarray, sums: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum error over all edges, and each edge's error excluding its higher-error adjacent bin."""
    n_below, sum_below = (
        np.cumulative_sum(stat, axis=2, include_initial=True) for stat in (counts, sums)
    )
    errors = (
        sum_below[..., -1:] - 2 * sum_below + (2 * n_below - n_below[..., -1:]) * edges
    )
    excluded_errors = np.zeros_like(errors)
    excluded_errors[..., :-1] = sums - counts * edges[:-1]
    np.maximum(
        excluded_errors[..., 1:],
        counts * edges[1:] - sums,
        out=excluded_errors[..., 1:],
    )
    return errors.min(axis=2), errors - excluded_errors


def _histogram(
    cell_ids: np.ndarray, values: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the count and sum of the values in each histogram cell."""
    totals = [
        np.bincount(cell_ids.ravel(), weights, math.prod(shape))
        for weights in (None, values.ravel())
    ]
    return np.array(totals).reshape(2, *shape)


def find_candidate_cuts(
    sorted_targets: np.ndarray, ranks: np.ndarray, is_cut: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return a per-feature mask of the split points (after each row but the last) that could be optimal.

    ``sorted_targets`` holds a node's median-centred targets, ascending; ``ranks`` indexes them in each feature's order.
    """
    n_features, n_rows = ranks.shape
    rows_per_bin = math.isqrt(n_rows)
    values = sorted_targets[ranks]
    edges = np.append(sorted_targets[::rows_per_bin], sorted_targets[-1])
    bucket_by_position = np.arange(n_rows) // (4 * rows_per_bin)
    shape = (n_features, bucket_by_position[-1] + 1, len(edges) - 1)
    buckets = np.maximum.accumulate(
        bucket_by_position * np.pad(is_cut, [(0, 0), (1, 0)]), axis=1
    )
    buckets += shape[1] * np.arange(n_features)[:, None]
    bounds = ErrorBounds(
        *_histogram(buckets * shape[2] + ranks // rows_per_bin, values, shape),
        edges,
        min_rows,
    )

    # Each value v within a bucket adds at least |v| - sign(v) * median. The minimum error including these terms
    # is concave in the sign sum on one side, so the extremes of that sum bound every split in the bucket.
    bucket_starts = np.flatnonzero(np.diff(buckets.ravel(), prepend=-1))
    signs = np.sign(values).ravel()
    sign_cumsum = np.cumsum(signs)
    cumsum_offsets = sign_cumsum[bucket_starts] - signs[bucket_starts]
    bucket_stats = np.zeros((4, n_features * shape[1]))
    bucket_stats[:, buckets.ravel()[bucket_starts]] = (
        *(
            np.add.reduceat(terms, bucket_starts)
            for terms in (np.abs(values).ravel(), signs)
        ),
        *(
            ufunc.reduceat(sign_cumsum, bucket_starts) - cumsum_offsets
            for ufunc in (np.minimum, np.maximum)
        ),
    )
    abs_sums, sign_sums, *sign_sum_extremes = bucket_stats.reshape(4, *shape[:2])
    inclusive_bounds = abs_sums + np.minimum(
        *(
            bounds.beside(left_sum, sign_sums - left_sum)
            for left_sum in sign_sum_extremes
        )
    )
    return (
        is_cut
        & bounds.admit(np.maximum(inclusive_bounds, bounds.beside())).ravel()[
            buckets[:, :-1]
        ]
    )


def find_candidate_features(df: DataFrame, min_rows: int) -> DataFrame:
    """Return each ``node_path`` with ``contenders``, the indices of the features that could give its best split.

    ``df`` needs ``row_no``, ``x``, ``y`` and the node's ``n_rows``. Sampling only determines the bin edges; every
    row is counted. All edges are collected to the driver, so use this only for the few nodes too large for one task.
    """
    probabilities = (np.arange(1, _DISTRIBUTED_BUCKETS) / _DISTRIBUTED_BUCKETS).tolist()
    sample = df.filter(f"pmod(xxhash64(row_no), n_rows) < {_SAMPLE_ROWS}")
    sample = sample.selectExpr("node_path", "posexplode(array_append(x, y))").groupBy(
        "node_path", "pos"
    )
    node_quantiles = {}
    for path, _, quantiles in sorted(
        sample.agg(F.percentile_approx("col", probabilities, 1_000)).collect()
    ):
        node_quantiles.setdefault(path, []).append(np.array(quantiles))
    target_ranges = df.groupBy("node_path").agg(F.min("y"), F.max("y")).collect()
    edges = {
        path: np.array([y_min, *node_quantiles[path][-1], y_max])
        for path, y_min, y_max in target_ranges
    }
    n_buckets = _DISTRIBUTED_BUCKETS
    median_idx = _DISTRIBUTED_BUCKETS // 2

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for path in list(histograms):
                yield pa.record_batch(
                    {
                        "node_path": [path],
                        "totals": from_matrix(histograms.pop(path).reshape(1, -1)),
                    }
                )

        for batch in batches:
            x, y, paths = (
                to_matrix(batch["x"]),
                batch["y"].to_numpy(),
                batch["node_path"].dictionary_encode(),
            )
            for path_idx, path in enumerate(paths.dictionary.to_pylist()):
                node_mask = paths.indices.to_numpy() == path_idx
                *buckets, target_bins = (
                    np.searchsorted(boundaries, column[node_mask])
                    for boundaries, column in zip(node_quantiles[path], [*x.T, y])
                )
                cell_ids = (
                    np.array(buckets) + n_buckets * np.arange(len(buckets))[:, None]
                ) * n_buckets + target_bins
                values = np.tile(y[node_mask] - edges[path][median_idx], len(buckets))
                histograms[path] = histograms.get(path, 0) + _histogram(
                    cell_ids, values, (len(buckets), n_buckets, n_buckets)
                )
            if len(histograms) > _TASK_HISTOGRAMS:
                yield from flush()
        yield from flush()

    def select_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = 0
        for batch in batches:
            path = batch["node_path"][0].as_py()
            histogram = histogram + to_matrix(batch["totals"]).sum(axis=0)
        bounds = ErrorBounds(
            *histogram.reshape(2, -1, n_buckets, n_buckets),
            edges[path] - edges[path][median_idx],
            min_rows,
        )
        candidates = np.flatnonzero(bounds.admit(bounds.beside()).any(axis=1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {"node_path": [path], "contenders": from_matrix(candidates[None])}
        )

    histograms_df = df.select("node_path", "x", "y").mapInArrow(
        build_partial_histograms, "node_path string, totals array<double>"
    )
    return histograms_df.groupBy("node_path").applyInArrow(
        select_features, "node_path string, contenders array<int>"
    )
