"""Task-local neighbour search: prune pairs with a cheap lower bound, then compute exact distances for the rest."""

from collections.abc import Callable, Iterable

import numpy as np

from tallyworks.operators.learning.cells import rank_in_row

# Parallel arrays of query indices, point indices and squared distances.
NeighbourPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

BATCH_QUERIES = 4_096

_CHUNK_POINTS = 2_048
_CHUNK_PAIRS = 1_000_000
_DISTANCE_BATCH_PAIRS = 4_096
_SKETCH_AXES = 48
_BOX_AXES = 16
_BOX_POINTS = 512
# Much larger than a sketch's rounding error, and much smaller than a Hamming distance of one.
_HAMMING_TOLERANCE = 0.01


class SketchIndex:
    """Index over point ``sketches`` whose squared distances exceed the true ones by at most ``slack``."""

    def __init__(self, sketches: np.ndarray, ids: np.ndarray, slack: float = 0):
        self._ids = ids
        self._slack = slack
        self._centre = sketches.mean(axis=0, dtype=np.float64)
        self._points, sq_norms = self._extended(sketches)
        self._points[:, -1] = -sq_norms / 2

    def nearest(
        self,
        sketches: np.ndarray,
        search_ranges: Iterable[tuple[np.ndarray, int, int]],
        k: int,
        distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        upper_bounds: np.ndarray | None = None,
    ) -> NeighbourPairs:
        """Return each query's ``k`` nearest points within its search ranges, breaking ties by lowest id.

        A search range holds query indices and the start and end of a slice of points. ``distance_fn``
        returns the exact squared distances of pairs. Points beyond a query's entry in ``upper_bounds`` are
        excluded. The bounds are tightened in place as points are found, so callers can prune later ranges.
        """
        queries, sq_norms = self._extended(sketches)
        upper_bounds = (
            np.full(len(queries), np.inf) if upper_bounds is None else upper_bounds
        )
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        n_new = 0

        def compute_sq_distances(
            query_idx: np.ndarray, point_idx: np.ndarray
        ) -> np.ndarray:
            batches = (
                slice(offset, offset + _DISTANCE_BATCH_PAIRS)
                for offset in range(0, len(query_idx) + 1, _DISTANCE_BATCH_PAIRS)
            )
            return np.concatenate(
                [distance_fn(query_idx[batch], point_idx[batch]) for batch in batches]
            )

        for query_idx, start, end in _iter_chunks(search_ranges):
            similarity = queries[query_idx] @ self._points[start:end].T
            if (
                end - start >= k
                and (is_unbounded := np.isinf(upper_bounds[query_idx])).any()
            ):
                approx_top_k = (
                    start
                    + np.argpartition(similarity[is_unbounded], -k, axis=1)[:, -k:]
                )
                upper_bounds[query_idx[is_unbounded]] = (
                    compute_sq_distances(
                        query_idx[is_unbounded].repeat(k), approx_top_k.ravel()
                    )
                    .reshape(-1, k)
                    .max(axis=1)
                )
            min_similarity = (
                (sq_norms[query_idx] - upper_bounds[query_idx] - self._slack) / 2
            ).astype(similarity.dtype)
            chunk_rows, point_idx = np.divmod(
                np.flatnonzero(similarity >= min_similarity[:, None]), end - start
            )
            query_idx, point_idx = query_idx[chunk_rows], start + point_idx
            sq_distances = compute_sq_distances(query_idx, point_idx)
            within_bound = sq_distances <= upper_bounds[query_idx]
            candidates.append(
                (
                    query_idx[within_bound],
                    point_idx[within_bound],
                    sq_distances[within_bound],
                )
            )
            if (n_new := n_new + within_bound.sum()) >= k * len(queries):
                candidates = [self._best(candidates, k, upper_bounds)]
                n_new = 0
        return self._best(candidates, k, upper_bounds)

    def _best(
        self, candidates: list[NeighbourPairs], k: int, upper_bounds: np.ndarray
    ) -> NeighbourPairs:
        """Return the top ``k`` pairs per query, tightening ``upper_bounds`` in place to the ``k``-th distance, if any."""
        query_idx, point_idx, sq_distances = map(np.concatenate, zip(*candidates))
        ranks = rank_in_row(query_idx, sq_distances, self._ids[point_idx])
        upper_bounds[query_idx[ranks == k - 1]] = sq_distances[ranks == k - 1]
        return query_idx[ranks < k], point_idx[ranks < k], sq_distances[ranks < k]

    def _extended(self, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centred sketches with a column of ones appended, and squared norms minus a rounding error bound."""
        centred = sketches - self._centre
        float32_info = np.finfo(np.float32)
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        n_terms = sketches.shape[1] + 16
        fits_float32 = sq_norms.max() < np.sqrt(float32_info.max)
        augmented = np.ones(
            (len(centred), centred.shape[1] + 1),
            np.float32 if fits_float32 else np.float64,
        )
        augmented[:, :-1] = centred
        return augmented, sq_norms - 2 * n_terms * (
            float(float32_info.eps) * sq_norms + float(float32_info.tiny)
        )


class BinarySketchIndex:
    """Hamming distance index over points that decode to zeros and ones, bit-packed and compared by popcount.

    A sketch holds a vector's projection onto the points' principal axes and the norm of its residual. Any
    orthonormal axes give correct results, but the principal axes prune the most pairs. Points are grouped into
    bounding boxes along the leading axes, and a query searches only the boxes within its radius, starting
    with the nearest.
    """

    def __init__(
        self,
        stored: np.ndarray,
        ids: np.ndarray,
        decode: Callable[[np.ndarray], np.ndarray],
    ):
        sample = decode(stored[:: len(stored) // _CHUNK_POINTS + 1]).astype(np.float64)
        self._middle = sample.mean(axis=0)
        sample -= self._middle
        self._axes = np.random.default_rng(0).normal(
            size=(sample.shape[1], _SKETCH_AXES)
        )
        for _ in range(3):
            self._axes = np.linalg.qr(sample.T @ (sample @ self._axes)).Q
        self._axes = (
            self._axes @ np.linalg.svd(sample @ self._axes, full_matrices=False).Vh.T
        )
        batches = np.split(stored, range(BATCH_QUERIES, len(stored), BATCH_QUERIES))
        words, sketches = map(
            np.concatenate, zip(*(self._encoded(decode(batch)) for batch in batches))
        )
        boxes = _split_into_boxes(sketches[:, :_BOX_AXES], np.arange(len(words)))
        self._order = np.concatenate(boxes)
        self._ends = np.cumsum([0, *map(len, boxes)])
        self._words, sketches = words[self._order], sketches[self._order]
        self._corners = [
            ufunc.reduceat(sketches[:, :_BOX_AXES], self._ends[:-1])
            for ufunc in (np.minimum, np.maximum)
        ]
        self._screen = SketchIndex(sketches, ids[self._order], _HAMMING_TOLERANCE)

    def nearest(
        self, queries: np.ndarray, k: int, radius: np.ndarray | float = np.inf
    ) -> NeighbourPairs:
        """Run `SketchIndex.nearest` for a batch of decoded ``queries`` against all points within Hamming ``radius``."""
        words, sketches = self._encoded(queries)

        def compute_hamming_distances(
            query_idx: np.ndarray, point_idx: np.ndarray
        ) -> np.ndarray:
            return np.bitwise_count(
                words.take(query_idx, axis=0) ^ self._words.take(point_idx, axis=0)
            ).sum(axis=1)

        projections = sketches[:, :_BOX_AXES].T.copy()
        upper_bounds = np.full(len(words), radius, float)
        box_offsets = (
            projections - projections.clip(low[:, None], high[:, None])
            for low, high in zip(*self._corners)
        )
        box_sq_distances = np.array(
            [np.einsum("ij,ij->j", offset, offset) for offset in box_offsets]
        )
        is_nearest = (
            box_sq_distances.argmin(axis=0) == np.arange(len(box_sq_distances))[:, None]
        )
        search_ranges = (
            (
                np.flatnonzero(
                    in_pass & (lower_bounds <= upper_bounds + _HAMMING_TOLERANCE)
                ),
                start,
                end,
            )
            for pass_mask in (is_nearest, ~is_nearest)
            for in_pass, lower_bounds, start, end in zip(
                pass_mask, box_sq_distances, self._ends, self._ends[1:]
            )
        )
        query_idx, point_idx, sq_distances = self._screen.nearest(
            sketches, search_ranges, k, compute_hamming_distances, upper_bounds
        )
        return query_idx, self._order[point_idx], sq_distances

    def _encoded(self, coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors packed into 64-bit words, and their sketches."""
        packed = np.packbits(coordinates != 0, axis=1)
        centred = coordinates - self._middle
        projections = centred @ self._axes
        residual_sq_norms = np.einsum("ij,ij->i", centred, centred) - np.einsum(
            "ij,ij->i", projections, projections
        )
        words = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)
        return words, np.column_stack(
            [projections, np.sqrt(np.maximum(residual_sq_norms, 0))]
        )


def _split_into_boxes(
    coordinates: np.ndarray, point_idx: np.ndarray
) -> list[np.ndarray]:
    """Recursively bisect ``point_idx`` along the highest-variance axis into boxes of at most `_BOX_POINTS` points."""
    if len(point_idx) <= _BOX_POINTS:
        return [point_idx]
    sorted_idx = point_idx[
        coordinates[point_idx, coordinates[point_idx].var(axis=0).argmax()].argsort()
    ]
    return [
        box
        for half in np.array_split(sorted_idx, 2)
        for box in _split_into_boxes(coordinates, half)
    ]


def _iter_chunks(
    search_ranges: Iterable[tuple[np.ndarray, int, int]],
) -> Iterable[tuple[np.ndarray, int, int]]:
    for query_idx, range_start, range_end in search_ranges:
        for start in range(range_start, range_end, _CHUNK_POINTS):
            end = min(start + _CHUNK_POINTS, range_end)
            step = _CHUNK_PAIRS // (end - start)
            yield from (
                (query_idx[offset : offset + step], start, end)
                for offset in range(0, len(query_idx), step)
            )
