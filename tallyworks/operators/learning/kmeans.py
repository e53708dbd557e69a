"""K-means and bisecting k-means, run to an exact fixed point.

MLlib stops at a convergence tolerance, does not support custom distance functions, and bisects the largest
cluster rather than the one that reduces SSE most. Here each pass is one aggregation yielding a few rows per cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import double_array
from tallyworks.operators.learning.features import fit_scalers
from tallyworks.operators.splits import sample_rows
from tallyworks.parallel import run_concurrently

# The distance between a point and a centre, each given as one column per feature.
Distance = Callable[[Sequence[Column], Sequence[Column]], Column]

_SEED_POINTS = 512
_SEED_ATTEMPTS = 8
_SEED_REFINEMENTS = 10


def euclidean(point: Sequence[Column], centre: Sequence[Column]) -> Column:
    """Return the Euclidean (L2) distance."""
    diffs = [a - b for a, b in zip(point, centre)]
    return F.sqrt(reduce(add, (diff * diff for diff in diffs)))


def city_block(point: Sequence[Column], centre: Sequence[Column]) -> Column:
    """Return the Manhattan (L1) distance."""
    return reduce(add, (F.abs(a - b) for a, b in zip(point, centre)))


@dataclass(frozen=True)
class Cluster:
    """Summary of one cluster. ``sse`` is the sum of squared distances from its rows to its centre."""

    centre: tuple[float, ...]
    n_rows: int
    sse: float


@dataclass(frozen=True)
class Clustering:
    """Fitted clusters and the expression that assigns each row a cluster index.

    ``settled`` is True if the fit converged, meaning another iteration would not reassign any row.
    """

    features: Sequence[str]
    clusters: list[Cluster]
    assignment: Column
    distance: Distance = euclidean
    settled: bool = True

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``centre_<feature>``, ``sq_distance`` and ``cluster_sse`` columns to ``rows``."""

        def lookup_by_cluster(values: Sequence[float]) -> Column:
            return F.get(double_array(values), "cluster_no")

        centre_cols = {
            f"centre_{name}": lookup_by_cluster(
                [cluster.centre[i] for cluster in self.clusters]
            )
            for i, name in enumerate(self.features)
        }
        dist = self.distance(
            list(map(F.col, self.features)), list(centre_cols.values())
        )
        error_cols = {
            "sq_distance": dist * dist,
            "cluster_sse": lookup_by_cluster(
                [cluster.sse for cluster in self.clusters]
            ),
        }
        return rows.withColumn("cluster_no", self.assignment).withColumns(
            centre_cols | error_cols
        )


def run_lloyd(
    rows: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[Sequence[float]],
    distance: Distance = euclidean,
    max_rounds: int | None = None,
) -> Clustering:
    """Run Lloyd's algorithm from ``initial_centres`` until assignments converge or ``max_rounds`` is reached.

    Distance ties go to the first centre, and an empty cluster keeps its centre.
    With a non-Euclidean distance, assignments may cycle indefinitely. If ``max_rounds`` is not set,
    iteration stops with ``settled=False`` as soon as a set of centres repeats.
    """
    centres = prev_centres = np.array(initial_centres, float)
    k = len(centres)
    if not k:
        return Clustering(features, [], F.lit(0), distance)

    # Assign rows using both the current and previous centres on each pass, so reassignments
    # can be detected without persisting assignments.
    distance_cols = {
        name: _distances_to_centres(features, F.col(name), k, distance)
        for name in ("_now", "_before")
    }
    assignments = [_nearest_centre_index(F.col(name)) for name in ("_now", "_before")]
    agg_exprs = [
        F.count("*"),
        F.sum(F.pow(F.col("_now")[assignments[1]], 2)),
        *map(F.sum, features),
    ]
    n_rounds, visited = 0, {}
    while True:
        with_centres_df = rows.withColumns(
            {
                "_now": double_array(centres.ravel()),
                "_before": double_array(prev_centres.ravel()),
            }
        )
        transitions = np.zeros((k, k, len(agg_exprs)))
        for curr_idx, prev_idx, *sums in (
            with_centres_df.withColumns(distance_cols)
            .groupBy(*assignments)
            .agg(*agg_exprs)
            .collect()
        ):
            transitions[curr_idx, prev_idx] = sums

        converged = (
            n_rounds > 0 and np.trace(transitions[..., 0]) == transitions[..., 0].sum()
        )
        # A repeated iteration has identical counts, but its centres can differ slightly due to summation order.
        seen_centres = visited.setdefault(transitions[..., 0].tobytes(), [])
        has_cycle = max_rounds is None and any(
            np.allclose(centres, other, rtol=1e-12, atol=0) for other in seen_centres
        )
        seen_centres.append(centres)
        if converged or has_cycle or n_rounds == max_rounds:
            sizes, errors = transitions.sum(axis=0)[:, :2].T.tolist()
            clusters = [
                Cluster(tuple(centre), int(n), sse)
                for centre, n, sse in zip(centres.tolist(), sizes, errors)
            ]
            assignment = _nearest_centre_index(
                _distances_to_centres(
                    features, double_array(prev_centres.ravel()), k, distance
                )
            )
            return Clustering(features, clusters, assignment, distance, bool(converged))

        cluster_totals = transitions.sum(axis=1)
        means = np.divide(
            cluster_totals[:, 2:],
            cluster_totals[:, :1],
            out=centres.copy(),
            where=cluster_totals[:, :1] > 0,
        )
        prev_centres, centres = centres, means
        n_rounds += 1


def _distances_to_centres(
    features: Sequence[str], centres: Column, k: int, distance: Distance
) -> Column:
    point = list(map(F.col, features))
    n_features = len(point)
    return F.array(
        *(
            distance(point, [centres[i * n_features + j] for j in range(n_features)])
            for i in range(k)
        )
    )


def _nearest_centre_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    rows: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> Clustering:
    """Fit ``k`` non-empty clusters with seeded Euclidean k-means, or fewer if there are too few distinct points."""
    initial_centres = _init_centres(rows, features, k, seed)
    while True:
        clustering = run_lloyd(rows, features, initial_centres)
        non_empty_centres = [
            cluster.centre for cluster in clustering.clusters if cluster.n_rows
        ]
        outlier = (
            _find_farthest_point(rows, clustering)
            if len(non_empty_centres) < k
            else None
        )
        if outlier is None and len(non_empty_centres) == len(initial_centres):
            return clustering
        initial_centres = (
            non_empty_centres if outlier is None else [*non_empty_centres, outlier]
        )


def random_centres(
    rows: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> list[list[float]]:
    """Sample ``k`` centres for `run_lloyd` uniformly from the bounding box of ``rows``, which must not be empty."""
    lows, highs = zip(
        *((scaler.low, scaler.high) for scaler in fit_scalers(rows, features))
    )
    return np.random.default_rng(seed).uniform(lows, highs, (k, len(features))).tolist()


def _init_centres(
    rows: DataFrame, features: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ runs on a fixed-size sample; good initial centres save full scans."""
    sample = sample_rows(
        rows.select(*features), features, rows.count(), _SEED_POINTS, seed
    ).collect()
    # Duplicate points are sampled together or not at all, so low-cardinality input may yield an empty sample.
    sample = sample or rows.select(*features).take(1)
    points = np.unique(np.array(sample, float).reshape(-1, len(features)), axis=0)
    if len(points) <= k:
        return points

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    candidates = []
    for _ in range(_SEED_ATTEMPTS):
        centres = rng.choice(points, 1)
        while len(centres) < k:
            weights = squared_distances(centres).min(axis=1) + np.finfo(float).tiny
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(_SEED_REFINEMENTS):
            labels = squared_distances(centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        candidates.append(centres)
    return min(
        candidates, key=lambda centres: squared_distances(centres).min(axis=1).sum()
    )


def _find_farthest_point(
    rows: DataFrame, clustering: Clustering
) -> Sequence[float] | None:
    """Return the point farthest from its centre among clusters with more than one distinct point."""
    point = F.array(*clustering.features)
    farthest_expr = F.max(F.struct("sq_distance", point))
    cluster_stats = (
        clustering.label(rows)
        .groupBy("cluster_no")
        .agg(F.min(point) < F.max(point), farthest_expr)
        .collect()
    )
    candidates = [
        tuple(farthest)
        for _, is_splittable, farthest in cluster_stats
        if is_splittable and farthest[0] > 0
    ]
    return max(candidates)[1] if candidates else None


@dataclass(frozen=True)
class BisectionStep:
    """The clustering at one step, and the total SSE that would result from bisecting each of its clusters.

    A ``trial_sse`` entry is None if the cluster is a single point or no further split was needed.
    """

    clustering: Clustering
    trial_sse: list[float | None]


def fit_bisecting_kmeans(
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    distance: Distance = euclidean,
) -> list[BisectionStep]:
    """Return each step from two clusters to ``k``, always choosing the bisection that reduces SSE most.

    With a non-Euclidean ``distance``, Lloyd's algorithm may not converge. Each bisection then starts
    from random centres and runs until it converges or cycles; a clustering is ``settled`` if all
    its bisections converged.
    """

    def split_cluster(cluster_df: DataFrame, n_clusters: int = 2) -> Clustering:
        if distance is euclidean or cluster_df.isEmpty():
            return fit_kmeans(cluster_df, features, n_clusters, seed)
        for init_fn in (random_centres, _init_centres):
            split = run_lloyd(
                cluster_df,
                features,
                init_fn(cluster_df, features, n_clusters, seed),
                distance,
            )
            if all(cluster.n_rows for cluster in split.clusters):
                return split
        return run_lloyd(cluster_df, features, [split.clusters[0].centre], distance)

    current = split_cluster(rows, min(k, 2))
    predicates = [current.assignment == i for i in range(len(current.clusters))]
    split_cache: dict[int, Clustering] = {}
    steps = []
    while len(current.clusters) < k:
        pending = [i for i in range(len(predicates)) if i not in split_cache]
        new_splits = run_concurrently(
            rows.sparkSession,
            lambda i: split_cluster(rows.filter(predicates[i])),
            pending,
        )
        split_cache.update(zip(pending, new_splits))
        trial_sse = {
            i: sum(
                cluster.sse
                for cluster in _replace_with_children(
                    current.clusters, i, split.clusters
                )
            )
            for i, split in sorted(split_cache.items())
            if len(split.clusters) == 2
        }
        if not trial_sse:
            break
        steps.append(
            BisectionStep(current, [trial_sse.get(i) for i in range(len(predicates))])
        )

        best_idx = min(trial_sse, key=trial_sse.get)
        split = split_cache.pop(best_idx)
        predicates = _replace_with_children(
            predicates,
            best_idx,
            [predicates[best_idx] & (split.assignment == side) for side in (0, 1)],
        )
        assignment = F.coalesce(
            *(F.when(predicate, i) for i, predicate in enumerate(predicates))
        )
        clusters = _replace_with_children(current.clusters, best_idx, split.clusters)
        current = Clustering(
            features, clusters, assignment, distance, current.settled and split.settled
        )
    return [*steps, BisectionStep(current, [None] * len(predicates))]


def _replace_with_children(items: list, parent_idx: int, children: list) -> list:
    """Replace the parent with its first child and append the second, keeping other indices stable."""
    return [*items[:parent_idx], children[0], *items[parent_idx + 1 :], children[1]]
