"""Find approximate nearest neighbours at a target recall by refining a neighbour graph (NN-Descent).

A neighbour's neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient K-Nearest Neighbor
Graph Construction for Generic Similarity Measures", 2011). The initial graph comes from probing a few cells.
Each round joins a pivot's neighbours and its nearest reverse neighbours and compares them pairwise. The
per-point cost of a round is independent of the dataset size. After each round, recall is measured against the
exact neighbours of an evaluation sample; if it plateaus below the target, the search restarts with more cells.
Rounds shuffle each vector dozens of times, so the sample is first used to estimate whether they would gain enough.

DataFrames use the same schemas as in `neighbours`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import to_matrix
from tallyworks.operators.learning.cells import rank_in_row
from tallyworks.operators.learning.neighbours import (
    MultiProbeIndex,
    top_n_per_key,
    find_nearest_in_block,
)
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.splits import sample_rows
from tallyworks.parallel import repartition_by_group_index
from tallyworks.workspace import checkpoint, release_staged, stage

_N_EVAL_POINTS = 512
# Recall required from probing alone: on the first attempt, and after the rounds have plateaued.
_START_RECALLS = (0.6, 0.8)
_MIN_GAIN = 0.02
# Rounds have diminishing returns, so their combined effect is modelled as this many first rounds.
_TOTAL_ROUNDS_FACTOR = 1.5
_BLOCK_PIVOTS = 256
_EDGE_SCHEMA = "id long, neighbour_id long, sq_distance double"


@dataclass(frozen=True)
class NNDescentResult:
    """The ``neighbours``, their measured ``recall``, and the approximate number of comparisons per point."""

    neighbours: DataFrame
    recall: float
    n_rounds: int
    compared_per_point: float


def run_nn_descent(
    points: DataFrame, k: int, target_recall: float = 0.93, width: int = 20
) -> NNDescentResult:
    """Find ``k`` approximate nearest neighbours of each point, excluding itself, aiming for ``target_recall``.

    The graph stores ``width`` neighbours per point. Distances are exact, and the result does not depend on
    how the points are partitioned.
    """
    width, index = max(width, k), MultiProbeIndex(points.select("id", "vector"), k)
    evaluator = _RecallEvaluator(index.candidates, index.n_candidates, k)
    n_rounds, n_probed, graphs, recovery_rate, max_start_recall = (
        0,
        0.0,
        [],
        1.0,
        (1 + target_recall) / 2,
    )

    def can_reach_target(initial_recall: float) -> bool:
        return (1 - initial_recall) * (
            1 - recovery_rate
        ) ** _TOTAL_ROUNDS_FACTOR <= 1 - target_recall

    # The widest probe should need no rounds, so fetch more than k neighbours only if it misses the target.
    schedule = [
        *((start, width) for start in _START_RECALLS if start < target_recall),
        (max_start_recall, k),
        (max_start_recall, width),
    ]
    for attempt, (start_recall, n_neighbours) in enumerate(schedule, 1):
        if not can_reach_target(start_recall) and start_recall != max_start_recall:
            continue
        n_probes = index.probes_needed(tolerance=1, quality=start_recall)
        n_probed += n_probes * index.cell_size
        graphs.append(
            stage(
                index.search(n_probes, n_neighbours).withColumn("is_new", F.lit(True))
            )
        )
        release_staged(*graphs[:-1])
        prev_recall = -math.inf
        current_recall = evaluator.recall(graphs[-1])
        if current_recall < target_recall and attempt < len(schedule):
            if n_neighbours < width:
                continue
            recovery_rate = evaluator.share_mended(
                graphs[-1], _build_neighbourhoods(_edges(graphs[-1], index), width)
            )
            if not can_reach_target(current_recall):
                continue
        while prev_recall + _MIN_GAIN <= current_recall < target_recall:
            graphs.append(stage(_run_descent_round(graphs[-1], index, width)))
            release_staged(*graphs[:-1])
            prev_recall = current_recall
            current_recall = evaluator.recall(graphs[-1])
            n_rounds = n_rounds + 1
            if (
                current_recall - prev_recall < target_recall - current_recall
                and attempt < len(schedule)
            ):
                break
        if current_recall >= target_recall:
            break
    nearest = graphs[-1].filter(F.col("neighbour_no") <= k).drop("is_new")
    return NNDescentResult(
        nearest,
        current_recall,
        n_rounds,
        n_probed + n_rounds * 2 * width * (2 * width - 1),
    )


class _RecallEvaluator:
    """Measure recall against the exact neighbours of a fixed-size sample, computed in one pass over ``points``."""

    def __init__(self, points: DataFrame, n_points: int, k: int):
        sample = (
            sample_rows(points, ["id"], n_points, _N_EVAL_POINTS, seed=1)
            .select("id", "vector")
            .toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = (
                    to_matrix(side["vector"]).astype(np.float64)
                    for side in (sample, batch)
                )
                rows, matches, sq_distances = find_nearest_in_block(
                    *vectors, ids := batch["id"].to_numpy(), k + 1
                )
                pairs = {
                    "id": sample["id"].to_numpy()[rows],
                    "neighbour_id": ids[matches],
                    "sq_distance": sq_distances,
                }
                yield pa.record_batch(pairs)

        candidates = points.mapInArrow(search_partition, _EDGE_SCHEMA).filter(
            "id != neighbour_id"
        )
        self._k = k
        self._truth = checkpoint(
            top_n_per_key(candidates, "id", ["sq_distance", "neighbour_id"], k, "place")
        )
        self._limits = LookupTable(
            self._truth.groupBy("id").agg(F.max("sq_distance").alias("limit")), ["id"]
        )

    def recall(self, graph: DataFrame) -> float:
        """Return the fraction of the sample's top-k neighbours that lie within the exact k-th nearest distance."""
        sample_edges = self._limits.join(graph.filter(F.col("neighbour_no") <= self._k))
        return sample_edges.agg(
            F.expr("coalesce(avg(double(sq_distance <= limit)), 1)")
        ).first()[0]

    def share_mended(self, graph: DataFrame, neighbourhoods: DataFrame) -> float:
        """Return the fraction of true pairs missing from ``graph`` that a round would recover via a shared pivot."""
        sample_edges = F.broadcast(self._limits.join(graph, "left_semi"))
        missing = checkpoint(
            self._truth.join(sample_edges, ["id", "neighbour_id"], "left_anti")
        )
        endpoints = missing.selectExpr(
            "(id, neighbour_id) AS pair", "explode(array(id, neighbour_id)) AS member"
        )
        shared_pivots = (
            neighbourhoods.withColumnRenamed("id", "member")
            .join(F.broadcast(endpoints), "member")
            .groupBy("pair", "pivot")
        )
        shared_pivots = shared_pivots.agg(
            F.expr("min(member) < max(member) AS has_both")
        ).filter("has_both")
        return shared_pivots.select("pair").distinct().count() / max(missing.count(), 1)


def _edges(graph: DataFrame, index: MultiProbeIndex) -> DataFrame:
    """Return the edges used in a round. Surplus duplicates are skipped: their own cell gave them exact neighbours."""
    return graph.join(index.candidates.select("id"), "id", "left_semi")


def _build_neighbourhoods(edges: DataFrame, width: int) -> DataFrame:
    """Return the neighbours and the nearest reverse neighbours of each ``pivot``."""
    forward_edges = edges.selectExpr("id AS pivot", "neighbour_id AS id", "is_new")
    reverse_edges = top_n_per_key(
        edges, "neighbour_id", ["sq_distance", "id"], width, "place"
    )
    return forward_edges.union(reverse_edges.select("neighbour_id", "id", "is_new"))


def _run_descent_round(
    graph: DataFrame, index: MultiProbeIndex, width: int
) -> DataFrame:
    """Run one NN-Descent round and return the updated graph."""
    edges = _edges(graph, index)
    neighbourhoods = _build_neighbourhoods(edges, width)

    # Each vector is shuffled once per block of pivots, so a hub's rows are spread across all blocks.
    block = F.pmod(
        F.xxhash64("pivot"), math.ceil(index.n_candidates / _BLOCK_PIVOTS)
    ).alias("block")
    assignments = neighbourhoods.groupBy("id", block).agg(
        F.collect_list(F.struct("pivot", "is_new")).alias("pivots")
    )
    max_sq_distance = F.expr(
        f"if(count(*) < {width}, double('inf'), max(sq_distance)) AS worst"
    )
    vectors = LookupTable(
        index.candidates.select("id", "vector").join(
            edges.groupBy("id").agg(max_sq_distance), "id"
        ),
        ["id"],
    )

    def search_block(block_points: pa.Table) -> pa.Table:
        return _find_closer_pairs(block_points, width)

    candidate_edges = (
        repartition_by_group_index(vectors.join(assignments), "block")
        .groupBy("block")
        .applyInArrow(search_block, _EDGE_SCHEMA)
    )
    existing_edges = graph.select(
        *candidate_edges.columns, F.lit(False).alias("is_new")
    )
    merged = existing_edges.union(
        candidate_edges.withColumn("is_new", F.lit(True))
    ).groupBy("id", "neighbour_id")
    merged = merged.agg(
        F.min("sq_distance").alias("sq_distance"), F.bool_and("is_new").alias("is_new")
    )
    return top_n_per_key(
        merged, "id", ["sq_distance", "neighbour_id"], width, "neighbour_no"
    )


def _find_closer_pairs(block_points: pa.Table, width: int) -> pa.Table:
    """Return pairs whose distance is at most that of the first point's farthest current neighbour.

    Only pairs that share a pivot are considered, and at least one of the two points must be new to that pivot.
    """
    ids = block_points["id"].to_numpy()
    max_sq_distances = block_points["worst"].to_numpy()
    vectors = to_matrix(block_points["vector"]).astype(np.float64)
    pivot_lists = block_points["pivots"].combine_chunks()
    pivots = pivot_lists.flatten().field("pivot").dictionary_encode().indices.to_numpy()
    positions = rank_in_row(pivots)
    neighbourhoods = np.full((pivots.max() + 1, positions.max() + 1), -1)
    is_new = np.zeros(neighbourhoods.shape, bool)
    neighbourhoods[pivots, positions] = pivot_lists.value_parent_indices().to_numpy()
    is_new[pivots, positions] = (
        pivot_lists.flatten().field("is_new").to_numpy(zero_copy_only=False)
    )

    centred = vectors[neighbourhoods] - vectors[neighbourhoods[:, :1]]
    sq_norms = np.square(centred).sum(axis=2) * (1 - 1e-9)
    lower_bounds = (
        sq_norms[:, :, None]
        + sq_norms[:, None]
        - 2 * centred @ centred.transpose(0, 2, 1)
    )
    first, second = np.broadcast_arrays(
        neighbourhoods[:, :, None], neighbourhoods[:, None]
    )
    is_pair = (
        (np.minimum(first, second) >= 0)
        & (first != second)
        & (is_new[:, :, None] | is_new[:, None])
    )
    is_candidate = is_pair & (lower_bounds <= max_sq_distances[first])

    src, dst = np.divmod(
        np.unique(first[is_candidate] * len(ids) + second[is_candidate]), len(ids)
    )
    sq_distances = np.square(vectors[src] - vectors[dst]).sum(axis=1)
    mask = (rank_in_row(src, sq_distances, ids[dst]) < width) & (
        sq_distances <= max_sq_distances[src]
    )
    return pa.table(
        {
            "id": ids[src[mask]],
            "neighbour_id": ids[dst[mask]],
            "sq_distance": sq_distances[mask],
        }
    )
