"""Distributed k-nearest-neighbour search as a join on spatial cells.

Cells are built from a bounded sample. Each point is assigned to one cell and each query is replicated
to its candidate cells; tasks search each cell, and a top-k ranking merges the results. If one sample
cannot provide enough cells, the exact search subdivides each cell using a per-cell sample. Neither
side is broadcast, and skewed cells are searched in blocks.

Input DataFrames have the columns ``id`` (a unique bigint) and ``vector``.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix, to_matrix
from tallyworks.operators.blocks import cogroup_in_blocks
from tallyworks.operators.learning.cells import (
    Cell,
    SpaceTree,
    CellAssignments,
    get_leaf_cells,
    partition_space,
    find_nearest_cells,
    rank_in_row,
    find_cells_within_radius,
    squared_distances,
)
from tallyworks.operators.learning.screening import (
    BATCH_QUERIES,
    BinarySketchIndex,
    NeighbourPairs,
    SketchIndex,
)
from tallyworks.operators.splits import sample_rows
from tallyworks.workspace import checkpoint, stage

# Converts a matrix of stored vectors to the coordinates used to compute distances.
Decoder = Callable[[np.ndarray], np.ndarray]
# Assigns each row of a coordinate matrix to one or more cells.
Router = Callable[[SpaceTree, np.ndarray], CellAssignments]

CELL_POINTS = 1_024

_SAMPLE_PER_CELL = 16
_MAX_SAMPLE_VALUES = 16_000_000
_MAX_SUBCELLS = 128
_BLOCK_POINTS = 8_192
_BLOCK_QUERIES = 16_384
_MATRIX_ENTRIES = 1_000_000
# Maximum vectors per side for a task that uses a sketch index. Only a few such tasks run per core.
_SCREENED_ROWS = 131_072
_SCREENED_VALUES = 64 * _SCREENED_ROWS
_SHARDS_PER_CORE = 3

# Evaluation set for tuning the approximate search: number of queries, and ground-truth neighbours per query.
_N_EVAL_POINTS = 256
_EVAL_NEIGHBOURS = 64


def as_doubles(stored: np.ndarray) -> np.ndarray:
    """Decode vectors stored as plain coordinates by casting them to float64."""
    return stored.astype(np.float64)


def find_exact_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    decode: Decoder = as_doubles,
    **options,
) -> DataFrame:
    """Return the ``k`` nearest points for each query, breaking ties by lowest id.

    ``options`` are passed to `copartition_by_cell`. The result has ``id``, ``neighbour_no``,
    ``neighbour_id``, ``sq_distance`` and any extra columns of ``points``.
    """
    search = _search_hamming if options.get("binary") else _search_euclidean
    return search(
        *copartition_by_cell(queries, points, k, decode, **options), k, decode
    )


def copartition_by_cell(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    decode: Decoder = as_doubles,
    cell_points: int = CELL_POINTS,
    binary: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and points with a ``cell`` join key.

    Each point is assigned to one cell, and each query is replicated to every cell that may contain one
    of its ``k`` nearest points. The sample points in the query's own cell give a radius guaranteed to
    contain ``k`` points, and every cell within that radius is a candidate. This selects few cells in low
    dimensions, but increasingly many as distances concentrate in high dimensions.

    For ``binary`` coordinates the squared distance is the Hamming distance, which itself satisfies the
    triangle inequality and so prunes more cells. Binary queries also get a ``reach`` column: a search
    radius containing ``k`` sample points, used to skip most points in distant cells.
    """
    points = _limit_duplicate_vectors(points, k)
    n_points, max_sample = _get_count_and_sample_limit(points, decode)
    samples_per_cell = max(_SAMPLE_PER_CELL, 4 * k)
    target_cells = math.ceil(n_points / cell_points)
    n_cells = min(target_cells, max_sample // samples_per_cell)
    sample = _sample(
        points,
        n_points,
        max(n_cells * samples_per_cell, BATCH_QUERIES if binary else 0),
        decode,
    )
    space = partition_space(sample[: n_cells * samples_per_cell], n_cells)
    queries = queries.select("id", "vector")
    if binary:
        queries, sample = (
            _with_search_radius(queries, sample, k, decode),
            sample[: n_cells * samples_per_cell],
        )
    assigned_points = _assign_to_cells(points, space, _route_to_nearest_cell, decode)
    cell_radii = (
        _compute_hamming_radii(
            assigned_points := checkpoint(assigned_points), space, decode
        )
        if binary
        else None
    )

    def route_to_candidate_cells(
        tree: SpaceTree, coordinates: np.ndarray
    ) -> CellAssignments:
        radius = np.full(len(coordinates), np.sqrt(np.finfo(float).max))
        for cell, rows in _route_to_nearest_cell(tree, coordinates):
            reference_points = (
                cell.members if len(cell.members) >= k else sample[:_BLOCK_POINTS]
            )
            if len(reference_points) >= k:
                sq_distances, rounding_error = squared_distances(
                    coordinates[rows], reference_points
                )
                radius[rows] = np.sqrt(
                    np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
                    + 2 * rounding_error
                )
        assignments = find_cells_within_radius(tree, coordinates, radius)
        if not cell_radii or tree is not space:
            return assignments
        return [
            (
                cell,
                rows[
                    _hamming_distance_to_centre(cell, coordinates[rows])
                    - cell_radii.get(cell.number, 0)
                    <= radius[rows] ** 2 + 0.5
                ],
            )
            for cell, rows in assignments
        ]

    assigned_queries = _assign_to_cells(
        queries, space, route_to_candidate_cells, decode
    )
    return _subdivide_cells(
        assigned_queries,
        assigned_points,
        target_cells / max(n_cells, 1),
        samples_per_cell,
        route_to_candidate_cells,
        decode,
    )


def find_approximate_neighbours(
    points: DataFrame, k: int, tolerance: float = 1.1, quality: float = 0.97
) -> DataFrame:
    """Return ``k`` approximate neighbours for each point, excluding itself, by probing its nearest cells.

    The probe count depends on the data, so it is tuned on a fixed-size evaluation sample until a fraction
    ``quality`` of the neighbours found are within ``tolerance`` times the distance of the true
    neighbours. Reported distances are exact, and the schema matches `find_exact_neighbours`.
    """
    index = MultiProbeIndex(points, k)
    return index.search(index.probes_needed(tolerance, quality), k)


class MultiProbeIndex:
    """Cell index for finding ``k`` neighbours of all ``points`` among ``candidates``, which omits excess duplicates."""

    def __init__(self, points: DataFrame, k: int):
        self._points, self._k = checkpoint(points), k
        self.candidates = _limit_duplicate_vectors(self._points, k + 1)
        self.n_candidates, max_sample = _get_count_and_sample_limit(
            self.candidates, as_doubles
        )
        target_cells = max(
            math.isqrt(self.n_candidates), self.n_candidates // CELL_POINTS
        )
        self._n_cells = min(target_cells, max_sample // _SAMPLE_PER_CELL)
        self.cell_size = self.n_candidates / max(self._n_cells, 1)
        n_train = self._n_cells * _SAMPLE_PER_CELL
        self._sample = _sample(
            self.candidates, self.n_candidates, n_train + _N_EVAL_POINTS, as_doubles
        )
        self._space = partition_space(self._sample[:n_train], self._n_cells)

    def probes_needed(self, tolerance: float, quality: float) -> int:
        """Return the number of cells to probe per point; see `find_approximate_neighbours`."""
        # Cells are never empty, so k + 1 cells contain at least k points besides the query itself.
        n_probes = self._k + 1
        while (
            n_probes < self._n_cells
            and self._share_found(n_probes, tolerance) < quality
        ):
            n_probes = min(n_probes + math.ceil(n_probes / 2), self._n_cells)
        return n_probes

    def search(self, n_probes: int, n_neighbours: int) -> DataFrame:
        """Return each point's ``n_neighbours`` nearest other points within its ``n_probes`` nearest cells.

        Cells are grouped into shards. A point is sent to a shard once, with a bitmask of the cells to
        probe, and yields one result list, so extra probes within a shard add no shuffle volume.
        """
        space = self._space
        n_tasks = _get_shard_count(self._points)
        n_cells = len(get_leaf_cells(self._space))
        max_rows = min(
            _SCREENED_ROWS, _SCREENED_VALUES // max(self._sample.shape[1], 1)
        )
        n_shards = max(
            math.isqrt(n_tasks // 2), math.ceil(self.n_candidates / max_rows)
        )
        cells_per_shard = math.ceil(n_cells / n_shards)

        def replicate_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BATCH_QUERIES):
                    chunk = batch.slice(start, BATCH_QUERIES)
                    probed = np.zeros((len(chunk), n_shards * cells_per_shard), bool)
                    for cell, rows in find_nearest_cells(
                        space, as_doubles(to_matrix(chunk["vector"])), n_probes
                    ):
                        probed[rows, cell.number] = True
                    bitmasks = np.packbits(
                        probed.reshape(len(chunk), n_shards, -1), axis=2
                    ).view(np.int8)
                    rows, shards = np.nonzero(bitmasks.any(axis=2))
                    replicas = chunk.take(rows).append_column("cell", pa.array(shards))
                    yield replicas.append_column(
                        "probed", from_matrix(bitmasks[rows, shards])
                    )

        def find_nearest(queries: pa.Table, candidates: pa.Table) -> NeighbourPairs:
            return _find_nearest_in_shard(queries, candidates, n_neighbours + 1)

        points = self._points.select("id", "vector")
        schema = points.selectExpr(
            "*", "bigint(NULL) AS cell", "CAST(NULL AS array<tinyint>) AS probed"
        ).schema
        assigned_points = _assign_to_cells(
            self.candidates, space, _route_to_nearest_cell, as_doubles
        )
        assigned_points = assigned_points.withColumns(
            {
                "_part": F.col("cell") % cells_per_shard,
                "cell": F.expr(f"cell div {cells_per_shard}"),
            }
        )
        pairs = _find_pairs_by_cell(
            points.mapInArrow(replicate_to_shards, schema),
            assigned_points,
            find_nearest,
            max_rows,
            max_rows,
            n_tasks,
        )
        return _rank_neighbours(
            pairs.filter("id != neighbour_id").drop("_part"), n_neighbours
        )

    @cached_property
    def _share_found(self) -> Callable[[int, float], float]:
        return _build_recall_estimator(
            self.candidates, self._space, self._sample[-_N_EVAL_POINTS:], self._k
        )


def predict_majority_label(neighbours: DataFrame) -> DataFrame:
    """Return each query's most frequent neighbour ``label`` as ``predicted``, with the sorted ``sq_distances``.

    Ties between labels are broken by the nearest neighbour.
    """
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("neighbour_no", "label", "sq_distance"))
    )
    neighbour_lists = neighbours.groupBy("id").agg(sorted_neighbours.alias("near"))
    votes = F.expr(
        "transform(near, one -> size(filter(near, other -> other.label = one.label)))"
    )
    return neighbour_lists.withColumn("votes", votes).selectExpr(
        "id",
        "near[array_position(votes, array_max(votes)) - 1].label AS predicted",
        "near.sq_distance AS sq_distances",
    )


def top_n_per_key(
    rows: DataFrame, key: str, order: list[str], n_rows: int, number: str
) -> DataFrame:
    """Return the first ``n_rows`` rows per key by ``order``, with the row number in the column ``number``.

    Spark also applies the window group limit before the shuffle, so skewed keys are safe.
    """
    ranked = rows.withColumn(
        number, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col(number) <= n_rows)


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector, since further duplicates can never rank in the top ``k``."""
    return checkpoint(top_n_per_key(points, "vector", ["id"], k, "_copy").drop("_copy"))


def _get_count_and_sample_limit(points: DataFrame, decode: Decoder) -> tuple[int, int]:
    """Return the number of points and the maximum sample size in rows."""
    n_points, stored_size = points.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    return n_points, _MAX_SAMPLE_VALUES // decode(np.zeros((1, stored_size))).size


def _sample(points: DataFrame, n_points: int, size: int, decode: Decoder) -> np.ndarray:
    sample = sample_rows(points, ["id"], n_points, size).select("vector").toArrow()
    return decode(to_matrix(sample["vector"])) if sample.num_rows else np.empty((0, 0))


def _build_recall_estimator(
    points: DataFrame, space: SpaceTree, eval_queries: np.ndarray, k: int
) -> Callable[[int, float], float]:
    """Return a function that estimates recall on ``eval_queries`` for a given probe count and tolerance.

    The ground truth is computed in a single pass over ``points``.
    """
    n_neighbours = max(_EVAL_NEIGHBOURS, k + 1)

    def find_nearest_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = np.empty((0, eval_queries.shape[1]))
        for batch in batches:
            pool = np.vstack([candidates, to_matrix(batch["vector"])])
            candidates = pool[
                np.unique(
                    find_nearest_in_block(
                        eval_queries, pool, np.arange(len(pool)), n_neighbours
                    )[1]
                )
            ]
        if len(candidates):
            query_idx, point_idx, sq_distances = find_nearest_in_block(
                eval_queries, candidates, np.arange(len(candidates)), n_neighbours
            )
            row_idx, cells = _flatten_assignments(
                find_nearest_cells(space, candidates, 1)
            )
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "square": sq_distances,
                    "cell": cells[np.argsort(row_idx)][point_idx],
                }
            )

    partition_neighbours = points.select("vector").mapInArrow(
        find_nearest_in_partition, "trial long, square double, cell long"
    )
    ground_truth = top_n_per_key(
        partition_neighbours, "trial", ["square", "cell"], n_neighbours, "place"
    ).toArrow()
    ground_truth = ground_truth.sort_by(
        [("trial", "ascending"), ("place", "ascending")]
    )
    sq_distances, cells = (
        ground_truth[name].to_numpy().reshape(len(eval_queries), -1)
        for name in ("square", "cell")
    )

    def estimate_recall(n_probes: int, tolerance: float) -> float:
        probed = np.zeros(cells.shape, bool)
        for cell, rows in find_nearest_cells(space, eval_queries, n_probes):
            probed[rows] |= cells[rows] == cell.number
        retrieved_sq_distances = np.sort(np.where(probed, sq_distances, np.inf), axis=1)
        return float(
            np.mean(
                (retrieved_sq_distances <= tolerance**2 * sq_distances)[:, 1 : k + 1]
            )
        )

    return estimate_recall


def _flatten_assignments(visits: CellAssignments) -> tuple[np.ndarray, np.ndarray]:
    """Flatten cell assignments into parallel arrays of row indices and cell numbers."""
    cells, rows = zip(*visits)
    return np.concatenate(rows), np.repeat(
        [cell.number for cell in cells], [len(cell_rows) for cell_rows in rows]
    )


def _route_to_nearest_cell(
    space: SpaceTree, coordinates: np.ndarray
) -> CellAssignments:
    return find_nearest_cells(space, coordinates, 1)


def _assign_to_cells(
    rows: DataFrame, space: SpaceTree, router: Router, decode: Decoder
) -> DataFrame:
    """Emit one copy of each row for every ``cell`` that ``router`` assigns it to."""

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, cells = _flatten_assignments(
                router(space, decode(to_matrix(batch["vector"])))
            )
            for start in range(0, len(cells), _BLOCK_QUERIES):
                chunk = slice(start, start + _BLOCK_QUERIES)
                yield batch.take(row_idx[chunk]).append_column(
                    "cell", pa.array(cells[chunk])
                )

    return rows.mapInArrow(
        replicate_to_cells, rows.withColumn("cell", F.lit(None).cast("long")).schema
    )


def _subdivide_cells(
    visits: DataFrame,
    housed: DataFrame,
    factor: float,
    samples_per_cell: int,
    router: Router,
    decode: Decoder,
) -> tuple[DataFrame, DataFrame]:
    """Reassign the queries (``visits``) and points (``housed``) to about ``factor`` times as many cells."""
    if factor <= 1:
        return visits, housed
    n_subcells = min(math.ceil(factor), _MAX_SUBCELLS)
    housed = checkpoint(housed)
    hashed_points = housed.select(
        "cell", "vector", F.xxhash64("id", "cell").alias("lot")
    )
    samples = stage(
        top_n_per_key(
            hashed_points, "cell", ["lot"], n_subcells * samples_per_cell, "place"
        )
    )

    def assign_to_subcells(rows: DataFrame, subcell_router: Router) -> DataFrame:
        def replicate_to_subcells(block: pa.Table, sample: pa.Table) -> pa.Table:
            # Sort the sample so that every task processing a block of this cell builds the same subcells.
            space = partition_space(
                decode(to_matrix(sample.sort_by("place")["vector"])), n_subcells
            )
            row_idx, subcells = _flatten_assignments(
                subcell_router(space, decode(to_matrix(block["vector"])))
            )
            return block.take(row_idx).append_column("part", pa.array(subcells))

        schema = rows.withColumn("part", F.col("cell")).schema.toNullable()
        assigned = cogroup_in_blocks(
            rows, samples, "cell", replicate_to_subcells, schema, _BLOCK_POINTS
        )
        return assigned.withColumn("cell", F.xxhash64("cell", "part")).drop("part")

    visits = assign_to_subcells(visits, router)
    housed = assign_to_subcells(housed, _route_to_nearest_cell)
    return _subdivide_cells(
        visits, housed, factor / n_subcells, samples_per_cell, router, decode
    )


def _with_search_radius(
    queries: DataFrame, sample: np.ndarray, k: int, decode: Decoder
) -> DataFrame:
    """Add ``reach``, the squared distance to the ``k``-th nearest sample point, to binary ``queries``."""
    if len(sample) < k:
        return queries.withColumn("reach", F.lit(math.inf))
    index = BinarySketchIndex(sample, np.arange(len(sample)), as_doubles)

    @F.arrow_udf("double")
    def compute_search_radius(vectors: pa.Array) -> pa.Array:
        stored = to_matrix(vectors)
        radii = np.zeros(len(vectors))
        query_idx, _, sq_distances = _search_in_batches(
            len(stored), lambda batch: index.nearest(decode(stored[batch]), k)
        )
        np.maximum.at(radii, query_idx, sq_distances)
        return pa.array(radii)

    return queries.withColumn("reach", compute_search_radius("vector"))


def _compute_hamming_radii(
    housed: DataFrame, space: SpaceTree, decode: Decoder
) -> dict[int, float]:
    """Return the maximum Hamming distance from each cell's centre to its points.

    ``space`` has a bounded number of cells, so the result is safe to collect.
    """

    def compute_batch_radii(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates, cell_numbers = (
                decode(to_matrix(batch["vector"])),
                batch["cell"].to_numpy(),
            )
            distinct_cell_numbers = set(cell_numbers.tolist())
            cells = [
                cell
                for cell in get_leaf_cells(space)
                if cell.number in distinct_cell_numbers
            ]
            radii = [
                float(
                    _hamming_distance_to_centre(
                        cell, coordinates[cell_numbers == cell.number]
                    ).max()
                )
                for cell in cells
            ]
            yield pa.record_batch(
                {"cell": [cell.number for cell in cells], "bits": radii}
            )

    return dict(
        housed.mapInArrow(compute_batch_radii, "cell long, bits double")
        .groupBy("cell")
        .max("bits")
        .collect()
    )


def _hamming_distance_to_centre(cell: Cell, coordinates: np.ndarray) -> np.ndarray:
    return (coordinates != cell.members.mean(axis=0).round()).sum(axis=1)


def _search_euclidean(
    visits: DataFrame, housed: DataFrame, k: int, decode: Decoder
) -> DataFrame:
    def find_nearest(queries: pa.Table, candidates: pa.Table) -> NeighbourPairs:
        vectors = (
            decode(to_matrix(table["vector"])) for table in (queries, candidates)
        )
        return find_nearest_in_block(*vectors, candidates["id"].to_numpy(), k)

    return _rank_neighbours(
        _find_pairs_by_cell(
            visits, housed, find_nearest, _BLOCK_QUERIES, _BLOCK_POINTS
        ),
        k,
    )


def _search_hamming(
    visits: DataFrame, housed: DataFrame, k: int, decode: Decoder
) -> DataFrame:
    def find_nearest(queries: pa.Table, candidates: pa.Table) -> NeighbourPairs:
        index = BinarySketchIndex(
            to_matrix(candidates["vector"]), candidates["id"].to_numpy(), decode
        )
        stored = to_matrix(queries["vector"])
        radii = queries["reach"].to_numpy()
        return _search_in_batches(
            len(stored),
            lambda batch: index.nearest(decode(stored[batch]), k, radii[batch]),
        )

    return _rank_neighbours(
        _find_pairs_by_cell(
            visits,
            housed,
            find_nearest,
            _SCREENED_ROWS,
            _SCREENED_ROWS,
            _get_shard_count(visits),
        ),
        k,
    )


def _find_nearest_in_shard(
    queries: pa.Table, candidates: pa.Table, k: int
) -> NeighbourPairs:
    """Return each query's ``k`` nearest candidates whose ``_part`` is set in its ``probed`` bitmask."""
    order = np.argsort(candidates["_part"].to_numpy())
    cells, starts, sizes = np.unique(
        candidates["_part"].to_numpy()[order], return_index=True, return_counts=True
    )
    stored = to_matrix(queries["vector"])
    bitmasks = to_matrix(queries["probed"])
    points = to_matrix(candidates["vector"])[order]
    index = SketchIndex(points, candidates["id"].to_numpy()[order])

    def search_batch(batch: slice) -> NeighbourPairs:
        vectors = as_doubles(stored[batch])
        probed = np.unpackbits(bitmasks[batch].view(np.uint8), axis=1).T
        search_ranges = zip(map(np.flatnonzero, probed[cells]), starts, starts + sizes)
        return index.nearest(
            vectors,
            search_ranges,
            k,
            lambda query_idx, point_idx: np.square(
                vectors[query_idx] - points[point_idx]
            ).sum(axis=1),
        )

    query_idx, point_idx, sq_distances = _search_in_batches(len(stored), search_batch)
    return query_idx, order[point_idx], sq_distances


def _get_shard_count(rows: DataFrame) -> int:
    return _SHARDS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism


def _search_in_batches(
    n_queries: int, search_fn: Callable[[slice], NeighbourPairs]
) -> NeighbourPairs:
    results = []
    for start in range(0, n_queries, BATCH_QUERIES):
        query_idx, point_idx, sq_distances = search_fn(
            slice(start, start + BATCH_QUERIES)
        )
        results.append((start + query_idx, point_idx, sq_distances))
    return tuple(map(np.concatenate, zip(*results)))


def _find_pairs_by_cell(
    visits: DataFrame,
    housed: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], NeighbourPairs],
    *limits: int,
) -> DataFrame:
    """Cogroup the queries (``visits``) and points (``housed``) by cell and return the pairs ``search_fn`` finds.

    ``limits`` are passed to `cogroup_in_blocks`.
    """
    passthrough_columns = [
        name for name in housed.columns if name not in ("id", "vector", "cell")
    ]

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, point_idx, sq_distances = search_fn(queries, candidates)
        pairs = {
            "id": queries["id"].take(query_idx),
            "neighbour_id": candidates["id"].take(point_idx),
            "sq_distance": sq_distances,
        }
        return pa.table(
            pairs
            | {name: candidates[name].take(point_idx) for name in passthrough_columns}
        )

    schema = housed.selectExpr(
        "id", "id AS neighbour_id", "double(NULL) AS sq_distance", *passthrough_columns
    ).schema
    return cogroup_in_blocks(visits, housed, "cell", search_cell, schema, *limits)


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        pairs, "id", ["sq_distance", "neighbour_id"], k, "neighbour_no"
    )


def find_nearest_in_block(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point index and squared distance for each query's ``k`` nearest points.

    A matrix product selects candidates, allowing for its rounding error. Their distances are then
    recomputed directly, so that ties are consistent across tasks.
    """
    k = min(k, len(points))
    batch_size = max(_MATRIX_ENTRIES // len(points), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        approx_sq_distances, rounding_error = squared_distances(
            queries[start : start + batch_size], points
        )
        query_idx, point_idx = np.nonzero(
            approx_sq_distances
            <= (
                np.partition(approx_sq_distances, k - 1, axis=1)[:, k - 1]
                + 2 * rounding_error
            )[:, None]
        )
        sq_distances = np.square(queries[start + query_idx] - points[point_idx]).sum(
            axis=1, dtype=np.float64
        )
        is_top_k = rank_in_row(query_idx, sq_distances, ids[point_idx]) < k
        results.append(
            (start + query_idx[is_top_k], point_idx[is_top_k], sq_distances[is_top_k])
        )
    query_idx, point_idx, sq_distances = map(np.concatenate, zip(*results))
    return query_idx, point_idx, sq_distances
