"""Cluster near-duplicate vectors into bounding balls that represent their members.

Vectors are compared by direction, so distances are measured between unit vectors. A ball has a centre
quantized to 16 bits per component and a radius that covers its members. A vector outside any dense
cluster forms a singleton ball, whose radius is just the quantization error of its centre.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import to_matrix
from tallyworks.llm.batches import to_list_array
from tallyworks.llm.packing import from_binary_array, to_binary_array, run_bounds
from tallyworks.operators.lookup import LookupTable
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import stage

# A ball overlaps more leaves than a point, so it is only worthwhile for clusters of at least this size.
MIN_DENSE_NEIGHBOURS = 32
# Larger cells are split into chunks of about this many rows, which are clustered independently.
CHUNK_ROWS = 1024

_COMPONENT_DTYPE = np.dtype("<i2")
_QUANTIZATION_SCALE = 1 << 14
_ROUNDING_TOLERANCE = 1e-9
_MAX_SIGN_BITS = 40


def build_ball_cover(df: DataFrame, max_radius: float, seed: int) -> DataFrame:
    """Assign each (``id``, ``vector``) row to exactly one ball and return the staged table of balls.

    Each ball has an id ``ball``, its ``members`` as (id, vector, copies), their total ``weight``, a ``centre``,
    its dimension ``length`` and a ``radius``. A vector that cannot be normalized gets a ball with a null centre.
    Vectors are bucketed into cells by random-hyperplane LSH; only rows in dense cells are shuffled and clustered.
    """
    n_rows = df.count()
    n_planes = min(n_rows.bit_length() + 2, _MAX_SIGN_BITS)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(batch.num_rows, np.int64)
            for indices, unit_vecs in directions(batch["vector"]):
                planes = np.random.default_rng(seed).normal(
                    size=(unit_vecs.shape[1], n_planes)
                )
                cells[indices] = (unit_vecs @ planes > 0) @ (
                    1 << np.arange(n_planes)
                ) | unit_vecs.shape[1] << _MAX_SIGN_BITS
            yield batch.append_column("cell", pa.array(cells, mask=cells == 0))

    def build_singleton_balls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.to_struct_array()
            is_invalid = np.ones(batch.num_rows, bool)
            for indices, unit_vecs in directions(batch["vector"]):
                is_invalid[indices] = False
                yield _build_ball_batch(
                    members.take(indices),
                    unit_vecs,
                    _quantize(unit_vecs),
                    np.arange(len(indices)),
                )
            yield _build_null_centre_batch(members.filter(is_invalid))

    def cluster_chunk(chunk: pa.Table) -> pa.Table:
        members = (
            chunk.sort_by("order")
            .select(["id", "vector", "copies"])
            .to_struct_array()
            .combine_chunks()
        )
        ((_, unit_vecs),) = directions(members.field("vector"))
        centres, labels = _assign_balls(
            unit_vecs, members.field("copies").to_numpy(), max_radius
        )
        return pa.table(_build_ball_batch(members, unit_vecs, centres, labels))

    bucketed_df = df.mapInArrow(
        assign_cells, df.withColumn("cell", F.lit(None).cast("long")).schema
    )
    cell_counts = (
        bucketed_df.groupBy("cell")
        .count()
        .filter(F.col("cell").isNotNull() & (F.col("count") >= MIN_DENSE_NEIGHBOURS))
    )
    dense_cells = LookupTable(cell_counts, ["cell"], n_rows=F.sum("count"))
    sparse_df = dense_cells.join(bucketed_df, "left_anti").select(
        "id", "vector", F.lit(1).cast("long").alias("copies")
    )
    dense_df = (
        dense_cells.join(bucketed_df)
        .groupBy("cell", "count", "id", "vector")
        .agg(F.count("*").alias("copies"))
    )
    row_hash = F.xxhash64("id", "vector")
    dense_df = dense_df.withColumns(
        {
            "order": row_hash,
            "chunk": F.pmod(row_hash, F.ceil(F.col("count") / CHUNK_ROWS)),
        }
    )
    chunks = repartition_by_keys(
        dense_df, "cell", "chunk", n_rows=dense_cells.totals["n_rows"] or 0
    ).groupBy("cell", "chunk")

    schema = f"members array<{sparse_df.schema.simpleString()}>, weight long, centre binary, length int, radius double"
    balls = sparse_df.mapInArrow(build_singleton_balls, schema).union(
        chunks.applyInArrow(cluster_chunk, schema)
    )
    return stage(balls.withColumn("ball", F.monotonically_increasing_id()))


def decode_centres(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode quantized centres of equal dimension into a matrix with one row per centre."""
    return (
        from_binary_array(column, _COMPONENT_DTYPE)[0].reshape(len(column), -1)
        / _QUANTIZATION_SCALE
    )


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def directions(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and unit vectors of all finite, nonzero vectors, grouped by dimension."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        matrix = to_scaled_matrix(vectors.take(indices))
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if is_valid.any():
            yield indices[is_valid], matrix[is_valid] / np.linalg.norm(
                matrix[is_valid], axis=1, keepdims=True
            )


def _quantize(points: np.ndarray) -> np.ndarray:
    return np.round(points * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _assign_balls(
    unit_vecs: np.ndarray, weights: np.ndarray, max_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign vectors to balls, starting with the densest neighbourhoods.

    Return each vector's ball centre and label, which is the index of the ball's first member.
    """
    centres = _quantize(unit_vecs)
    labels = np.arange(len(unit_vecs))
    unassigned = np.ones(len(unit_vecs), bool)
    adjacency = unit_vecs @ unit_vecs.T >= 1 - max_radius**2 / 2
    density = adjacency @ weights
    for candidate in np.argsort(-density, kind="stable")[
        : np.count_nonzero(density >= MIN_DENSE_NEIGHBOURS)
    ]:
        if unassigned[candidate]:
            centre = _quantize(
                unit_vecs[adjacency[candidate] & unassigned].mean(axis=0)
            )
            members = np.flatnonzero(
                unassigned & (np.linalg.norm(unit_vecs - centre, axis=1) <= max_radius)
            )
            if weights[members].sum() >= MIN_DENSE_NEIGHBOURS:
                centres[members], labels[members], unassigned[members] = (
                    centre,
                    members[0],
                    False,
                )
    return centres, labels


def _build_ball_batch(
    members: pa.StructArray,
    unit_vecs: np.ndarray,
    centres: np.ndarray,
    labels: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(labels, kind="stable")
    offsets = run_bounds(labels[order])
    dim = unit_vecs.shape[1]
    components = (centres[order[offsets[:-1]]] * _QUANTIZATION_SCALE).astype(
        _COMPONENT_DTYPE
    )
    radii = np.maximum.reduceat(
        np.linalg.norm(unit_vecs - centres, axis=1)[order], offsets[:-1]
    )
    return pa.record_batch(
        {
            "members": to_list_array(members.take(order), offsets),
            "weight": np.add.reduceat(
                members.field("copies").to_numpy()[order], offsets[:-1]
            ),
            "centre": to_binary_array(
                components.ravel(), dim * np.arange(len(offsets))
            ),
            "length": np.full(len(radii), dim, np.int32),
            "radius": radii + _ROUNDING_TOLERANCE,
        }
    )


def _build_null_centre_batch(members: pa.StructArray) -> pa.RecordBatch:
    columns = {
        "members": to_list_array(members, np.arange(len(members) + 1)),
        "weight": members.field("copies"),
    }
    null_fields = {"centre": pa.binary(), "length": pa.int32(), "radius": pa.float64()}
    return pa.record_batch(
        columns
        | {name: pa.nulls(len(members), dtype) for name, dtype in null_fields.items()}
    )
