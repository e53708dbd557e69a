"""Kernel-weighted sums over source rows for many query points, using a dual-tree Gauss transform.

The feature space is partitioned into regions and then cells, and each dense cell is replaced by its series
expansion. Region pairs, and then (point group, cell) pairs, are pruned once they exceed the cutoff radius.
The work per point is bounded by the number of cells within that radius, not by the number of rows.
All distances are in units of bandwidth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.arrow import from_matrix, to_matrix
from tallyworks.functions.numbers import round_down
from tallyworks.operators.blocks import cogroup_in_blocks
from tallyworks.operators.learning.gauss_series import GaussSeries
from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.workspace import checkpoint

REGION_WIDTH = 16
MIN_SERIES_ROWS = 16

_GROUP_POINTS = 256
_BLOCK_POINTS = 20_000
_BLOCK_SOURCES = 4_000


@dataclass(frozen=True)
class ApproximationLevel:
    """Approximation settings, where ``reach`` is the cutoff radius.

    ``series`` approximates cells of ``cell_width``. If it is None, rows are evaluated directly.
    """

    n_features: int
    reach: float
    series: GaussSeries | None = None
    cell_width: float = 0

    @property
    def half_width(self) -> float:
        """The maximum distance from a row to its cell's centre along one feature."""
        return self.cell_width / 2


def compute_kernel_sums(
    df: DataFrame, points_df: DataFrame, level: ApproximationLevel
) -> DataFrame:
    """Compute ``sums`` and the kernel or series ``n_evaluations`` for each ``point`` with rows within the cutoff.

    ``df`` has columns ``place`` and ``y``; ``points_df`` has a unique ``point`` and a ``place``. The sums are
    the two matrices of `GaussSeries.weighted_products`, flattened, with coordinates relative to the point.
    """

    def sum_block(points: pa.Table, sources: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            return _sum_block(points, sources, level)

    region = _grid_cell(level.n_features, REGION_WIDTH, shift=0.5)
    sources_df = checkpoint(_build_sources(df, level).withColumn("home", region))
    points_df = points_df.select("point", "place", region.alias("region"))
    pairs_df = _find_nearby_region_pairs(
        points_df.select("region").distinct(),
        sources_df.select("home").distinct(),
        level,
    )
    margin = REGION_WIDTH / 2 + level.half_width
    gaps = (
        F.abs(F.col("place")[i] - F.col("region")[i] * REGION_WIDTH) - margin
        for i in range(level.n_features)
    )
    nearby_df = lookup_join(sources_df, pairs_df, ["home"]).filter(
        sum(map(_squared_gap, gaps)) <= level.reach**2
    )

    schema = StructType.fromDDL("point long, n_evaluations long, sums array<double>")
    sums_df = cogroup_in_blocks(
        points_df,
        nearby_df.drop("home"),
        "region",
        sum_block,
        schema,
        _BLOCK_POINTS,
        _BLOCK_SOURCES,
    )
    totals = ", ".join(
        f"sum(sums[{i}])"
        for i in range(2 * (level.n_features + 1) * (level.n_features + 2))
    )
    return sums_df.groupBy("point").agg(
        F.sum("n_evaluations").alias("n_evaluations"),
        F.expr(f"array({totals}) AS sums"),
    )


def _grid_cell(n_features: int, width: float, shift: float = 0) -> Column:
    return F.array(
        *(round_down(F.col("place")[i] / width + shift) for i in range(n_features))
    )


def _squared_gap(gap: Column) -> Column:
    return F.pow(F.greatest(gap, F.lit(0.0)), 2)


def _find_nearby_region_pairs(
    query_df: DataFrame, source_df: DataFrame, level: ApproximationLevel
) -> DataFrame:
    """Find pairs of a query ``region`` and a source region (``home``) that may be within the cutoff radius.

    The source regions form a prefix tree with one feature per level. Each query region traverses it, keeping
    only branches that exist and are still within the cutoff, so empty neighbours are never enumerated.
    """
    prefixes_df = source_df.selectExpr(
        "explode(transform(home, (step, at) -> slice(home, 1, at + 1))) AS home"
    )
    prefix_lookup = LookupTable(prefixes_df.distinct(), ["home"])
    n_steps = math.ceil((level.reach + level.half_width) / REGION_WIDTH)
    pairs_df = query_df.select(
        "region",
        F.array().cast("array<double>").alias("home"),
        F.lit(0.0).alias("away"),
    )
    for i in range(level.n_features):
        query_coord = F.col("region")[i]
        neighbour_coords = F.array_distinct(
            F.array(*(query_coord + step for step in range(-n_steps, n_steps + 1)))
        )
        gap = (
            F.abs(F.col("branch") - query_coord) - 1
        ) * REGION_WIDTH - level.half_width
        updated_cols = {
            "home": F.array_append("home", F.col("branch")),
            "away": F.col("away") + _squared_gap(gap),
        }
        pairs_df = pairs_df.withColumn(
            "branch", F.explode(neighbour_coords)
        ).withColumns(updated_cols)
        pairs_df = prefix_lookup.join(
            pairs_df.filter(F.col("away") <= level.reach**2), "left_semi"
        )
    # Alias the column so that it is not ambiguous with the points' region column in the cogroup.
    return pairs_df.selectExpr("region AS region", "home")


def _build_sources(df: DataFrame, level: ApproximationLevel) -> DataFrame:
    """Aggregate each dense cell into ``moments`` with its centre as ``place``, keeping the rows of sparse cells.

    Each task pre-aggregates its own rows (a map-side combine), so a dense cell is shuffled as one series per task.
    """
    df = df.select("place", "y", F.lit(None).cast("array<double>").alias("moments"))
    if not level.series:
        return df

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            cells = to_matrix(table["cell"])
            bounds = np.flatnonzero(
                np.concatenate([[True], (cells[1:] != cells[:-1]).any(axis=1), [True]])
            )
            yield from _aggregate_dense_cells(table, bounds[:-1], level)
            pending_batches = _aggregate_dense_cells(table, bounds[-2:], level)
        yield from pending_batches

    df = df.withColumn("cell", _grid_cell(level.n_features, level.cell_width))
    combined_df = df.sortWithinPartitions("cell").mapInArrow(aggregate, df.schema)
    return (
        combined_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(aggregate, df.schema)
        .drop("cell")
    )


def _aggregate_dense_cells(
    table: pa.Table, bounds: np.ndarray, level: ApproximationLevel
) -> list[pa.RecordBatch]:
    """Return the cells delimited by ``bounds``, reducing each dense or partially aggregated cell to one series."""
    sizes = np.diff(bounds)
    n_series = np.diff(np.append(0, np.cumsum(table["moments"].is_valid()))[bounds])
    is_dense = (sizes >= MIN_SERIES_ROWS) | (n_series > 0)
    merged_rows = []
    for start, size in zip(bounds[:-1][is_dense], sizes[is_dense]):
        cell_rows = table.slice(start, size)
        cell = cell_rows["cell"][0].as_py()
        raw_rows = cell_rows.filter(cell_rows["moments"].is_null())
        centre = (np.array(cell) + 0.5) * level.cell_width
        partials = [
            moments.values.to_numpy() for moments in cell_rows["moments"].drop_null()
        ]
        if len(raw_rows):
            partials.append(
                level.series.moments(
                    to_matrix(raw_rows["place"]) - centre, raw_rows["y"].to_numpy()
                )
            )
        merged_rows.append(
            {
                "place": centre,
                "moments": np.sum(partials, axis=0),
                "cell": cell,
                "y": 0.0,
            }
        )
    sparse_rows = table[bounds[0] : bounds[-1]].filter(
        pa.array(np.repeat(~is_dense, sizes))
    )
    return [
        *sparse_rows.to_batches(),
        *pa.Table.from_pylist(merged_rows, table.schema).to_batches(),
    ]


def _sum_block(
    points: pa.Table, sources: pa.Table, level: ApproximationLevel
) -> pa.Table:
    query_coords = to_matrix(points["place"])
    centres = to_matrix(sources["place"])
    y = sources["y"].to_numpy()
    is_series = sources["moments"].is_valid().to_numpy()
    sums = np.zeros((len(query_coords), 2, level.n_features + 1, level.n_features + 2))
    n_evaluations = np.zeros(len(query_coords), np.int64)

    stack = [(np.arange(len(query_coords)), np.arange(len(centres)))]
    while stack:
        group, nearby = stack.pop()
        coords = query_coords[group]
        low, high = coords.min(axis=0), coords.max(axis=0)
        gaps = (
            np.maximum(low - centres[nearby], centres[nearby] - high)
            - level.half_width * is_series[nearby, None]
        )
        nearby = nearby[np.square(np.maximum(gaps, 0)).sum(axis=1) <= level.reach**2]
        if len(group) > _GROUP_POINTS and len(nearby):
            halves = np.array_split(
                group[np.argsort(coords[:, np.argmax(high - low)])], 2
            )
            stack += [(half, nearby) for half in halves]
            continue
        raw_idx = nearby[~is_series[nearby]]
        total = _recentre_products(
            coords - low,
            _row_products(coords - low, centres[raw_idx] - low, y[raw_idx]),
        ).repeat(2, axis=1)
        for cell_idx in nearby[is_series[nearby]]:
            offsets = coords - centres[cell_idx]
            moments = sources["moments"][cell_idx].values.to_numpy()
            total += _recentre_products(
                offsets, level.series.weighted_products(moments, offsets)
            )
        sums[group], n_evaluations[group] = total, len(nearby)
    flat_sums = from_matrix(sums.reshape(len(query_coords), -1))
    return pa.table(
        {"point": points["point"], "n_evaluations": n_evaluations, "sums": flat_sums}
    )


def _row_products(points: np.ndarray, sources: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the first matrix of `GaussSeries.weighted_products` directly from the source rows."""
    sq_dists = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(sources).sum(axis=1)
        - 2 * points @ sources.T
    )
    values = np.column_stack([np.ones(len(y)), sources, y])
    return np.tensordot(
        np.exp(-np.minimum(sq_dists, 600) / 2),
        values[:, None, :-1, None] * values[:, None, None],
        1,
    )


def _recentre_products(points: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Translate each point's products in place so that the point is the origin."""
    products[:, :, 1:] -= points[:, None, :, None] * products[:, :, :1]
    products[..., 1:-1] -= points[:, None, None] * products[..., :1]
    return products
