"""Near-duplicate detection for embeddings using a random-projection forest.

Links (matching pairs) are counted rather than enumerated, since a group of duplicates has quadratically many:

1. Group dense clusters of vectors into balls small enough that all members of a ball are linked.
2. Route each ball to its leaves in every tree, splitting oversized leaves into tiles.
3. In each tile, compare the balls that share no earlier leaf, so each pair is counted once. Centres and
   radii resolve nearly all pairs; a tile emits a count per ball and just enough links to connect them.
4. Verify the members of the unresolved pairs in double precision.
5. Merge the balls using connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import find_connected_components
from tallyworks.llm.packing import run_bounds
from tallyworks.llm.projection_forest import Forest, fit_forest
from tallyworks.llm.vector_balls import (
    decode_centres,
    build_ball_cover,
    to_scaled_matrix,
)
from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import release_staged, stage

# Maximum ball radius as a fraction of the linking distance. Below 0.5, all members of a ball are linked.
BALL_RADIUS_RATIO = 0.45

# ``gain`` is the link count increment for one ``member`` of a ball, or for all members if ``member`` is null.
# ``other`` is a ball in the same component. A null ``gain`` marks a candidate pair that needs verification.
_LINK_RESULTS_SCHEMA = "ball long, member long, gain long, other long"


@dataclass(frozen=True)
class LinkingConfig:
    """Settings for linking vectors that share a leaf and have cosine similarity of at least ``threshold``.

    The target leaf size is ``leaf_size``. The forest is fitted on about ``sample_size`` vectors (at most twice
    that) and grows until it reaches ``recall`` on pairs exactly at the threshold. All vectors are then indexed.
    """

    threshold: float = 0.95
    recall: float = 0.99
    leaf_size: int = 1024
    sample_size: int = 8192
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )

    @property
    def distance(self) -> float:
        """Maximum Euclidean distance between linked unit vectors."""
        return math.sqrt(2 - 2 * self.threshold)


def find_embedding_components(
    df: DataFrame,
    config: LinkingConfig = LinkingConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding"
) -> DataFrame:
    """Return each input row's id, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept.
    The threshold is inclusive, and pairs below it are never linked. Vectors that are null, empty or zero, or
    contain a null or non-finite element, have no links. Vectors of different dimensions are never linked.
    Duplicate rows link to each other and get the same result. Rows with a null id are linked normally but
    kept only if every id in their component is null. Extra columns are ignored; empty input returns no rows.
    """
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    balls = build_ball_cover(vectors, BALL_RADIUS_RATIO * config.distance, config.seed)
    comparisons = stage(
        _compare_in_leaves(balls.filter("centre IS NOT NULL").drop("members"), config)
    )
    verified = stage(
        _verify_candidate_pairs(
            comparisons.filter("gain IS NULL"), balls, config.threshold
        )
    )
    links = comparisons.filter("gain IS NOT NULL").union(verified)

    roots = find_connected_components(
        links.filter("ball != other").select("ball", "other").distinct()
    )
    ball_link_counts = (
        links.filter("member IS NULL")
        .groupBy("ball")
        .agg(F.sum("gain").alias("shared"))
    )
    member_link_counts = verified.groupBy("ball", "member").agg(
        F.sum("gain").alias("own")
    )
    enriched_balls = balls.select(
        "ball", "weight", "members.id", "members.copies"
    ).join(ball_link_counts, "ball", "left")
    enriched_balls = enriched_balls.join(
        _assign_component_ids(balls, roots), "ball", "left"
    )
    members = enriched_balls.select(
        "ball",
        F.expr("weight - 1 + coalesce(shared, 0) AS shared"),
        F.coalesce("component_id", F.array_min("id")).alias("component_id"),
        F.posexplode(F.arrays_zip("id", "copies")).alias("member", "row"),
    )
    exploded = members.join(member_link_counts, ["ball", "member"], "left").selectExpr(
        "*", "explode(sequence(1, row.copies))"
    )
    result = stage(
        exploded.select(
            F.col("row.id").alias(id_col),
            F.expr("shared + coalesce(own, 0) AS n_links"),
            "component_id",
            F.expr("row.id <=> component_id AS kept"),
        )
    )
    release_staged(balls, comparisons, verified, roots)
    return result


def _assign_component_ids(balls: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ball that is linked to another ball to the smallest id in its component."""
    ball_roots = roots.toDF("ball", "root").union(
        roots.selectExpr("root AS ball", "root").distinct()
    )
    min_ids = balls.select("ball", F.array_min("members.id").alias("id")).join(
        ball_roots, "ball"
    )
    return lookup_join(
        ball_roots,
        min_ids.groupBy("root").agg(F.min("id").alias("component_id")),
        ["root"],
    ).drop("root")


def _group_by_dimension(
    balls: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    return (
        (dim, balls.filter(pc.equal(balls["length"], dim)))
        for dim in balls["length"].unique().to_pylist()
    )


def _fit_forests(
    balls: DataFrame, n_balls: int, config: LinkingConfig
) -> dict[int, Forest]:
    """Fit one forest for each vector dimension found in a sample of the balls."""
    fraction = min(config.sample_size / max(n_balls, 1), 1)
    hashed = balls.select(
        "centre", "length", F.pmod(F.xxhash64("centre"), 1 << 40).alias("lot")
    )
    sample = (
        hashed.filter(F.col("lot") < fraction * (1 << 40))
        .limit(2 * config.sample_size)
        .toArrow()
        .sort_by("lot")
    )
    fit_args = config.distance, config.leaf_size, config.recall, config.seed
    return {
        dim: fit_forest(
            decode_centres(group["centre"]), len(group) / fraction, *fit_args
        )
        for dim, group in _group_by_dimension(sample)
    }


def _compare_in_leaves(balls: DataFrame, config: LinkingConfig) -> DataFrame:
    n_balls = balls.count()
    forests = balls.sparkSession.sparkContext.broadcast(
        _fit_forests(balls, n_balls, config)
    )

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_dimension(batch):
                forest = forests.value.get(dim, Forest())
                row_indices, leaves = forest.route(
                    decode_centres(group["centre"]), group["radius"].to_numpy()
                )
                for start in range(0, len(row_indices), batch.num_rows):
                    batch_slice = slice(start, start + batch.num_rows)
                    yield group.take(row_indices[batch_slice]).append_column(
                        "leaf", pa.array(leaves[batch_slice])
                    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile,
            forests.value.get(tile["length"][0].as_py(), Forest()),
            config.distance,
        )

    routed = balls.mapInArrow(
        route_to_leaves, balls.withColumn("leaf", F.lit(None).cast("long")).schema
    )
    chunk_counts = routed.groupBy("length", "leaf").agg(
        F.ceil(F.count("*") / config.leaf_size).alias("n_chunks")
    )
    routed = (
        LookupTable(chunk_counts.filter("n_chunks > 2"), ["length", "leaf"])
        .join(routed, "left")
        .fillna(1, "n_chunks")
    )
    chunked = routed.withColumn("chunk", F.pmod(F.xxhash64("ball"), "n_chunks"))
    tiled = chunked.withColumn("partner", F.expr("explode(sequence(0, n_chunks - 1))"))
    # A tile id holds its first chunk index in the low 32 bits and the offset to its second chunk in the high 32 bits.
    tiled = tiled.withColumn(
        "tile", F.expr("shiftleft(abs(chunk - partner), 32) + least(chunk, partner)")
    )
    keys = ["length", "leaf", "tile"]
    tiles = repartition_by_keys(
        tiled.drop("n_chunks", "partner"), *keys, n_rows=8 * n_balls
    ).groupBy(*keys)
    return tiles.applyInArrow(compare, _LINK_RESULTS_SCHEMA)


def _compare_tile(tile: pa.Table, forest: Forest, max_distance: float) -> pa.Table:
    """Return link results for the ball pairs within one chunk of a leaf, or across two chunks."""
    centres = decode_centres(tile["centre"])
    radii = tile["radius"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    pair_mask = (
        (chunks[:, None] != chunks)
        if tile["tile"][0].as_py() >> 32
        else ~np.eye(len(tile), dtype=bool)
    )

    # Prefilter in single precision to prune the many balls that are far from all others.
    centres_f32 = centres.astype(np.float32)
    sq_norms = np.square(centres).sum(axis=1)
    pair_mask &= (
        centres_f32 @ centres_f32.T
        >= sq_norms.min()
        - (max_distance + 2 * radii.max()) ** 2 / 2
        - 2e-7 * centres.shape[1]
    )
    indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    pair_mask = pair_mask[np.ix_(indices, indices)]
    centres = centres[indices]
    radii = radii[indices]
    sq_norms = sq_norms[indices]
    for already_compared in _iter_earlier_leaf_members(
        forest, centres, radii, tile["leaf"][0].as_py()
    ):
        pair_mask[np.ix_(already_compared, already_compared)] = False

    excess_distances = (
        np.sqrt(sq_norms[:, None] + sq_norms - 2 * centres @ centres.T) - max_distance
    )
    radius_sums = radii[:, None] + radii
    is_linked = pair_mask & (excess_distances <= -radius_sums)
    left, right = np.nonzero(
        np.triu(pair_mask & (excess_distances <= radius_sums) & ~is_linked)
    )

    ball_ids = tile["ball"].to_numpy()[indices]
    weights = tile["weight"].to_numpy()[indices]
    linked = np.flatnonzero(is_linked.any(axis=1))
    smaller, larger = np.where(
        weights[left] <= weights[right], [left, right], [right, left]
    )
    resolved = _build_link_results(
        ball_ids[linked],
        None,
        (is_linked @ weights)[linked],
        ball_ids[_label_components(is_linked)[linked]],
    )
    return pa.Table.from_batches(
        [resolved, _build_link_results(ball_ids[smaller], None, None, ball_ids[larger])]
    )


def _iter_earlier_leaf_members(
    forest: Forest, centres: np.ndarray, radii: np.ndarray, leaf_id: int
) -> Iterator[np.ndarray]:
    """Yield the ball indices for each leaf with a lower id that contains at least two of these balls."""
    row_indices, leaves = forest.route(centres, radii)
    order = np.argsort(leaves)[: np.count_nonzero(leaves < leaf_id)]
    return (
        row_indices[order[start:end]]
        for start, end in pairwise(run_bounds(leaves[order]))
        if end - start > 1
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its component's lowest index, or -1 if isolated."""
    labels = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _verify_candidate_pairs(
    candidates: DataFrame, balls: DataFrame, threshold: float
) -> DataFrame:
    """Compute exact member links for ball pairs. The higher-weight ball is joined last, so it is shuffled once."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                columns
                for pair in batch.to_struct_array()
                for columns in _find_member_links(pair, threshold)
            ]
            yield _build_link_results(*map(np.concatenate, zip(*results)))

    pairs = candidates.select("ball", "other").join(
        balls.select("ball", "members"), "ball"
    )
    pairs = pairs.join(
        balls.selectExpr("ball AS other", "members AS other_members"), "other"
    )
    return pairs.mapInArrow(count_links, _LINK_RESULTS_SCHEMA)


def _find_member_links(
    pair: pa.StructScalar, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the link result columns for the members of each ball in a pair."""
    sides = (pair["members"].values, pair["other_members"].values)
    ball_ids = (pair["ball"], pair["other"])
    left, right = (to_scaled_matrix(side.field("vector")) for side in sides)
    is_linked = (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
        >= threshold
    )
    for adjacency, other_members, ball, other in (
        (is_linked, sides[1], *ball_ids),
        (is_linked.T, sides[0], *ball_ids[::-1]),
    ):
        link_counts = adjacency @ other_members.field("copies").to_numpy()
        members = np.flatnonzero(link_counts)
        yield np.full(len(members), ball.as_py()), members, link_counts[
            members
        ], np.full(len(members), other.as_py())


def _build_link_results(*columns: np.ndarray | None) -> pa.RecordBatch:
    arrays = [
        pa.nulls(len(columns[0]), pa.int64()) if column is None else column
        for column in columns
    ]
    return pa.record_batch(arrays, ["ball", "member", "gain", "other"])
