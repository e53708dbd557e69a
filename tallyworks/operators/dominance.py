"""Probabilities that a draw from one histogram is less than, equal to or greater than a draw from another."""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.distribution import Distribution
from tallyworks.operators.ordered import group_sum, running_count, scan
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import checkpoint

TILE_ROWS = 8_192

_COMPARISON_OUTCOMES = ("less", "equal", "greater")


def compare_members(counts: Distribution, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Compute ``p_less``, ``p_equal`` and ``p_greater`` for each member pair in a group, ``first`` < ``second``.

    ``counts`` is keyed by (group, member). Comparisons use each member's cumulative weights, which
    avoids a cross join of the values. Results are additive over slices of the two histograms, so
    each group is split into tiles of ``tile_rows`` histogram rows. A task holds two tiles at a time,
    regardless of the number of members per group or values per member.
    """
    group, member = counts.keys
    table = counts.table.selectExpr(
        f"`{group}` AS team",
        f"`{member}` AS member",
        "double(x) AS x",
        "double(w) AS w",
    )
    numbered = scan(
        table,
        ["team"],
        ["member", "x"],
        place=running_count(),
        places=group_sum(F.lit(1)),
    )
    tiles = checkpoint(
        numbered.groupBy("team", F.expr(f"(place - 1) div {tile_rows} AS tile")).agg(
            F.expr(f"(max(places) - 1) div {tile_rows} AS last_tile"),
            F.min("member").alias("opened_by"),
            F.expr("collect_list((member, x, w)) AS entries"),
        )
    )
    # Of the tiles starting with the same member, only the last can hold later members, so skip pairs among the rest.
    tile_ranges = tiles.groupBy("team", "opened_by").agg(
        F.min("tile"), F.max("tile"), F.max("last_tile")
    )
    tile_pairs = (
        tile_ranges.toDF("team", "opened_by", "first_own", "last_own", "last_tile")
        .withColumn("tile", F.expr("explode(sequence(first_own, last_own))"))
        .selectExpr("team", "tile", "explode(sequence(last_own, last_tile)) AS partner")
    )
    tile_entries = tiles.select("team", "tile", "entries")
    joined = repartition_by_keys(tile_pairs, "team", "tile").join(
        tile_entries, ["team", "tile"]
    )
    joined = joined.join(
        tile_entries.toDF("team", "partner", "partner_entries"), ["team", "partner"]
    )

    pair_exprs = ("team", "member AS first", "member AS second")
    schema = table.selectExpr(
        *pair_exprs, *(f"w AS {outcome}" for outcome in _COMPARISON_OUTCOMES)
    ).schema
    weights = joined.select("team", "entries", "partner_entries").mapInArrow(
        _compare_tiles, schema
    )
    return weights.groupBy(F.col("team").alias(group), "first", "second").agg(
        *(
            F.expr(f"sum({outcome}) / sum(less + equal + greater) AS p_{outcome}")
            for outcome in _COMPARISON_OUTCOMES
        )
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            result
            for group, *tiles in zip(*batch.columns)
            for result in _compare_tile_pair(group, *tiles)
        ]
        if results:
            yield from pa.Table.from_batches(results).combine_chunks().to_batches()


def _compare_tile_pair(
    group: pa.Scalar, left: pa.ListScalar, right: pa.ListScalar
) -> Iterator[pa.RecordBatch]:
    """Compare each member of the left tile with every member of the right tile that sorts after it."""
    left_members, starts, x, w = _unpack_tile(left.values)
    right_members, right_starts, right_x, right_w = _unpack_tile(right.values)
    right_ids = right_members.to_pylist()
    for member, start, end in zip(left_members, starts, [*starts[1:], len(x)]):
        n_skipped = bisect_right(right_ids, member.as_py())
        if n_skipped == len(right_ids):
            return
        offset = right_starts[n_skipped]
        cum_w = np.concatenate([[0.0], np.cumsum(w[start:end])])
        below, up_to = (
            cum_w[np.searchsorted(x[start:end], right_x[offset:], side)]
            for side in ("left", "right")
        )
        outcome_weights = (
            np.stack([below, up_to - below, cum_w[-1] - up_to]) * right_w[offset:]
        )
        totals = np.add.reduceat(
            outcome_weights, right_starts[n_skipped:] - offset, axis=1
        )
        key_arrays = [
            pa.repeat(group, totals.shape[1]),
            pa.repeat(member, totals.shape[1]),
            right_members[n_skipped:],
        ]
        yield pa.record_batch(
            [*key_arrays, *totals],
            names=["team", "first", "second", *_COMPARISON_OUTCOMES],
        )


def _unpack_tile(
    entries: pa.StructArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sort a tile and return its distinct members, their start offsets, and the values and weights."""
    members, x, w = entries.sort().flatten()
    encoded = members.dictionary_encode()
    starts = np.flatnonzero(np.diff(encoded.indices.to_numpy(), prepend=-1))
    return encoded.dictionary, starts, x.to_numpy(), w.to_numpy()
