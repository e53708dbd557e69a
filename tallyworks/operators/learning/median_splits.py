"""Compute the absolute error of a node's splits from running medians, using any number of tasks per node.

A node's rows are partitioned into equal-sized slices by each feature, and into bands by the target.
As a split moves through one slice, the rank of the median on either side shifts by at most half a slice.
Of the rows before and after a slice, its task therefore needs only the few bands around their medians. All
other rows stay on one side of the median throughout, so only their count and sum are needed.

Only features that `median_bounds` cannot prune are sliced. A non-root node that is no larger than the input
of a slice task is not sliced at all: each of its features is processed by a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.learning.median_bounds import (
    TIE_TOLERANCE,
    find_candidate_cuts,
    find_candidate_features,
)
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ordered import group_sum, running_count, scan
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import checkpoint, release_staged, stage

_SLICES_PER_TASK = 7
_MIN_BOUNDED_ROWS = 256
_BATCH_VALUES = 65_536

_NODE_FEATURE_KEYS = ["node_path", "feature_no"]
_SLICE_KEYS = [*_NODE_FEATURE_KEYS, "slice"]
_CANDIDATE_SCHEMA = (
    "node_path string, feature_no int, threshold double, split_error double"
)
_SEARCH_RESULT_SCHEMA = """node_path string, feature_no int, n_rows long, coefficients array<double>, error double,
    threshold array<double>, split_error array<double>"""


def running_order_statistics(
    values: np.ndarray, sizes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value at zero-based rank ``ranks[i]`` in ``values[:sizes[i]]`` and the sum of lower-ranked values."""
    order = np.argsort(values, kind="stable")
    return _range_order_statistics(
        values[order], np.argsort(order), np.array([np.zeros_like(sizes), sizes]), ranks
    )


def _range_order_statistics(
    sorted_values: np.ndarray, codes: np.ndarray, ranges: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `running_order_statistics`, but over ``sorted_values[codes][ranges[0, i]:ranges[1, i]]``.

    All queries traverse a wavelet matrix together, one bit of the codes at a time.
    """
    sums_below = np.zeros(len(ranks))
    n_low = np.zeros(len(codes) + 1, int)
    low_sums = np.zeros(len(codes) + 1)
    for bit in reversed(range((len(sorted_values) - 1).bit_length())):
        is_low = codes & 1 << bit == 0
        low_codes = codes.compress(is_low)
        is_low.cumsum(out=n_low[1:])
        sorted_values.take(low_codes).cumsum(out=low_sums[1 : len(low_codes) + 1])
        low_ranges = n_low.take(ranges)
        sums = low_sums.take(low_ranges)
        in_high_half = ranks >= (n_lower := low_ranges[1] - low_ranges[0])
        ranks = ranks - n_lower * in_high_half
        sums_below = sums_below + (sums[1] - sums[0]) * in_high_half
        ranges = np.where(
            in_high_half, len(low_codes) + ranges - low_ranges, low_ranges
        )
        codes = np.concatenate([low_codes, codes.compress(~is_low)])
    return sorted_values[codes[ranges[0]]], sums_below


def absolute_errors(
    values: np.ndarray, sizes: np.ndarray, far_rows: int = 0, far_sum: float = 0
) -> np.ndarray:
    """Return the sum of absolute deviations from the median for each prefix ``values[:sizes[i]]``.

    Additional values that lie above or below all of these medians can be included as aggregates: ``far_rows``
    and ``far_sum`` are the count and sum of the values above, minus the count and sum of the values below.
    """
    ranks = (sizes + far_rows - 1) // 2
    medians, sums_below = running_order_statistics(values, sizes, ranks)
    return (
        np.cumsum(values)[sizes - 1]
        + far_sum
        - 2 * sums_below
        - (sizes + far_rows - 2 * ranks) * medians
    )


def shortlist_min_errors(errors: np.ndarray) -> np.ndarray:
    """Return the indices of errors that tie with the minimum and are lower than all preceding errors.

    Ties are within ``TIE_TOLERANCE``. The first index is the one to select.
    """
    is_new_min = errors < np.minimum.accumulate(np.append(np.inf, errors))[:-1]
    return np.flatnonzero(
        is_new_min & (errors <= errors.min(initial=np.inf) + TIE_TOLERANCE)
    )


def find_median_splits(
    x: np.ndarray, y: np.ndarray, min_rows: int
) -> list[tuple[float, int, float]]:
    """Implement `RowLeaf.candidate_splits` for medians, ranking the targets once for all features and both sides."""
    n_rows, order = len(y), y.argsort()
    sorted_y = y[order] - y[order[n_rows // 2]]
    columns = x.take(order, axis=0).T.copy()
    ranks = columns.argsort(axis=1)
    columns.sort(axis=1)
    is_cut = columns[:, :-1] < columns[:, 1:]
    is_cut[:, : min_rows - 1] = is_cut[:, max(n_rows - min_rows, 0) :] = False
    if n_rows >= _MIN_BOUNDED_ROWS:
        is_cut = find_candidate_cuts(sorted_y, ranks, is_cut, min_rows)

    splits = []
    features = np.flatnonzero(is_cut.any(axis=1))
    batch_size = max(_BATCH_VALUES // n_rows, 1)
    for batch in (
        features[i : i + batch_size] for i in range(0, len(features), batch_size)
    ):
        feature_idx, row_idx = is_cut[batch].nonzero()
        codes = ranks[batch].ravel()
        start = feature_idx * n_rows
        cut = feature_idx * n_rows + row_idx + 1
        ranges = np.array([[start, cut], [cut, start + n_rows]]).reshape(2, -1)
        sizes = ranges[1] - ranges[0]
        sums = np.append(0, sorted_y[codes].cumsum())[ranges]
        medians, sums_below = _range_order_statistics(
            sorted_y, codes, ranges, (sizes - 1) // 2
        )
        errors = (
            (sums[1] - sums[0] - 2 * sums_below - (2 - sizes % 2) * medians)
            .reshape(2, -1)
            .sum(axis=0)
        )
        errors = np.fmin(errors, np.inf)
        splits += [
            (
                errors[i],
                int(batch[feature_idx[i]]),
                columns[batch[feature_idx[i]], row_idx[i]],
            )
            for i in shortlist_min_errors(errors)
        ]
    return splits


def find_median_splits_distributed(
    rows: DataFrame, min_rows: int, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Implement `SharedLeaf.shared_splits` for medians. Each task gets at most about ``7 * slice_rows`` rows."""
    is_sliced = F.expr(
        f"node_path = '' OR count(*) > {_SLICES_PER_TASK * slice_rows} AS is_sliced"
    )
    sizes = LookupTable(
        rows.groupBy("node_path").agg(is_sliced),
        ["node_path"],
        n_sliced=F.count_if("is_sliced"),
    )
    if sizes.totals["n_sliced"] == sizes.n_rows:
        return _find_splits_by_slice(rows, min_rows, slice_rows)
    if not sizes.totals["n_sliced"]:
        return _find_splits_by_feature(rows, min_rows)
    flagged = sizes.join(rows)
    sliced = _find_splits_by_slice(
        flagged.filter("is_sliced").drop("is_sliced"), min_rows, slice_rows
    )
    return tuple(
        map(
            DataFrame.unionByName,
            sliced,
            _find_splits_by_feature(flagged.filter("NOT is_sliced"), min_rows),
        )
    )


def _find_splits_by_feature(
    rows: DataFrame, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    def search_feature(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        x = group["x"].to_numpy()
        y = group["y"].to_numpy()
        median = np.median(y)
        splits = find_median_splits(x[:, None], y, min_rows)
        errors, _, thresholds = np.array(splits, float).reshape(-1, 3).T
        node = {
            "n_rows": [len(y)],
            "coefficients": [[median]],
            "error": [np.abs(np.sort(y) - median).sum()],
        }
        candidates = {"threshold": [thresholds], "split_error": [errors]}
        return pa.table(
            {name: pa.repeat(value, 1) for name, value in zip(_NODE_FEATURE_KEYS, key)}
            | node
            | candidates
        )

    exploded = rows.selectExpr("node_path", "y", "posexplode(x) AS (feature_no, x)")
    results = checkpoint(
        repartition_by_keys(exploded, *_NODE_FEATURE_KEYS)
        .groupBy(*_NODE_FEATURE_KEYS)
        .applyInArrow(search_feature, _SEARCH_RESULT_SCHEMA)
    )
    nodes = results.filter("feature_no = 0").select(
        "node_path", "n_rows", "coefficients", "error"
    )
    return nodes, results.selectExpr(
        *_NODE_FEATURE_KEYS, "inline(arrays_zip(threshold, split_error))"
    )


def _find_splits_by_slice(
    rows: DataFrame, min_rows: int, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    aggregates = {
        "rank": running_count(),
        "n_rows": group_sum(F.lit(1)),
        "total": group_sum("y"),
    }
    by_target = scan(rows, ["node_path"], ["y", "row_no"], **aggregates)
    by_target = stage(
        by_target.selectExpr(
            "*", "y - total / n_rows AS value", f"(rank - 1) div {slice_rows} AS band"
        )
    )
    nodes = by_target.groupBy("node_path", "n_rows").agg(
        F.expr(
            "array(avg(y) FILTER (WHERE abs(2 * rank - n_rows - 1) <= 1)) AS coefficients"
        ),
        F.expr(
            "if(min(y) < max(y), sum(sign(2 * rank - n_rows - 1) * value), 0) AS error"
        ),
    )

    candidate_features = F.broadcast(
        checkpoint(find_candidate_features(by_target, min_rows))
    )
    exploded = by_target.join(candidate_features, "node_path").withColumn(
        "feature_no", F.explode("contenders")
    )
    exploded = exploded.selectExpr(
        *_NODE_FEATURE_KEYS, "n_rows", "rank", "band", "value", "x[feature_no] AS x"
    )
    by_feature = scan(
        exploded, _NODE_FEATURE_KEYS, ["x", "rank"], place=running_count()
    ).drop("rank")
    by_feature = stage(
        by_feature.withColumn("slice", F.expr(f"(place - 1) div {slice_rows}"))
    )
    bands = stage(_summarize_bands_outside_slices(by_feature, slice_rows))

    slice_inputs = by_feature.selectExpr(
        *_SLICE_KEYS, "'own' AS role", "value", "x", "place", "n_rows"
    )
    first_rows = by_feature.filter(f"slice > 0 AND (place - 1) % {slice_rows} = 0")
    next_rows = first_rows.selectExpr(
        *_NODE_FEATURE_KEYS, "slice - 1 AS slice", "'next' AS role", "x"
    )
    near = by_feature.withColumnRenamed("slice", "home").join(
        bands.filter("side = 0"), [*_NODE_FEATURE_KEYS, "band"]
    )
    near = near.filter("if(role = 'before', home < slice, home > slice)").select(
        *_SLICE_KEYS, "role", "value"
    )
    far_totals = bands.groupBy(*_SLICE_KEYS, F.expr("'far ' || role AS role"))
    far_totals = far_totals.agg(
        F.expr("sum(side * band_rows) AS n_rows"),
        F.expr("sum(side * band_sum) AS value"),
    )
    for part in (next_rows, near, far_totals):
        slice_inputs = slice_inputs.unionByName(part, allowMissingColumns=True)

    def search_slice(group: pa.Table) -> pa.Table:
        return _find_slice_candidates(group, min_rows)

    results = checkpoint(nodes), checkpoint(
        repartition_by_keys(slice_inputs, *_SLICE_KEYS)
        .groupBy(*_SLICE_KEYS)
        .applyInArrow(search_slice, _CANDIDATE_SCHEMA)
    )
    release_staged(by_target, by_feature, bands)
    return results


def _summarize_bands_outside_slices(
    by_feature: DataFrame, slice_rows: int
) -> DataFrame:
    """Compute ``band_rows``, ``band_sum`` and ``side`` per band for the rows 'before' and 'after' each slice.

    ``role`` distinguishes the two sets of rows. ``side`` is -1 or 1 if the band stays below or above the
    median whichever rows of the slice are added, and 0 otherwise.
    """
    keys = [*_NODE_FEATURE_KEYS, "band"]
    totals = by_feature.groupBy(*keys, "slice").agg(
        F.count("*").alias("n"), F.sum("value").alias("sum")
    )
    slices = f"explode(sequence(0, (n_rows - 1) div {slice_rows})) AS slice"
    grid = by_feature.select(*keys, "n_rows").distinct().selectExpr(*keys, slices)
    grid = grid.join(totals, [*keys, "slice"], "left").fillna(0)

    def with_window_sums(
        df: DataFrame, partition_cols: list[str], order_col: str, *names: str
    ) -> DataFrame:
        running_window = Window.partitionBy(*partition_cols).orderBy(order_col)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        frames = {"upto": running_window, "all": full_window}
        return df.withColumns(
            {
                f"{name}_{suffix}": F.sum(name).over(frames[suffix])
                for name in names
                for suffix in frames
            }
        )

    band_totals = with_window_sums(grid, keys, "slice", "n", "sum").selectExpr(
        *keys,
        "slice",
        """stack(2, 'before', n_upto - n, sum_upto - sum, 'after', n_all - n_upto, sum_all - sum_upto)
            AS (role, band_rows, band_sum)""",
    )
    side = f"""CASE WHEN 2 * band_rows_upto < band_rows_all - {slice_rows + 2} THEN -1
        WHEN 2 * (band_rows_upto - band_rows) > band_rows_all + {slice_rows + 2} THEN 1 ELSE 0 END AS side"""
    ranked = with_window_sums(
        band_totals.filter("band_rows > 0"), [*_SLICE_KEYS, "role"], "band", "band_rows"
    )
    return ranked.selectExpr(*band_totals.columns, side)


def _find_slice_candidates(group: pa.Table, min_rows: int) -> pa.Table:
    """Evaluate the valid splits after the rows of one slice and return those that could be the node's best."""

    def filter_by_role(role: str) -> pa.Table:
        return group.filter(pc.equal(group["role"], role))

    own_rows = filter_by_role("own").sort_by("place")
    x, values, positions, n_rows = (
        own_rows[name].to_numpy() for name in ("x", "value", "place", "n_rows")
    )
    is_boundary = (
        x
        < np.concatenate([x[1:], filter_by_role("next")["x"].to_numpy(), x[-1:]])[
            : len(x)
        ]
    )
    cuts = (
        np.flatnonzero(
            is_boundary & (np.minimum(positions, n_rows - positions) >= min_rows)
        )
        + 1
    )

    errors = np.zeros(len(cuts))
    for role, added, n_added in (
        ("before", values, cuts),
        ("after", values[::-1], len(values) - cuts),
    ):
        near_values, far_totals = filter_by_role(role)[
            "value"
        ].to_numpy(), filter_by_role(f"far {role}")
        totals = (sum(far_totals[name].to_pylist()) for name in ("n_rows", "value"))
        errors += absolute_errors(
            np.concatenate([near_values, added]), len(near_values) + n_added, *totals
        )
    best = shortlist_min_errors(errors)
    candidates = (
        own_rows.take(cuts[best] - 1)
        .select([*_NODE_FEATURE_KEYS, "x"])
        .rename_columns([*_NODE_FEATURE_KEYS, "threshold"])
    )
    return candidates.append_column("split_error", pa.array(errors[best]))
