"""Train regression and model trees with exact splits and arbitrary depth.

MLlib only evaluates binned thresholds and supports neither linear leaves nor pruning. Here, rows
with identical features are first aggregated into weighted points. Large nodes are split level by
level using distributed cumulative sums over their sorted values. Once a node is small enough, a
single task builds its entire subtree (a "block"), as in PLANET (Panda et al., 2009).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.functions.arrow import to_matrix
from tallyworks.functions.numbers import double_array
from tallyworks.operators.learning.leaves import LeafModel, SplitLimits, SufficientStats
from tallyworks.operators.learning.tree import NODE_SCHEMA, Tree
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ordered import group_max, group_sum, running_sum, scan
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import checkpoint, release_staged, stage

MIN_BLOCK_POINTS = 1_024
TASK_POINTS = 250_000

_DISTRIBUTED_DEPTHS = 2

# Split errors within this tolerance are tied. Ties are broken by feature order, then by lowest threshold.
_TIE_TOLERANCE = 1e-9

# Per-child statistics (L, then R) needed to reassign points after a distributed split.
_SIDES_TYPE = pa.list_(
    pa.struct([("n_points", pa.int64()), ("origin", pa.list_(pa.float64()))])
)
_DISTRIBUTED_NODE_SCHEMA = NODE_SCHEMA.append(pa.field("sides", _SIDES_TYPE))


def grow_tree(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    leaf_model: LeafModel = LeafModel(),
    limits: SplitLimits = SplitLimits(),
    task_points: int = TASK_POINTS,
) -> Tree:
    """Fit a tree by greedily choosing the split with the lowest error.

    Values above the threshold go left (L) and all others go right (R). ``task_points`` is the maximum
    number of points per task. The tree is empty if the root cannot be fitted.
    """
    builder = _TreeBuilder(list(features), leaf_model, limits)
    # Without the checkpoint, the root path would be constant-folded, turning the first join into a nested loop join.
    points = checkpoint(
        _aggregate_by_features(df, features, leaf_model.regressors, target).withColumn(
            "node_path", F.lit("")
        )
    )
    n_dims = len(leaf_model.regressors) + 1
    n_total, *origin = points.selectExpr(
        "count(*)", *(f"coalesce(avg(z[{i}]), 0)" for i in range(n_dims))
    ).first()

    def get_max_block_points(depth: int) -> int:
        # Near the root, distribute even nodes that would fit in one task, so that there are multiple blocks.
        target_size = max(n_total // 3, MIN_BLOCK_POINTS)
        return (
            min(target_size, task_points)
            if depth < _DISTRIBUTED_DEPTHS
            else task_points
        )

    points = points.withColumns(
        {"origin": double_array(origin), "n_points": F.lit(n_total)}
    )
    top_levels = []
    small_node_dfs = []
    staged_dfs = []
    max_node_size = n_total
    while max_node_size > get_max_block_points(len(top_levels)):
        if top_levels:
            is_small = F.col("n_points") <= get_max_block_points(len(top_levels))
            staged_dfs.append(points := stage(points))
            small_node_dfs.append(points.where(is_small))
            points = points.where(~is_small)
        splits = builder.split_shared(
            points, one_task_per_feature=max_node_size <= task_points
        )
        top_levels.append(
            LookupTable(
                splits, ["node_path"], largest=F.max(F.array_max("sides.n_points"))
            )
        )
        points = _assign_to_children(points, top_levels[-1])
        max_node_size = top_levels[-1].totals["largest"] or 0

    points = reduce(DataFrame.unionByName, small_node_dfs, points)
    blocks = repartition_by_keys(
        points.drop("origin", "n_points"), "node_path", n_rows=n_total
    )
    schema = from_arrow_schema(NODE_SCHEMA)
    nodes = blocks.groupBy("node_path").applyInArrow(
        lambda block: builder.grow_block(block), schema
    )
    nodes = reduce(
        DataFrame.union, (level.table.drop("sides") for level in top_levels), nodes
    )
    tree = Tree(checkpoint(nodes), list(features), leaf_model.regressors, top_levels)
    release_staged(*staged_dfs)
    return tree


def _aggregate_by_features(
    df: DataFrame, features: Sequence[str], regressors: Sequence[str], target: str
) -> DataFrame:
    """Return one weighted point per distinct feature vector ``x``, with its regressors and mean target in ``z``."""
    aggregated_df = df.groupBy(*features).agg(
        F.array(*features).cast("array<double>").alias("_x"),
        F.array(*regressors, F.avg(target)).cast("array<double>").alias("_z"),
        F.count("*").cast("double").alias("_n"),
        (F.var_pop(target) * F.count("*")).alias("_scatter"),
        F.min(target).alias("_low"),
        F.max(target).alias("_high"),
    )
    return aggregated_df.drop(*features).toDF("x", "z", "n", "scatter", "low", "high")


def _assign_to_children(points: DataFrame, level: LookupTable) -> DataFrame:
    """Assign the points of each split node to its children, dropping the points of unsplit nodes."""
    split_points = level.join(points).where("feature_no IS NOT NULL")
    routed_points = split_points.withColumn(
        "side", F.expr("int(x[feature_no] <= threshold)")
    )
    child_columns = {
        "node_path": F.expr("node_path || if(side = 0, 'L', 'R')"),
        "origin": F.expr("sides[side].origin"),
        "n_points": F.expr("sides[side].n_points"),
    }
    return routed_points.withColumns(child_columns).select(*points.columns)


@dataclass(frozen=True)
class _TreeBuilder:
    features: list[str]
    leaf: LeafModel
    limits: SplitLimits

    def split_shared(self, points: DataFrame, one_task_per_feature: bool) -> DataFrame:
        """Run a distributed split search and return one row per node, with its best split if one qualifies."""
        centred_exprs = [
            f"(z[{i}] - origin[{i}])" for i in range(len(self.leaf.regressors) + 1)
        ]
        terms = [
            "1D",
            "n",
            *(f"n * {a}" for a in centred_exprs),
            *(f"n * {a} * {b}" for a in centred_exprs for b in centred_exprs),
        ]
        terms[-1] += " + scatter"
        sum_cols = [f"sum_{i}" for i in range(len(terms))]

        feature_values = points.selectExpr(
            "*", "posexplode(x) AS (feature_no, threshold)"
        )
        feature_values = feature_values.groupBy(
            "node_path", "origin", "feature_no", "threshold"
        ).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *(F.expr(f"sum({term}) AS {name}") for term, name in zip(terms, sum_cols)),
        )
        cumulative_stats = scan(
            feature_values,
            ["node_path", "feature_no"],
            ["threshold"],
            small_groups=one_task_per_feature,
            highest=group_max("high"),
            negated_lowest=group_max(-F.col("low")),
            **{f"rest_{name}": running_sum(name) for name in sum_cols},
            **{f"whole_{name}": group_sum(name) for name in sum_cols},
        )
        candidates = cumulative_stats.selectExpr(
            "node_path",
            "origin",
            "feature_no",
            "threshold",
            "highest > -negated_lowest AS varies",
            f"array({', '.join(f'rest_{name}' for name in sum_cols)}) AS rest",
            f"array({', '.join(f'whole_{name}' for name in sum_cols)}) AS whole",
        )
        schema = candidates.withColumn("error", F.lit(None).cast("double")).schema
        candidates_by_node = candidates.mapInArrow(self._shortlist, schema).groupBy(
            "node_path"
        )
        return candidates_by_node.applyInArrow(
            lambda group: self._decide(group),
            from_arrow_schema(_DISTRIBUTED_NODE_SCHEMA),
        )

    def _shortlist(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each batch of candidates and keep those that could still be their node's best split."""
        for batch in batches:
            batch = batch.sort_by(
                [
                    (name, "ascending")
                    for name in ("node_path", "feature_no", "threshold")
                ]
            )
            errors = self.leaf.split_error(*self._sides(batch), self.limits)
            node_offsets = (
                np.flatnonzero(
                    np.diff(batch["node_path"].dictionary_encode().indices.to_numpy())
                )
                + 1
            )
            mask = np.concatenate(
                [
                    _shortlist_min_errors(node_errors)
                    for node_errors in np.split(errors, node_offsets)
                ]
            )
            yield batch.append_column("error", pa.array(errors)).filter(mask)

    def _decide(self, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [("feature_no", "ascending"), ("threshold", "ascending")]
        )
        best = candidates.slice(
            _shortlist_min_errors(candidates["error"].to_numpy()).argmax(), 1
        )
        best_row = best.to_pylist()[0]
        node_stats = SufficientStats.from_sums(
            to_matrix(best["whole"]), to_matrix(best["origin"])
        )
        split = (
            (best_row["error"], best_row["feature_no"], best_row["threshold"])
            if best_row["varies"]
            else None
        )
        node = self._node(
            best_row["node_path"], best_row["node_path"], node_stats, split
        )
        if node and node["feature_no"] is not None:
            sides = [
                {"n_points": int(side.n_points[0]), "origin": side.mean[0]}
                for side in self._sides(best)
            ]
            node |= {"block": None, "sides": sides}
        return pa.Table.from_pylist([node] if node else [], _DISTRIBUTED_NODE_SCHEMA)

    @staticmethod
    def _sides(
        candidates: pa.Table | pa.RecordBatch,
    ) -> tuple[SufficientStats, SufficientStats]:
        right_sums, total_sums, origin = (
            to_matrix(candidates[name]) for name in ("rest", "whole", "origin")
        )
        return SufficientStats.from_sums(
            total_sums - right_sums, origin
        ), SufficientStats.from_sums(right_sums, origin)

    def grow_block(self, points: pa.Table) -> pa.Table:
        """Build the entire subtree rooted at one node in memory."""
        x = to_matrix(points["x"])
        z = to_matrix(points["z"])
        weights, scatter, target_min, target_max = (
            points[name].to_numpy() for name in ("n", "scatter", "low", "high")
        )
        block = points["node_path"][0].as_py()
        nodes, stack = [], [(block, np.arange(len(x)))]
        while stack:
            path, indices = stack.pop()
            terms, origin = _terms(z[indices], weights[indices], scatter[indices])
            can_split = (
                len(indices) > 1
                and target_min[indices].min() < target_max[indices].max()
            )
            split = self._best_split(x[indices], terms, origin) if can_split else None
            node = self._node(
                path,
                block,
                SufficientStats.from_sums(terms.sum(axis=0, keepdims=True), origin),
                split,
            )
            if node is None:
                continue
            nodes.append(node)
            if node["feature_no"] is not None:
                left_mask = x[indices, node["feature_no"]] > node["threshold"]
                stack += [
                    (path + "L", indices[left_mask]),
                    (path + "R", indices[~left_mask]),
                ]
        return pa.Table.from_pylist(nodes, NODE_SCHEMA)

    def _best_split(
        self, x: np.ndarray, terms: np.ndarray, origin: np.ndarray
    ) -> tuple[float, int, float]:
        errors, thresholds = [], []
        for values in x.T:
            order = np.argsort(values)
            values, sorted_terms = values[order], terms[order]
            left = SufficientStats.from_sums(
                np.cumsum(sorted_terms[:0:-1], axis=0)[::-1], origin
            )
            right = SufficientStats.from_sums(
                np.cumsum(sorted_terms[:-1], axis=0), origin
            )
            errors.append(
                np.where(
                    values[:-1] < values[1:],
                    self.leaf.split_error(left, right, self.limits),
                    np.inf,
                )
            )
            thresholds.append(values)
        feature_no, split_index = divmod(
            int(_shortlist_min_errors(np.concatenate(errors)).argmax()), len(x) - 1
        )
        return (
            errors[feature_no][split_index],
            feature_no,
            thresholds[feature_no][split_index],
        )

    def _node(
        self,
        path: str,
        block: str,
        stats: SufficientStats,
        split: tuple[float, int, float] | None,
    ) -> dict | None:
        """Return the node's record, or None if the fit fails. ``split`` is applied only if it satisfies the limits."""
        coefficients = self.leaf.fit(stats)[0]
        if np.isnan(coefficients).any():
            return None
        should_split = split and len(path) < self.limits.max_depth and split[0] < np.inf
        should_split = (
            should_split
            and self.leaf.error(stats)[0] - split[0] >= self.limits.min_gain
        )
        feature_no, threshold = split[1:] if should_split else (None, None)
        return dict(
            zip(
                NODE_SCHEMA.names,
                (
                    path,
                    block,
                    feature_no,
                    threshold,
                    int(stats.n_rows[0]),
                    coefficients,
                ),
            )
        )


def _terms(
    z: np.ndarray, weights: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's contribution to the `SufficientStats` sums, and the weighted mean used to centre them."""
    origin = z[0] + weights @ (z - z[0]) / weights.sum()
    centred = z - origin
    linear = weights[:, None] * centred
    products = (linear[:, :, None] * centred[:, None, :]).reshape(len(z), -1)
    terms = np.column_stack([np.ones(len(z)), weights, linear, products])
    terms[:, -1] += scatter
    return terms, origin


def _shortlist_min_errors(errors: np.ndarray) -> np.ndarray:
    """Return a mask of the errors that tie with the minimum and are lower than all preceding errors.

    ``errors`` must be in tie-break order. The first selected candidate is the local best. The others
    are kept because they could become the global best if another batch has a slightly lower error.
    """
    is_new_min = np.concatenate(
        [[True], errors[1:] < np.minimum.accumulate(errors)[:-1]]
    )
    return is_new_min & (errors <= errors.min() + _TIE_TOLERANCE)
