"""Prediction and pruning for a fitted regression tree, stored as a DataFrame because its size scales with the data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import to_matrix
from tallyworks.operators.blocks import cogroup_in_blocks
from tallyworks.operators.lookup import LookupTable
from tallyworks.workspace import checkpoint

# ``block`` is the root path of the bounded-size subtree containing the node. It is null for the
# top-level splits above all blocks. ``coefficients`` holds the intercept and slopes fitted at the node.
NODE_SCHEMA = pa.schema(
    {
        "node_path": pa.string(),
        "block": pa.string(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "n_rows": pa.int64(),
        "coefficients": pa.list_(pa.float64()),
    }
)

_PREDICTION_BLOCK_ROWS = 500_000
_MIN_PRUNING_GAIN = 1e-12


@dataclass(frozen=True)
class Tree:
    """A fitted regression tree.

    ``nodes`` follows `NODE_SCHEMA`. ``crown`` duplicates the nodes above the blocks as one lookup table per depth.
    """

    nodes: DataFrame
    features: list[str]
    regressors: list[str]
    crown: list[LookupTable]

    def describe(self) -> DataFrame:
        """Return the nodes with their split ``feature`` name. Feature and threshold are null for leaves."""
        return self.nodes.withColumn(
            "feature", F.get(F.lit(self.features), "feature_no")
        ).drop("block", "feature_no")

    def forecast(self, rows: DataFrame) -> DataFrame:
        """Add the ``leaf`` path and ``prediction`` to each row. An empty tree returns no rows."""
        slope_terms = "".join(
            f" + coefficients[{i}] * row.`{name}`"
            for i, name in enumerate(self.regressors, 1)
        )
        return self.reach_leaves(rows).selectExpr(
            "row.*", "leaf", f"coefficients[0]{slope_terms} AS prediction"
        )

    def reach_leaves(self, rows: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct with its ``leaf`` path and that leaf's ``coefficients``."""
        x = F.array(*self.features).cast("array<double>")
        routed_df = rows.select(
            F.struct("*").alias("row"), x.alias("x"), F.lit("").alias("node_path")
        )
        next_path_expr = "node_path || CASE WHEN x[feature_no] > threshold THEN 'L' WHEN feature_no >= 0 THEN 'R' ELSE '' END"
        for level in self.crown:
            routed_df = level.join(routed_df, "left").selectExpr(
                "row", "x", f"{next_path_expr} AS node_path"
            )

        schema = routed_df.selectExpr(
            "row", "node_path AS leaf", "x AS coefficients"
        ).schema.toNullable()
        routed_df = routed_df.withColumnRenamed("node_path", "block")
        return cogroup_in_blocks(
            routed_df,
            self.nodes,
            "block",
            _traverse_block,
            schema,
            _PREDICTION_BLOCK_ROWS,
        )

    def pruned(self, holdout_df: DataFrame, target: str) -> DataFrame:
        """Apply bottom-up reduced-error pruning to a mean-leaf tree and return the remaining nodes.

        Sibling leaves are merged into one that predicts their unweighted average if this reduces the
        holdout error, or if no holdout rows reach them. ``prediction`` is null for internal nodes.
        """
        if self.regressors:
            raise ValueError("only trees with mean leaves can be pruned")
        holdout_stats = self.forecast(holdout_df).groupBy(
            F.col("leaf").alias("node_path")
        )
        holdout_stats = holdout_stats.agg(
            F.count("*").alias("n_held_out"), F.sum(target).alias("held_out_sum")
        )
        nodes = self.nodes.join(holdout_stats, "node_path", "left").selectExpr(
            "node_path",
            "block",
            "feature_no",
            "threshold",
            "if(feature_no IS NULL, coefficients[0], NULL) AS prediction",
            "coalesce(n_held_out, 0) AS n_held_out",
            "coalesce(double(held_out_sum), 0) AS held_out_sum",
        )

        def prune_groups(df: DataFrame, group_expr: str) -> DataFrame:
            keyed_df = df.selectExpr("*", f"{group_expr} AS family").filter(
                "family IS NOT NULL"
            )
            pruned_df = keyed_df.groupBy("family").applyInArrow(
                _prune_subtree, df.schema.toNullable()
            )
            return pruned_df.union(df.filter(f"({group_expr}) IS NULL"))

        nodes = prune_groups(checkpoint(nodes), "block")
        if self.crown:
            nodes = checkpoint(nodes)
            is_top = F.expr("block IS NULL OR block = node_path")
            top_nodes = nodes.filter(is_top)
            for depth in reversed(range(len(self.crown))):
                subtree_expr = f"if(length(node_path) IN ({depth}, {depth + 1}), left(node_path, {depth}), NULL)"
                top_nodes = checkpoint(prune_groups(top_nodes, subtree_expr))
            nodes = top_nodes.union(nodes.filter(~is_top))
        feature = F.get(F.lit(self.features), "feature_no")
        return nodes.select(
            "node_path",
            feature.alias("feature"),
            "threshold",
            "prediction",
            "n_held_out",
        )


def _traverse_block(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """Route all rows to their leaves in one block using a vectorized traversal."""
    path_to_index = {path: i for i, path in enumerate(nodes["node_path"].to_pylist())}
    left, right = (
        np.array([path_to_index.get(path + side, -1) for path in path_to_index])
        for side in "LR"
    )
    feature_no = nodes["feature_no"].fill_null(-1).to_numpy()
    threshold = nodes["threshold"].to_numpy()
    x = to_matrix(rows["x"])
    node_indices = np.full(len(x), path_to_index[rows["block"][0].as_py()])
    active = np.arange(len(x))
    while len(active := active[feature_no[node_indices[active]] >= 0]):
        current = node_indices[active]
        node_indices[active] = np.where(
            x[active, feature_no[current]] > threshold[current],
            left[current],
            right[current],
        )
    leaves = nodes.take(node_indices)
    return pa.table(
        {
            "row": rows["row"],
            "leaf": leaves["node_path"],
            "coefficients": leaves["coefficients"],
        }
    )


def _prune_subtree(family: pa.Table) -> pa.Table:
    """Prune a connected group of nodes, assuming all nodes below it have already been pruned."""
    family = family.drop_columns(["family"])
    nodes = {node["node_path"]: node for node in family.to_pylist()}
    for path in sorted(nodes, key=len, reverse=True):
        if path + "L" not in nodes:
            continue
        parent, children = nodes[path], [nodes[path + "L"], nodes[path + "R"]]
        for stat in ("n_held_out", "held_out_sum"):
            parent[stat] = sum(child[stat] for child in children)
        if any(child["prediction"] is None for child in children):
            continue
        merged_prediction = sum(child["prediction"] for child in children) / 2
        gain = sum(
            _holdout_error_reduction(merged_prediction, child) for child in children
        )
        if not parent["n_held_out"] or gain > _MIN_PRUNING_GAIN:
            parent.update(feature_no=None, threshold=None, prediction=merged_prediction)
            del nodes[path + "L"], nodes[path + "R"]
    return pa.Table.from_pylist(list(nodes.values()), family.schema)


def _holdout_error_reduction(new_prediction: float, leaf: dict) -> float:
    """Return the reduction in a leaf's holdout squared error from switching to ``new_prediction``."""
    prediction = leaf["prediction"]
    return (new_prediction - prediction) * (
        2 * leaf["held_out_sum"] - leaf["n_held_out"] * (new_prediction + prediction)
    )
