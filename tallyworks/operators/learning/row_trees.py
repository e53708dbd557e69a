"""Regression trees with a custom leaf model and error function computed from each node's raw rows.

As in `tree_growth`, large nodes are split level by level across all tasks, and the subtree of a small
enough node is grown in a single task. Rows cannot be pre-aggregated, since a leaf model may need each one.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.functions.arrow import to_matrix
from tallyworks.operators.keyed import first_per_key
from tallyworks.operators.learning.leaves import SplitLimits
from tallyworks.operators.learning.median_bounds import TIE_TOLERANCE
from tallyworks.operators.learning.median_splits import shortlist_min_errors
from tallyworks.operators.learning.row_leaves import RowLeaf, SharedLeaf
from tallyworks.operators.learning.tree import NODE_SCHEMA, Tree
from tallyworks.operators.lookup import LookupTable
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import checkpoint, release_staged, stage

TASK_ROWS = 250_000
MIN_DISTRIBUTED_ROWS = 1_024

_NODE_SCHEMA = NODE_SCHEMA.append(pa.field("error", pa.float64()))


def grow_row_tree(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    leaf: RowLeaf,
    limits: SplitLimits = SplitLimits(),
    task_rows: int = TASK_ROWS,
) -> Tree:
    """Grow a tree by greedily choosing the minimum-error split. Each node also records its own ``error``.

    Values above the threshold go left (L), the rest right (R). Errors within `TIE_TOLERANCE` are treated
    as equal, and the same tolerance applies to the minimum gain. Nodes with more than ``task_rows`` rows
    require a `SharedLeaf`, because other models need all of a node's rows in one task.
    """
    x = F.array(*features).cast("array<double>").alias("x")
    y = F.col(target).cast("double").alias("y")
    points = stage(
        df.select(
            F.lit("").alias("node_path"),
            F.monotonically_increasing_id().alias("row_no"),
            x,
            y,
        )
    )
    n_rows = points.count()
    if n_rows > task_rows and not isinstance(leaf, SharedLeaf):
        raise ValueError(
            f"{n_rows} rows are more than task_rows; raise that, or derive the model from SharedLeaf"
        )

    # Use a distributed split for the root even if it fits in one task, so that subtrees can grow in parallel.
    max_local_rows = (
        min(max(n_rows // 3, MIN_DISTRIBUTED_ROWS), task_rows)
        if isinstance(leaf, SharedLeaf)
        else task_rows
    )
    top_levels = []
    subtree_inputs = []
    staged = [points]
    max_node_rows = n_rows
    while max_node_rows > max_local_rows:
        nodes = _choose_best_splits(
            *leaf.shared_splits(points, max(limits.min_rows, 1), max_local_rows), limits
        )
        top_levels.append(LookupTable(nodes, ["node_path"]))
        child_rows = top_levels[-1].join(points).where("feature_no IS NOT NULL")
        child_rows = child_rows.withColumn(
            "node_path", F.expr("node_path || if(x[feature_no] > threshold, 'L', 'R')")
        )
        staged.append(child_rows := stage(child_rows.select(*points.columns)))
        large_node_counts = (
            child_rows.groupBy("node_path").count().where(F.col("count") > task_rows)
        )
        large_nodes = LookupTable(
            large_node_counts, ["node_path"], largest=F.max("count")
        )
        subtree_inputs.append(large_nodes.join(child_rows, "left_anti"))
        points = large_nodes.join(child_rows, "left_semi")
        max_node_rows = large_nodes.totals["largest"] or 0
        max_local_rows = task_rows

    def grow_subtree(block: pa.Table) -> pa.Table:
        return _grow_block(block, leaf, limits)

    blocks = repartition_by_keys(
        reduce(DataFrame.union, subtree_inputs or [points]), "node_path", n_rows=n_rows
    ).groupBy("node_path")
    nodes = blocks.applyInArrow(grow_subtree, from_arrow_schema(_NODE_SCHEMA))
    nodes = checkpoint(
        reduce(DataFrame.union, (level.table for level in top_levels), nodes)
    )
    release_staged(*staged)
    return Tree(nodes, list(features), [], top_levels)


def predict_with_leaves(tree: Tree, leaf: RowLeaf, df: DataFrame) -> DataFrame:
    """Add each row's ``leaf`` and the ``prediction`` from applying `RowLeaf.predict` to that leaf's model."""

    @F.arrow_udf("double")
    def predict(coefficients: pa.Array, x: pa.Array) -> pa.Array:
        return pa.array(
            leaf.predict(to_matrix(coefficients), to_matrix(x)), pa.float64()
        )

    x = F.array(*(F.col("row")[name] for name in tree.features)).cast("array<double>")
    return tree.reach_leaves(df).select(
        "row.*", "leaf", predict("coefficients", x).alias("prediction")
    )


def _choose_best_splits(
    nodes: DataFrame, candidates: DataFrame, limits: SplitLimits
) -> DataFrame:
    """Return the nodes of a distributed level, each with its best split if that meets the gain and depth limits."""
    with_min_error = candidates.withColumn(
        "least", F.min("split_error").over(Window.partitionBy("node_path"))
    )
    best_splits = first_per_key(
        with_min_error.where(f"split_error <= least + {TIE_TOLERANCE}"),
        ["node_path"],
        "feature_no",
        "threshold",
    )
    meets_min_gain = (
        F.col("error") - F.col("split_error") >= limits.min_gain - TIE_TOLERANCE
    )
    should_split = F.coalesce(
        meets_min_gain & (F.length("node_path") < limits.max_depth), F.lit(False)
    )
    split_columns = {
        name: F.when(should_split, F.col(name)) for name in ("feature_no", "threshold")
    }
    nodes_with_splits = nodes.join(best_splits, "node_path", "left").withColumns(
        split_columns | {"block": F.when(~should_split, F.col("node_path"))}
    )
    return nodes_with_splits.select(*_NODE_SCHEMA.names)


def _grow_block(points: pa.Table, leaf: RowLeaf, limits: SplitLimits) -> pa.Table:
    root_path = points["node_path"][0].as_py()
    nodes = []
    x = to_matrix(points["x"])
    y = points["y"].to_numpy()
    # Sort so that custom leaf models receive rows in a deterministic order, independent of the shuffle.
    order = np.lexsort((y, *x.T))
    stack = [(root_path, x[order], y[order])]
    while stack:
        path, x, y = stack.pop()
        node = {
            "node_path": path,
            "block": root_path,
            "n_rows": len(y),
            "error": leaf.error(x, y),
        }
        split = (
            _best_split(x, y, leaf, max(limits.min_rows, 1))
            if len(path) < limits.max_depth
            else None
        )
        if split and node["error"] - split[0] >= limits.min_gain - TIE_TOLERANCE:
            _, node["feature_no"], node["threshold"] = split
            left_mask = x[:, node["feature_no"]] > node["threshold"]
            stack += [
                (path + "L", x[left_mask], y[left_mask]),
                (path + "R", x[~left_mask], y[~left_mask]),
            ]
        nodes.append(node | {"coefficients": leaf.fit(x, y)})
    return pa.Table.from_pylist(nodes, _NODE_SCHEMA)


def _best_split(
    x: np.ndarray, y: np.ndarray, leaf: RowLeaf, min_rows: int
) -> tuple[float, int, float] | None:
    """Return the best valid split as (error, feature number, threshold), or None if there is none."""
    splits = leaf.candidate_splits(x, y, min_rows)
    return splits[shortlist_min_errors(np.array(splits)[:, 0])[0]] if splits else None
