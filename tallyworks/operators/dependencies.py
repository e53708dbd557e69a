"""Longest paths and reachability in dependency graphs."""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import checkpoint, release_staged, stage

MAX_TASK_EDGES = 500_000

# Path lengths around a cycle double on every iteration; this cap prevents overflow.
_INFINITE_LEVEL = 2**40


def compute_dependency_levels(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each node's ``level``: 1 for a root, otherwise its highest parent level plus one.

    ``edges`` has the columns (graph, node, parent). A null parent only declares its node, and
    every parent must be declared. The level is null for nodes in or downstream of a cycle.
    Edges are counted first: graphs within ``max_task_edges`` are traversed in a single task, while
    larger ones use distributed pointer jumping so that no task holds the whole graph.
    """
    edges = checkpoint(edges.select("graph", "node", "parent"))
    large = LookupTable(
        edges.groupBy("graph").count().filter(F.col("count") > max_task_edges),
        ["graph"],
    )
    small = large.join(edges, "left_anti") if large.n_rows else edges
    schema = edges.select(
        "graph", "node", F.lit(None).cast("long").alias("level")
    ).schema
    levels = (
        repartition_by_keys(small, "graph")
        .groupBy("graph")
        .applyInArrow(_compute_levels_locally, schema)
    )
    return (
        levels.union(_compute_levels_by_pointer_jumping(large.join(edges, "left_semi")))
        if large.n_rows
        else levels
    )


def with_dependants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct input ``node`` values and all their transitive dependants. Cycles are supported.

    A null ``parent`` marks a node as reached. Each iteration marks the children of reached nodes and
    lets the remaining edges skip any parent with a single outgoing edge, halving the length of a chain.
    """
    paths = stage(
        edges.select("node", "parent")
        .union(nodes.select("node", F.lit(None)))
        .distinct()
    )
    n_reached = 0
    while True:
        outgoing = paths.groupBy("node").agg(
            F.expr("bool_or(parent IS NULL) AS arrived"), F.max("parent"), F.count("*")
        )
        skippable = outgoing.toDF("parent", "arrived", "next", "n_ways").filter(
            "arrived OR n_ways = 1"
        )
        skippable = LookupTable(skippable, ["parent"], n_arrived=F.count_if("arrived"))
        if skippable.totals["n_arrived"] == n_reached:
            release_staged(paths)
            return skippable.table.filter("arrived").selectExpr("parent AS node")
        n_reached = skippable.totals["n_arrived"]
        parent_expr = "CASE arrived WHEN true THEN NULL WHEN false THEN next ELSE parent END AS parent"
        next_paths = stage(
            skippable.join(paths, "left").selectExpr("node", parent_expr).distinct()
        )
        release_staged(paths)
        paths = next_paths


def _compute_levels_locally(edges: pa.Table) -> pa.Table:
    """Compute the levels of one graph in memory by topological sort (Kahn's algorithm)."""
    in_degree = defaultdict(int)
    children = defaultdict(list)
    for node, parent in zip(edges["node"].to_pylist(), edges["parent"].to_pylist()):
        in_degree[node] += parent is not None
        children[parent].append(node)

    queue = [node for node, count in in_degree.items() if not count]
    levels = dict.fromkeys(queue, 1)
    for node in queue:
        for child in children[node]:
            in_degree[child] -= 1
            if not in_degree[child]:
                levels[child] = levels[node] + 1
                queue.append(child)
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(in_degree)),
            "node": pa.array(list(in_degree), edges["node"].type),
            "level": pa.array(map(levels.get, in_degree), pa.int64()),
        }
    )


def _compute_levels_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Compute levels by distributed pointer jumping.

    Each row is a lower bound on its node's level: the parent's level plus ``steps``, or just ``steps``
    if the parent is null. Each iteration replaces every parent that has at most one unresolved dependency
    with that parent's own bounds. Rows never fan out, and chains halve in length on each iteration.
    A resolved node is removed from the working set once no other node depends on it.
    """
    bounds = edges.withColumn("steps", F.lit(1).cast("long"))
    finished, n_resolved = [], 0
    while True:
        nodes = bounds.groupBy("graph", "node").agg(
            F.count("parent").alias("n_waiting"),
            F.max("parent").alias("next"),
            F.expr("max(steps) FILTER (WHERE parent IS NOT NULL) AS next_steps"),
            F.expr("max(steps) FILTER (WHERE parent IS NULL) AS at_least"),
        )
        skippable = LookupTable(
            nodes.filter("n_waiting <= 1").withColumnRenamed("node", "parent"),
            ["graph", "parent"],
            n_settled=F.expr("count_if(n_waiting = 0)"),
        )
        # Any acyclic subgraph resolves at least one more node per iteration, so stop when none does.
        if skippable.totals["n_settled"] == n_resolved:
            remaining = nodes.selectExpr(
                "graph", "node", "if(n_waiting = 0, at_least, NULL) AS level"
            )
            return reduce(DataFrame.union, finished, remaining)
        active_parents = bounds.select("graph", "parent").distinct()
        resolved_leaves = skippable.table.filter("n_waiting = 0").join(
            active_parents, ["graph", "parent"], "left_anti"
        )
        finished.append(
            stage(resolved_leaves.selectExpr("graph", "parent AS node", "at_least"))
        )
        n_resolved = skippable.totals["n_settled"] - finished[-1].count()

        active_bounds = bounds.join(finished[-1], ["graph", "node"], "left_anti")
        propagated = skippable.join(active_bounds, "left").selectExpr(
            "graph",
            "node",
            """stack(2,
                if(n_waiting IS NULL, parent, next), if(n_waiting IS NULL, steps, steps + next_steps),
                NULL, steps + at_least
            ) AS (parent, steps)""",
        )
        max_steps = F.least(F.max("steps"), F.lit(_INFINITE_LEVEL)).alias("steps")
        next_bounds = stage(
            propagated.filter("steps IS NOT NULL")
            .groupBy("graph", "node", "parent")
            .agg(max_steps)
        )
        release_staged(bounds)
        bounds = next_bounds
