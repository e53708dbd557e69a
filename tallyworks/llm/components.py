"""Connected components for arbitrarily large graphs, using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import release_staged, stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a staged table mapping each ``node`` to its component's ``root``, given edges without self-loops.

    The root is the smallest node and has no row of its own. Each iteration sets every node's parent to
    its smallest neighbour, shortcuts the parent pointers by one step and redirects all other edges to the
    parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    The edge count never grows, and a component of n nodes takes O(log^2 n) iterations. All joins are
    between staged tables, so adaptive query execution splits partitions skewed by high-degree nodes.
    """
    edges = stage(
        edges.select(
            F.greatest(*edges.columns).alias("node"),
            F.least(*edges.columns).alias("below"),
        )
    )
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("below").alias("root")))
        joined = edges.join(parents, "node").join(
            parents.toDF("below", "further"), "below", "left"
        )
        new_src = F.when(F.col("below") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        new_dst = F.coalesce("further", "below")
        updated_edges = stage(
            joined.filter(new_src != new_dst).select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("below"),
                ((new_src != F.col("node")) | (new_dst != F.col("below"))).alias(
                    "changed"
                ),
            )
        )
        if updated_edges.filter("changed").isEmpty():
            release_staged(edges, updated_edges)
            return parents
        release_staged(edges, parents)
        edges = updated_edges
