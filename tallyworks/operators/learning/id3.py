"""Information gain and multiway (ID3) decision trees over categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable
from tallyworks.workspace import checkpoint

# Gains within this tolerance are tied, and a gain at or below it is treated as zero.
_TIE_TOLERANCE = 1e-12


def compute_information_gain(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with the entropy before and after splitting on it, flagging the best split.

    ``df`` must contain the features, the class ``label``, the sample count ``n``, and ``first_seen``,
    which breaks ties for the majority class. Null is treated as its own category.
    """
    root_df = _evaluate_node_splits(_assign_to_root(df, features), len(features))
    return root_df.select("base_entropy", "best", F.inline("splits")).select(
        F.lit(list(features))[F.col("feature_no")].alias("feature"),
        "n_values",
        "base_entropy",
        F.col("entropy").alias("split_entropy"),
        F.expr("base_entropy - entropy AS gain"),
        F.expr("feature_no <=> best AS is_best"),
    )


def fit_id3(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a tree that splits on the highest information gain, and return one row per node.

    See `compute_information_gain` for the input columns. All nodes at the same depth are evaluated
    together, from aggregated counts rather than raw rows. ``node_path`` lists the conditions from
    the root; ``n_leaves`` and ``height`` describe the node's subtree.
    """
    feature_names = F.lit(list(features))
    counts_df = checkpoint(_assign_to_root(df, features))
    nodes_df = None
    while True:
        splits_df = _evaluate_node_splits(counts_df, len(features)).select(
            "node_path", "best", "n_rows", "majority"
        )
        level = LookupTable(splits_df, ["node_path"], n_splits=F.count("best"))
        nodes_df = level.table if nodes_df is None else nodes_df.union(level.table)
        if not level.totals["n_splits"]:
            break
        # A feature used by an ancestor is constant in the child, so it has zero gain and is not chosen again.
        condition = F.concat_ws(
            "=", F.get(feature_names, "best"), F.get("values", "best")
        )
        children_df = level.join(counts_df).filter("best IS NOT NULL")
        children_df = children_df.withColumn(
            "node_path", F.array_append("node_path", condition)
        )
        counts_df = checkpoint(children_df.select(*counts_df.columns))

    # Explode each node into a row for itself and each ancestor, so one aggregation covers all subtrees.
    ancestry_df = nodes_df.selectExpr(
        "*", "explode(sequence(0, size(node_path))) AS distance"
    )
    node_stats = F.max(
        F.when(F.col("distance") == 0, F.struct("best", "n_rows", "majority"))
    )
    return ancestry_df.groupBy(
        F.expr("slice(node_path, 1, size(node_path) - distance) AS node_path")
    ).agg(
        F.get(feature_names, node_stats["best"]).alias("split_feature"),
        node_stats["n_rows"].alias("n_rows"),
        node_stats["majority"].alias("majority"),
        F.expr("count_if(best IS NULL) AS n_leaves"),
        F.max("distance").alias("height"),
    )


def _assign_to_root(df: DataFrame, features: Sequence[str]) -> DataFrame:
    counts_df = df.groupBy(*features, "label").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")
    )
    values = F.array(*(F.col(name).cast("string") for name in features))
    root_path = F.array().cast("array<string>")
    return counts_df.select(
        root_path.alias("node_path"), values.alias("values"), "label", "n", "first_seen"
    )


def _evaluate_node_splits(counts_df: DataFrame, n_features: int) -> DataFrame:
    """Compute each node's row count, majority class, entropy, per-feature split entropy and ``best`` feature."""
    # Append a constant dummy feature to get the unsplit node's statistics in the same pass.
    exploded_df = counts_df.selectExpr(
        "*", "posexplode(array_append(values, '')) AS (feature_no, value)"
    )
    class_counts_df = exploded_df.groupBy(
        "node_path", "feature_no", "value", "label"
    ).agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))
    value_stats_df = class_counts_df.groupBy("node_path", "feature_no", "value").agg(
        F.sum("n").alias("size"),
        F.expr("sum(n) * log2(sum(n)) - sum(n * log2(n)) AS bits"),
        F.expr("min_by(label, (-n, first_seen)) AS majority"),
    )
    split_exprs = [f"""named_struct(
            'feature_no', {feature_idx},
            'n_values', count_if(feature_no = {feature_idx}),
            'entropy', sum(if(feature_no = {feature_idx}, bits, 0)) / max(size)
        )""" for feature_idx in range(n_features)]
    nodes_df = value_stats_df.groupBy("node_path").agg(
        F.max("size").alias("n_rows"),
        F.expr("max_by(majority, feature_no) AS majority"),
        F.expr("max_by(bits / size, feature_no) AS base_entropy"),
        F.expr(f"array({', '.join(split_exprs)}) AS splits"),
    )
    nodes_df = nodes_df.withColumn("least", F.array_min("splits.entropy"))
    best_feature = f"get(filter(splits, split -> split.entropy <= least + {_TIE_TOLERANCE}), 0).feature_no"
    return nodes_df.withColumn(
        "best",
        F.expr(f"if(base_entropy - least > {_TIE_TOLERANCE}, {best_feature}, NULL)"),
    )
