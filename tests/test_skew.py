"""Tests that skew-handling operators return correct results and distribute hot keys across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.blocks import cogroup_in_blocks
from tallyworks.operators.dependencies import compute_dependency_levels, with_dependants
from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.operators.ordered import (
    group_max,
    group_sum,
    running_count,
    running_min,
    running_sum,
    scan,
    scan_skewed,
)
from tallyworks.operators.splits import find_ids_at_positions
from tests.support.compare import assert_same_rows


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where key 0 has two thirds of the rows and some keys and values are null."""
    return spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 50, 9)) AS key",
        "nullif(pmod(hash(id), 100), 7) AS value",
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_window_functions(crowded, as_if_large, keys):
    aggregations = {
        "number": running_count(),
        "so_far": running_sum("value"),
        "least": running_min("value"),
        "total": group_sum("value"),
        "most": group_max("value"),
    }
    order_by = [F.desc("value"), "id"]
    df = crowded.filter("id < 3000")
    assert_same_rows(
        scan(df, keys, order_by, **aggregations),
        scan(df, keys, order_by, small_groups=True, **aggregations),
    )


def test_scan_distributes_hot_key_across_partitions(crowded, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert (
        largest_partition_fraction(
            scan(crowded, ["key"], ["id"], number=running_count()).filter("number > 0")
        )
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, crowded, as_if_large, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS found")
    keys_df = crowded.select("key")
    salted_df = lookup_join(keys_df, lookup_df, ["key"], how)
    plain_df = keys_df.join(lookup_df, "key", how)
    assert_same_rows(
        salted_df.groupBy(*plain_df.columns).count(),
        plain_df.groupBy(*plain_df.columns).count(),
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_salted_lookup_distributes_duplicate_rows_and_null_keys(
    spark, crowded, as_if_large, configure, key
):
    configure({"spark.sql.shuffle.partitions": "32"})
    joined_df = lookup_join(
        crowded.selectExpr(f"{key} AS key"),
        spark.range(50).toDF("key"),
        ["key"],
        "left",
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_salts_are_deterministic_after_shuffle_output_loss(spark, crowded, as_if_large):
    joined_df = lookup_join(crowded, spark.range(50).toDF("key"), ["key"]).select(
        "id", F.spark_partition_id()
    )
    initial_rows = sorted(joined_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(joined_df.collect()) == initial_rows


def test_lookup_broadcasts_by_measured_size(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    df = spark.range(100_000)
    narrow, wide = (
        LookupTable(spark.range(100).withColumn("text", F.lit("x" * size)), ["id"])
        for size in (10, 1_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(narrow.join(df), capsys)
    assert "Broadcast" not in get_physical_plan(wide.join(df), capsys)


def test_scan_skewed_splits_only_hot_key(crowded, as_if_large):
    numbered_df = scan_skewed(crowded, ["key"], ["id"], number=running_count())
    assert_same_rows(
        numbered_df,
        scan(crowded, ["key"], ["id"], small_groups=True, number=running_count()),
    )
    assert (
        largest_partition_fraction(numbered_df.filter("key = 0 AND number > 0")) < 0.8
    )


def test_with_dependants_traverses_long_chains_branches_and_cycles(spark):
    edges = [
        *((n + 1, n) for n in range(40)),
        (50, 40),
        (50, 60),
        (60, 61),
        (61, 60),
        (51, 52),
        (52, 51),
        (52, 50),
    ]
    result_df = with_dependants(
        spark.range(1).toDF("node"),
        spark.createDataFrame(edges, "node long, parent long"),
    )
    assert_same_rows(result_df, zip([*range(41), 50, 51, 52]))


def test_cogroup_blocks_are_bounded_and_cover_each_pair_once(spark):
    def count_block_rows(left, right):
        return pa.table(
            {
                "key": left["key"][:1],
                "n_left": [left.num_rows],
                "n_right": [right.num_rows],
            }
        )

    left_df = spark.range(1_000).selectExpr("if(id < 990, 0, id % 3) AS key")
    right_df = spark.range(500).selectExpr("if(id < 495, 0L, 1L) AS key")
    schema = StructType.fromDDL("key long, n_left long, n_right long")
    calls = cogroup_in_blocks(
        left_df, right_df, "key", count_block_rows, schema, 200, 100
    ).collect()
    assert (
        sum(call.n_left * call.n_right for call in calls)
        == left_df.join(right_df, "key").count()
    )
    assert (
        max(call.n_left for call in calls) < 300
        and max(call.n_right for call in calls) < 150
    )


def test_find_ids_at_positions_handles_sparse_ids(spark):
    rng = random.Random(1)
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(0, 6_000, 3),
            *(rng.getrandbits(bits) for bits in range(1, 63)),
        }
    )
    df = spark.createDataFrame(pa.table({"id": ids}))
    positions = [0, 1, 700, 701, len(ids) - 2, len(ids) - 1]
    assert find_ids_at_positions(df, "id", [*positions, len(ids)]) == [
        ids[position] for position in positions
    ]


@pytest.mark.parametrize("max_task_edges", [10, 10_000])
def test_dependency_levels(spark, max_task_edges):
    chain = [("big", node, node - 1 if node else None) for node in range(200)]
    diamond = [
        ("big", 300, 3),
        ("big", 301, 300),
        ("big", 301, 150),
        ("big", 301, None),
    ]
    cycle = [
        ("big", 400, 401),
        ("big", 401, 402),
        ("big", 402, 400),
        ("big", 403, 402),
        ("big", 403, 0),
    ]
    small_graph = [
        ("small", 0, 0),
        ("small", 1, None),
        ("small", 2, 1),
        ("small", 2, 1),
    ]
    edges_df = spark.createDataFrame(
        chain + diamond + cycle + small_graph, "graph string, node int, parent int"
    )
    expected = [("big", node, node + 1) for node in range(200)] + [
        ("big", 300, 5),
        ("big", 301, 152),
    ]
    expected += [("big", node, None) for node in range(400, 404)]
    expected += [("small", 0, None), ("small", 1, 1), ("small", 2, 2)]
    assert_same_rows(compute_dependency_levels(edges_df, max_task_edges), expected)
