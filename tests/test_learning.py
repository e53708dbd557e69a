"""Test learning operators against textbook examples and single-machine reference implementations."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tallyworks.operators.learning import cells, itemsets, neighbours
from tallyworks.operators.learning.boosting import boost_stumps
from tallyworks.operators.learning.id3 import compute_information_gain, fit_id3
from tallyworks.operators.learning.itemsets import (
    apriori,
    fp_growth,
    build_baskets,
    generate_association_rules,
)
from tallyworks.operators.learning.kmeans import (
    fit_bisecting_kmeans,
    fit_kmeans,
    random_centres,
    run_lloyd,
)
from tallyworks.operators.learning.leaves import LeafModel, SplitLimits
from tallyworks.operators.learning.linear import fit_least_squares, compute_moments
from tallyworks.operators.learning.local_planes import predict_locally_weighted
from tallyworks.operators.learning.local_regression import smooth
from tallyworks.operators.learning.logistic import fit_logistic_regression
from tallyworks.operators.learning.model_store import load_tree, save_tree
from tallyworks.operators.learning.neighbour_descent import run_nn_descent
from tallyworks.operators.learning.neighbours import (
    find_exact_neighbours,
    find_approximate_neighbours,
)
from tallyworks.operators.learning.tree_growth import grow_tree
from tallyworks.plans.stocks.bars import read_daily_bars
from tallyworks.plans.stocks.forecast import PREDICTORS, forecast_closes
from tallyworks.workspace import new_scratch_path
from tests.support.brute_force import models
from tests.support.compare import assert_same_rows


@pytest.fixture
def random():
    return np.random.default_rng(7)


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


@pytest.mark.parametrize("mine", [apriori, fp_growth])
def test_frequent_itemsets_and_rules_match_textbook_example(spark, mine):
    baskets = [[1, 3, 4], [2, 3, 5], [1, 2, 3, 5], [2, 5]]
    df = table(spark, basket=range(4), items=baskets).select(
        "basket", F.explode("items").alias("item")
    )
    itemsets_df = mine(
        build_baskets(df, "basket", "item", lambda n_baskets: n_baskets // 2)
    )
    counts = {
        "1": 2,
        "2": 3,
        "3": 3,
        "5": 3,
        "13": 2,
        "23": 2,
        "25": 3,
        "35": 2,
        "235": 2,
    }
    assert_same_rows(
        itemsets_df,
        [([int(item) for item in items], count) for items, count in counts.items()],
    )
    assert generate_association_rules(itemsets_df, 0.5).count() == 14
    assert generate_association_rules(itemsets_df, 1).count() == 5


def test_apriori_matches_fp_growth_with_string_items_and_candidate_overflow(
    spark, random
):
    df = table(
        spark,
        basket=random.integers(60, size=500),
        item=random.choice(list("abcdefghé"), 500).tolist(),
    )
    baskets = build_baskets(df, "basket", "item", lambda _n_baskets: 6)
    expected = fp_growth(baskets).collect()
    assert max(len(row.item_ids) for row in expected) > 4
    assert_same_rows(apriori(baskets), expected)
    assert_same_rows(apriori(baskets, max_sets=50), expected)


@pytest.mark.parametrize("n_copies", [0, 9])
def test_boosting_stops_early_at_zero_training_error(spark, n_copies):
    df = table(
        spark,
        a=[1.0, 2.0, 1.3, 1.0, 2.0],
        b=[2.1, 1.1, 1.0, 1.0, 1.0],
        label=[1, 1, -1, -1, 1],
    )
    duplicate_cols = {f"copy_{i}": F.col("a") for i in range(n_copies)}
    stumps = boost_stumps(
        df.withColumns(duplicate_cols),
        ["a", "b", *duplicate_cols],
        "label",
        max_rounds=9,
    )
    assert [(stump.feature, stump.side) for stump in stumps] == [
        ("a", "lt"),
        ("b", "lt"),
        ("a", "lt"),
    ]
    assert [stump.threshold for stump in stumps] == pytest.approx([1.3, 1.0, 0.9])
    assert [stump.alpha for stump in stumps] == pytest.approx(
        [0.693147, 0.972955, 0.895880]
    )
    assert [stump.training_error for stump in stumps] == [0.2, 0.2, 0]


def test_id3_matches_textbook_example(spark):
    labels = ["yes", "yes", "no", "no", "no"]
    df = table(
        spark,
        dives=[1, 1, 1, 0, 0],
        fins=[1, 1, 0, 1, 1],
        label=labels,
        n=[1] * 5,
        first_seen=range(5),
    )
    gains_df = compute_information_gain(df, ["dives", "fins"]).select(
        "feature", F.round("gain", 6), "is_best"
    )
    assert_same_rows(gains_df, [("dives", 0.419973, True), ("fins", 0.170951, False)])
    expected_nodes = [
        ([], "dives", 5, "no", 3, 2),
        (["dives=0"], None, 2, "no", 1, 0),
        (["dives=1"], "fins", 3, "yes", 2, 1),
        (["dives=1", "fins=0"], None, 1, "no", 1, 0),
        (["dives=1", "fins=1"], None, 2, "yes", 1, 0),
    ]
    assert_same_rows(fit_id3(df, ["dives", "fins"]), expected_nodes)


def test_kmeans_finds_outliers_missed_by_initialisation(spark):
    df = spark.range(50_000).selectExpr("if(id < 2, id + 5, 0.1D) AS a")
    assert sorted(cluster.n_rows for cluster in fit_kmeans(df, ["a"], 4).clusters) == [
        1,
        1,
        49_998,
    ]


def test_lloyd_stops_at_max_rounds_and_keeps_empty_clusters(spark):
    clustering = run_lloyd(
        table(spark, a=[0.0, 2.0, 10.0]), ["a"], [[0], [1], [99]], max_rounds=1
    )
    actual = [
        (*cluster.centre, cluster.n_rows, cluster.sse)
        for cluster in clustering.clusters
    ]
    assert actual == [(0, 1, 0), (6, 2, 32), (99, 0, 0)]


def test_random_centres_are_within_feature_bounds(spark):
    df = table(spark, a=[0.0, 1.0, 9.0, 10.0], b=[5.0] * 4)
    centres = random_centres(df, ["a", "b"], 2)
    assert all(0 <= a <= 10 and b == 5 for a, b in centres)
    assert sorted(
        cluster.centre for cluster in run_lloyd(df, ["a", "b"], centres).clusters
    ) == [(0.5, 5), (9.5, 5)]


def test_bisecting_kmeans_splits_by_sse_reduction_not_cluster_size(spark):
    df = table(spark, a=[0.0, 0.1] * 20 + [100.0, 110.0, 111.0])
    model = fit_bisecting_kmeans(df, ["a"], 4)[-1].clustering
    assert_same_rows(
        model.label(df).groupBy("centre_a").count(),
        [(0.05, 40), (100.0, 1), (110.0, 1), (111.0, 1)],
    )


def test_least_squares_handles_large_offsets_and_rejects_collinear_features(
    spark, random
):
    a = 1e9 + random.integers(100, size=50)
    b = random.normal(size=50)
    df = table(spark, a=a, b=b, twice=2 * b + 1, flat=[0.1] * 50, y=3 * (a - 1e9) - b)
    assert fit_least_squares(
        compute_moments(df, ["a", "b"], "y")
    ).weights == pytest.approx([3, -1], rel=1e-9)
    assert fit_least_squares(compute_moments(df, ["b", "twice"], "y")) is None
    assert fit_least_squares(compute_moments(df, ["b", "flat"], "y")) is None


@pytest.mark.parametrize("scale", [1, 3.3], ids=["settling", "oscillating"])
def test_logistic_regression_matches_reference_gradient_ascent(spark, random, scale):
    x = np.column_stack([np.ones(2_000), random.normal(size=(2_000, 2)) * scale])
    labels = x[:, 1] + random.normal(size=2_000) * 20 > 0
    weights = np.ones(3)
    for _ in range(300):
        weights = weights + x.T @ (labels - 1 / (1 + np.exp(-x @ weights))) / 2_000
    df = table(spark, a=x[:, 1], b=x[:, 2], label=labels)
    assert fit_logistic_regression(
        df, ["a", "b"], F.col("label"), 300, 0.001
    ) == pytest.approx(weights, abs=1e-11)


def test_smoothing_matches_brute_force_weighted_regression(spark, random):
    x = np.concatenate([1_000 + random.random(1_500), [1_001.15, 1_005.0]])
    y = np.sin(9 * x) + random.normal(size=len(x))
    expected = [
        np.polyfit(x - q, y, 1, w=np.exp(-(((x - q) / 0.03) ** 2) / 4))[1]
        for q in x[:-1]
    ]
    smoothed_df = smooth(table(spark, id=range(len(x)), x=x, y=y), "x", "y", 0.03)
    assert_same_rows(
        smoothed_df.select("id", "prediction"), enumerate([*map(float, expected), None])
    )


def test_local_regression_matches_brute_force_in_dense_and_sparse_regions(
    spark, random
):
    x = 23.5 + random.random((30_000, 2))
    train_data = np.column_stack(
        [x, np.sin(4 * x[:, 0]) + x[:, 1] + random.normal(0, 0.3, len(x))]
    )
    queries = np.array([*x[:20], [25.3, 24], [22.5, 23], [90, 90]])
    train_df = table(spark, a=x[:, 0], b=x[:, 1], y=train_data[:, 2])
    queries_df = table(spark, a=queries[:, 0], b=queries[:, 1])
    actual = {
        (a, b): prediction
        for a, b, prediction in predict_locally_weighted(
            train_df, queries_df, ["a", "b"], "y", 0.2
        ).collect()
    }
    expected = {
        tuple(query): models.predict_local_linear(train_data, query, 0.2)
        for query in queries.tolist()
    }
    assert actual == pytest.approx(expected, abs=0.003) and actual[90, 90] is None


@pytest.mark.parametrize(
    ("size", "max_sample_values"), [(2, 10**6), (12, 10**6), (2, 100)]
)
def test_exact_neighbours_across_nested_cells_with_many_ties(
    spark, random, monkeypatch, size, max_sample_values
):
    monkeypatch.setattr(neighbours, "_MAX_SAMPLE_VALUES", max_sample_values)
    monkeypatch.setattr(cells, "MAX_BRANCHES", 4)
    points = np.vstack(
        [random.integers(0, 30 // size, (600, size)), np.zeros((300, size))]
    ).astype(float)
    queries = random.integers(-2, 32 // size, (80, size)).astype(float)
    expected = []
    for query_id, query in enumerate(queries):
        nearest = sorted(zip(((points - query) ** 2).sum(axis=1).tolist(), range(900)))[
            :3
        ]
        expected += [
            (query_id, rank, point_id, sq_distance)
            for rank, (sq_distance, point_id) in enumerate(nearest, 1)
        ]
    actual_df = find_exact_neighbours(
        table(spark, id=range(80), vector=queries),
        table(spark, id=range(900), vector=points),
        3,
        cell_points=20,
    )
    assert_same_rows(
        actual_df.select("id", "neighbour_no", "neighbour_id", "sq_distance"), expected
    )


def compute_comparison_ratio(queries_df, points_df, **options):
    query_counts, point_counts = (
        df.groupBy("cell").count()
        for df in neighbours.copartition_by_cell(queries_df, points_df, 3, **options)
    )
    return (
        sum(a * b for _, a, b in query_counts.join(point_counts, "cell").collect())
        / queries_df.count()
        / points_df.count()
    )


def test_cell_granularity_is_not_limited_by_sample_size(spark, random, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_SAMPLE_VALUES", 100)
    points_df = table(spark, id=range(5_000), vector=random.random((5_000, 2)))
    assert (
        compute_comparison_ratio(
            points_df.filter("id < 200"), points_df, cell_points=25
        )
        < 0.05
    )
    matched_df = find_approximate_neighbours(points_df, 1).join(
        find_exact_neighbours(points_df, points_df, 2), ["id", "neighbour_id"]
    )
    assert matched_df.count() >= 0.95 * 5_000


def test_exact_search_prunes_most_comparisons_on_clustered_images(spark, random):
    templates = np.repeat(random.random((20, 256)) < 0.5, 100, axis=0)
    images = (templates ^ (random.random(templates.shape) < 0.08)).astype(float)
    points_df = table(spark, id=range(2_000), vector=images)
    queries_df = points_df.filter("id % 20 = 0")
    options = {"cell_points": 25, "binary": True}
    assert compute_comparison_ratio(queries_df, points_df, **options) < 0.2
    expected = [
        (n, float(distance))
        for n in range(0, 2_000, 20)
        for distance in sorted((images != images[n]).sum(axis=1))[:3]
    ]
    assert_same_rows(
        find_exact_neighbours(queries_df, points_df, 3, **options).select(
            "id", "sq_distance"
        ),
        expected,
    )


def test_approximate_neighbours_do_not_depend_on_partitioning(spark, random):
    points_df = table(
        spark,
        id=range(900),
        vector=np.vstack([random.normal(size=(600, 32)), np.ones((300, 32))]),
    )
    baseline = find_approximate_neighbours(points_df, 3).collect()
    assert len(baseline) == 2_700 and all(
        row.sq_distance == 0 for row in baseline if row.id >= 600
    )
    assert_same_rows(find_approximate_neighbours(points_df.repartition(7), 3), baseline)


def test_approximate_search_widens_probing_to_reach_target_recall(spark, random):
    vectors = (
        np.repeat(random.normal(size=(1_000, 64)), 4, axis=0)
        + random.normal(size=(4_000, 64)) * 0.7
    )
    neighbours_df = find_approximate_neighbours(
        table(spark, id=range(4_000), vector=vectors), 3
    )
    assert neighbours_df.filter("id div 4 = neighbour_id div 4").count() >= 0.9 * 12_000


@pytest.mark.parametrize(
    ("leaf", "fit"),
    [(LeafModel(), models.mean_leaf), (LeafModel(["a"]), models.line_leaf)],
)
def test_distributed_tree_matches_single_machine_reference(
    spark, random, as_if_large, leaf, fit
):
    x = np.column_stack([random.random(150).round(2), random.integers(4, size=150)])
    y = (6 * np.abs(x[:, 0] - 0.5) + x[:, 1] + random.random(150)).round(1)
    # Column "copy" ties with "a" on every split; the tie-break must pick "a".
    df = table(spark, id=range(150), a=x[:, 0], b=x[:, 1], copy=x[:, 0], y=y)
    tree = grow_tree(
        df, ["a", "b", "copy"], "y", leaf, SplitLimits(0.5, 5), task_points=50
    )
    expected = models.grow(x, y, fit, 5, 0.5)

    assert len(tree.crown) > 1
    nodes_df = tree.nodes.selectExpr(
        "node_path", "feature_no", "threshold", "n_rows", "coefficients[0]"
    )
    assert_same_rows(nodes_df, [(path, *node[:4]) for path, node in expected.items()])
    save_tree(tree, model_path := new_scratch_path(spark, "tree"))
    predictions_df = (
        load_tree(spark, model_path).forecast(df).select("id", "prediction")
    )
    assert_same_rows(predictions_df, tree.forecast(df).select("id", "prediction"))
    assert_same_rows(
        predictions_df, enumerate(models.forecast(expected, point) for point in x)
    )


@pytest.mark.parametrize("n_held_out", [0, 40])
def test_pruning_propagates_from_subtrees_to_upper_levels(spark, random, n_held_out):
    x = random.random((60 + n_held_out, 1))
    y = random.random(60 + n_held_out)
    y = np.where(x[:, 0] > 0.5, 9.0, y + 8 * x[:, 0])
    df = table(spark, id=range(len(y)), a=x[:, 0], y=y)
    tree = grow_tree(
        df.filter("id < 60"),
        ["a"],
        "y",
        limits=SplitLimits(-math.inf, 1),
        task_points=20,
    )
    expected = models.prune_tree(
        models.grow(x[:60], y[:60], models.mean_leaf, 1, -math.inf), x[60:], y[60:]
    )
    assert_same_rows(tree.pruned(df.filter("id >= 60"), "y").drop("feature"), expected)


def test_tree_respects_custom_error_metric_and_max_depth(spark):
    class StdDevLeaf(LeafModel):
        def error(self, moments):
            return np.sqrt(super().error(moments) * moments.n_rows)

    df = table(spark, a=range(8), y=[0.0, 0, 0, 0, 3, 3, 9, 6])
    for leaf, threshold in ((LeafModel(), 5.0), (StdDevLeaf(), 3.0)):
        nodes_df = grow_tree(
            df, ["a"], "y", leaf, SplitLimits(0, 1, max_depth=1)
        ).describe()
        assert_same_rows(
            nodes_df.select("node_path", "threshold"),
            [("", threshold), ("L", None), ("R", None)],
        )


def test_held_out_close_prices_do_not_leak_into_random_forest(spark, sample_tables):
    estimator = RandomForestRegressor(numTrees=10, seed=42)
    baseline_df = forecast_closes(
        read_daily_bars(spark, sample_tables.path, *PREDICTORS, "close_price"),
        estimator,
        0.2,
        42,
    )
    corrupted_df = baseline_df.withColumn(
        "close_price", F.expr("if(is_test, -1, close_price)")
    ).drop("is_test", "prediction")
    columns = ("code", "tran_date", "is_test", "prediction")
    assert_same_rows(
        forecast_closes(corrupted_df, estimator, 0.2, 42).select(*columns),
        baseline_df.select(*columns),
    )


def test_nn_descent_reaches_target_recall_without_comparing_all_pairs(spark, random):
    vectors = np.vstack(
        [
            random.normal(size=(6_000, 14)) @ random.normal(size=(14, 32)),
            np.ones((3_000, 32)),
        ]
    )
    result = run_nn_descent(table(spark, id=range(9_000), vector=vectors), 3, width=10)
    sq_distances = (
        result.neighbours.orderBy("id", "neighbour_no")
        .toArrow()["sq_distance"]
        .to_numpy()
        .reshape(9_000, 3)
    )
    kth_sq_distances = [
        np.partition(np.square(vectors - vector).sum(axis=1), 3)[3]
        for vector in vectors[:600]
    ]
    assert (
        np.mean(sq_distances[:600].T <= np.multiply(kth_sq_distances, 1 + 1e-12)) >= 0.9
        and not sq_distances[6_000:].any()
    )
    assert result.n_rounds > 0 and result.compared_per_point < 0.25 * 6_000


def test_rule_generation_prunes_low_confidence_consequents(spark, monkeypatch):
    # Items 0, 1 and 2 are in every basket, and each additional item halves an itemset's support count.
    frequent_itemsets = [
        items for size in range(1, 10) for items in combinations(range(9), size)
    ]
    counts = [2 ** (9 - sum(item > 2 for item in items)) for items in frequent_itemsets]
    candidate_counts = []
    original_join = itemsets.LookupTable.join
    monkeypatch.setattr(
        itemsets.LookupTable,
        "join",
        lambda self, df: candidate_counts.append(df.count()) or original_join(self, df),
    )
    rules_df = generate_association_rules(
        table(spark, item_ids=map(list, frequent_itemsets), n_baskets=counts), 0.7
    )
    expected = [
        (sorted(set(items) - set(consequent)), list(consequent), count, 1.0)
        for items, count in zip(frequent_itemsets, counts)
        for size in range(1, len(items))
        for consequent in combinations([item for item in items if item <= 2], size)
    ]
    assert_same_rows(rules_df, expected)
    assert (
        sum(candidate_counts)
        < sum(2 ** len(items) - 2 for items in frequent_itemsets) / 5
    )


def test_kmeans_with_custom_distance_stops_on_convergence_or_cycle(spark):
    def negated_distance(point, centre):
        return -F.abs(point[0] - centre[0])

    assert not run_lloyd(
        table(spark, a=[0.0, 1.0]), ["a"], [[0.0], [1.0]], negated_distance
    ).settled
    (step,) = fit_bisecting_kmeans(
        table(spark, a=[0.0, 1.0, 5.0]),
        ["a"],
        2,
        distance=lambda *args: -negated_distance(*args),
    )
    assert step.clustering.settled and sorted(
        cluster.n_rows for cluster in step.clustering.clusters
    ) == [1, 2]
