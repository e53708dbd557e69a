"""Test that the projection forest finds nearly all brute-force links, with no duplicates or false positives."""

import math

import numpy as np
import pytest

from tallyworks.llm.embedding_duplicates import (
    BALL_RADIUS_RATIO,
    LinkingConfig,
    find_embedding_components,
)
from tallyworks.llm.embedding_recall import RecallMetrics, measure_recall
from tallyworks.llm.projection_forest import fit_forest
from tallyworks.llm.queries import embedding_classes
from tallyworks.llm.vector_balls import build_ball_cover
from tallyworks.plain_sql import plain_sql
from tests.support.compare import assert_same_rows


def units(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, anchors, cosines):
    """Return a random unit vector for each anchor, with the given cosine similarity to it."""
    directions = rng.normal(size=anchors.shape)
    directions = units(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors * cosines[:, None] + directions * np.sqrt(1 - cosines**2)[:, None]


def random_cluster(rng, size, min_cosine, max_cosine):
    return random_vectors_at_cosine(
        rng,
        np.tile(units(rng.normal(size=32)), (size, 1)),
        rng.uniform(min_cosine, max_cosine, size),
    )


def actual_and_expected_links(spark, points, config):
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )
    result = find_embedding_components(df, config).orderBy("vec_id").toArrow()
    return result, (points @ points.T >= config.threshold) & ~np.eye(
        len(points), dtype=bool
    )


def test_sample_table_matches_reference_sql(spark, sample_tables):
    assert_same_rows(
        embedding_classes(spark, sample_tables.path),
        sample_tables.query(plain_sql(embedding_classes)),
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_cases_match_reference_sql(spark, tables, is_empty):
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in (3, 0, 2, 1, 5)]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    vectors = [
        *chain,
        *invalid,
        [3e38, 0.0],
        [1e-44, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
        *[[1.0, 2, 3]] * 40,
    ]
    rows = [
        *enumerate(vectors, -2),
        (None, [1.0, 0.01]),
        (None, [0.0, -1.0]),
        *[(2**62, [-1.0, -1.0])] * 50,
    ]
    tables.write(
        "embeddings",
        (
            []
            if is_empty
            else [{"vec_id": key, "embedding": vector} for key, vector in rows]
        ),
    )
    assert_same_rows(
        embedding_classes(spark, tables.path),
        tables.query(plain_sql(embedding_classes)),
    )


def test_links_pair_at_threshold_despite_column_name_collisions(spark):
    vectors = {
        "a": [1.0, 0.0],
        "b": [4 * 2.0**600, 3 * 2.0**600],
        "c": [4.0, -3.000000001],
    }
    schema = "ball string, id array<double>, vector int, kept int, n_links int"
    df = spark.createDataFrame([(*pair, 0, 0, 0) for pair in vectors.items()], schema)
    result = find_embedding_components(
        df, LinkingConfig(threshold=0.8), id_col="ball", vector_col="id"
    )
    assert_same_rows(
        result, [("a", 1, "a", True), ("b", 1, "a", False), ("c", 0, "c", True)]
    )


def test_recall_on_pairs_near_the_threshold(spark):
    rng = np.random.default_rng(1)
    anchors = units(rng.normal(size=(2000, 32)) + 0.5)
    points = np.vstack(
        [
            anchors,
            random_vectors_at_cosine(
                rng, anchors, rng.uniform(0.948, 0.954, len(anchors))
            ),
        ]
    )
    result, adjacency = actual_and_expected_links(
        spark, points, LinkingConfig(leaf_size=100, sample_size=1500)
    )
    found_counts = result["n_links"].to_numpy()
    assert (
        found_counts <= adjacency.sum(axis=1)
    ).all() and found_counts.sum() >= 0.98 * adjacency.sum() > 2000


def test_links_in_dense_and_sparse_clusters_are_counted_once_across_trees_and_tiles(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    clusters = [
        random_cluster(rng, 1500, 0.9995, 1),
        random_cluster(rng, 600, 0.97, 0.98),
        units(rng.normal(size=(1500, 32))),
    ]
    border_points = random_vectors_at_cosine(
        rng, clusters[0][:60], rng.uniform(0.94, 0.96, 60)
    )
    points = rng.permutation(np.vstack([*clusters, border_points]))
    result, adjacency = actual_and_expected_links(
        spark, points, LinkingConfig(leaf_size=200, recall=0.9999)
    )
    found_counts = result["n_links"].to_numpy()
    true_counts = adjacency.sum(axis=1)
    assert (
        found_counts <= true_counts
    ).all() and found_counts.sum() >= 0.9999 * true_counts.sum()

    expected_labels = np.arange(len(points))
    for _ in range(6):
        expected_labels = np.where(
            adjacency, expected_labels, expected_labels[:, None]
        ).min(axis=1)
    assert result["component_id"].to_pylist() == expected_labels.tolist()


def test_measured_recall_matches_brute_force_for_low_recall_forest(spark):
    rng = np.random.default_rng(5)
    anchors = units(rng.normal(size=(600, 32)))
    points = np.vstack(
        [
            anchors,
            random_vectors_at_cosine(rng, anchors, rng.uniform(0.948, 0.954, 600)),
            random_cluster(rng, 80, 0.999, 1),
        ]
    )
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )
    components = find_embedding_components(df, LinkingConfig(leaf_size=20, recall=0.3))
    found_counts = components.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    true_counts = (points @ points.T >= 0.95).sum(axis=1) - 1
    mean_recall = np.mean(found_counts[true_counts > 0] / true_counts[true_counts > 0])
    assert mean_recall < 1
    expected = RecallMetrics(
        len(points),
        np.count_nonzero(true_counts),
        true_counts.sum(),
        found_counts.sum(),
        pytest.approx(mean_recall),
    )
    assert measure_recall(df, components) == expected
    sampled = measure_recall(df, components, LinkingConfig(sample_size=300))
    assert 200 < sampled.n_probes < 400 and sampled.mean_share == pytest.approx(
        mean_recall, abs=0.1
    )


def test_recall_handles_null_ids_duplicate_ids_and_invalid_vectors(spark):
    vectors = [
        (1, [1.0, 0.0]),
        (None, [2.0, 0.0]),
        *[(2, [3.0, 0.1])] * 2,
        (3, None),
        (4, [0.0, 0.0]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    components = spark.createDataFrame(
        [(1, 2), (2, 3), (2, 3), (3, 0), (4, 0)], "vec_id long, n_links long"
    )
    assert measure_recall(df, components) == RecallMetrics(
        n_probes=3, n_linked=1, n_true=3, n_found=2, mean_share=2 / 3
    )
    assert measure_recall(df.limit(0), components.limit(0)) == RecallMetrics()


def test_dense_cluster_has_small_ball_cover(spark):
    points = random_cluster(np.random.default_rng(3), 5000, 0.998, 1)
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, vector array<double>"
    )
    weights = (
        build_ball_cover(df, BALL_RADIUS_RATIO * LinkingConfig().distance, 0)
        .toArrow()["weight"]
        .to_numpy()
    )
    assert weights.sum() == 5000 and len(weights) < 150 and weights.max() < 1200


def test_candidate_pairs_grow_subquadratically():
    points = units(np.random.default_rng(4).normal(size=(100_000, 32)))

    def count_candidate_pairs(n_points):
        forest = fit_forest(
            points[:4000], n_points, LinkingConfig().distance, 200, 0.99, 0
        )
        _, leaves = forest.route(points[:n_points], np.zeros(n_points))
        return np.square(np.unique(leaves, return_counts=True)[1]).sum()

    assert count_candidate_pairs(100_000) < 30 * count_candidate_pairs(10_000)
