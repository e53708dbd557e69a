"""Test that prefiltered neighbour searches match brute force and replicate each vector only a few times."""

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.operators.learning import neighbours
from tallyworks.operators.learning.neighbour_descent import run_nn_descent
from tallyworks.operators.learning.screening import BinarySketchIndex, SketchIndex
from tallyworks.plans.models.vectors import digit_knn_classify
from tests.support.compare import assert_same_rows


@pytest.fixture
def visits(monkeypatch):
    """Record the number of query rows, including replicas, shuffled by each search."""
    counts = []
    original_cogroup = neighbours.cogroup_in_blocks
    monkeypatch.setattr(
        neighbours,
        "cogroup_in_blocks",
        lambda left_df, *args: counts.append(left_df.count())
        or original_cogroup(left_df, *args),
    )
    return counts


def assert_three_nearest(actual, queries, points, ids, max_sq_distance=np.inf):
    expected = []
    for query_idx, query in enumerate(queries):
        sq_distances = np.square(points - query).sum(axis=1)
        expected += [
            (query_idx, i, sq_distances[i])
            for i in np.lexsort((ids, sq_distances))[:3]
            if sq_distances[i] <= max_sq_distance
        ]
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "reach"), [(9, 0), (9, np.inf), (200, 25), (200, np.inf)]
)
def test_binary_sketch_index_matches_brute_force_with_ties(size, reach):
    rng = np.random.default_rng(1)
    bits = (rng.random((5, size)) < 0.5)[rng.integers(5, size=5_050)] ^ (
        rng.random((5_050, size)) < 0.1
    )
    queries = bits[:50].astype(float)
    points = bits[50:].astype(float)
    ids = rng.permutation(5_000)
    actual = BinarySketchIndex(points, ids, neighbours.as_doubles).nearest(
        queries, 3, reach
    )
    assert_three_nearest(actual, queries, points, ids, reach)


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_sketch_index_does_not_miss_neighbours_due_to_rounding(scale):
    rng = np.random.default_rng(2)
    points = scale * (
        rng.normal(size=(3_000, 8)) + 1e4 * rng.integers(2, size=(3_000, 1))
    )
    ids = np.arange(3_000)
    actual = SketchIndex(points, ids).nearest(
        points[:40],
        [(ids[:40], 0, 3_000)],
        3,
        lambda query_idx, point_idx: np.square(
            points[point_idx] - points[query_idx]
        ).sum(axis=1),
    )
    assert_three_nearest(actual, points[:40], points, ids)


def test_digit_knn_shuffles_each_query_image_once(spark, tables, visits):
    images = np.random.default_rng(3).integers(2, size=(660, 32, 32))
    paths = [
        f"digits_{'test' if n < 20 else 'train'}/{n % 10}_{n}.txt" for n in range(660)
    ]
    tables.write_files(
        {
            path: "\n".join(map("".join, image.astype(str)))
            for path, image in zip(paths, images)
        }
    )
    expected = [
        (n + 1, int((images[20:] != images[n]).sum(axis=(1, 2)).min()))
        for n in range(20)
    ]
    assert_same_rows(
        digit_knn_classify(spark, tables.path).select("file_id", "nearest_distance"),
        expected,
    )
    assert visits == [20]


def test_random_vectors_reach_target_recall_with_low_replication_and_no_descent_rounds(
    spark, visits
):
    vectors = np.random.default_rng(4).normal(size=(3_000, 64))
    points_df = spark.createDataFrame(
        pa.table({"id": range(3_000), "vector": list(vectors)})
    )
    result = run_nn_descent(points_df, 3, width=5)
    sq_distances = (
        result.neighbours.orderBy("id", "neighbour_no")
        .toArrow()["sq_distance"]
        .to_numpy()
        .reshape(3_000, 3)
    )
    kth_sq_distances = [
        np.partition(np.square(vectors - vector).sum(axis=1), 3)[3]
        for vector in vectors[:500]
    ]
    assert (
        np.mean(sq_distances[:500].T <= np.multiply(kth_sq_distances, 1 + 1e-12)) >= 0.9
    )
    assert result.n_rounds == 0 and sum(visits) <= 2 * 3_000


def test_multi_probe_results_do_not_depend_on_sharding(spark, monkeypatch):
    vectors = np.random.default_rng(5).integers(3, size=(900, 12)).astype(float)
    index = neighbours.MultiProbeIndex(
        spark.createDataFrame(pa.table({"id": range(900), "vector": list(vectors)})), 3
    )
    single_shard_rows = index.search(6, 3).collect()
    monkeypatch.setattr(neighbours, "_SCREENED_ROWS", 200)
    assert_same_rows(index.search(6, 3), single_shard_rows)
