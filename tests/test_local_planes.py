"""Test that local regression by series expansion matches brute force and scales linearly with row count."""

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.operators.learning.gauss_series import GaussSeries
from tallyworks.operators.learning.local_planes import predict_locally_weighted
from tests.support.brute_force.models import predict_local_linear


def make_clustered_samples(rng, n_rows, centres):
    x = centres[rng.integers(len(centres), size=n_rows)] + rng.normal(
        0, 0.55, (n_rows, centres.shape[1])
    )
    return np.column_stack(
        [x, np.sin(x[:, 0]) + (x[:, -1] % 2 > 1) + rng.normal(0, 0.2, n_rows)]
    )


def verify_and_count_evaluations(spark, train_data, queries, n_checked):
    feature_cols = [f"x{i}" for i in range(queries.shape[1])]
    train_df = spark.createDataFrame(pa.table(list(train_data.T), [*feature_cols, "y"]))
    queries_df = spark.createDataFrame(
        pa.table([np.arange(len(queries)), *queries.T], ["id", *feature_cols])
    )
    actual = (
        predict_locally_weighted(
            train_df, queries_df, feature_cols, "y", 1.0, with_cost=True
        )
        .toArrow()
        .sort_by("id")
    )
    expected = [
        predict_local_linear(train_data, query, 1.0) for query in queries[:n_checked]
    ]
    assert actual["prediction"].to_pylist()[:n_checked] == pytest.approx(
        expected, abs=0.004 * train_data[:, -1].std()
    )
    return actual["n_evaluations"].to_numpy().sum()


@pytest.mark.parametrize("n_features", [1, 2, 4, 6])
def test_gauss_series_approximates_exact_weighted_sums(n_features):
    rng = np.random.default_rng(1)
    series = GaussSeries(n_features)
    offsets = rng.uniform(-0.5, 0.5, (600, n_features)) * series.cell_width
    y = rng.normal(size=600)
    queries = rng.normal(size=(20, n_features))
    values = np.column_stack([np.ones(600), offsets, y])
    weights = np.exp(-np.square(queries[:, None] - offsets).sum(axis=2) / 2)
    moments = series.moments(offsets[:100], y[:100]) + series.moments(
        offsets[100:], y[100:]
    )
    exact = np.einsum("pr,ri,rj->pij", weights, values[:, :-1], values)
    full_error, truncated_error = np.abs(
        series.weighted_products(moments, queries) - exact[:, None]
    ).max(axis=(0, 2, 3))
    assert full_error < min(truncated_error, 0.01)


def test_evaluation_count_scales_roughly_linearly_with_row_count(spark):
    rng = np.random.default_rng(2)
    centres = rng.uniform(-3, 3, (4, 4))
    small_cost, large_cost = (
        verify_and_count_evaluations(
            spark,
            make_clustered_samples(rng, 4 * n, centres),
            make_clustered_samples(rng, n, centres)[:, :-1],
            50,
        )
        for n in (2_000, 20_000)
    )
    assert small_cost < 0.15 * 2_000 * 8_000 and large_cost < 16 * small_cost


def test_handles_distant_clusters_outliers_and_data_skew(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = np.random.default_rng(3)
    centres = np.array([[8.0, -8, 8], [24, 0, 0], [1e6, 0, -8], [0, 0, 0]])
    train_data = np.vstack(
        [
            make_clustered_samples(rng, 4_000, centres),
            np.tile([8.5, -8, 8, 1], (2_000, 1)),
            [[1e200, 0, 0, 1]],
        ]
    )
    outliers = centres[0] + np.linspace(0, 14, 29)[:, None] * [0, 0.6, 0.8]
    queries = np.vstack(
        [outliers, make_clustered_samples(rng, 60, centres)[:, :-1], [[500, 0, 0]]]
    )
    with np.errstate(all="ignore"):
        verify_and_count_evaluations(spark, train_data, queries, len(queries))
