"""Test trees with leaf models fitted on raw rows against an exhaustive split search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.operators.learning import median_splits
from tallyworks.operators.learning.leaves import SplitLimits
from tallyworks.operators.learning.row_leaves import MedianLeaf, RowLeaf
from tallyworks.operators.learning.row_trees import predict_with_leaves, grow_row_tree
from tests.support.brute_force import models
from tests.support.compare import assert_same_rows

FEATURES = ["a", "b", "copy"]


class RangeLeaf(RowLeaf):
    """Leaf model that interpolates between the target's minimum and maximum using the first feature."""

    def fit(self, x, y):
        return np.array([y.min(), y.max()])

    def error(self, x, y):
        return len(y) * np.ptp(y)

    def predict(self, models, x):
        return models[:, 0] + x[:, 0] * (models[:, 1] - models[:, 0])


@pytest.fixture
def samples(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.random(240).round(2), rng.integers(4, size=240)])
    y = (4 * (x[:, 0] > 0.5) + x[:, 1] + rng.standard_cauchy(240)).round(1)
    x[:40], y[:40] = x[0], y[0]
    # Column "copy" ties with "a" on every split; the tie-break must pick "a".
    return (
        x,
        y,
        spark.createDataFrame(
            pa.table([np.arange(240), *x.T, x[:, 0], y], ["id", *FEATURES, "y"])
        ),
    )


def assert_same_tree(tree, expected):
    nodes_df = tree.nodes.selectExpr(
        "node_path", "feature_no", "threshold", "n_rows", "coefficients[0]"
    )
    assert_same_rows(nodes_df, [(path, *node[:4]) for path, node in expected.items()])


@given(st.lists(st.integers(-5, 5), min_size=1, max_size=40))
def test_running_median_errors_match_brute_force_for_every_prefix(values):
    y = np.array(values, float)
    sizes = np.arange(1, len(values) + 1)
    leaf = MedianLeaf()
    assert leaf.running_errors(y, y, sizes) == pytest.approx(
        RowLeaf.running_errors(leaf, y, y, sizes)
    )


def test_median_tree_matches_brute_force_when_nodes_span_multiple_tasks(samples):
    x, y, df = samples
    tree = grow_row_tree(
        df, FEATURES, "y", MedianLeaf(), SplitLimits(1, 4, max_depth=2), task_rows=14
    )
    full_tree = models.grow(x, y, models.median_leaf, 4, 1 - 1e-6)
    assert len(tree.crown) == 3
    expected = {
        path: node if len(path) < 2 else (None, None, *node[2:])
        for path, node in full_tree.items()
        if len(path) < 3
    }
    assert_same_tree(tree, expected)
    assert_same_rows(
        tree.nodes.select("node_path", "error"),
        [(path, node[4]) for path, node in expected.items()],
    )


def test_custom_leaf_model_is_used_for_training_and_prediction(samples):
    x, y, df = samples
    tree = grow_row_tree(df, FEATURES, "y", RangeLeaf(), SplitLimits(0.55, 10))
    expected = models.grow(
        x,
        y,
        lambda _, y: (len(y) * np.ptp(y), float(y.min()), float(y.max())),
        10,
        0.55,
    )
    assert_same_tree(tree, expected)
    for row in predict_with_leaves(tree, RangeLeaf(), df).collect():
        low, high = expected[row.leaf][3:]
        assert low <= row.y <= high and row.prediction == pytest.approx(
            low + row.a * (high - low)
        )

    with pytest.raises(ValueError, match="SharedLeaf"):
        grow_row_tree(df, FEATURES, "y", RangeLeaf(), task_rows=100)


@pytest.mark.parametrize("n_rows", [3, 9, 300, 3_000])
@pytest.mark.parametrize("signal", [0, 0.2, 5])
def test_error_bounds_never_prune_best_split(n_rows, signal):
    def select_best_split(splits):
        return [
            splits[i]
            for i in median_splits.shortlist_min_errors(
                np.array([split[0] for split in splits])
            )[:1]
        ]

    rng = np.random.default_rng(n_rows)
    leaf = MedianLeaf()
    for noise in (
        rng.normal(size=n_rows),
        rng.standard_cauchy(n_rows),
        rng.integers(3, size=n_rows),
        0,
    ):
        x = np.column_stack(
            [
                rng.random(n_rows),
                rng.random(n_rows).round(2),
                rng.integers(4, size=n_rows),
            ]
        )
        x, y = x[:, [0, 1, 2, 1]], 1e3 + signal * x[:, 1] + noise
        expected = select_best_split(RowLeaf.candidate_splits(leaf, x, y, 4))
        assert select_best_split(leaf.candidate_splits(x, y, 4)) == [
            pytest.approx(split) for split in expected
        ]


def test_only_shortlisted_root_features_are_scanned(samples, monkeypatch):
    (x, y, df), scanned_keys, original_scan = samples, [], median_splits.scan

    def spy_scan(input_df, keys, *args, **kwargs):
        if "feature_no" in keys:
            scanned_keys.extend(input_df.select(*keys).distinct().collect())
        return original_scan(input_df, keys, *args, **kwargs)

    monkeypatch.setattr(median_splits, "scan", spy_scan)
    tree = grow_row_tree(
        df.withColumn("b", df.id % 97), FEATURES, "y", MedianLeaf(), task_rows=100
    )
    x = np.column_stack([x[:, 0], np.arange(240) % 97])
    assert_same_tree(tree, models.grow(x, y, models.median_leaf, 4, 1 - 1e-6))
    assert len(tree.crown) > 1 and sorted(scanned_keys) == [("", 0), ("", 2)]
