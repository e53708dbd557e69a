"""Property checks for jobs that have more than one valid output.

Each check is named after its job and takes the job's output rows, as dicts, and the input `Tables`.
"""

import math
import posixpath
import re
from collections import Counter
from contextlib import suppress
from operator import itemgetter
from statistics import fmean, median, pvariance

import numpy as np
import pytest

from tallyworks.plain_sql import plain_sql
from tallyworks.plans.warehouse.migration import column_type_migration
from tests.support.brute_force.files import read_sources
from tests.support.brute_force.models import (
    load_embedding_matrix,
    forecast,
    grow,
    predict_local_linear,
    mean_leaf,
    load_sample_matrix,
)
from tests.support.brute_force.statistics import (
    all_finite,
    deduplicate_bars,
    group_by,
    tokenize_messages,
)
from tests.support.brute_force.stores import watchlist_flatten


def _assert_kmeans_converged(points, labels):
    """Assert that every point is assigned to its nearest centroid."""
    unique_labels = np.unique(labels)
    sq_distances = (
        (
            points[:, None]
            - [points[labels == label].mean(axis=0) for label in unique_labels]
        )
        ** 2
    ).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), np.searchsorted(unique_labels, labels)]
        <= sq_distances.min(axis=1) + 1e-9
    ).all()


def _assert_valid_clusters(rows, tables, k):
    rows.sort(key=lambda row: row["sample_id"])
    ids, points = load_sample_matrix(tables, "x1", "x2")
    labels = np.array([row["cluster_no"] for row in rows])
    assert [row["sample_id"] for row in rows] == ids.tolist()
    assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
    for label, members in group_by(rows, "cluster_no").items():
        centroid = points[labels == label].mean(axis=0)
        sq_distances = ((points[labels == label] - centroid) ** 2).sum(axis=1)
        assert np.allclose(
            [(row["centre_x1"], row["centre_x2"]) for row in members],
            centroid,
            1e-9,
            1e-9,
        )
        assert np.allclose(
            [row["sq_distance"] for row in members], sq_distances, 1e-9, 1e-9
        )
        assert np.allclose(
            [row["cluster_sse"] for row in members], sq_distances.sum(), 1e-9, 1e-9
        )
    return points, labels


def kmeans_clusters(rows, tables):
    points, labels = _assert_valid_clusters(rows, tables, 4)
    if rows:
        _assert_kmeans_converged(points, labels)


def bisecting_kmeans_clusters(rows, tables):
    points, labels = _assert_valid_clusters(rows, tables, 3)
    if not rows:
        return
    parent_labels = np.array([row["half_no"] for row in rows])
    trial_sse_by_parent = {row["half_no"]: row["trial_sse"] for row in rows}
    _assert_kmeans_converged(points, parent_labels)
    assert len(set(zip(parent_labels, labels))) == len(set(labels))
    for parent, trial_sse in trial_sse_by_parent.items():
        assert (trial_sse is None) == (
            len(np.unique(points[parent_labels == parent], axis=0)) == 1
        )
        if len(set(labels[parent_labels == parent])) == 2:
            _assert_kmeans_converged(
                points[parent_labels == parent], labels[parent_labels == parent]
            )
            assert trial_sse == pytest.approx(sum(row["sq_distance"] for row in rows))
            assert trial_sse == min(
                sse for sse in trial_sse_by_parent.values() if sse is not None
            )


def approximate_neighbours(rows, tables):
    ids, vectors = load_embedding_matrix(tables)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    neighbours_by_id = group_by(rows, "vec_id")
    n_within_tolerance = 0
    for vec_id, vector in zip(ids, vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbours = sorted(
            neighbours_by_id[vec_id],
            key=lambda row: (row["distance"], row["neighbour_id"]),
        )
        assert [row["neighbour_no"] for row in neighbours] == list(
            range(1, min(4, len(ids)))
        )
        assert (
            len({vec_id, *(row["neighbour_id"] for row in neighbours)})
            == len(neighbours) + 1
        )
        for row, exact_distance in zip(neighbours, np.sort(distances)[1:]):
            assert row["distance"] == pytest.approx(
                distances[index_by_id[row["neighbour_id"]]], rel=1e-12
            )
            n_within_tolerance += row["distance"] <= 1.1 * exact_distance
    assert n_within_tolerance >= 0.9 * len(rows)


def approximate_cpu_percentiles(rows, tables):
    samples = {
        (row["hostname"], row["ctime"]): row
        for row in tables.rows("host_metrics")
        if all_finite(row["cpu_user"])
    }
    clusters = group_by(samples.values(), "cluster_name")
    expected_keys = [
        (cluster, percentile)
        for cluster in sorted(clusters)
        for percentile in (5, 50, 95)
    ]
    assert sorted((row["cluster_name"], row["pct"]) for row in rows) == expected_keys
    for row in rows:
        cpu_values = np.array(
            [sample["cpu_user"] for sample in clusters[row["cluster_name"]]]
        )
        assert row["n_samples"] == len(cpu_values) and row["cpu_user"] in cpu_values
        assert (cpu_values <= row["cpu_user"]).sum() >= (row["pct"] - 1) / 100 * len(
            cpu_values
        ) - 1
        assert (cpu_values < row["cpu_user"]).sum() <= (row["pct"] + 1) / 100 * len(
            cpu_values
        ) + 1


def _assert_sum_distribution_close(rows, histograms):
    exact_pmf = {0: 1.0}
    for histogram in histograms:
        previous_pmf, exact_pmf, n_days = exact_pmf, Counter(), histogram.total()
        for total, p in previous_pmf.items():
            exact_pmf.update(
                {total + value: p * n / n_days for value, n in histogram.items()}
            )
    sampled_pmf = {row["x"]: row["p"] for row in rows}
    assert sum(row["n_trials"] for row in rows) == 2000 and set(sampled_pmf) <= set(
        exact_pmf
    )
    assert (
        np.abs(
            np.cumsum([exact_pmf[x] - sampled_pmf.get(x, 0) for x in sorted(exact_pmf)])
        ).max()
        <= 0.08
    )


def sampled_sum_distribution(rows, tables):
    bars_by_code = group_by(deduplicate_bars(tables, "change_rate"), "code")
    rows_by_code = group_by(rows, "code")
    assert set(rows_by_code) == set(bars_by_code)
    for code, bars in bars_by_code.items():
        _assert_sum_distribution_close(
            rows_by_code[code],
            [Counter(math.floor(bar["change_rate"]) for bar in bars)] * 5,
        )


def portfolio_return_simulation(rows, tables):
    bars_by_code = group_by(deduplicate_bars(tables, "change_rate"), "code")
    rows_by_file = group_by(rows, "file_id")
    holdings = {
        (row[0], row[5])
        for row in watchlist_flatten(tables)
        if row[2] == "stock" and row[5] in bars_by_code
    }
    assert set(rows_by_file) == {file_id for file_id, _ in holdings}
    for file_id, distribution in rows_by_file.items():
        portfolio_bars = [
            bars_by_code[code]
            for holding_file_id, code in holdings
            if holding_file_id == file_id
        ]
        assert {row["n_stocks"] for row in distribution} == {len(portfolio_bars)}
        _assert_sum_distribution_close(
            distribution,
            [
                Counter(math.floor(bar["change_rate"] + 0.5) for bar in bars)
                for bars in portfolio_bars
            ],
        )


def multivariate_local_regression(rows, tables):
    ids, matrix = load_sample_matrix(tables, "x0", "x1", "x2", "x3", "y")
    train_data, rows = matrix[ids % 5 != 0], sorted(rows, key=itemgetter("sample_id"))
    assert [(row["sample_id"], row["y"]) for row in rows] == list(
        zip(ids[ids % 5 == 0], matrix[ids % 5 == 0, -1])
    )
    for row, point in zip(rows, matrix[ids % 5 == 0]):
        expected = predict_local_linear(train_data, point[:-1], 1.0)
        assert row["prediction"] == (
            expected
            and pytest.approx(expected, abs=train_data[:, -1].std() / 100 + 1e-9)
        )
    sq_errors = [
        (row["y"] - row["prediction"]) ** 2
        for row in rows
        if row["prediction"] is not None
    ]
    assert all(
        row["rss"] == (pytest.approx(sum(sq_errors)) if sq_errors else None)
        for row in rows
    )


def bisecting_custom_distance(rows, tables):
    points = load_sample_matrix(tables, "x1", "x2")[1]
    sizes = [row["n_rows"] for row in rows]
    centroids = [(row["centre_x1"], row["centre_x2"]) for row in rows]
    assert (
        len(rows) == min(3, len(np.unique(points, axis=0)))
        and all(sizes)
        and sum(sizes) == len(points)
    )
    if rows:
        assert np.average(centroids, axis=0, weights=sizes) == pytest.approx(
            points.mean(axis=0)
        )
        assert (
            sum(row["cluster_sse"] for row in rows)
            < (np.abs(points - points.mean(axis=0)).sum(axis=1) ** 2).sum()
        )


def stored_tree_scoring(rows, tables):
    """Check that all holdout samples are returned and those with finite x0 are scored by the training-set tree."""
    ids, matrix = load_sample_matrix(tables, "x0", "y_curve")
    nodes = grow(matrix[ids % 5 != 0, :1], matrix[ids % 5 != 0, 1], mean_leaf, 20, 1)
    holdout_x0 = {
        row["sample_id"]: row["x0"]
        for row in tables.rows("samples")
        if row["sample_id"] % 5 == 0
    }
    expected = {
        key: forecast(nodes, [x0]) if nodes and all_finite(x0) else None
        for key, x0 in holdout_x0.items()
    }
    assert len(rows) == len(expected) and all(
        (row["leaf"] in nodes) == (row["prediction"] is not None) for row in rows
    )
    assert {row["sample_id"]: row["prediction"] for row in rows} == pytest.approx(
        expected
    )


def posterior_rating_simulation(rows, tables):
    """Check the 5th, 50th and 95th score percentiles against a much larger sample drawn by a different method."""
    ratings_by_item = group_by(
        [row for row in tables.rows("ratings") if row["rating"] in range(1, 6)],
        "item_id",
    )
    assert sorted(map(itemgetter("item_id", "n_ratings"), rows)) == sorted(
        (key, len(ratings)) for key, ratings in ratings_by_item.items()
    )
    for row in rows:
        alphas = (
            np.bincount(
                [rating["rating"] for rating in ratings_by_item[row["item_id"]]],
                minlength=6,
            )[1:]
            + 1
        )
        gamma_draws = np.random.default_rng(1).gamma(alphas, size=(20_000, 5))
        scores = gamma_draws @ np.arange(1, 6) / gamma_draws.sum(axis=1)
        cdf_values = [
            np.mean(scores <= row[f"score_{name}"])
            for name in ("low", "median", "high")
        ]
        assert (
            np.abs(np.subtract(cdf_values, [0.05, 0.5, 0.95])) <= [0.03, 0.06, 0.03]
        ).all()


def stock_close_forest(rows, tables):
    bars = deduplicate_bars(
        tables, "open_price", "high_price", "low_price", "volume", "close_price"
    )
    get_key = itemgetter("code", "tran_date", "close_price")
    assert sorted(map(get_key, rows)) == sorted(map(get_key, bars))
    assert all(
        all_finite(row["prediction"]) if row["is_test"] else row["prediction"] is None
        for row in rows
    )
    test_rows = [row for row in rows if row["is_test"]]
    mse = (
        fmean((row["prediction"] - row["close_price"]) ** 2 for row in test_rows)
        if test_rows
        else None
    )
    assert all(
        reported == pytest.approx(mse) for reported in {row["mse"] for row in rows}
    )
    if len(rows) >= 500:
        assert 0.14 <= len(test_rows) / len(rows) <= 0.26
        assert mse < pvariance([row["close_price"] for row in test_rows]) / 4
        baseline_prices = {
            get_key(bar): median(
                bar[f"{name}_price"] for name in ("open", "high", "low")
            )
            for bar in bars
        }
        assert mse < fmean(
            (baseline_prices[get_key(row)] - row["close_price"]) ** 2
            for row in test_rows
        )


def mail_word_vectors(rows, tables):
    expected = [
        (msg_id, word, n)
        for msg_id, _, words in tokenize_messages(tables)
        for word, n in words.items()
    ]
    assert sorted(
        (row["msg_id"], row["word"], row["n_times"]) for row in rows
    ) == sorted(expected)
    vocabulary = {(row["word_index"], row["word"]) for row in rows}
    assert sorted(index for index, _ in vocabulary) == list(
        range(len({word for _, word, _ in expected}))
    )
    assert all(row["vocabulary_size"] == len(vocabulary) for row in rows)


def source_full_conversion(rows, tables):
    _assert_converted(
        rows,
        {
            file["file_id"]: text
            for file, text in read_sources(tables, ".pc", ".c", ".h")
        },
    )


def source_tree_conversion(rows, tables):
    originals = {}
    for file in tables.rows("source_tree"):
        if (
            file["file_path"].endswith((".pc", ".c", ".h"))
            and file["file_bytes"] is not None
        ):
            with suppress(UnicodeDecodeError):
                originals[file["file_id"]] = file["file_bytes"].decode("gbk")
    _assert_converted(rows, originals)


def _count_declarations(text):
    return "".join(
        re.findall(r"(?is)BEGIN DECLARE SECTION;(.*?)END DECLARE", text)
    ).count(";")


def _assert_converted(rows, originals):
    # Headers that contain SQL after conversion, even just a SQL include, must be guarded for both compilers.
    sql_headers = {
        row["file_path"]
        for row in rows
        if row["file_path"].endswith(".h") and "EXEC SQL" in row["new_text"]
    }
    for row in rows:
        code = re.sub(r"(?s)/\*.*?\*/", "", row["new_text"])
        for guard, name in re.findall(
            r'(?m)^(#else\n|#define \w+ TRUE\n)?#include "([^"]+)"', code
        ):
            assert (
                guard
                or posixpath.normpath(f"{row['file_path']}/../{name}")
                not in sql_headers
            )

    assert sorted(row["file_id"] for row in rows) == sorted(originals)
    for row in rows:
        before, after = originals[row["file_id"]], row["new_text"]
        added = {
            keyword: after.count(keyword) - before.count(keyword)
            for keyword in ("BEGIN DECLARE", "END DECLARE")
        }
        assert added["BEGIN DECLARE"] == added["END DECLARE"]
        assert _count_declarations(after) - _count_declarations(before) >= (
            row["n_declared"] > 0
        )
        assert after.count("#if") <= before.count("#if") - row["n_conditionals"] or row[
            "file_path"
        ].endswith(".h")
        assert not re.search(r'exec sql|<oci\.h>|#include "\./', after)


def migration_ddl_script(rows, tables):
    rows_by_object = {row["obj_id"]: row for row in rows}
    columns_by_object = group_by(
        tables.query(plain_sql(column_type_migration)).to_pylist(), "obj_id"
    )
    for entry in tables.rows("warehouse_objects"):
        kind, name = entry["obj_kind"], f"{entry['schema_name']}.{entry['obj_name']}"
        row = rows_by_object.pop(entry["obj_id"], {"statement": "", "phase_no": None})
        assert row["phase_no"] in (
            None,
            ["sequence", "table", "view", "function"].index(kind) + 1,
        )
        if kind == "sequence":
            maxvalue_clause = (
                "NO MAXVALUE"
                if entry["max_value"] is None
                else f"MAXVALUE {min(entry['max_value'], 10**18 - 1)}"
            )
            assert row["statement"].endswith(
                f"CREATE SEQUENCE {name} {maxvalue_clause};"
            )
        elif kind == "table":
            expected_types = [
                column["new_type"]
                for column in columns_by_object[entry["obj_id"]]
                if column["new_type"]
            ]
            assert all(
                new_type in row["statement"].partition(f"CREATE TABLE {name} (")[2]
                for new_type in expected_types
            )
            assert not re.search(r"ENABLE|NUMBER\(\*", row["statement"])
        else:
            body = re.sub(
                r"(?i)\A\s*CREATE\s+FUNCTION",
                "CREATE OR REPLACE FUNCTION",
                entry["body"] or "",
            )
            assert body in row["statement"] and bool(body) == bool(row["statement"])
    assert not rows_by_object


PROPERTY_CHECKS = {
    check.__name__: check
    for check in (
        kmeans_clusters,
        bisecting_kmeans_clusters,
        approximate_neighbours,
        approximate_cpu_percentiles,
        sampled_sum_distribution,
        portfolio_return_simulation,
        multivariate_local_regression,
        bisecting_custom_distance,
        stored_tree_scoring,
        posterior_rating_simulation,
        stock_close_forest,
        mail_word_vectors,
        source_full_conversion,
        source_tree_conversion,
        migration_ddl_script,
    )
}
