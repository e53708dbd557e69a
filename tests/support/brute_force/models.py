"""Brute-force reference implementations of the numeric models, using dense in-memory matrices."""

import math

import numpy as np

from tests.support.brute_force.statistics import all_finite

FEATURES = ("x0", "x1", "x2", "x3", "x4", "x5")


def load_sample_matrix(tables, *columns):
    rows = sorted(tables.rows("samples"), key=lambda row: row["sample_id"])
    rows = [row for row in rows if all_finite(*(row[name] for name in columns))]
    if "outcome" in columns:
        rows = [row for row in rows if row["outcome"] in (-1, 1)]
    matrix = np.array([[row[name] for name in columns] for row in rows], float).reshape(
        -1, len(columns)
    )
    return np.array([row["sample_id"] for row in rows], int), matrix


def load_embedding_matrix(tables):
    rows = [
        row
        for row in tables.rows("embeddings")
        if len(row["embedding"] or []) == 64 and all_finite(*row["embedding"])
    ]
    return [row["vec_id"] for row in rows], np.array(
        [row["embedding"] for row in rows], float
    )


def _select_best_candidate(candidates):
    min_error = min(candidate[0] for candidate in candidates)
    return next(
        candidate for candidate in candidates if candidate[0] <= min_error + 1e-9
    )


def _predict_stump(x, feature, threshold, side):
    return np.where(
        (x[:, FEATURES.index(feature)] <= threshold) == (side == "lt"), -1, 1
    )


def _fit_adaboost(matrix, max_rounds):
    x, y = matrix[:, :-1], matrix[:, -1]
    weights, scores = np.ones(len(y)), np.zeros(len(y))
    for round_no in range(1, max_rounds + 1 if len(y) else 0):
        weights /= weights.sum()
        stumps = [
            (
                feature,
                float(values.min() + j * ((values.max() - values.min()) / 10)),
                side,
            )
            for feature, values in zip(FEATURES, x.T)
            for j in range(-1, 11)
            for side in ("lt", "gt")
        ]
        error, stump = _select_best_candidate(
            [
                (float(weights[_predict_stump(x, *stump) != y].sum()), stump)
                for stump in stumps
            ]
        )
        alpha = 0.5 * math.log((1 - error) / max(error, 1e-16))
        weights *= np.exp(-alpha * y * _predict_stump(x, *stump))
        scores += alpha * _predict_stump(x, *stump)
        yield round_no, *stump, alpha, error, float(np.mean(np.sign(scores) != y))
        if (np.sign(scores) == y).all():
            return


def adaboost_train(tables):
    return _fit_adaboost(load_sample_matrix(tables, *FEATURES, "outcome")[1], 40)


def adaboost_holdout_classify(tables):
    ids, matrix = load_sample_matrix(tables, *FEATURES, "outcome")
    stumps = list(_fit_adaboost(matrix[ids % 5 != 0], 10))
    test_data = matrix[ids % 5 == 0]
    if not stumps or not len(test_data):
        return []
    scores = sum(stump[4] * _predict_stump(test_data, *stump[1:4]) for stump in stumps)
    error_rate = float(np.mean(np.sign(scores) != test_data[:, -1]))
    rows = zip(ids[ids % 5 == 0].tolist(), test_data[:, -1], scores.tolist())
    return [
        (sample_id, int(outcome), score, int(np.sign(score)), error_rate)
        for sample_id, outcome, score in rows
    ]


def logistic_regression(tables):
    _, matrix = load_sample_matrix(tables, "x1", "x2", "outcome")
    if not len(matrix):
        return []
    design = np.column_stack([np.ones(len(matrix)), matrix[:, :2]])
    weights = np.ones(3)
    for _ in range(500):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        weights = weights + min(0.001, 1 / len(matrix)) * design.T @ (
            (matrix[:, 2] == 1) - p
        )
    return zip(("const", "x1", "x2"), weights.tolist())


def logistic_decision_boundary(tables):
    ids, matrix = load_sample_matrix(tables, "x1", "x2", "outcome")
    weights = dict(logistic_regression(tables))
    rows = []
    for sample_id, (x1, x2, outcome) in zip(ids.tolist(), matrix.tolist()):
        partial_logit = weights["const"] + weights["x1"] * x1
        p = 1 / (1 + math.exp(-partial_logit - weights["x2"] * x2))
        rows.append(
            (
                sample_id,
                int(outcome),
                p,
                1 if p > 0.5 else -1,
                -partial_logit / weights["x2"],
            )
        )
    n_misclassified = sum(row[1] != row[3] for row in rows)
    return [(*row, n_misclassified / len(rows)) for row in rows]


def kmeans_custom_distance(tables):
    _, points = load_sample_matrix(tables, "x1", "x2")
    if len(points) < 4:
        return
    centroids, labels = points[:4].copy(), None
    for _ in range(20):
        previous_labels = labels
        labels = np.abs(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    for label, centroid in enumerate(centroids):
        distances = np.abs(points[labels == label] - centroid).sum(axis=1)
        yield label, *centroid.tolist(), len(distances), float(distances @ distances)


def ols_regression(tables):
    _, matrix = load_sample_matrix(tables, *FEATURES, "y")
    design = np.column_stack([np.ones(len(matrix)), matrix[:, :-1]])
    y = matrix[:, -1]
    if len(y) < 7 or np.linalg.matrix_rank(design) < 7:
        return []
    weights = np.linalg.lstsq(design, y)[0]
    rss = float(((y - design @ weights) ** 2).sum())
    return [
        (term, weight, len(y), rss, rss / len(y))
        for term, weight in zip(("const", *FEATURES), weights.tolist())
    ]


def _load_standardised_samples(tables):
    _, matrix = load_sample_matrix(tables, *FEATURES, "y")
    if len(matrix):
        x, y = matrix[:, :-1], matrix[:, -1]
        yield (x - x.mean(axis=0)) / np.where(
            np.ptp(x, axis=0) > 0, x.var(axis=0), np.inf
        ), y - y.mean()


def ridge_path(tables):
    for x, y in _load_standardised_samples(tables):
        for step in range(30):
            weights = np.linalg.solve(
                x.T @ x + math.exp(step - 10) * np.eye(6), x.T @ y
            )
            yield from (
                (step, name, math.exp(step - 10), weight)
                for name, weight in zip(FEATURES, weights.tolist())
            )


def stagewise_regression(tables):
    for x, y in _load_standardised_samples(tables):
        weights = np.zeros(6, int)
        for step in range(1, 101):
            candidates = [
                weights + sign * unit
                for unit in np.eye(6, dtype=int)
                for sign in (-1, 1)
            ]
            _, weights = _select_best_candidate(
                [
                    (((y - x @ candidate / 100) ** 2).sum(), candidate)
                    for candidate in candidates
                ]
            )
            yield from (
                (step, name, weight) for name, weight in zip(FEATURES, weights.tolist())
            )


def pca_project_reconstruct(tables):
    ids, vectors = load_embedding_matrix(tables)
    if len(ids) < 2:
        return
    mean = vectors.mean(axis=0)
    components = np.linalg.svd(vectors - mean, full_matrices=len(ids) < 3)[2][:3]
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    )
    for vec_id, scores in zip(ids, (vectors - mean) @ components.T):
        for dim, reconstructed in enumerate((mean + scores @ components).tolist()):
            yield vec_id, dim, float(scores[dim]) if dim < 3 else None, reconstructed


def mean_leaf(_x, y):
    """Fit a constant leaf and return its sum of squared errors, intercept (the mean) and slope (zero)."""
    return float(((y - y.mean()) ** 2).sum()), float(y.mean()), 0.0


def median_leaf(_x, y):
    """Return (absolute error, median, absolute error); the error is repeated so it is stored on the node."""
    sorted_y = np.sort(y)
    median = float(sorted_y[(len(y) - 1) // 2] + sorted_y[len(y) // 2]) / 2
    error = float(np.abs(y - median).sum())
    return error, median, error


def line_leaf(x, y):
    x_centred = x[:, 0] - x[:, 0].mean()
    y_centred = y - y.mean()
    if not np.ptp(x_centred):
        return None
    slope = x_centred @ y_centred / (x_centred @ x_centred)
    return (
        float(((y_centred - slope * x_centred) ** 2).sum()),
        float(y.mean() - slope * x[:, 0].mean()),
        float(slope),
    )


def grow(x, y, leaf, min_rows, min_gain, path=""):
    """Build a regression tree as a mapping of node path to (feature, threshold, row count, *leaf parameters).

    The leaf parameters are the intercept and slope, or the median and error for `median_leaf`.
    """
    node_fit = leaf(x, y) if len(y) else None
    if node_fit is None:
        return {}
    splits = []
    for feature, values in enumerate(x.T if np.ptp(y) else []):
        for threshold in np.unique(values).tolist():
            masks = values > threshold, values <= threshold
            child_fits = [
                leaf(x[mask], y[mask]) if mask.sum() >= min_rows else None
                for mask in masks
            ]
            if all(child_fits):
                splits.append((child_fits[0][0] + child_fits[1][0], feature, threshold))
    if not splits or node_fit[0] - _select_best_candidate(splits)[0] < min_gain:
        return {path: (None, None, len(y), *node_fit[1:])}
    _, feature, threshold = _select_best_candidate(splits)
    nodes = {path: (feature, threshold, len(y), *node_fit[1:])}
    for branch, mask in (
        ("L", x[:, feature] > threshold),
        ("R", x[:, feature] <= threshold),
    ):
        nodes |= grow(x[mask], y[mask], leaf, min_rows, min_gain, path + branch)
    return nodes


def forecast(nodes, point):
    path = ""
    while nodes[path][0] is not None:
        path += "L" if point[nodes[path][0]] > nodes[path][1] else "R"
    return float(nodes[path][3] + nodes[path][4] * point[0])


def prune_tree(nodes, x, y, path=""):
    """Prune against holdout data and return nodes as (path, threshold, prediction, holdout count), root first."""
    feature, threshold, _, mean, _ = nodes[path]
    if feature is None:
        return [(path, None, mean, len(y))]
    left_mask = x[:, feature] > threshold
    left = prune_tree(nodes, x[left_mask], y[left_mask], path + "L")
    right = prune_tree(nodes, x[~left_mask], y[~left_mask], path + "R")
    if len(left) == len(right) == 1:
        merged = (left[0][2] + right[0][2]) / 2
        gain = ((y - np.where(left_mask, left[0][2], right[0][2])) ** 2).sum() - (
            (y - merged) ** 2
        ).sum()
        if not len(y) or gain > 1e-12:
            return [(path, None, merged, len(y))]
    return [(path, threshold, None, len(y)), *left, *right]


def regression_tree(tables):
    _, matrix = load_sample_matrix(tables, *FEATURES, "y")
    for path, (feature, threshold, n_rows, mean, _) in grow(
        matrix[:, :-1], matrix[:, -1], mean_leaf, 4, 1
    ).items():
        yield path, (
            None if feature is None else FEATURES[feature]
        ), threshold, n_rows, mean


def custom_leaf_tree(tables):
    _, matrix = load_sample_matrix(tables, *FEATURES, "y")
    for path, (feature, *node) in grow(
        matrix[:, :-1], matrix[:, -1], median_leaf, 4, 1 - 1e-6
    ).items():
        yield path, None if feature is None else FEATURES[feature], *node


def custom_leaf_forecast(tables):
    ids, matrix = load_sample_matrix(tables, *FEATURES, "y")
    train_data, rows = matrix[ids % 5 != 0], []
    nodes = grow(train_data[:, :-1], train_data[:, -1], median_leaf, 4, 1 - 1e-6)
    for sample_id, point in zip(
        ids[ids % 5 == 0].tolist() if nodes else [], matrix[ids % 5 == 0].tolist()
    ):
        path = ""
        while nodes[path][0] is not None:
            path += "L" if point[nodes[path][0]] > nodes[path][1] else "R"
        rows.append((sample_id, point[-1], path, nodes[path][3]))
    return [
        (*row, float(np.mean([abs(y - prediction) for _, y, _, prediction in rows])))
        for row in rows
    ]


def model_tree(tables):
    _, matrix = load_sample_matrix(tables, "x0", "y_curve")
    return [
        (path, *node[1:])
        for path, node in grow(matrix[:, :1], matrix[:, 1], line_leaf, 10, 1).items()
    ]


def pruned_regression_tree(tables):
    ids, matrix = load_sample_matrix(tables, "x0", "y_curve")
    train_data = matrix[ids % 5 != 0]
    test_data = matrix[ids % 5 == 0]
    nodes = grow(train_data[:, :1], train_data[:, 1], mean_leaf, 1, -math.inf)
    return prune_tree(nodes, test_data[:, :1], test_data[:, 1]) if nodes else []


def tree_forecast_comparison(tables):
    ids, matrix = load_sample_matrix(tables, "x0", "y_curve")
    train_data = matrix[ids % 5 != 0]
    test_data = matrix[ids % 5 == 0]
    for name, leaf in (("mean", mean_leaf), ("line", line_leaf)):
        nodes = grow(train_data[:, :1], train_data[:, 1], leaf, 20, 1)
        if nodes and len(test_data):
            actual, predicted = test_data[:, 1].tolist(), [
                forecast(nodes, point) for point in test_data
            ]
            r = (
                float(np.corrcoef(predicted, actual)[0, 1])
                if np.ptp(predicted) and np.ptp(actual)
                else None
            )
            yield from (
                (sample_id, name, y, p, r)
                for sample_id, y, p in zip(
                    ids[ids % 5 == 0].tolist(), actual, predicted
                )
            )


def _compute_adaboost_scores(tables, matrix):
    stumps = _fit_adaboost(load_sample_matrix(tables, *FEATURES, "outcome")[1], 10)
    return sum(
        (stump[4] * _predict_stump(matrix, *stump[1:4]) for stump in stumps),
        np.zeros(len(matrix)),
    ).tolist()


def adaboost_roc_auc(tables):
    ids, matrix = load_sample_matrix(tables, *FEATURES, "outcome")
    if len(set(matrix[:, -1])) < 2:
        return []
    rows = sorted(
        zip(ids.tolist(), _compute_adaboost_scores(tables, matrix), matrix[:, -1]),
        key=lambda row: round(row[1], 9),
    )
    outcomes = np.array([outcome for *_, outcome in rows])
    fpr, tpr = (
        1 - np.cumsum(outcomes == label) / np.sum(outcomes == label)
        for label in (-1, 1)
    )
    auc = float(tpr[outcomes == -1].mean())
    return [
        (*row[:2], i + 1, float(fpr[i]), float(tpr[i]), auc)
        for i, row in enumerate(rows)
    ]


def stored_stumps_scoring(tables):
    ids, matrix = load_sample_matrix(tables, *FEATURES, "outcome")
    stumps = list(_fit_adaboost(matrix[ids % 5 != 0], 10))
    for row in (row for row in tables.rows("samples") if row["sample_id"] % 5 == 0):
        if stumps and all_finite(*(row[stump[1]] for stump in stumps)):
            x = np.array([[row[name] for name in FEATURES]], float)
            score = float(
                sum(stump[4] * _predict_stump(x, *stump[1:4])[0] for stump in stumps)
            )
            yield row["sample_id"], score, int(np.sign(score))
        else:
            yield row["sample_id"], None, None


def predict_local_linear(train_data, point, bandwidth):
    """Predict at ``point`` by locally weighted linear regression; the last column of ``train_data`` is the target."""
    offsets = train_data[:, :-1] - point
    weights = np.exp(-np.square(offsets / bandwidth).sum(axis=1) / 2)
    if (
        weights.sum() < 1e-12
        or np.linalg.eigvalsh(np.cov(offsets.T, aweights=weights, ddof=0))[0] < 1e-9
    ):
        return None
    design = np.column_stack([np.ones(len(offsets)), offsets])
    sqrt_weights = np.sqrt(weights)
    return float(
        np.linalg.lstsq(
            design * sqrt_weights[:, None], train_data[:, -1] * sqrt_weights
        )[0][0]
    )
