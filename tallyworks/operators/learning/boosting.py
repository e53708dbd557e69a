"""AdaBoost over decision stumps."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import double_array, double_sql
from tallyworks.operators.per_row import with_computed
from tallyworks.workspace import checkpoint

SIDES = ("lt", "gt")
_TIE_TOLERANCE = 1e-9
_MIN_ERROR = 1e-16
# Above this many features, aggregating over all feature pairs costs more than the pass it saves.
_MAX_PAIRED_FEATURES = 8


@dataclass(frozen=True)
class Stump:
    """A decision stump. Side 'lt' predicts -1 at or below the threshold and 1 above it; 'gt' is the reverse.

    ``training_error`` is the error rate of the ensemble up to and including this stump.
    """

    feature: str
    threshold: float
    side: str
    alpha: float
    weighted_error: float
    training_error: float | None = None

    @property
    def vote_above(self) -> float:
        """The weighted vote for values above the threshold, negated for values at or below it."""
        return self.alpha if self.side == "lt" else -self.alpha


def ensemble_score(stumps: Sequence[Stump]) -> Column:
    """Return the sum of the weighted votes, whose sign is the predicted class."""
    votes = (
        f"if(`{stump.feature}` > {double_sql(stump.threshold)}, 1, -1) * {double_sql(stump.vote_above)}"
        for stump in stumps
    )
    return F.expr(" + ".join(["0D", *votes]))


def evaluate_all_stumps(
    df: DataFrame, features: Sequence[str], label_col: str, n_steps: int = 10
) -> list[tuple]:
    """Return (feature, step, side, threshold, unweighted error rate) for every candidate in `boost_stumps`."""
    thresholds = _compute_thresholds(df, features, n_steps)
    if thresholds is None:
        return []
    pair_weights = _compute_weights(
        _count_cells(df, features, label_col, thresholds),
        np.zeros((len(features), n_steps + 3)),
    )
    return [
        (
            features[feature_idx],
            split_idx - 1,
            SIDES[side],
            thresholds[feature_idx, split_idx],
            error,
        )
        for (feature_idx, split_idx, side), error in np.ndenumerate(
            _compute_stump_errors(_reweight_by_feature(pair_weights))
        )
    ]


def boost_stumps(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_rounds: int,
    n_steps: int = 10,
) -> list[Stump]:
    """Fit stumps until ``max_rounds`` is reached or the training error is zero. Labels must be -1 or 1.

    Thresholds split each feature's range into ``n_steps`` bins, with one extra threshold below the
    minimum. Rows in the same bins always get the same votes, so the data is aggregated once into a
    bounded number of histogram cells. Cell weights are derived from the current ensemble, so nothing
    is written between passes. A stump reweights by a single feature's bin, so weights aggregated by
    feature pair also determine the next round's weights, and one pass can fit two stumps.
    """
    thresholds = _compute_thresholds(df, features, n_steps)
    if thresholds is None or not max_rounds:
        return []
    cells_df = checkpoint(_count_cells(df, features, label_col, thresholds))

    # scores[i][f, b] is the score contribution of the first i stumps for bin b of feature f.
    scores = [np.zeros((len(features), n_steps + 3))]
    stumps: list[Stump] = []
    stumps_per_pass = 2 if len(features) <= _MAX_PAIRED_FEATURES else 1
    while len(stumps) < max_rounds:
        pair_weights = _compute_weights(cells_df, scores[-1])
        weights = _reweight_by_feature(pair_weights)
        # A misclassified row has weight >= 1, so a total below 1 means zero training error.
        if weights[:, 0].sum() < 1:
            break
        for _ in range(min(stumps_per_pass, max_rounds - len(stumps))):
            stump, feature_idx, votes = _find_best_stump(weights, features, thresholds)
            stumps.append(stump)
            scores.append(scores[-1].copy())
            scores[-1][feature_idx] += votes
            weights = _reweight_by_feature(pair_weights, feature_idx, votes)

    error_rates = _compute_error_rates(cells_df, np.array(scores[1:]))
    n_rounds = error_rates.index(0) + 1 if 0 in error_rates else len(error_rates)
    return [
        replace(stump, training_error=rate)
        for stump, rate in zip(stumps, error_rates[:n_rounds])
    ]


def _reweight_by_feature(
    pair_weights: np.ndarray, feature_idx: int = 0, votes: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return weights by (class, feature, bin) after applying a stump's ``votes`` to the bins of one feature."""
    factors = np.exp([votes, -votes]).reshape(2, -1, 1, 1)
    return (pair_weights[:, feature_idx] * factors).sum(axis=1)


def _find_best_stump(
    weights: np.ndarray, features: Sequence[str], thresholds: np.ndarray
) -> tuple[Stump, int, np.ndarray]:
    """Return the first stump with the lowest weighted error, its feature index, and its vote for each bin."""
    errors = _compute_stump_errors(weights)
    feature_idx, split_idx, side = np.unravel_index(
        np.argmax(errors <= errors.min() + _TIE_TOLERANCE), errors.shape
    )
    error = float(errors[feature_idx, split_idx, side])
    alpha = math.log((1 - error) / max(error, _MIN_ERROR)) / 2
    stump = Stump(
        features[feature_idx],
        float(thresholds[feature_idx, split_idx]),
        SIDES[side],
        alpha,
        error,
    )
    return (
        stump,
        feature_idx,
        np.where(
            np.arange(weights.shape[2]) > split_idx, stump.vote_above, -stump.vote_above
        ),
    )


def _compute_thresholds(
    df: DataFrame, features: Sequence[str], n_steps: int
) -> np.ndarray | None:
    bounds = df.selectExpr(
        *(f"array(min(`{name}`), max(`{name}`))" for name in features)
    ).first()
    if None in bounds[0]:
        return None
    low, high = np.hsplit(np.array(bounds, float), 2)
    return low + np.arange(-1, n_steps + 1) * ((high - low) / n_steps)


def _count_cells(
    df: DataFrame, features: Sequence[str], label_col: str, thresholds: np.ndarray
) -> DataFrame:
    """Count rows by label and bins, adding each cell's indices into the flattened score and weight arrays."""
    n_bins = thresholds.shape[1] + 1
    n_slots = len(features) * n_bins
    slot_exprs = []
    for i, (name, splits) in enumerate(zip(features, thresholds)):
        clauses = (
            f"WHEN `{name}` <= {double_sql(split)} THEN {slot}"
            for slot, split in enumerate(splits, i * n_bins)
        )
        slot_exprs.append(
            f"CASE {' '.join(clauses)} ELSE {(i + 1) * n_bins - 1} END AS slot_{i}"
        )
    pair_exprs = [
        f"(int(label > 0) * {n_slots} + slot_{first}) * {n_slots} + slot_{second}"
        for first, second in combinations_with_replacement(range(len(features)), 2)
        if first == 0 or len(features) <= _MAX_PAIRED_FEATURES
    ]
    binned_df = df.selectExpr(f"`{label_col}` AS label", *slot_exprs)
    index_exprs = (
        f"array({', '.join(binned_df.columns[1:])}) AS slots",
        f"array({', '.join(pair_exprs)}) AS pairs",
    )
    return (
        binned_df.groupBy(*binned_df.columns)
        .count()
        .selectExpr("label", "count", *index_exprs)
    )


def _compute_weights(cells_df: DataFrame, scores: np.ndarray) -> np.ndarray:
    """Compute the boosting weights for a score table, indexed by (class, feature A, bin A, feature B, bin B)."""
    margin = " + ".join(f"scores[slots[{i}]]" for i in range(len(scores)))
    scored_df = cells_df.withColumn("scores", double_array(scores.ravel()))
    weighted_df = scored_df.selectExpr(
        "explode(pairs) AS pair", f"count * exp(-label * ({margin})) AS weight"
    )
    pair_indices, weight_sums = (
        weighted_df.groupBy("pair").sum("weight").toArrow().columns
    )

    weights = np.zeros((2, scores.size, scores.size))
    weights.flat[pair_indices.to_numpy()] = weight_sums.to_numpy()
    return np.maximum(weights, weights.transpose(0, 2, 1)).reshape(
        2, *scores.shape, *scores.shape
    )


def _compute_error_rates(cells_df: DataFrame, scores: np.ndarray) -> list[float]:
    """Compute the misclassification rate of each score table. A score of 0 counts as misclassified."""

    def build_error_rate_expr(offset: int) -> str:
        margin = " + ".join(
            f"scores[{offset} + slots[{i}]]" for i in range(scores.shape[1])
        )
        return (
            f"sum(if(label * ({margin}) > 0, 0, count)) / sum(count) AS from_{offset}"
        )

    scored_df = with_computed(cells_df, scores=double_array(scores.ravel()))
    return list(
        scored_df.selectExpr(
            *map(build_error_rate_expr, range(0, scores.size, scores[0].size))
        ).first()
    )


def _compute_stump_errors(weights: np.ndarray) -> np.ndarray:
    """Compute weighted stump errors by (feature, threshold, side) from weights by (class, feature, bin)."""
    negative_below, positive_below = np.cumsum(weights, axis=2)[..., :-1]
    negative_above, positive_above = np.cumsum(weights[..., ::-1], axis=2)[..., -2::-1]
    errors = np.stack(
        [positive_below + negative_above, negative_below + positive_above], axis=-1
    )
    return errors / weights[:, 0].sum()
