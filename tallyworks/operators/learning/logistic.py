"""Logistic regression by full-batch gradient ascent, using far fewer scans than iterations.

A naive implementation scans the data on every iteration. Here one scan computes the gradient and Hessian at
many anchor points along an estimate of the remaining optimisation path, which is then recomputed from them.
This is Newton's method on the path, so the estimate converges quadratically. An iteration is accepted only if
it starts close enough to an anchor that the Taylor remainder bound is below rounding error, so the result
matches plain gradient ascent. The first pending iteration is always evaluated exactly.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.overall import sum_over_batches
from tallyworks.parallel import ensure_min_partitions
from tallyworks.workspace import checkpoint

_ERROR_PER_CYCLE = 1e-14
# Half the maximum second derivative of the logistic function, rounded up.
_CURVATURE = 0.05
_BLOCK_ROWS = 256


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    n_iterations: int,
    max_learning_rate: float,
) -> list[float] | None:
    """Return the intercept and weights after ``n_iterations``, starting from all ones, or None for empty input.

    The gradient is summed over the rows, so the learning rate is capped at 1/n for large inputs.
    """
    train_df = checkpoint(
        ensure_min_partitions(
            df.select(is_positive.cast("double").alias("_label"), *features)
        )
    )
    sq_norm_sql = " + ".join(["1", *(f"pow(`{name}`, 2)" for name in features)])
    n_rows, norm_sum, cubed_norm_sum = train_df.selectExpr(
        "count(*)", f"sum(sqrt({sq_norm_sql}))", f"sum(pow({sq_norm_sql}, 1.5D))"
    ).first()
    if not n_rows:
        return None
    learning_rate = min(max_learning_rate, 1 / n_rows)
    trust_radius = (
        _ERROR_PER_CYCLE / (learning_rate * _CURVATURE * cubed_norm_sum)
    ) ** 0.5

    weights = np.ones(len(features) + 1)
    anchors = weights[None]
    while n_iterations:
        derivatives = _compute_gradients_and_hessians(train_df, anchors)
        path, drift = _approximate_path(
            weights,
            anchors,
            learning_rate * derivatives,
            n_iterations,
            max_step=learning_rate * norm_sum,
        )
        n_accepted = np.count_nonzero(drift <= trust_radius)
        weights = path[n_accepted]
        n_iterations = n_iterations - n_accepted
        # Use fewer anchors where the path is still uncertain, since dense evaluation there would be wasted.
        spacing = np.maximum(np.minimum(drift / 20, drift**2), trust_radius / 2)
        anchors = _downsample_path(path[n_accepted:-1], spacing[n_accepted:])
    return weights.tolist()


def _compute_gradients_and_hessians(
    train_df: DataFrame, anchors: np.ndarray
) -> np.ndarray:
    """Return one matrix per anchor, with the gradient in the first row and the Hessian in the rest."""
    n_anchors, n_weights = anchors.shape

    def compute_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        derivatives = np.zeros((n_anchors, n_weights + 1, n_weights))
        for block in np.split(matrix, range(_BLOCK_ROWS, len(matrix), _BLOCK_ROWS)):
            labels = block[:, 0]
            design_matrix = np.column_stack([np.ones(len(block)), block[:, 1:]])
            # The logistic function is (1 + tanh(z/2)) / 2, which cannot overflow.
            tanh_half_z = np.tanh((anchors / 2) @ design_matrix.T)
            outer_products = (
                design_matrix[:, :, None] * design_matrix[:, None, :]
            ).reshape(len(block), -1)
            derivatives[:, 0] += (
                labels - 0.5
            ) @ design_matrix - tanh_half_z @ design_matrix / 2
            derivatives[:, 1:] += (
                (tanh_half_z * tanh_half_z - 1) @ outer_products / 4
            ).reshape(n_anchors, n_weights, n_weights)
        return derivatives

    return sum_over_batches(
        train_df, compute_batch_derivatives, (n_anchors, n_weights + 1, n_weights)
    )


def _approximate_path(
    initial_weights: np.ndarray,
    anchors: np.ndarray,
    scaled_derivatives: np.ndarray,
    n_iterations: int,
    max_step: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the approximate weight path and, per iteration, the running maximum distance to the nearest anchor."""
    path, drift = [initial_weights], []
    for _ in range(n_iterations):
        offsets = path[-1] - anchors
        distances = np.linalg.norm(offsets, axis=1)
        nearest = distances.argmin()
        step = (
            scaled_derivatives[nearest, 0]
            + offsets[nearest] @ scaled_derivatives[nearest, 1:]
        )
        path.append(path[-1] + step.clip(-max_step, max_step))
        drift.append(distances[nearest])
    return np.array(path), np.maximum.accumulate(drift)


def _downsample_path(path: np.ndarray, spacing: np.ndarray) -> np.ndarray:
    """Select the first point, and each later point that is farther than its spacing from all selected points."""
    selected = path[:1]
    for point, min_distance in zip(path, spacing):
        if np.linalg.norm(selected - point, axis=1).min() > min_distance:
            selected = np.vstack([selected, point])
    return selected


def predicted_probability(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the predicted probability of the positive class."""
    logit = sum(
        (F.col(name) * weight for name, weight in zip(features, weights[1:])),
        F.lit(weights[0]),
    )
    return 1 / (1 + F.exp(-logit))
