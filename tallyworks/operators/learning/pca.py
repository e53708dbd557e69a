"""Principal component analysis (PCA) of a vector column."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix, to_matrix
from tallyworks.operators.overall import sum_over_batches


@dataclass(frozen=True)
class PrincipalComponents:
    """Fitted PCA model: the mean vector, one unit vector per row of ``axes``, and the sample variance along each."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, vector: Column) -> Column:
        """Centre the vector and return its score on each axis. MLlib's transform does not centre its input."""
        return _apply_affine_transform(vector, -self.mean, self.axes.T, 0.0)

    def rebuild(self, scores: Column) -> Column:
        """Reconstruct a vector in the original feature space from its component scores."""
        return _apply_affine_transform(scores, 0.0, self.axes, self.mean)


def _apply_affine_transform(
    vector: Column,
    input_offset: np.ndarray | float,
    matrix: np.ndarray,
    output_offset: np.ndarray | float,
) -> Column:
    @F.arrow_udf("array<double>")
    def transform(vectors: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(vectors) + input_offset) @ matrix + output_offset)

    return transform(vector)


def fit_components(
    df: DataFrame, vector_column: str, n_components: int
) -> PrincipalComponents | None:
    """Fit the top principal components in a single pass, or return None if there are fewer than two rows.

    Vectors must be finite and of equal length. To make signs deterministic, each axis is oriented so
    that its largest-magnitude entry is positive.
    """
    vectors = df.select(vector_column)
    first_two = vectors.take(2)
    if len(first_two) < 2:
        return None
    # Shift by one of the vectors to avoid catastrophic cancellation. A leading column of ones makes
    # the Gram matrix include the row count and column sums.
    origin = np.array(first_two[0][0], float)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch[0]) - origin]
        )
        return augmented.T @ augmented

    gram = sum_over_batches(
        vectors, compute_gram_matrix, (len(origin) + 1, len(origin) + 1)
    )
    n_rows = gram[0, 0]
    offset = gram[0, 1:] / gram[0, 0]
    variances, axes = np.linalg.eigh(
        (gram[1:, 1:] - n_rows * np.outer(offset, offset)) / (n_rows - 1)
    )
    components = axes.T[::-1][:n_components]
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return PrincipalComponents(
        origin + offset, components * signs, variances[::-1][:n_components]
    )
