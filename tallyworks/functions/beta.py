"""Beta distribution CDF, vectorized over Arrow batches. Spark has no built-in equivalent."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix

_CONVERGENCE_TOLERANCE = 1e-15


def beta_cdf_curve(alpha: Column, beta: Column, n_points: int) -> Column:
    """Return an array of P(Beta(alpha, beta) <= x) at ``n_points`` evenly spaced x from 0 to 1.

    Both shape parameters must be positive and finite.
    """

    @F.arrow_udf("array<double>")
    def beta_cdf_udf(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        params = np.column_stack([alphas.to_numpy(), betas.to_numpy()])
        if not (np.isfinite(params) & (params > 0)).all():
            raise ValueError(
                "the parameters of a Beta distribution must be positive and finite"
            )
        unique_params, inverse_indices = np.unique(params, axis=0, return_inverse=True)
        cdf = _incomplete_beta(
            unique_params[:, :1],
            unique_params[:, 1:],
            np.arange(1, n_points - 1) / (n_points - 1),
        )
        return from_matrix(
            np.pad(cdf, ((0, 0), (1, 1)), constant_values=(0.0, 1.0))[
                inverse_indices.ravel()
            ]
        )

    return beta_cdf_udf(alpha.cast("double"), beta.cast("double"))


def _incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta function for 0 < x < 1."""
    total = a + b
    # Compute x^a (1-x)^b / B(a, b) relative to the mean to avoid catastrophic cancellation for large parameters.
    delta = x * total - a
    log_scale = (
        a * np.log1p(delta / a)
        + b * np.log1p(-delta / b)
        + np.log(a * b / total / (2 * np.pi)) / 2
    )
    scale = np.exp(
        log_scale + _gamma_remainder(total) - _gamma_remainder(a) - _gamma_remainder(b)
    )

    # The continued fraction converges quickly below the mean; above it, use I_x(a, b) = 1 - I_(1-x)(b, a).
    is_upper = x > (a + 1) / (total + 2)
    a, b, x = (
        np.where(is_upper, b, a),
        np.where(is_upper, a, b),
        np.where(is_upper, 1 - x, x),
    )
    tail = (
        scale
        / a
        / _continued_fraction(a.ravel(), b.ravel(), x.ravel()).reshape(x.shape)
    )
    return np.where(is_upper, 1 - tail, tail)


def _gamma_remainder(z: np.ndarray) -> np.ndarray:
    """Return ln Gamma(z) minus its Stirling approximation."""
    direct = (
        np.vectorize(math.lgamma)(z)
        - (z - 0.5) * np.log(z)
        + z
        - math.log(2 * math.pi) / 2
    )
    return np.where(z < 64, direct, (1 / 12 - (1 / 360 - 1 / (1260 * z**2)) / z**2) / z)


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate 1 + d1/(1 + d2/(1 + ...)) (DLMF 8.17.22) with Lentz's method, skipping entries once they converge."""
    value = 1 - (a + b) * x / (a + 1)
    c, d = value.copy(), np.ones_like(value)
    active = np.arange(len(x))
    m = 0
    while len(active):
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        delta = 1.0
        for term in (even_term, odd_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            delta = delta * c * d
        value[active] *= delta
        unconverged = np.abs(delta - 1) > _CONVERGENCE_TOLERANCE
        active, a, b, x, c, d = (
            array[unconverged] for array in (active, a, b, x, c, d)
        )
    return value
