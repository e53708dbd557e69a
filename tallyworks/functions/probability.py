"""Odds, densities and combinatorics as native column expressions, so they benefit from Spark's code generation."""

import math
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.numbers import double_array

_LOG_TWO_PI = math.log(2 * math.pi)

# Below this threshold the Stirling remainder uses a lookup table; otherwise its series is accurate to double precision.
_STIRLING_SERIES_THRESHOLD = 64

# Step size and node count at which the midpoint rule for erfc reaches double precision.
_ERFC_STEP = 0.5
_ERFC_NODES = 12


def odds(p: Column) -> Column:
    """Convert probability ``p`` to odds in favour. Returns infinity when ``p`` is 1."""
    return F.when(p == 1, math.inf).otherwise(p / (1 - p))


def probability_from_odds(in_favour: Column, against: Column | float = 1.0) -> Column:
    """Convert odds of ``in_favour`` to ``against`` into a probability."""
    return F.when(in_favour == math.inf, 1.0).otherwise(
        F.try_divide(in_favour, in_favour + against)
    )


def xlogy(x: Column, y: Column) -> Column:
    """Return ``x * ln(y)``, treating 0 ln 0 as 0."""
    return F.when(x == 0, 0.0).otherwise(x * F.ln(y))


def normal_log_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal log density at ``x``."""
    return -F.pow((x - mean) / stddev, 2) / 2 - F.ln(stddev) - _LOG_TWO_PI / 2


def standard_normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at ``z``.

    Spark has no erfc, so its integral is approximated with the midpoint rule and a pole correction
    (Matta and Reichel, 1971), which keeps full relative precision far into the tails.
    """
    x = F.least(F.abs(z) / math.sqrt(2), F.lit(30.0))
    x_squared = x * x
    nodes = [((k + 0.5) * _ERFC_STEP) ** 2 for k in range(_ERFC_NODES)]
    series = sum(math.exp(-node) / (x_squared + node) for node in nodes)
    pole_correction = F.when(
        x < math.pi / _ERFC_STEP, 1 / (F.exp(x * (2 * math.pi / _ERFC_STEP)) + 1)
    ).otherwise(0.0)
    tail = x * F.exp(-x_squared) * series * (_ERFC_STEP / math.pi) + pole_correction
    return F.abs((z > 0).cast("double") - tail)


def normal_quantile(p: float | Column, mean: Column, stddev: Column) -> Column:
    """Return the normal quantile (inverse CDF) at ``p``, or null unless 0 < p < 1.

    A Python UDF is used only when ``p`` is a column.
    """

    def inverse_cdf(probability: float | None) -> float | None:
        return (
            NormalDist().inv_cdf(probability)
            if probability is not None and 0 < probability < 1
            else None
        )

    @F.arrow_udf("double")
    def inverse_cdf_udf(probabilities: pa.Array) -> pa.Array:
        return pa.array(map(inverse_cdf, probabilities.to_pylist()), pa.float64())

    return mean + stddev * (
        inverse_cdf_udf(p) if isinstance(p, Column) else inverse_cdf(p)
    )


def exponential_log_density(x: Column, rate: Column) -> Column:
    """Return the exponential log density at ``x``, which must be non-negative."""
    return F.ln(rate) - rate * x


def exponential_cdf(x: Column, rate: Column) -> Column:
    """Return the exponential CDF at ``x``, which must be non-negative."""
    return -F.expm1(-rate * x)


def poisson_log_pmf(k: Column, mean: Column) -> Column:
    """Return the Poisson log probability of exactly ``k`` events."""
    return xlogy(k, mean) - mean - log_factorial(k)


def log_factorial(n: Column) -> Column:
    """Return ln n! for any non-negative integer ``n``."""
    return F.when(n == 0, 0.0).otherwise(
        (n + 0.5) * F.ln(n) - n + _LOG_TWO_PI / 2 + _stirling_remainder(n)
    )


def log_choose_entropy(n: Column, k: Column) -> Column:
    """Return the entropy bound n ln n - k ln k - (n - k) ln(n - k) on ln C(n, k), avoiding cancellation error."""
    n_minus_k = n - k
    return F.when((k == 0) | (n_minus_k == 0), 0.0).otherwise(
        k * F.log1p(n_minus_k / k) + n_minus_k * F.log1p(k / n_minus_k)
    )


def log_choose(n: Column, k: Column) -> Column:
    """Compute ln C(n, k) as the entropy bound plus small corrections (Loader, 2000).

    Subtracting log factorials instead would lose precision in proportion to ``n``.
    """
    n_minus_k = n - k
    remainders = (
        _stirling_remainder(n) - _stirling_remainder(k) - _stirling_remainder(n_minus_k)
    )
    corrected = (
        log_choose_entropy(n, k)
        + (F.ln(n / k / n_minus_k) - _LOG_TWO_PI) / 2
        + remainders
    )
    return F.when((k == 0) | (n_minus_k == 0), 0.0).otherwise(corrected)


def sequence_log_probability(n: Column, k: Column, p: Column) -> Column:
    """Return the log probability of a specific sequence of ``n`` Bernoulli trials with ``k`` successes.

    Adding ``log_choose`` gives the binomial log probability.
    """
    return xlogy(k, p) + xlogy(n - k, 1 - p)


def _stirling_remainder(n: Column) -> Column:
    """Return ln n! minus its Stirling approximation, for ``n`` >= 1."""
    lookup_table = double_array(
        math.lgamma(m + 1) - (m + 0.5) * math.log(m) + m - _LOG_TWO_PI / 2
        for m in range(1, _STIRLING_SERIES_THRESHOLD)
    )
    inverse_square = F.pow(n, -2)
    series = (1 / 12 - (1 / 360 - inverse_square / 1260) * inverse_square) / n
    return F.when(
        n < _STIRLING_SERIES_THRESHOLD, F.element_at(lookup_table, n.cast("int"))
    ).otherwise(series)
