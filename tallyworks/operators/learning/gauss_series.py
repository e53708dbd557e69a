"""Hermite expansion of the Gaussian kernel, which sums over all rows of a cell in one evaluation per query point.

For a row at v and a query point at t, both relative to the cell's centre and in units of bandwidth,

    exp(-|t - v|^2 / 2) = exp(-|t|^2 / 2) * sum over a of He_a(t) v^a / a!

where a runs over all multi-indices (Greengard and Strain, "The Fast Gauss Transform", 1991). A cell
therefore needs only its moments, the sums of v^a and of y v^a over its rows, which are additive.
Truncating the series only changes the row weights, so a linear function is still fitted exactly.
"""

import math

import numpy as np

_MAX_TERMS = 500
_DEGREES = range(2, 13)
# Target magnitude of the second-highest-degree terms for a row at the corner of its cell.
_CORNER_TERM = 0.04
# Cap the width because, in low dimensions, many rows lie near a corner.
_MAX_CELL_WIDTH = 1.5
_BATCH_ROWS = 256


class Monomials:
    """All products of one factor per feature with total degree at most ``degree``, sorted by total degree."""

    def __init__(self, n_features: int, degree: int):
        self._steps, exponents = [], np.zeros((1, 0), int)
        for _ in range(n_features):
            total_degrees = exponents.sum(axis=1)[:, None] + np.arange(degree + 1)
            order = np.argsort(total_degrees, axis=None, kind="stable")[
                : np.count_nonzero(total_degrees <= degree)
            ]
            prefix_indices, feature_degrees = np.divmod(order, degree + 1)
            self._steps.append((prefix_indices, feature_degrees))
            exponents = np.column_stack([exponents[prefix_indices], feature_degrees])
        self.exponents = exponents

    def of(self, factors: np.ndarray) -> np.ndarray:
        """Evaluate the products from ``factors[degree, feature, point]``, returning shape (n_products, n_points)."""
        products = np.ones((1, factors.shape[2]))
        for feature_idx, (prefix_indices, feature_degrees) in enumerate(self._steps):
            products = products[prefix_indices]
            products *= factors[feature_degrees, feature_idx]
        return products


class GaussSeries:
    """The highest-degree series within the term budget for ``n_features``, with a matching ``cell_width``."""

    def __init__(self, n_features: int):
        feasible_degrees = [
            degree
            for degree in _DEGREES
            if math.comb(degree + n_features, degree) <= _MAX_TERMS
        ]
        self.degree = max(feasible_degrees, default=_DEGREES[0])
        corner_dist = (_CORNER_TERM * math.sqrt(math.factorial(self.degree - 1))) ** (
            1 / (self.degree - 1)
        )
        self.cell_width = min(2 * corner_dist / math.sqrt(n_features), _MAX_CELL_WIDTH)

        self._terms, self._powers = Monomials(n_features, self.degree), Monomials(
            n_features, self.degree + 2
        )
        self._n_leading = math.comb(self.degree - 2 + n_features, n_features)
        self._factorials = np.array(
            [
                math.prod(map(math.factorial, term))
                for term in self._terms.exponents.tolist()
            ]
        )

        # Precompute the moment index for each term times each entry of outer((1, features), (1, features, y)).
        index_by_power = {
            tuple(power): i for i, power in enumerate(self._powers.exponents.tolist())
        }
        increments = np.eye(n_features + 2, n_features, -1, int)
        required_powers = (
            self._terms.exponents[:, None, None] + increments[:-1, None] + increments
        )
        power_indices = [
            index_by_power[tuple(power)]
            for power in required_powers.reshape(-1, n_features).tolist()
        ]
        self._moment_of = 2 * np.reshape(power_indices, required_powers.shape[:-1])
        self._moment_of[..., -1] += 1

    def moments(self, offsets: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute the moments of rows at the given ``offsets`` from their cell's centre."""
        total = np.zeros((len(self._powers.exponents), 2))
        values = np.column_stack([np.ones(len(y)), y])
        for start in range(0, len(y), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            powers = np.polynomial.polynomial.polyvander(
                offsets[batch].T, self.degree + 2
            )
            total += self._powers.of(np.moveaxis(powers, -1, 0)) @ values[batch]
        return total.ravel()

    def weighted_products(self, moments: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute kernel-weighted sums of outer((1, v), (1, v, y)) over a cell's rows for points at ``offsets``.

        Returns two matrices per point: one from the full series and one omitting its two highest degrees.
        """
        hermite = np.moveaxis(
            np.polynomial.hermite_e.hermevander(offsets.T, self.degree), -1, 0
        )
        terms = self._terms.of(hermite * np.exp(-np.square(offsets.T) / 2)).T
        coefficients = (
            moments[self._moment_of].reshape(len(self._factorials), -1)
            / self._factorials[:, None]
        )
        leading_sum = terms[:, : self._n_leading] @ coefficients[: self._n_leading]
        full_sum = (
            leading_sum + terms[:, self._n_leading :] @ coefficients[self._n_leading :]
        )
        return np.stack([full_sum, leading_sum], axis=1).reshape(
            len(offsets), 2, *self._moment_of.shape[1:]
        )
