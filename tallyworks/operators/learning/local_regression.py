"""Locally weighted linear regression on a single feature, in linear time.

Computing pairwise weights is quadratic. Instead the x axis is binned into cells one bandwidth wide.
Measured in bandwidths from a cell's centre, a row at s has weight exp(-s^2/2) exp(sv) for a query
at v, up to a factor that cancels. Expanding exp(sv) turns all the weighted sums of a fit into
polynomials in v whose coefficients are per-cell sums: the fast Gauss transform of Greengard
and Strain (1991). The series order and cutoff radius keep truncation error below rounding error.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix, to_matrix
from tallyworks.functions.numbers import round_down
from tallyworks.operators.lookup import lookup_join

_SERIES_ORDER = 24
# Rows more than this many cells away have less than 1e-36 of the weight of the query row itself.
_CUTOFF_RADIUS = 13
_N_POWERS = _SERIES_ORDER + 3
_MIN_VARIANCE = 1e-12


def smooth(df: DataFrame, x_col: str, y_col: str, bandwidth: float) -> DataFrame:
    """Add a ``prediction`` column with the Gaussian-weighted local linear fit at each row's ``x_col``.

    The prediction is null where the weighted variance of ``x_col`` is too small to determine a line.
    """
    cell = round_down(F.col(x_col) / bandwidth)
    binned_df = df.withColumns(
        {"_cell": cell, "_v": (F.col(x_col) - (cell + 0.5) * bandwidth) / bandwidth}
    )
    joined_df = lookup_join(
        binned_df, _compute_cell_moments(df, x_col, y_col, bandwidth), ["_cell"]
    )

    @F.arrow_udf("double")
    def predict(offsets: pa.Array, cell_moments: pa.Array) -> pa.Array:
        v = offsets.to_numpy()
        moments = to_matrix(cell_moments)
        series = np.vander(v, _SERIES_ORDER + 1, True) / np.cumprod(
            [1.0, *range(1, _SERIES_ORDER + 1)]
        )
        # The weighted sums of 1, s, s^2, y and sy differ only in their start index in the moments array.
        starts = (0, 1, 2, _N_POWERS, _N_POWERS + 1)
        weight, *sums = (
            np.einsum("ij,ij->i", series, moments[:, start : start + _SERIES_ORDER + 1])
            for start in starts
        )
        mean_s, mean_ss, mean_y, mean_sy = sums / weight
        variance = mean_ss - mean_s**2
        is_degenerate = variance * bandwidth**2 < _MIN_VARIANCE
        slope = (mean_sy - mean_s * mean_y) / np.where(is_degenerate, 1, variance)
        return pa.array(mean_y + slope * (v - mean_s), mask=is_degenerate)

    return joined_df.select(*df.columns, predict("_v", "_moments").alias("prediction"))


def _compute_cell_moments(
    df: DataFrame, x_col: str, y_col: str, bandwidth: float
) -> DataFrame:
    """Compute per-cell sums of exp(-s^2/2) s^k, then of y exp(-s^2/2) s^k, over rows within the cutoff radius."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_x, inverse = np.unique(batch[0].to_numpy(), return_inverse=True)
            totals_by_x = np.column_stack(
                [np.bincount(inverse), np.bincount(inverse, batch[1].to_numpy())]
            )
            source_cells = np.floor(unique_x / bandwidth)
            cells, starts = np.unique(source_cells, return_index=True)
            shifts = np.arange(-_CUTOFF_RADIUS, _CUTOFF_RADIUS + 1)
            target_cells = np.unique(cells[:, None] + shifts)
            moments = np.zeros((len(target_cells), 2, _N_POWERS))
            for shift in shifts:
                s = (unique_x - (source_cells + shift + 0.5) * bandwidth) / bandwidth
                terms = (totals_by_x * np.exp(-s * s / 2)[:, None])[
                    :, :, None
                ] * np.vander(s, _N_POWERS, True)[:, None]
                moments[
                    np.searchsorted(target_cells, cells + shift)
                ] += np.add.reduceat(terms, starts)
            yield pa.record_batch(
                {
                    "_cell": target_cells,
                    "part": from_matrix(moments.reshape(len(target_cells), -1)),
                }
            )

    points_df = df.select(F.col(x_col).cast("double"), F.col(y_col).cast("double"))
    partials_df = points_df.mapInArrow(
        compute_partial_moments, "_cell double, part array<double>"
    )
    sums_sql = ", ".join(f"sum(part[{i}])" for i in range(2 * _N_POWERS))
    return partials_df.groupBy("_cell").agg(F.expr(f"array({sums_sql}) AS _moments"))
