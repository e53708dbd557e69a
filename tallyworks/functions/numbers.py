"""Numeric predicates, rounding and literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of at least this magnitude have no fractional part and may overflow the bigint that floor() returns.
_DOUBLE_INTEGER_THRESHOLD = float(2**52)


def is_finite(*columns: str) -> Column:
    """Check that all given columns are finite: not null, NaN or infinite."""
    return F.expr(
        " AND ".join(f"abs(double(`{column}`)) < double('inf')" for column in columns)
    )


def is_finite_vector(column: str, size: int) -> Column:
    """Check that an array column has exactly ``size`` elements, all finite."""
    return F.expr(
        f"size(`{column}`) = {size} AND forall(`{column}`, entry -> abs(entry) < double('inf'))"
    )


def round_down(value: Column) -> Column:
    """Return the floor of ``value`` as a double, without overflowing for large magnitudes."""
    return F.when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles whose query planning cost is independent of its length."""
    values_csv = ",".join(repr(float(value)) for value in values)
    array_sql = f"split('{values_csv}', ',')" if values_csv else "array()"
    return F.expr(f"CAST({array_sql} AS array<double>)")


def evenly_spaced(
    low: Column, high: Column, index: Column, n_points: Column | int
) -> Column:
    """Return point ``index`` of ``n_points`` evenly spaced from ``low`` to ``high``. Both endpoints are exact."""
    last_index = n_points - 1
    return F.when(index == last_index, high).otherwise(
        low + (high - low) * index / last_index
    )


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r as an aggregate over rows where both values are non-null; null if either is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def error_rate(prediction_col: str, label_col: str) -> Column:
    """Compute the fraction of misclassified rows as an aggregate."""
    return F.avg((F.col(prediction_col) != F.col(label_col)).cast("double"))


def squared_error(prediction_col: str, label_col: str) -> Column:
    """Return each row's squared residual. Sum it for the residual sum of squares, or average it for the MSE."""
    return F.pow(F.col(label_col) - F.col(prediction_col), 2)
