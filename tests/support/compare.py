"""Order-independent row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-11


def as_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows with different keys."""
    exact_values = tuple(
        repr(value) for value in row if value is not None and not _has_double(value)
    )
    return exact_values, repr(_format_for_sorting(row))


def _has_double(value) -> bool:
    return (
        any(map(_has_double, value))
        if isinstance(value, (list, tuple))
        else isinstance(value, float)
    )


def _format_for_sorting(value):
    if isinstance(value, (list, tuple)):
        return [_format_for_sorting(item) for item in value]
    return f"{value + 0.0:.6e}" if isinstance(value, float) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return got == wanted
