"""Date and timestamp_ntz helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp_ntz literal; plain ``lit`` would apply the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp_ntz."""
    return timestamp_ntz_literal(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def from_unix_micros(micros: Column) -> Column:
    """Convert Unix epoch microseconds to a UTC timestamp_ntz."""
    return timestamp_ntz_literal(_EPOCH) + micros * F.expr("INTERVAL 1 MICROSECOND")


def to_unix_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp_ntz to Unix epoch seconds, rounding down."""
    return F.floor(_to_decimal_seconds(timestamp)).cast("long")


def to_unix_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp_ntz to Unix epoch microseconds."""
    return (_to_decimal_seconds(timestamp) * 1_000_000).cast("long")


def _to_decimal_seconds(timestamp: Column) -> Column:
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18, 6)")


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return timestamp.cast("date").cast("string")


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)
