"""Text validation, tokenization and truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
IDENTIFIER_DIGITS = r"[0-9]{1,18}"

_WORD = r"[\p{L}\p{N}_]{3,}"


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches ``pattern``. Anchoring with ``$`` would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strictly(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match ``pattern`` or the cast fails.

    A plain cast is too lenient for scraped data: it trims whitespace and accepts 'NaN' or '2024-1'.
    """
    return F.when(matches(text, pattern), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return parse_strictly(text, ISO_DATE, "date")


def parse_json(text: Column, schema: str) -> Column:
    """Parse the ``schema`` fields from a JSON object, returning null unless the entire string is valid JSON.

    For duplicate keys, the last value is used.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Spark's parsers ignore anything after the first value, so append a sentinel to detect trailing content.
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", strict_options
    )
    return F.when(
        F.slice(values, 2, 2) == F.array(F.lit("end")),
        F.from_json(text, schema, strict_options),
    )


def words(text: Column) -> Column:
    """Extract lowercased tokens of three or more Unicode letters, numbers or underscores."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0),
        lambda word: F.lower(word),
    )


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate strings longer than ``max_length`` to ``max_length - 1`` characters, leaving others unchanged."""
    return F.when(
        F.length(text) > max_length, F.substring(text, 1, max_length - 1)
    ).otherwise(text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def join_non_null(items: Column, separator: str) -> Column:
    """Join the non-null items in order with ``separator``. Returns an empty string for a null array."""
    return null_to_empty(F.array_join(items, separator))
