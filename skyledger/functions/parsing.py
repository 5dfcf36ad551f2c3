"""Strict parsers for the feed's text cells. Invalid input yields null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import MISSING_MARKER

# Spark's casts also accept "1d", "NaN", hexadecimal numbers and partial dates, so validate the format first.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# For strings limited to these characters, the cast accepts exactly what DECIMAL_PATTERN accepts.
PLAIN_NUMERIC_PATTERN = rf"\A[0123456789.{MISSING_MARKER}-]*\z"
MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def is_missing(text: Column) -> Column:
    """Check whether the cell is null or the missing marker. An empty string does not count as missing."""
    return text.isNull() | (text == MISSING_MARKER)


def marker_to_null(text: Column) -> Column:
    """Replace an exact match of the missing marker with null."""
    return F.when(text != MISSING_MARKER, text)


def are_plain_numeric(*columns: Column | str) -> Column:
    """Check whether the cells contain only digits, decimal points, minus signs and missing markers."""
    return F.concat_ws("", *columns).rlike(PLAIN_NUMERIC_PATTERN)


def parse_number(text: Column, plain: Column | None = None) -> Column:
    """Parse an ASCII decimal as a double. A sign, an exponent and surrounding spaces are allowed.

    ``plain`` is an optional :func:`are_plain_numeric` result covering this cell. Where it is true, the per-cell
    format check can be skipped.
    """
    has_valid_format = text.rlike(DECIMAL_PATTERN)
    if plain is not None:
        has_valid_format = (plain & (F.octet_length(text) > 0)) | has_valid_format
    # Adding zero normalises -0.0 to 0.0, so equal readings are stored identically.
    return F.when(
        (text != MISSING_MARKER) & has_valid_format, text.try_cast("double") + 0.0
    )


def parse_minute(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm`` string as a UTC timestamp."""
    return F.when(
        text.rlike(MINUTE_PATTERN), F.concat(text, F.lit(":00Z")).try_cast("timestamp")
    )


def parse_station(text: Column) -> Column:
    """Return the station ID unchanged, or null if it is empty or the missing marker."""
    return F.when(~text.isin("", MISSING_MARKER), text)
