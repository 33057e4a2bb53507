"""Strict parsers that convert strings and JSON leaves to typed values.

Spark's casts are lenient: they trim whitespace, accept timestamps without a time zone and convert
``true`` to 1. These parsers accept one exact format per type and return null for anything else,
regardless of session config.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(18,6)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)"
)
_MONTH_NAME_DATE_PATTERN = r"\d\d-[A-Z]{3}-(?!0000)\d{4}"
_INTEGER_PATTERN = r"-?(0|[1-9]\d*)"
_PLAIN_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.\d+)?"
_NUMBER_PATTERN = _PLAIN_NUMBER_PATTERN + r"([eE][+-]?\d+)?"

_SECONDS_POSITION = len("YYYY-MM-DDTHH:MM") + 1


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, allowing no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone. Seconds and fractional seconds are optional."""
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    padded = F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    normalised = F.when(has_seconds, text).otherwise(padded)
    return F.when(
        is_full_match(text, _TIMESTAMP_PATTERN), normalised.try_cast("timestamp")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted as ``2025-03-30``."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def read_portal_date(text: Column) -> Column:
    """A day written as ``2025-03-30``, ``2025-03-30T00:00:00`` or ``30-MAR-2025``."""
    return F.when(
        is_full_match(text, _DATE_PATTERN + "(T00:00:00)?"), text.try_cast("date")
    ).when(
        is_full_match(text, _MONTH_NAME_DATE_PATTERN),
        F.try_to_date(text, "dd-MMM-yyyy"),
    )


def read_number(leaf: Column) -> Column:
    """Parse a JSON number (quoted, unquoted or raw text) as a decimal, rounded half away from zero."""
    text = leaf.cast("string")
    # Rescaling "1e-999999999" as a decimal would stall the task; as a double it underflows to zero.
    safe_text = F.when(text.try_cast("double") == 0, "0").otherwise(text)
    number_text = F.when(is_full_match(text, _PLAIN_NUMBER_PATTERN), text).when(
        is_full_match(text, _NUMBER_PATTERN), safe_text
    )
    return number_text.try_cast(DECIMAL_TYPE)


def may_have_lost_digits(text: Column) -> Column:
    """Check whether a number may have been parsed as a double that rounds differently.

    Such a double is formatted with an exponent, or has a rounding tie in its seventh decimal place.
    """
    return text.contains("E") | (F.substring(text, -8, 1) == ".")


def may_have_been_a_number(text: Column) -> Column:
    """Check whether parsed text may come from an unquoted number, which the parser reformats."""
    return (text < ":") | (text == "Infinity")


def read_integer(leaf: Column) -> Column:
    """Parse a variant as a 32-bit integer, quoted or unquoted, with no decimal point or exponent."""
    variant_type = F.schema_of_variant(leaf)
    text = leaf.cast("string")
    integer_text = F.when(variant_type == "BIGINT", F.to_json(leaf)).when(
        (variant_type == "STRING") & is_full_match(text, _INTEGER_PATTERN), text
    )
    return integer_text.try_cast("int")


def as_decimal(total: Column) -> Column:
    """Cast a sum or difference back to the warehouse's decimal type.

    Overflow fails the job, since a null would be mistaken for missing data.
    """
    message = F.concat(total.cast("string"), F.lit(f" is too large for {DECIMAL_TYPE}"))
    return F.coalesce(
        total.try_cast(DECIMAL_TYPE), F.when(total.isNotNull(), F.raise_error(message))
    )
