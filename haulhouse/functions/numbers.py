"""Strict parsing of numbers and booleans from strings.

Spark's built-in casts also accept ``NaN``, ``Infinity`` and ``12d``. Here a number is an optional sign,
digits with an optional decimal point, and an optional exponent. Anything else parses to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from haulhouse.functions.text import anchor_pattern

_UNSIGNED_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_ZERO_PATTERN = r"[0.]*+[1-9]"
_NUMBER_PATTERN = anchor_pattern(rf"[+-]?{_UNSIGNED_PATTERN}")
_NEGATIVE_PATTERN = anchor_pattern(rf"-(?={_NON_ZERO_PATTERN}){_UNSIGNED_PATTERN}")
_ZERO_PATTERN = anchor_pattern(rf"[+-]?+(?!{_NON_ZERO_PATTERN}){_UNSIGNED_PATTERN}")
_NON_POSITIVE_PATTERN = anchor_pattern(
    rf"(?:-|\+?+(?!{_NON_ZERO_PATTERN})){_UNSIGNED_PATTERN}"
)

# Accepted boolean literals (case-insensitive).
_TRUE_PATTERN = anchor_pattern("(?i:true|t|yes|y)")
_FALSE_PATTERN = anchor_pattern("(?i:false|f|no|n)")

_MAX_PRECISION = 38
_INTEGER_DIGITS = {"int": 10, "bigint": 19}


def is_number(cell: Column) -> Column:
    """Check whether the value is a valid numeric string."""
    return cell.rlike(_NUMBER_PATTERN)


def is_negative(cell: Column) -> Column:
    """Check whether the value is a negative number. Matches on the string, so rounding cannot hide the sign."""
    return cell.rlike(_NEGATIVE_PATTERN)


def is_not_positive(cell: Column) -> Column:
    """Check whether the value is a number less than or equal to zero, before any rounding."""
    return cell.rlike(_NON_POSITIVE_PATTERN)


def parse_double(cell: Column) -> Column:
    """Parse a floating-point number."""
    return when(is_number(cell), cell).try_cast("double")


def read_decimal(cell: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse a decimal, rounding half away from zero. Returns null on overflow."""
    # Replace values that underflow with zero: rescaling 1e-99999999 would stall a task for minutes.
    sanitized = when(cell.try_cast("double") == 0, "0").otherwise(cell)
    return when(is_number(cell), sanitized).try_cast(f"decimal({precision},{scale})")


def read_integer(cell: Column, data_type: str = "int") -> Column:
    """Parse an ``int`` or ``bigint``, truncating any fractional part. Returns null on overflow."""
    scale = _MAX_PRECISION - _INTEGER_DIGITS[data_type]
    # A direct cast to int goes through a double, which rounds a long fractional part up.
    parsed_via_decimal = (
        read_decimal(_truncate_significant_digits(cell, scale), _MAX_PRECISION, scale)
        .try_cast("long")
        .try_cast(data_type)
    )
    # Fast path: nearly all values are digits only, which parse three times faster without the decimal cast.
    return when(
        btrim(cell, lit("0123456789")) == "", cell.try_cast(data_type)
    ).otherwise(parsed_via_decimal)


def _truncate_significant_digits(cell: Column, num_digits: int) -> Column:
    """Zero out all but the first ``num_digits`` significant digits so that a later cast cannot round up."""
    pattern = rf"(?s)([^1-9]*+(?:\d\.?){{0,{num_digits}}})([\d.]*)(.*)"
    prefix, excess_digits, suffix = (
        regexp_extract(cell, pattern, group) for group in (1, 2, 3)
    )
    return when(
        length(cell) > num_digits,
        concat(prefix, regexp_replace(excess_digits, r"\d", "0"), suffix),
    ).otherwise(cell)


def read_flag(cell: Column) -> Column:
    """Parse a boolean from a literal such as ``yes`` or from a number (zero is false, non-zero is true)."""
    return (
        when(cell.rlike(_TRUE_PATTERN), True)
        .when(cell.rlike(_FALSE_PATTERN), False)
        .when(is_number(cell), ~cell.rlike(_ZERO_PATTERN))
    )
