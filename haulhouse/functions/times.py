"""Strict date and timestamp parsing, plus the date formats used in the warehouse.

Timestamps without a time zone use the session time zone, which ``session.configure_session`` sets to UTC.
Invalid dates and times parse to null instead of rolling over.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    lit,
    make_date,
    month,
    regexp_replace,
    try_to_timestamp,
    when,
    year,
)

from haulhouse.functions.text import anchor_pattern

_ISO_TIMESTAMP_PATTERN = anchor_pattern(
    r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?)?"
)
_US_TIMESTAMP_PATTERN = anchor_pattern(
    r"(\d\d?)/(\d\d?)/((?!0000)\d{4})((?: \d\d?:\d\d)?)"
)


def read_timestamp(cell: Column, *formats: str) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time and zone, falling back to the given datetime patterns."""
    iso_timestamp = when(cell.rlike(_ISO_TIMESTAMP_PATTERN), cell).try_cast("timestamp")
    return coalesce(
        iso_timestamp, *(try_to_timestamp(cell, lit(pattern)) for pattern in formats)
    )


def read_us_timestamp(cell: Column) -> Column:
    """Parse ``month/day/year`` with optional hours and minutes in 24-hour format."""
    return when(
        cell.rlike(_US_TIMESTAMP_PATTERN),
        regexp_replace(cell, _US_TIMESTAMP_PATTERN, "$3-$1-$2$4"),
    ).try_cast("timestamp")


def read_date(cell: Column) -> Column:
    """Parse the date part of an ISO timestamp, ignoring any time zone offset."""
    return when(read_timestamp(cell).isNotNull(), cell).try_cast("date")


def date_key(day: Column) -> Column:
    """Convert a date to a ``YYYYMMDD`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a ``YYYYMMDD`` integer key to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def iso_date(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date_format(day, "yyyy-MM-dd")


def iso_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")
