"""Helpers for clinical wall-clock timestamps. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
)

# Sentinel for the number of days since an event that never occurred.
NEVER_DAYS = 9999

# FHIR dateTime formats: year, year-month, date, or date and time with an optional UTC offset.
TIMESTAMP_PATTERN = (
    r"^\s*(?!0000)(\d{4}(?:-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?|(?:-\d\d){0,2}(?=\s*\z)))"
    r"(?:Z|[+-]\d\d:\d\d)?\s*\z"
)


def read_time(text: Column | str) -> Column:
    """Parse a FHIR dateTime string as a timestamp, returning null if it is malformed or invalid.

    Missing components default to their earliest value. The UTC offset is dropped without
    conversion, because "after hours" and "on a weekend" refer to the clinic's local time.
    """
    return regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    return read_time(text).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def days_since(timestamp: Column, as_of: Column | date) -> Column:
    """Return the number of calendar days from ``timestamp`` to ``as_of``.

    The result is negative if ``timestamp`` falls on a later date, and ``NEVER_DAYS`` if it is null.
    """
    return coalesce(datediff(lit(as_of), timestamp.cast("date")), lit(NEVER_DAYS))


def truncate_to_hour(timestamp: Column) -> Column:
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, exact to the microsecond."""
    return (end - start).cast("decimal(20,6)")


def descending_time_key(column: str) -> Column:
    """Return an ascending sort key that orders the date or timestamp ``column`` newest first."""
    return timestamp_literal(datetime(1970, 1, 1)) - col(column).cast("timestamp_ntz")
