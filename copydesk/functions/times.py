"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DAY = r"^\d{4}-\d\d?-\d\d?\z"
_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def try_parse_day(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; return null for anything else."""
    return when(text.rlike(_DAY), text.try_cast("date"))


def try_parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; return null for anything else."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(text.rlike(_INSTANT), with_seconds.try_cast("timestamp"))
