"""Date and time expressions. Timestamps are timezone-naive UTC; nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    floor,
    lit,
    month,
    regexp_extract,
    trunc,
    unix_date,
    upper,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.money import safe_divide

# Durations in seconds.
SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROSECONDS = 1_000_000


def timestamp(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def to_date(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across years."""
    return year(day) * 12 + month(day)


def day_number(moment: ColumnOrName) -> Column:
    """Return the number of days since the Unix epoch."""
    return unix_date(to_date(moment))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with six places."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_between(
    start: ColumnOrName, end: ColumnOrName, unit: int, places: int
) -> Column:
    """Return the time from ``start`` to ``end`` in a unit such as ``HOUR``, rounded to ``places`` decimals."""
    return safe_divide(
        seconds_between(start, end) * _MICROSECONDS, lit(unit * _MICROSECONDS), places
    )


def time_bucket(moment: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(
        seconds_between(timestamp(datetime(1970, 1, 1)), moment) / window_seconds
    ).cast("bigint")


def format_log_time(moment: ColumnOrName) -> Column:
    """Format a timestamp for log notes, e.g. 05-MAR-2024 14:07:09."""
    time_part = regexp_extract(as_column(moment).cast("string"), r" \d\d:\d\d:\d\d", 0)
    return concat(upper(date_format(to_date(moment), "dd-MMM-yyyy")), time_part)
