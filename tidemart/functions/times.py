"""UTC date and timestamp expressions.

Spark's built-in `to_date`, `date_trunc` and day intervals use the session time zone. These
expressions use epoch arithmetic instead, so results do not depend on the session configuration.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    month,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps; negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's period index since the epoch, for a `duration` in whole seconds."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_micros(index.cast("long") * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return period_start(unix_date(day), DAY)


def in_utc_date_range(
    timestamp_col: str, start_date: Column, end_date: Column
) -> Column:
    """Build a timestamp filter for an inclusive UTC date range that supports predicate pushdown."""
    start = utc_midnight(start_date)
    end = utc_midnight(date_add(end_date, 1))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def year_month(day: Column | str) -> Column:
    """Return a date's year and month as a YYYYMM integer, such as 202501."""
    return year(day) * 100 + month(day)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset; return null for any other string.

    The result is truncated to microseconds. Timestamps without a time zone are rejected because
    their value would depend on the session time zone.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null on overflow."""
    in_range = millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return timestamp_millis(when(in_range, millis))
