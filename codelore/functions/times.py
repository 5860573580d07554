"""Time bucketing in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Floor a timestamp to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(length))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_micros(period_start(timestamp, DAY)) / micros(DAY)
    return date_from_unix_date(epoch_days.cast("int"))
