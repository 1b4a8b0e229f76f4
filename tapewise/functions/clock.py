"""Epoch-aligned windows and UTC dates, computed from integer epoch times."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from math import gcd

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, unix_millis

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // MILLISECOND


def gcd_window_size(sizes: Iterable[timedelta]) -> timedelta:
    """Return the largest window size that evenly divides all the given sizes."""
    return gcd(*map(millis, sizes)) * MILLISECOND


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return millis(timestamp - EPOCH)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{millis(duration)} milliseconds"


def window_end_ms(timestamp: Column | str, size: timedelta = MINUTE) -> Column:
    """Return the exclusive end, in epoch milliseconds, of the tumbling window that contains a timestamp."""
    epoch_ms = unix_millis(timestamp)
    return epoch_ms - pmod(epoch_ms, lit(millis(size))) + millis(size)


def enclosing_window_end_ms(end_ms: Column, size_ms: Column | int) -> Column:
    """Return the exclusive end of the larger window that contains the window ending at ``end_ms``."""
    return end_ms + pmod(-end_ms, lit(size_ms))


def count_windows_between(
    earlier_ms: Column, later_ms: Column, size: timedelta = MINUTE
) -> Column:
    """Count the windows of ``size`` between two window end times."""
    return ((later_ms - earlier_ms) / millis(size)).cast("bigint")


def to_utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(epoch_ms / millis(DAY)).cast("int"))
