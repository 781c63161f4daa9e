"""UTC calendar arithmetic.

Everything is computed from epoch offsets, so no result depends on the session's time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    month,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    weekday,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_or_now(moment: datetime | None) -> Column:
    """Return `moment` as a timestamp literal, or the current timestamp if it is None."""
    return current_timestamp() if moment is None else lit(utc(moment))


def to_epoch_micros(moment: datetime) -> int:
    """Convert `moment` to epoch microseconds, the timestamp format used in progress records."""
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime; the inverse of `to_epoch_micros`."""
    return EPOCH + timedelta(microseconds=micros)


def to_millis(duration: timedelta) -> int:
    """Convert `duration` to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly `duration` to `timestamp`. Adding an interval would be affected by DST."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to milliseconds, the precision of the analytic tables."""
    return timestamp_millis(unix_millis(timestamp))


def slot(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index: the number of whole intervals from the epoch to `timestamp`."""
    return floor(unix_millis(timestamp) / to_millis(interval))


def floor_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its time bucket, such as its UTC hour or day."""
    return timestamp_millis(slot(timestamp, interval) * to_millis(interval))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    date = to_utc_date(timestamp)
    return date_sub(date, weekday(date))


def month_key_from_date(date: Column | str) -> Column:
    """Return the month as a YYYYMM integer, or 0 for a null date."""
    return coalesce(year(date) * 100 + month(date), lit(0))


def month_key(timestamp: Column | str) -> Column:
    """Return the UTC month as a YYYYMM integer, or 0 for a null timestamp."""
    return month_key_from_date(to_utc_date(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed from `start` to `end`: 00.9 to 01.1 gives 1."""
    return unix_seconds(end) - unix_seconds(start)
