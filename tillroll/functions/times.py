"""Timestamps and calendar buckets in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    # A time zone lookup for every value triples the cost, so skip it when the session is in UTC.
    suffix = F.expr("if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')")
    zoned_text = F.when(text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, suffix)).when(
        text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text
    )
    return zoned_text.try_cast("timestamp")


def timestamp_literal(dt: datetime, offset: timedelta = timedelta()) -> Column:
    """Return `dt` plus `offset` as a timestamp literal. Naive datetimes are treated as UTC."""
    utc_dt = dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.lit(utc_dt + offset)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def time_bucket_start(
    timestamp: Column | str, interval: timedelta, offset: int = 0
) -> Column:
    """Return the start of the timestamp's bucket, shifted forward by `offset` buckets."""
    return F.timestamp_micros(
        (time_bucket_index(timestamp, interval) + offset) * to_micros(interval)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
