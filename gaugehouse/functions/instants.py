"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def period_start(dt: datetime, period: timedelta) -> datetime:
    """Round a datetime down to the start of its epoch-aligned period."""
    return as_utc(dt) - (as_utc(dt) - EPOCH) % period


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def to_timestamp_column(timestamp: datetime | Column | None) -> Column:
    """Convert a datetime to a timestamp column. Columns pass through; ``None`` means the query's current time."""
    if timestamp is None:
        return F.current_timestamp()
    if isinstance(timestamp, Column):
        return timestamp
    return F.timestamp_micros(F.lit(to_micros(as_utc(timestamp) - EPOCH)))


def in_time_range(
    timestamp_col: str, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether the timestamp is in ``[since, until)``. Pass ``None`` to leave an end unbounded."""
    start_filter = (
        F.lit(True)
        if since is None
        else F.col(timestamp_col) >= to_timestamp_column(since)
    )
    return (
        start_filter
        if until is None
        else start_filter & (F.col(timestamp_col) < to_timestamp_column(until))
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed offset to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def ceil_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Return the first epoch-aligned period boundary at or after the timestamp."""
    return floor_timestamp(shift_timestamp(timestamp, period - MICROSECOND), period)


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return F.call_function(
        "div",
        F.unix_micros(floor_timestamp(timestamp, period)),
        F.lit(to_micros(period)),
    )


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the UTC hour, aliased as ``hour_start``."""
    return floor_timestamp(timestamp, HOUR).alias("hour_start")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, appending any fractional seconds without trailing zeros."""
    epoch_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch_ntz).cast(
        "string"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)
