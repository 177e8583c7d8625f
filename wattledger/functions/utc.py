"""Column expressions for UTC dates, timestamps and 15-minute intervals.

All functions use epoch arithmetic, so results are independent of the session time zone. A *slot*
is a 15-minute interval, indexed from the epoch.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_add,
    unix_micros,
    unix_seconds,
)

from wattledger.event import INTERVAL_MINUTES, INTERVALS_PER_DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_DAYS_AFTER_SUNDAY = 4
_SLOT_SECONDS = INTERVAL_MINUTES * 60
_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400
_MINUTE_MICROS = 60_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are rejected because they are ambiguous."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp.isoformat()} needs a time zone")
    return lit(timestamp)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to `timestamp`, regardless of daylight saving transitions."""
    offset_micros = lit(minutes).cast("bigint") * _MINUTE_MICROS
    return timestamp_micros(try_add(unix_micros(timestamp), offset_micros))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes elapsed from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / _MINUTE_MICROS


def _periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def interval_index(timestamp: Column | str) -> Column:
    """Return the index of the slot containing `timestamp`."""
    return _periods_since_epoch(timestamp, _SLOT_SECONDS)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_seconds(slot * _SLOT_SECONDS)


def floor_to_interval(timestamp: Column | str) -> Column:
    """Round `timestamp` down to a 15-minute boundary."""
    return slot_start(interval_index(timestamp))


def last_completed_interval(timestamp: Column | str) -> Column:
    """Return the start of the latest interval that ended at or before `timestamp`."""
    return slot_start(interval_index(timestamp) - 1)


def slot_of_day(timestamp: Column | str) -> Column:
    """Return the slot index within the UTC day, from 0 to 95."""
    return pmod(interval_index(timestamp), lit(INTERVALS_PER_DAY)).cast("int")


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        _periods_since_epoch(timestamp, _DAY_SECONDS).cast("int")
    )


def hour_of(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(_periods_since_epoch(timestamp, _HOUR_SECONDS), lit(24)).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    days = _periods_since_epoch(timestamp, _DAY_SECONDS) + _EPOCH_DAYS_AFTER_SUNDAY
    return (pmod(days, lit(7)) + 1).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return day_of_week(timestamp).isin(1, 7).cast("int")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` UTC, plus any fractional seconds without trailing zeros."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
