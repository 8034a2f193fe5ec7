"""Time arithmetic in microseconds since the Unix epoch, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def ensure_timezone(dt: datetime) -> datetime:
    """Return ``dt`` as a timezone-aware datetime, assuming UTC if it is naive."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return micros(ensure_timezone(dt) - EPOCH)


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(duration)} microseconds"


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    if step <= 0:
        raise ValueError(f"the step must be positive, got {step}")
    return value - F.pmod(value, F.lit(step))


def window_start(time: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length ``size`` containing ``time``."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), micros(size)))


def shift(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(time) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    micros_per_day = micros(DAY)
    return F.date_from_unix_date(
        F.call_function(
            "div", floor_to(F.unix_micros(time), micros_per_day), F.lit(micros_per_day)
        ).cast("int")
    )
