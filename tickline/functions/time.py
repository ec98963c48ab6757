"""Event-time arithmetic on epoch values, independent of the session time zone.

Ticks carry epoch milliseconds as longs. Days, hours and window bounds are
computed with integer arithmetic on those longs, so results are exact and
the same whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
# Timestamps are longs of microseconds.
MAX_MICROSECONDS = 2**63 - 1
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def duration_ms(duration) -> int:
    """Milliseconds of a ``timedelta``, a number of ms, or a text such as ``"2 minutes"``."""
    if isinstance(duration, timedelta):
        return int(duration / timedelta(milliseconds=1))
    if isinstance(duration, (int, float)):
        return int(duration)
    amount, unit = str(duration).split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 1, "second": 1000, "minute": MS_PER_MINUTE, "hour": MS_PER_HOUR, "day": MS_PER_DAY}
    return int(float(amount) * scale[unit])


def floor_to(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value``, for longs of any sign; null if it is below the least long."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def event_time(epoch: Column, epoch_unit: str = "ms") -> Column:
    """Event-time timestamp of an epoch long in milliseconds (``"ms"``) or seconds (``"s"``).

    Null when the time is out of a timestamp's range, as nanoseconds taken for milliseconds are.
    """
    if epoch_unit == "ms":
        limit = MAX_MICROSECONDS // 1000
        return F.timestamp_millis(F.when(epoch.between(-limit, limit), epoch))
    if epoch_unit == "s":
        limit = MAX_MICROSECONDS // 1_000_000
        return F.timestamp_seconds(F.when(epoch.between(-limit, limit), epoch))
    raise ValueError(f"epoch_unit must be 'ms' or 's', not {epoch_unit!r}")


def utc_day_of_ms(epoch_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date((floor_to(epoch_ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_hour_of_ms(epoch_ms: Column) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a timestamp."""
    return event_time(floor_to(epoch_ms, MS_PER_HOUR))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date((floor_to(us, US_PER_DAY) / F.lit(US_PER_DAY)).try_cast("int"))


def utc_hour_of_timestamp(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), US_PER_HOUR))
