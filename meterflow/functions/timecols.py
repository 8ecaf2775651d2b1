"""Time bucketing independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
HOUR = 3_600

_UNITS = {"second": 1, "minute": 60, "hour": HOUR, "day": DAY, "week": 7 * DAY}


def seconds_of(interval: str | int) -> int:
    """``'1 day'``, ``'3 days'``, ``'1 hour'`` or a number of seconds."""
    if isinstance(interval, int):
        return interval
    amount, unit = interval.split()
    return int(amount) * _UNITS[unit.lower().rstrip("s")]


def floor_time(ts: Column, interval: str | int = DAY) -> Column:
    """Start of the epoch-aligned bucket holding ``ts`` (UTC days for 1 day).

    A reading at 00:00 belongs to the day it opens.
    """
    micros = seconds_of(interval) * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def shift(ts: Column, interval: str | int) -> Column:
    """``ts`` plus a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds_of(interval) * 1_000_000))


def day_of(ts: Column) -> Column:
    return floor_time(ts, DAY)


def whole_minutes(later: Column, earlier: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000)).cast("long")
