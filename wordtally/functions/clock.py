"""Batch clocks computed in UTC from epoch microseconds.

The arithmetic does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_us(ts: Column | str, unit_us: int) -> Column:
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(unit_us))


def batch_time_ms(ts: Column | str, interval_us: int = MINUTE_US) -> Column:
    """Start of the ts's batch interval (60 s by default) in epoch milliseconds."""
    return F.floor(_floor_us(ts, interval_us) / 1000).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ts, as a timestamp."""
    return F.timestamp_micros(_floor_us(ts, HOUR_US))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / DAY_US).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double (negative when later is earlier)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1e6
