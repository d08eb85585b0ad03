"""UTC time buckets computed from epoch microseconds, so they do not depend on
the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_to(ts, micros: int) -> Column:
    micros_col = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros_col - F.pmod(micros_col, F.lit(micros)))


def utc_minute_start(ts) -> Column:
    return _floor_to(ts, _MICROS_PER_MINUTE)


def utc_hour_start(ts) -> Column:
    return _floor_to(ts, _MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    micros_col = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros_col - F.pmod(micros_col, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
