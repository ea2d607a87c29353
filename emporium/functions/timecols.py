"""Time columns in UTC whatever the session time zone is."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.settings import TICK_MINUTES

MICROS_PER_MINUTE = 60_000_000


def ts_lit(value: datetime) -> Column:
    """A timestamp literal; ``value`` must carry its time zone."""
    if value.tzinfo is None:
        raise ValueError("timestamp parameters must be time-zone aware")
    return F.lit(value).cast("timestamp")


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of ``ts`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall(ts))


def hhmm(ts: Column) -> Column:
    return F.date_format(utc_wall(ts), "HH:mm")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def tick_index(ts: Column, origin: datetime, minutes: int = TICK_MINUTES) -> Column:
    """Zero-based tick of ``ts``: ``floor(whole minutes since origin / minutes)``.

    Negative before the origin.
    """
    whole_minutes = F.floor((micros(ts) - micros(ts_lit(origin))) / F.lit(MICROS_PER_MINUTE))
    return F.floor(whole_minutes / F.lit(minutes)).cast("long")


def tick_start(tick: Column, origin: datetime, minutes: int = TICK_MINUTES) -> Column:
    return F.timestamp_micros(micros(ts_lit(origin)) + tick * F.lit(minutes * MICROS_PER_MINUTE))


def completed_ticks(origin: datetime, as_of: datetime, minutes: int = TICK_MINUTES) -> int:
    """Whole ticks between ``origin`` and ``as_of`` (0 when ``as_of`` is earlier)."""
    seconds = (as_of - origin).total_seconds()
    return max(0, int(seconds // (minutes * 60)))


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch (UTC, any session zone)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_hour_index(ts: Column) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(micros(ts) / F.lit(3_600_000_000)).cast("long")
