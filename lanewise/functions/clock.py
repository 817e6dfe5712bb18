"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, trunc, unix_micros, window

from lanewise.functions.numeric import as_column
from lanewise.schemas import TIME

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Devices usually report once per slot. Slots are numbered from the Unix epoch.
SLOT = 5 * MINUTE


def time_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a literal. Plain `F.lit` would use the system time zone."""
    return lit(dt.isoformat()).cast(TIME)


def duration(seconds: Column | int) -> Column:
    return expr("INTERVAL '1' SECOND") * seconds


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the clock-aligned tumbling window that contains `timestamp`.

    Rows with a null timestamp are dropped.
    """
    if seconds <= 0 or DAY % seconds:
        raise ValueError(f"intervals of {seconds} seconds don't divide a day")
    return window(timestamp, f"{seconds} seconds").start


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in seconds as a decimal; casting to an integer truncates it."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    return (as_column(timestamp) - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + duration(seconds)


def utc_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware Spark timestamp to a naive UTC timestamp."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def slot_number(timestamp: Column | str) -> Column:
    return floor(epoch_seconds(timestamp) / SLOT)


def slot_start(slot: Column | str) -> Column:
    return from_epoch_seconds(as_column(slot) * SLOT)


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(day_of(timestamp), "week")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))
