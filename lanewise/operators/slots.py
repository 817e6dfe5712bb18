"""Resample each segment's readings into a time series of five-minute slots.

Most segments report once per slot, so grouping by slot would shuffle about one row per reading.
Instead, each hour's twelve slots are packed into arrays for the shuffle and exploded afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr

from lanewise.functions.clock import HOUR, MINUTE, SLOT, interval_start, slot_number
from lanewise.operators.readings import having, filter_valid_speed
from lanewise.operators.skew import task_count

SLOTS_PER_HOUR = HOUR // SLOT
# Once exploded and sorted, slots are about 20 times the size of their readings in Parquet.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024

# Available slot metrics, each mapped to its aggregate function and input expression.
_SLOT_AGGREGATES = {
    "n": ("sum", "1"),
    "speed": ("avg", "avg_speed"),
    "vehicles": ("sum", "vehicle_count"),
    "mean_count": ("avg", "vehicle_count"),
    "seconds": ("avg", "avg_measured_time"),
}


def slots_by_hour(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return (`report_id`, `first_slot`, *metrics) for each segment and hour with a reading.

    Each metric is an array with one element per slot in the hour; empty slots are null.
    """
    arrays = []
    for name in metrics:
        aggregate, source = _SLOT_AGGREGATES[name]
        slots = (
            f"{aggregate}(if(place = {i}, {source}, NULL))"
            for i in range(SLOTS_PER_HOUR)
        )
        arrays.append(expr(f"array({', '.join(slots)}) AS {name}"))
    return (
        having(readings, "report_id")
        .withColumn("place", expr(f"minute(measured_at) div {SLOT // MINUTE}"))
        .groupBy("report_id", interval_start("measured_at", HOUR).alias("first_slot"))
        .agg(*arrays)
        .withColumn("first_slot", slot_number("first_slot"))
    )


def slot_series(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return (`report_id`, `slot`, *metrics) for each segment and slot.

    The result is partitioned by segment, so `segment_slot_window` needs no additional shuffle.
    """
    hours = slots_by_hour(readings, *metrics)
    return _explode_slots(
        hours.repartition(_series_task_count(readings), "report_id"), *metrics
    )


def slot_speeds(readings: DataFrame, *extra_metrics: str) -> DataFrame:
    """Return the `slot_series` of `speed` and `extra_metrics` for readings with a valid speed."""
    return slot_series(filter_valid_speed(readings), "speed", *extra_metrics)


def slow_slots(
    readings: DataFrame, speed_threshold: float, *extra_metrics: str
) -> DataFrame:
    """Return the `slot_speeds` below `speed_threshold`, filtered before any further shuffle."""
    hours = slots_by_hour(filter_valid_speed(readings), "speed", *extra_metrics)
    return _explode_slots(hours, "speed", *extra_metrics).filter(
        col("speed") < speed_threshold
    )


def segment_slot_window() -> WindowSpec:
    """Return a per-segment window ordered by slot: at most 288 rows a day, even for hot keys."""
    return Window.partitionBy("report_id").orderBy("slot")


def _series_task_count(readings: DataFrame) -> int:
    """Return a task count that scales with the archive size, bounding the slots per task.

    By default, Spark coalesces partitions by the much smaller size of the packed hourly rows.
    """
    return task_count(readings, STORED_BYTES_PER_TASK)


def _explode_slots(hours: DataFrame, *metrics: str) -> DataFrame:
    slots = (
        hours.selectExpr("*", f"explode(sequence(0, {SLOTS_PER_HOUR - 1})) AS place")
        .withColumns({name: expr(f"{name}[place]") for name in metrics})
        .selectExpr("report_id", "first_slot + place AS slot", *metrics)
    )
    return having(slots, metrics[0])
