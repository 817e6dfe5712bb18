"""Validity filters and initial per-segment aggregations for traffic readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from lanewise.functions.clock import DAY, day_of, interval_start
from lanewise.functions.numeric import is_positive

KMH_PER_METRE_PER_SECOND = 3.6


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_with_vehicles(readings: DataFrame) -> DataFrame:
    """Keep readings with at least one vehicle; speeds in the rest are not real measurements."""
    return readings.filter(col("vehicle_count") > 0)


def filter_valid_speed(readings: DataFrame) -> DataFrame:
    """Keep readings with at least one vehicle and a finite, positive speed."""
    return filter_with_vehicles(readings).filter(is_positive("avg_speed"))


def filter_valid_travel_time(readings: DataFrame) -> DataFrame:
    """Keep readings with at least one vehicle and a finite, positive travel time."""
    return filter_with_vehicles(readings).filter(is_positive("avg_measured_time"))


def aggregate_by_segment_and_day(
    readings: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate timestamped readings into (`report_id`, `day`, *by, *aggregates).

    Truncating to the day uses integer arithmetic, so the date conversion runs only once per group.
    """
    group_cols = ["report_id", interval_start("measured_at", DAY).alias("day"), *by]
    return (
        readings.groupBy(*group_cols).agg(*aggregates).withColumn("day", day_of("day"))
    )


def implied_metres() -> Column:
    """Return the distance in metres implied by a reading's travel time and speed."""
    return col("avg_measured_time") * col("avg_speed") / KMH_PER_METRE_PER_SECOND


def mean_travel_times(readings: DataFrame) -> DataFrame:
    """Return the mean travel time per segment as (`report_id`, `seconds`)."""
    valid_readings = filter_valid_travel_time(readings)
    return valid_readings.groupBy("report_id").agg(
        avg("avg_measured_time").alias("seconds")
    )
