"""Traffic trends over time by segment, street, city and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import series, volumes
from lanewise.jobs.archive import store_daily_summary
from lanewise.scratch import scratch_folder
from lanewise.sources.tables import Tables


def busiest_streets_per_city(spark: SparkSession, data: str) -> DataFrame:
    """Return the three busiest streets per city and week, with their peak times."""
    tables = Tables(spark, data)
    return volumes.busiest_streets_per_city(tables.readings(), tables.segments())


def intercity_flows(spark: SparkSession, data: str) -> DataFrame:
    """Count the vehicles that cross from one city into another per day."""
    tables = Tables(spark, data)
    return volumes.intercity_flows(tables.readings(), tables.segments())


def grid_heat_map(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate volume and speed by grid cell and hour of day."""
    tables = Tables(spark, data)
    return volumes.grid_heat_map(tables.readings(), tables.segments())


def weekly_city_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute each city's typical traffic by hour of week."""
    tables = Tables(spark, data)
    return volumes.weekly_city_profile(tables.readings(), tables.segments())


def week_over_week_change(spark: SparkSession, data: str) -> DataFrame:
    """Compare each street's daily traffic with the same day of the previous week."""
    tables = Tables(spark, data)
    return volumes.week_over_week_change(tables.readings(), tables.segments())


def city_delay_hours(spark: SparkSession, data: str) -> DataFrame:
    """Compute vehicle-hours of travel and of delay per city and day."""
    tables = Tables(spark, data)
    return volumes.city_delay_hours(tables.readings(), tables.segments())


def segment_daily_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write one row per segment and day with coverage, volume and unclamped statistics."""
    return store_daily_summary(
        Tables(spark, data).readings(), output or scratch_folder(spark)
    )


def segment_peak_hour(spark: SparkSession, data: str) -> DataFrame:
    """Find the busiest 60-minute window per segment and day."""
    return series.segment_peak_hour(Tables(spark, data).readings())


def travel_time_reliability(spark: SparkSession, data: str) -> DataFrame:
    """Compute fast, typical and slow travel times for each segment."""
    return series.travel_time_reliability(Tables(spark, data).readings())


def congestion_episodes(spark: SparkSession, data: str) -> DataFrame:
    """Find periods of at least 15 minutes with a segment below half its free-flow speed."""
    return series.congestion_episodes(Tables(spark, data).readings())


def regular_speed_series(spark: SparkSession, data: str) -> DataFrame:
    """Resample each segment's speed to five-minute intervals for charts and time-series tools."""
    return series.regular_speed_series(Tables(spark, data).readings())
