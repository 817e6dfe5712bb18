"""Travel time, speed and vehicle count statistics by bounding box, street and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import history, statistics
from lanewise.jobs.refresh import refresh_statistics
from lanewise.jobs.report import run_report
from lanewise.scratch import scratch_folder
from lanewise.sources.tables import Tables


def batch_traffic_report(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute statistics for the default bounding box and each street and city from raw files."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    return run_report(tables.reading_lines(), tables.segment_lines(), output)


def street_statistics(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate archived readings by street, ranked by maximum vehicle count."""
    tables = Tables(spark, data)
    return statistics.street_statistics(tables.readings(), tables.segments())


def city_statistics(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate archived readings by city, ranked by maximum vehicle count."""
    tables = Tables(spark, data)
    return statistics.city_statistics(tables.readings(), tables.segments())


def zone_statistics(spark: SparkSession, data: str) -> DataFrame:
    """Compute statistics for all user-defined bounding boxes in one pass over the archive."""
    tables = Tables(spark, data)
    return statistics.zone_statistics(
        tables.readings(), tables.segments(), tables.map_zones()
    )


def ascii_place_statistics(spark: SparkSession, data: str) -> DataFrame:
    """Compute street and city statistics with names normalized for an ASCII-only store."""
    tables = Tables(spark, data)
    return statistics.ascii_place_statistics(tables.readings(), tables.segments())


def city_street_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up unclamped statistics by city and street, with subtotals and a grand total."""
    tables = Tables(spark, data)
    return statistics.city_street_rollup(tables.readings(), tables.segments())


def clamped_extremes(spark: SparkSession, data: str) -> DataFrame:
    """List minima clamped to 500 and maxima clamped to 0 alongside the measured values."""
    tables = Tables(spark, data)
    return statistics.clamped_extremes(tables.readings(), tables.segments())


def place_statistics_as_edited(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate archived readings by street and city using point-in-time segment metadata."""
    tables = Tables(spark, data)
    register_dfs = tables.segments(), tables.segment_edits()
    return history.place_statistics_as_edited(tables.readings(), *register_dfs)


def refresh_place_statistics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the archive's street and city statistics from new files."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    return refresh_statistics(
        tables.readings(), tables.reading_lines(), tables.segments(), output
    )
