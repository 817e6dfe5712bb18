"""Data quality checks for the segment register, the sensors and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import feed, register, sensors
from lanewise.sources.formats import parse_segments
from lanewise.sources.tables import Tables


def key_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each join key is dropped, fans out or has no match."""
    tables = Tables(spark, data)
    return register.key_coverage(tables.readings(), tables.segments())


def segment_register_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report duplicate keys, missing names and invalid coordinates, weighted by reading count."""
    tables = Tables(spark, data)
    return register.segment_register_audit(tables.readings(), tables.segments())


def place_name_variants(spark: SparkSession, data: str) -> DataFrame:
    """Map spelling variants that split a street's or city's statistics to a canonical name."""
    return register.place_name_variants(Tables(spark, data).segments())


def segment_length_check(spark: SparkSession, data: str) -> DataFrame:
    """Compare the length implied by each segment's readings with its mapped length."""
    tables = Tables(spark, data)
    return register.segment_length_check(tables.readings(), tables.segments())


def sensor_outages(spark: SparkSession, data: str) -> DataFrame:
    """Find gaps of over ten minutes in each segment's archived readings."""
    return sensors.sensor_outages(Tables(spark, data).readings())


def stuck_sensor_runs(spark: SparkSession, data: str) -> DataFrame:
    """Find periods in which a device repeatedly reported the same values."""
    return sensors.stuck_sensor_runs(Tables(spark, data).readings())


def speed_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Find per-segment speed outliers that would distort a reported minimum or maximum."""
    return sensors.speed_outliers(Tables(spark, data).readings())


def device_speed_bias(spark: SparkSession, data: str) -> DataFrame:
    """Measure each device's speed bias relative to the other devices on its segment."""
    return sensors.device_speed_bias(Tables(spark, data).readings())


def replay_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Report mismatched readings between the source files and the topic, per segment."""
    tables = Tables(spark, data)
    return feed.replay_reconciliation(tables.reading_lines(), tables.messages())


def message_delay_profile(spark: SparkSession, data: str) -> DataFrame:
    """Count the readings that each candidate lateness threshold would drop."""
    return feed.message_delay_profile(Tables(spark, data).messages())


def key_prefix_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report which results change when consumers move from six-character to decoded keys."""
    tables = Tables(spark, data)
    return feed.key_prefix_audit(
        tables.messages(), parse_segments(tables.segment_lines())
    )
