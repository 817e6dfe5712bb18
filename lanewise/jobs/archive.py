"""Build tables from the archive, segment register and edit log without modifying the sources."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewise.analytics.junctions import SNAPPED_SEGMENTS, snap_endpoints
from lanewise.analytics.register import SEGMENT_VERSIONS, segment_versions
from lanewise.analytics.sensors import DISTINCT_READINGS, distinct_readings
from lanewise.analytics.series import DAILY_SUMMARY, daily_summary
from lanewise.functions.clock import day_of, time_literal
from lanewise.functions.geo import BoundingBox
from lanewise.operators.skew import lookup_join
from lanewise.operators.summaries import MEASURES
from lanewise.schemas import READINGS_SCHEMA, SEGMENT_ATTRIBUTES
from lanewise.sinks.partitioning import by_column
from lanewise.sinks.table import Table

_COPIED = ("reading_id", "report_id", "measured_at", *MEASURES.values())
ENRICHED_READINGS = {
    **{name: READINGS_SCHEMA[name] for name in _COPIED},
    **SEGMENT_ATTRIBUTES,
    "in_box": "boolean",
}


def store_enriched(
    readings: DataFrame,
    segments: DataFrame,
    output: str,
    box: BoundingBox = BoundingBox(),
) -> DataFrame:
    """Overwrite the `enriched` table with one row per reading and matching segment row."""
    flagged_segments = segments.withColumn("in_box", box.holds_segment())
    enriched = lookup_join(readings.select(*_COPIED), flagged_segments, "report_id")
    return Table(
        readings.sparkSession, f"{output}/enriched", ENRICHED_READINGS
    ).overwrite(enriched)


def store_distinct(readings: DataFrame, output: str) -> DataFrame:
    """Overwrite the `distinct` table with deduplicated readings, as duplicates inflate statistics."""
    table = Table(readings.sparkSession, f"{output}/distinct", DISTINCT_READINGS)
    return table.overwrite(distinct_readings(readings))


def store_daily_summary(
    readings: DataFrame, output: str, days: Collection[date] = ()
) -> DataFrame:
    """Overwrite the `daily` table's partitions for `days`, by default every day with readings."""
    if days:
        # Unlike the date filter, the timestamp range predicate enables file skipping.
        start = time_literal(datetime.combine(min(days), time.min))
        end = time_literal(datetime.combine(max(days), time.max))
        in_range = col("measured_at").between(start, end)
        readings = readings.filter(in_range & day_of("measured_at").isin(list(days)))
    table = Table(
        readings.sparkSession, f"{output}/daily", DAILY_SUMMARY, by_column("day")
    )
    table.replace_partitions(table.cluster(daily_summary(readings)), days)
    return table.read()


def store_history(edits: DataFrame, output: str) -> DataFrame:
    """Overwrite the `history` table with each edited segment's versions and validity periods."""
    table = Table(edits.sparkSession, f"{output}/history", SEGMENT_VERSIONS)
    return table.overwrite(segment_versions(edits))


def store_snapped(segments: DataFrame, output: str) -> DataFrame:
    """Snap nearby segment endpoints to a shared point and overwrite the `snapped` table."""
    table = Table(segments.sparkSession, f"{output}/snapped", SNAPPED_SEGMENTS)
    return table.overwrite(snap_endpoints(segments))
