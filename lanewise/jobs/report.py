"""Batch report over the raw files: statistics for a bounding box, each street and each city."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.analytics.statistics import traffic_report
from lanewise.concurrency import run_concurrently
from lanewise.functions.geo import BoundingBox
from lanewise.operators.summaries import (
    REPORT_CONVENTION,
    STATISTICS_SCHEMA,
    ReportingConvention,
    summarize_readings,
)
from lanewise.schemas import READING_LINES_SCHEMA
from lanewise.sinks.quarantine import (
    aggregate_keeping_rejects,
    tag_reading_lines,
    tag_segment_lines,
    line_quarantine,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    MEASURED_READING_FORMAT,
    SEGMENT_FORMAT,
    parse_lines,
    filter_rejected,
    filter_valid,
)

TRAFFIC_REPORT = {
    "scope": "string",
    "name": "string",
    "n": "bigint",
    **STATISTICS_SCHEMA,
}


def run_report(
    reading_lines: DataFrame,
    segment_lines: DataFrame,
    output: str,
    bbox: BoundingBox = BoundingBox(),
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Write the `report` and `quarantine` tables, and return the report."""
    spark = reading_lines.sparkSession
    parsed = parse_lines(reading_lines, MEASURED_READING_FORMAT)
    readings = aggregate_keeping_rejects(
        parsed, READING_LINES_SCHEMA, ["report_id"], *summarize_readings()
    )
    segments = parse_lines(segment_lines, SEGMENT_FORMAT)
    lines = tag_reading_lines(readings).unionByName(
        tag_segment_lines(segments), allowMissingColumns=True
    )
    report = traffic_report(
        filter_valid(readings), filter_valid(segments), bbox, convention
    )
    stored_report, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/report", TRAFFIC_REPORT).overwrite(report),
        lambda: line_quarantine(spark, output).overwrite(filter_rejected(lines)),
    )
    return stored_report
