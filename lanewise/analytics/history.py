"""Point-in-time analysis of archived readings, using the register as of measurement time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from lanewise.analytics.register import edit_states
from lanewise.analytics.statistics import place_summaries
from lanewise.functions.clock import day_of
from lanewise.operators.ordering import add_running_totals
from lanewise.operators.readings import having
from lanewise.operators.skew import lookup_join
from lanewise.operators.summaries import (
    MEASURES,
    REPORT_CONVENTION,
    SUMMARY_SCHEMA,
    ReportingConvention,
    finalize_statistics,
    summarize_readings,
    merge_summaries,
)
from lanewise.schemas import SEGMENT_ATTRIBUTES, TIME
from lanewise.scratch import materialize


def place_statistics_as_edited(
    readings: DataFrame,
    segments: DataFrame,
    edits: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Compute street and city statistics using each segment's names as of measurement time.

    Before its first edit, a segment uses its attributes from `segments`. Readings are excluded if
    they have no timestamp or were taken while the segment was removed. A reading's version is the
    running count of its segment's edits, which avoids joining every reading to every such edit.
    """
    changes = materialize(edit_states(edits))
    is_change = col("n").isNull()
    timeline = add_running_totals(
        _summaries_split_by_changes(readings, changes).unionByName(
            changes, allowMissingColumns=True
        ),
        group=["report_id"],
        order=["at", ~is_change],
        amounts={"version": is_change.cast("bigint")},
    )
    version_key = struct("report_id", "version").alias("report_id")
    initial_versions = segments.withColumn("version", lit(0)).select(
        version_key, *SEGMENT_ATTRIBUTES
    )
    versions = (
        timeline.filter(is_change)
        .select(version_key, "state.*")
        .unionByName(initial_versions)
    )
    summaries = (
        timeline.filter(~is_change)
        .select(version_key, *SUMMARY_SCHEMA)
        .groupBy("report_id")
        .agg(*merge_summaries())
    )
    places = place_summaries(summaries, versions)
    return places.select("scope", "name", "n", *finalize_statistics(convention))


def _summaries_split_by_changes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Pre-aggregate readings per segment so that no summary spans a change.

    Readings are grouped by day, or by exact timestamp on days when the segment was edited.
    """
    day = day_of("at")
    # Hash collisions are harmless: they only make some summaries more granular than necessary.
    segment_day = xxhash64("report_id", day).alias("segment_day")
    timestamped_readings = (
        having(readings, "report_id", "measured_at")
        .withColumnRenamed("measured_at", "at")
        .select("report_id", "at", *MEASURES.values(), segment_day)
    )
    edited_days = changes.select(segment_day, lit(True).alias("is_edited")).distinct()
    time_bucket = when(col("is_edited"), col("at")).otherwise(day.cast(TIME))
    return (
        lookup_join(timestamped_readings, edited_days, "segment_day", "left")
        .groupBy("report_id", time_bucket.alias("at"))
        .agg(*summarize_readings())
    )
