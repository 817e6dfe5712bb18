"""Entry points that run each streaming job over all messages currently in the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.rehearsal import rehearse
from lanewise.jobs.replay import replay
from lanewise.scratch import scratch_folder
from lanewise.sources.formats import parse_segments
from lanewise.sources.tables import Tables
from lanewise.sources.topics import FolderTopic
from lanewise.streaming.batch_statistics import BatchStatistics, FileStatistics
from lanewise.streaming.feed import FeedHealth, ReadingIngestion
from lanewise.streaming.heavy_streets import HeavyStreets
from lanewise.streaming.job import StreamJob
from lanewise.streaming.legacy_tables import LegacyResultTables
from lanewise.streaming.places import (
    PlaceRankings,
    MetadataRefresh,
    RunningPlaceStatistics,
    SlidingStreetSpeeds,
)
from lanewise.streaming.segments import LatestState, SilentSegments, SlowdownAlerts
from lanewise.streaming.spillback import QueueSpillback


def stream_traffic_statistics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute count, mean, min and max per ten-second window, overall and by place."""
    tables = Tables(spark, data)
    return _drain(
        BatchStatistics, tables, output, parse_segments(tables.segment_lines())
    )


def stream_legacy_result_tables(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute traffic statistics using the legacy consumers' logic and table layout."""
    tables = Tables(spark, data)
    return _drain(
        LegacyResultTables, tables, output, parse_segments(tables.segment_lines())
    )


def stream_busiest_places(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank streets and cities by maximum vehicle count in each ten-second window."""
    tables = Tables(spark, data)
    return _drain(PlaceRankings, tables, output, parse_segments(tables.segment_lines()))


def replayed_file_statistics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Replay the raw files to a topic and compute per-file statistics from the stream."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    replay(tables.reading_lines(), topic)
    return FileStatistics(spark, output, parse_segments(tables.segment_lines())).drain(
        topic.stream()
    )


def replay_to_both_jobs(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Replay files through the statistics and scoring jobs and return their per-file results."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    return rehearse(
        tables.reading_lines(), parse_segments(tables.segment_lines()), topic, output
    )


def stream_metadata_refresh(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute city statistics per ten-second window using point-in-time segment metadata."""
    tables = Tables(spark, data)
    return _drain(
        MetadataRefresh, tables, output, tables.segments(), tables.segment_edits
    )


def stream_running_place_statistics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute cumulative street and city statistics over the stream."""
    tables = Tables(spark, data)
    return _drain(RunningPlaceStatistics, tables, output, tables.segments())


def stream_sliding_street_speeds(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute volume and speed per street over 15-minute windows that slide every 5 minutes."""
    tables = Tables(spark, data)
    return _drain(SlidingStreetSpeeds, tables, output, tables.segments())


def approx_heavy_streets(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find heavy hitters: street names that account for at least 1% of all vehicles."""
    tables = Tables(spark, data)
    return _drain(HeavyStreets, tables, output, tables.segments())


def stream_land_readings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest the stream into a typed, deduplicated table."""
    return _drain(ReadingIngestion, Tables(spark, data), output)


def stream_feed_health(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Summarize message processing outcomes per topic partition and five-minute window."""
    tables = Tables(spark, data)
    return _drain(FeedHealth, tables, output, parse_segments(tables.segment_lines()))


def stream_segment_latest_state(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the latest reading for each segment."""
    return _drain(LatestState, Tables(spark, data), output)


def stream_slowdown_alerts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Detect periods in which a segment's speed was below half its historical mean."""
    tables = Tables(spark, data)
    return _drain(SlowdownAlerts, tables, output, tables.readings())


def stream_silent_segments(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Detect gaps of over 15 minutes in each segment's readings, including ongoing gaps."""
    return _drain(SilentSegments, Tables(spark, data), output)


def stream_queue_spillback(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Detect congestion that spread to an upstream segment within 15 minutes."""
    tables = Tables(spark, data)
    return _drain(QueueSpillback, tables, output, tables.segments())


def _drain(
    job: type[StreamJob], tables: Tables, output: str | None, *inputs
) -> DataFrame:
    output = output or scratch_folder(tables.spark)
    return job(tables.spark, output, *inputs).drain(tables.message_stream())
