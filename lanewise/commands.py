"""Job entry points that take paths and plain values, for use by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.concurrency import await_query
from lanewise.functions.geo import BoundingBox
from lanewise.jobs import learning, loading, rehearsal, upserts, validation
from lanewise.jobs import replay as feeders
from lanewise.jobs.archive import (
    store_daily_summary,
    store_distinct,
    store_enriched,
    store_history,
    store_snapped,
)
from lanewise.jobs.export import export_archive
from lanewise.jobs.refresh import refresh_statistics
from lanewise.jobs.report import run_report
from lanewise.operators.summaries import REPORT_CONVENTION, UNCAPPED_CONVENTION
from lanewise.plans import catalogue
from lanewise.schemas import READINGS_SCHEMA, SEGMENT_EDITS_SCHEMA, SEGMENTS_SCHEMA
from lanewise.sinks.keyed_store import KeyedStore
from lanewise.sources.formats import parse_segments
from lanewise.sources.tables import read_table
from lanewise.sources.text import read_reading_lines, read_segment_lines
from lanewise.sources.topics import open_topic
from lanewise.streaming.batch_statistics import BatchStatistics, FileStatistics
from lanewise.streaming.drift import FeatureDrift
from lanewise.streaming.feed import FeedHealth, ReadingIngestion
from lanewise.streaming.heavy_streets import HeavyStreets
from lanewise.streaming.incidents import IncidentDetection
from lanewise.streaming.job import BATCH_SECONDS, Lookup, StreamJob
from lanewise.streaming.learning import RegressionRefit, TrainAndScore
from lanewise.streaming.legacy_tables import LegacyResultTables, legacy_ddl
from lanewise.streaming.places import (
    PlaceRankings,
    MetadataRefresh,
    RunningPlaceStatistics,
    SlidingStreetSpeeds,
)
from lanewise.streaming.segments import LatestState, SilentSegments, SlowdownAlerts
from lanewise.streaming.spillback import QueueSpillback


def report(
    spark: SparkSession,
    readings: str,
    metadata: str,
    output: str,
    box: Sequence[float] = (),
    true_extremes: bool = False,
) -> DataFrame:
    """Compute statistics for a bounding box, each street and each city from the raw files."""
    inputs = read_reading_lines(spark, readings), read_segment_lines(spark, metadata)
    return run_report(
        *inputs,
        output,
        BoundingBox(*box),
        UNCAPPED_CONVENTION if true_extremes else REPORT_CONVENTION,
    )


def validate(
    spark: SparkSession, readings: str, metadata: str, output: str, strict: bool = False
) -> DataFrame:
    """List the malformed lines in the raw files."""
    inputs = read_reading_lines(spark, readings), read_segment_lines(spark, metadata)
    return validation.validate(*inputs, output, strict)


def load_readings(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Load new reading files into a typed table."""
    return loading.load_readings(read_reading_lines(spark, readings), output)


def load_register(
    spark: SparkSession, register: str, metadata: str, output: str
) -> DataFrame:
    """Upsert a metadata file into a stored copy of the segment register."""
    segments = read_table(spark, register, SEGMENTS_SCHEMA)
    return upserts.load_register(segments, read_segment_lines(spark, metadata), output)


def merge(spark: SparkSession, archive: str, readings: str, output: str) -> DataFrame:
    """Upsert reading files into a stored copy of the archive."""
    archive_df = read_table(spark, archive, READINGS_SCHEMA)
    return upserts.merge_into_archive(
        archive_df, read_reading_lines(spark, readings), output
    )


def refresh(
    spark: SparkSession, archive: str, readings: str, register: str, output: str
) -> DataFrame:
    """Incrementally update the stored street and city statistics from new reading files."""
    archive_df = read_table(spark, archive, READINGS_SCHEMA)
    segments = read_table(spark, register, SEGMENTS_SCHEMA)
    return refresh_statistics(
        archive_df, read_reading_lines(spark, readings), segments, output
    )


def deduplicate(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write a deduplicated copy of the archive."""
    return store_distinct(read_table(spark, archive, READINGS_SCHEMA), output)


def enrich(
    spark: SparkSession,
    archive: str,
    register: str,
    output: str,
    box: Sequence[float] = (),
) -> DataFrame:
    """Write the archive joined with streets, cities and coordinates."""
    archive_df = read_table(spark, archive, READINGS_SCHEMA)
    segments = read_table(spark, register, SEGMENTS_SCHEMA)
    return store_enriched(archive_df, segments, output, BoundingBox(*box))


def history(spark: SparkSession, edits: str, output: str) -> DataFrame:
    """Write the version history of edited segments, with validity periods."""
    return store_history(read_table(spark, edits, SEGMENT_EDITS_SCHEMA), output)


def daily(
    spark: SparkSession, archive: str, output: str, days: Sequence[date] = ()
) -> DataFrame:
    """Write or overwrite partitions of the daily per-segment summary."""
    return store_daily_summary(
        read_table(spark, archive, READINGS_SCHEMA), output, days
    )


def export(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Export the archive to a folder of reading files."""
    return export_archive(read_table(spark, archive, READINGS_SCHEMA), output)


def snap(spark: SparkSession, register: str, output: str) -> DataFrame:
    """Write the segment register with nearby endpoints snapped to a shared junction."""
    return store_snapped(read_table(spark, register, SEGMENTS_SCHEMA), output)


def replay(
    spark: SparkSession,
    readings: str,
    topic: str,
    output: str | None = None,
    pause: int = feeders.PAUSE_SECONDS,
    partitions: int = feeders.TOPIC_PARTITIONS,
) -> None:
    """Publish the lines of the .csv reading files at full speed."""
    lines = read_reading_lines(spark, readings)
    feeders.replay(lines, open_topic(spark, topic, output), partitions, pause)


def replay_paced(
    spark: SparkSession,
    readings: str,
    topic: str,
    output: str,
    rate: int = feeders.PacedReplay.rate,
    pause: int = feeders.PacedReplay.pause_seconds,
    partitions: int = feeders.TOPIC_PARTITIONS,
) -> None:
    """Publish the lines of the .csv reading files at a fixed rate."""
    producer = feeders.PacedReplay(spark, output, rate, pause)
    producer.stage(read_reading_lines(spark, readings))
    producer.release(open_topic(spark, topic, output), partitions=partitions)


def rehearse(
    spark: SparkSession,
    readings: str,
    metadata: str,
    topic: str,
    output: str,
    pause: int = feeders.PAUSE_SECONDS,
    keyspace: str | None = None,
) -> DataFrame:
    """Replay the files to a topic and run the statistics and scoring jobs on it."""
    inputs = read_reading_lines(spark, readings), _file_segment_lookup(spark, metadata)
    store = KeyedStore(spark, keyspace) if keyspace else None
    return rehearsal.rehearse(
        *inputs, open_topic(spark, topic, output), output, pause, store
    )


def train(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Preview the training rows, fit and save the reading model, and return its coefficients."""
    lines = read_reading_lines(spark, readings)
    learning.training_preview(lines).show()
    return learning.train(lines, output).coefficients(spark)


def score_archive(
    spark: SparkSession, archive: str, model: str, output: str
) -> DataFrame:
    """Score every archived reading with a saved model."""
    return learning.score_archive(
        read_table(spark, archive, READINGS_SCHEMA), model, output
    )


def legacy_schema(spark: SparkSession, keyspace: str) -> None:
    """Print the CQL that creates the four legacy tables with UUID keys."""
    print(legacy_ddl(keyspace.rpartition(".")[2]))


def query(
    spark: SparkSession, name: str, data: str, save: str | None = None
) -> DataFrame:
    """Run a predefined query against a data folder."""
    result = catalogue()[name](spark, data)
    if save is None:
        return result
    result.write.parquet(save)
    return spark.read.parquet(save)


def run_stream(
    job: StreamJob,
    topic: str,
    every: int | None = None,
    limit: int | None = None,
    period_minutes: int = 10,
    watch: int = 0,
) -> DataFrame:
    """Run a streaming job until the topic's backlog is consumed, or indefinitely with `every`."""
    job.period_minutes = period_minutes
    await_query(job.start(open_topic(job.spark, topic).stream(limit), every, watch))
    return job.result()


def stream_statistics(
    spark: SparkSession, metadata: str, output: str, batch_seconds: int = BATCH_SECONDS
) -> StreamJob:
    """Write per-batch statistics to the count, aggregated, folded and combined tables."""
    return BatchStatistics(
        spark, output, _file_segment_lookup(spark, metadata), batch_seconds
    )


def stream_legacy(
    spark: SparkSession,
    metadata: str,
    output: str,
    batch_seconds: int = BATCH_SECONDS,
    keyspace: str | None = None,
) -> StreamJob:
    """Write the four statistics tables without labels, for legacy consumers."""
    store = KeyedStore(spark, keyspace) if keyspace else None
    segment_lookup = _file_segment_lookup(spark, metadata)
    return LegacyResultTables(spark, output, segment_lookup, batch_seconds, store=store)


def stream_files(spark: SparkSession, metadata: str, output: str) -> StreamJob:
    """Write the four statistics tables, treating each replayed file as one batch."""
    return FileStatistics(spark, output, _file_segment_lookup(spark, metadata))


def stream_rankings(
    spark: SparkSession, metadata: str, output: str, batch_seconds: int = BATCH_SECONDS
) -> StreamJob:
    """Rank the streets and cities in each batch by maximum vehicle count."""
    return PlaceRankings(
        spark, output, _file_segment_lookup(spark, metadata), batch_seconds
    )


def stream_scores(spark: SparkSession, readings: str, output: str) -> StreamJob:
    """Train the reading model once, print its coefficients, and score every message."""
    job = TrainAndScore(spark, output, read_reading_lines(spark, readings))
    learning.training_preview(job.training_lines).show()
    job.model().coefficients(spark).show()
    return job


def stream_drift(spark: SparkSession, readings: str, output: str) -> StreamJob:
    """Measure feature drift between each hour's messages and the training files."""
    return FeatureDrift(spark, output, read_reading_lines(spark, readings))


def stream_refit(spark: SparkSession, output: str) -> StreamJob:
    """Refit the vehicle-count regression hourly."""
    return RegressionRefit(spark, output)


def stream_land(spark: SparkSession, output: str) -> StreamJob:
    """Ingest and deduplicate readings from the stream."""
    return ReadingIngestion(spark, output)


def stream_health(spark: SparkSession, metadata: str, output: str) -> StreamJob:
    """Count message outcomes per partition and five-minute window."""
    return FeedHealth(spark, output, _file_segment_lookup(spark, metadata))


def stream_edited(
    spark: SparkSession,
    register: str,
    edits: str,
    output: str,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamJob:
    """Compute per-batch city statistics with segment register edits applied."""
    segment_lookup = _table_segment_lookup(spark, register)
    read_edits = partial(read_table, spark, edits, SEGMENT_EDITS_SCHEMA)
    return MetadataRefresh(spark, output, segment_lookup, read_edits, batch_seconds)


def stream_totals(spark: SparkSession, register: str, output: str) -> StreamJob:
    """Maintain cumulative street and city statistics since the start of the stream."""
    return RunningPlaceStatistics(spark, output, _table_segment_lookup(spark, register))


def stream_windows(spark: SparkSession, register: str, output: str) -> StreamJob:
    """Compute street speeds over sliding event-time windows."""
    return SlidingStreetSpeeds(spark, output, _table_segment_lookup(spark, register))


def stream_heavy(spark: SparkSession, register: str, output: str) -> StreamJob:
    """Track the streets with the largest shares of the total vehicle count."""
    return HeavyStreets(spark, output, _table_segment_lookup(spark, register))


def stream_latest(spark: SparkSession, output: str) -> StreamJob:
    """Track the latest reading for each segment."""
    return LatestState(spark, output)


def stream_silences(spark: SparkSession, output: str) -> StreamJob:
    """Detect when segments stop and resume reporting."""
    return SilentSegments(spark, output)


def stream_alerts(spark: SparkSession, archive: str, output: str) -> StreamJob:
    """Alert when a segment's speed falls below half its historical mean."""
    return SlowdownAlerts(spark, output, read_table(spark, archive, READINGS_SCHEMA))


def stream_spillback(spark: SparkSession, register: str, output: str) -> StreamJob:
    """Detect congestion that spreads to an upstream segment."""
    return QueueSpillback(spark, output, _table_segment_lookup(spark, register))


def stream_incidents(
    spark: SparkSession, archive: str, register: str, output: str
) -> StreamJob:
    """Detect likely incidents, using archived traffic as the baseline."""
    archive_df = read_table(spark, archive, READINGS_SCHEMA)
    return IncidentDetection(
        spark, output, archive_df, _table_segment_lookup(spark, register)
    )


def _file_segment_lookup(spark: SparkSession, metadata: str) -> Lookup:
    """Return a lookup that rereads the file for each micro-batch, so updates need no restart."""
    return lambda: parse_segments(read_segment_lines(spark, metadata))


def _table_segment_lookup(spark: SparkSession, register: str) -> Lookup:
    return partial(read_table, spark, register, SEGMENTS_SCHEMA)


BATCH_COMMANDS = (
    report,
    validate,
    load_readings,
    load_register,
    merge,
    refresh,
    deduplicate,
    enrich,
    history,
    daily,
    export,
    snap,
    replay,
    replay_paced,
    rehearse,
    train,
    score_archive,
    legacy_schema,
    query,
)
STREAMING_COMMANDS = (
    stream_statistics,
    stream_legacy,
    stream_files,
    stream_rankings,
    stream_scores,
    stream_drift,
    stream_refit,
    stream_land,
    stream_health,
    stream_edited,
    stream_totals,
    stream_windows,
    stream_heavy,
    stream_latest,
    stream_silences,
    stream_alerts,
    stream_spillback,
    stream_incidents,
)
