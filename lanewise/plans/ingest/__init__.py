"""Ingestion and export queries: validation, loading, merging and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.archive import (
    store_distinct,
    store_enriched,
    store_history,
    store_snapped,
)
from lanewise.jobs.export import export_archive
from lanewise.jobs.loading import load_readings
from lanewise.jobs.replay import PacedReplay, replay
from lanewise.jobs.upserts import load_register, merge_into_archive
from lanewise.jobs.validation import validate
from lanewise.scratch import scratch_folder
from lanewise.sources.tables import Tables
from lanewise.sources.topics import FolderTopic


def validate_input_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Report each malformed line in the reading and metadata files, and whether it is fatal."""
    tables = Tables(spark, data)
    return validate(
        tables.reading_lines(), tables.segment_lines(), output or scratch_folder(spark)
    )


def load_reading_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the reading files into a typed table and quarantine invalid lines."""
    return load_readings(
        Tables(spark, data).reading_lines(), output or scratch_folder(spark)
    )


def load_segment_file(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest metadata file into the register and return each row with its outcome."""
    tables = Tables(spark, data)
    return load_register(
        tables.segments(), tables.segment_lines(), output or scratch_folder(spark)
    )


def merge_files_into_archive(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge new files and corrections into the archive and return each row with its outcome."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    return merge_into_archive(tables.readings(), tables.reading_lines(), output)


def deduplicate_archive(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the archive, counting each row's duplicates and conflicting versions."""
    return store_distinct(
        Tables(spark, data).readings(), output or scratch_folder(spark)
    )


def enrich_readings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Denormalize the archive with streets, cities and coordinates, so consumers need no join."""
    tables = Tables(spark, data)
    return store_enriched(
        tables.readings(), tables.segments(), output or scratch_folder(spark)
    )


def segment_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the version history of each edited segment, with validity intervals (SCD Type 2)."""
    return store_history(
        Tables(spark, data).segment_edits(), output or scratch_folder(spark)
    )


def replay_files_to_topic(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Replay the files' lines to the `topic` folder and return the published payloads."""
    topic = FolderTopic(spark, f"{output or scratch_folder(spark)}/topic")
    replay(Tables(spark, data).reading_lines(), topic)
    return topic.read().select("file_name", "line_no", "payload")


def replay_files_paced(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Stage a rate-limited replay schedule: one line per second and ten seconds between files."""
    producer = PacedReplay(spark, output or scratch_folder(spark))
    return producer.stage(Tables(spark, data).reading_lines()).drop("payload")


def export_archive_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the archive as reading files split by segment, and read their lines back."""
    return export_archive(
        Tables(spark, data).readings(), output or scratch_folder(spark)
    )


def snap_segment_ends(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Snap segment endpoints in the register to reconnect roads split by survey discrepancies."""
    return store_snapped(
        Tables(spark, data).segments(), output or scratch_folder(spark)
    )
