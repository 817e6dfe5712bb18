"""Quarantine tables for rejected lines and messages, with source location and rejection reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewise import schemas
from lanewise.scratch import materialize
from lanewise.sinks.partitioning import single_partition, by_column
from lanewise.sinks.table import Table
from lanewise.sources.formats import null_unless_rejected, filter_rejected

REJECTED_LINES_SCHEMA = {
    "source": "string",
    **schemas.READING_LINES_SCHEMA,
    "reason": "string",
}

MESSAGE_ID_COLUMNS = ("topic_partition", "msg_offset", "payload")
REJECTED_MESSAGES_SCHEMA = {
    **{name: schemas.MESSAGES_SCHEMA[name] for name in MESSAGE_ID_COLUMNS},
    "reason": "string",
    "epoch": "bigint",
}


def aggregate_keeping_rejects(
    parsed_df: DataFrame,
    id_cols: Iterable[str],
    key_cols: Iterable[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate valid rows by `key_cols`, keeping each rejected row separate.

    The result is materialized so that the input is parsed once for both a job and its quarantine.
    `id_cols` names the columns that uniquely identify a rejected row.
    """
    return materialize(
        parsed_df.groupBy(*key_cols, "reason", *null_unless_rejected(*id_cols)).agg(
            *aggregates
        )
    )


def line_quarantine(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table for a job that does a full refresh on every run."""
    return Table(spark, f"{output}/quarantine", REJECTED_LINES_SCHEMA)


def incremental_quarantine(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table for an incremental job that adds rejects with `append_new`."""
    return Table(
        spark, f"{output}/quarantine", REJECTED_LINES_SCHEMA, single_partition()
    )


def tag_reading_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("source", lit("readings"))


def tag_segment_lines(lines_df: DataFrame) -> DataFrame:
    """Tag segment lines with their source. `file_name` is empty as there is one metadata file."""
    return lines_df.withColumns({"source": lit("segments"), "file_name": lit("")})


class MessageQuarantine:
    """Dead-letter table for a streaming job's rejected messages, partitioned by micro-batch."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = Table(
            spark, f"{output}/quarantine", REJECTED_MESSAGES_SCHEMA, by_column("epoch")
        )

    def add(self, parsed_df: DataFrame, epoch: int) -> None:
        self._table.replace_partition(epoch, filter_rejected(parsed_df))

    def read(self) -> DataFrame:
        return self._table.read()
