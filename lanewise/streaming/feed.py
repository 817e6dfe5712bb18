"""Streaming jobs that ingest the feed's readings and track the outcome of every message."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, when

from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import (
    MINUTE,
    SLOT,
    epoch_seconds,
    interval_start,
    seconds_between,
    slot_number,
)
from lanewise.functions.fields import as_time
from lanewise.operators.skew import preaggregated_join
from lanewise.schemas import READINGS_SCHEMA, TIME
from lanewise.scratch import cached
from lanewise.sinks.partitioning import OPEN_PERIOD
from lanewise.sinks.quarantine import MESSAGE_ID_COLUMNS, MessageQuarantine
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    COUNTED_READING_FORMAT,
    UNDECODABLE,
    FULL_READING_FORMAT,
    null_unless_rejected,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import Lookup, StreamJob, resolve_lookup, aggregate_columns

MESSAGE_OUTCOMES = ("undecodable", "malformed", "no_vehicles", "unmatched", "used")
_COUNT_COLUMNS = ("n", *(f"n_{outcome}" for outcome in MESSAGE_OUTCOMES))
FEED_HEALTH_SCHEMA = {
    "topic_partition": "bigint",
    "window_start": TIME,
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "lag_max_seconds": "double",
}


@dataclass
class ReadingIngestion(StreamJob):
    """Writes the `readings` table, deduplicating redelivered readings however late they arrive.

    Duplicates have the same event time, so each micro-batch is compared only with the stored slots
    that its readings fall in. Invalid messages go to the `quarantine` table.
    """

    def prepare(self, messages: DataFrame) -> DataFrame:
        parsed = parse_messages(messages, FULL_READING_FORMAT)
        return parsed.select(
            *READINGS_SCHEMA, "reason", *null_unless_rejected(*MESSAGE_ID_COLUMNS)
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self._readings().append_new(filter_valid(batch)),
                lambda: MessageQuarantine(self.spark, self.output).add(batch, epoch),
            )
        return filter_valid(batch).select(*READINGS_SCHEMA)

    def result(self) -> DataFrame:
        return self._readings().read()

    def _readings(self) -> Table:
        # Readings without a timestamp are bucketed by ID range, after all real time partitions.
        id_bucket = coalesce(pmod(shiftright("reading_id", 31), lit(4096)), lit(0))
        fallback_seconds = OPEN_PERIOD + id_bucket * self.period_minutes * MINUTE
        slot_seconds = coalesce(slot_number("measured_at") * SLOT, fallback_seconds)
        return self.table_by_span("readings", READINGS_SCHEMA, slot_seconds)


@dataclass
class FeedHealth(StreamJob):
    """Writes the `health` table: message counts by outcome per topic partition and arrival window.

    Each message counts toward the first matching entry in `MESSAGE_OUTCOMES`. `lag_max_seconds` is
    the maximum lag from measurement to arrival among used messages; it can be negative if a device
    clock runs ahead.
    """

    segments: Lookup
    window_seconds: int = SLOT

    def prepare(self, messages: DataFrame) -> DataFrame:
        outcome = (
            when(col("reason") == UNDECODABLE, "undecodable")
            .when(col("reason").isNotNull(), "malformed")
            .when(col("vehicle_count") <= 0, "no_vehicles")
        )
        return parse_messages(
            messages, COUNTED_READING_FORMAT.allowing(measured_at=as_time)
        ).select(
            "topic_partition",
            interval_start("arrived_at", self.window_seconds).alias("window_start"),
            "report_id",
            outcome.alias("fate"),
            lit(1).cast("bigint").alias("n"),
            seconds_between("measured_at", "arrived_at").cast("double").alias("lag"),
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        key_columns = ["topic_partition", "window_start"]
        known_segments = (
            resolve_lookup(self.segments)
            .selectExpr("report_id", "'used' AS if_sound")
            .distinct()
        )
        partial_aggs = [
            *aggregate_columns(F.sum, "n"),
            *aggregate_columns(F.max, "lag"),
        ]
        joined = preaggregated_join(
            batch,
            known_segments,
            "report_id",
            [*key_columns, "fate"],
            partial_aggs,
            "left",
        )
        outcome = coalesce("fate", "if_sound", lit("unmatched"))
        updates = joined.select(
            *key_columns,
            "n",
            *(
                when(outcome == name, col("n")).otherwise(0).alias(f"n_{name}")
                for name in MESSAGE_OUTCOMES
            ),
            when(outcome == "used", col("lag")).alias("lag_max_seconds"),
        )
        merge_aggs = [
            *aggregate_columns(F.sum, *_COUNT_COLUMNS),
            *aggregate_columns(F.max, "lag_max_seconds"),
        ]
        return self._health().accumulate(updates, key_columns, merge_aggs, epoch)

    def result(self) -> DataFrame:
        return self._health().read()

    def _health(self) -> Table:
        return self.table_by_span(
            "health", FEED_HEALTH_SCHEMA, epoch_seconds("window_start")
        )
