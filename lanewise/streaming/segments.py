"""Streaming per-segment monitoring: latest state, slowdown alerts and reporting gaps."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, struct

from lanewise.functions.clock import MINUTE, duration
from lanewise.functions.numeric import is_finite
from lanewise.operators.readings import filter_with_vehicles
from lanewise.operators.skew import lookup_join
from lanewise.operators.summaries import MEASURES
from lanewise.operators.timelines import merge_spans, bucket_into_spans
from lanewise.schemas import READINGS_SCHEMA, TIME
from lanewise.scratch import materialize
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    READING_KEY_FORMAT,
    TIMED_READING_FORMAT,
    null_unless_valid,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import StreamJob, aggregate_columns

LATEST_STATE_SCHEMA = {
    "report_id": "string",
    "measured_at": TIME,
    "arrived_at": TIME,
    **{name: READINGS_SCHEMA[name] for name in MEASURES.values()},
    "n": "bigint",
}
BASELINE_SPEEDS_SCHEMA = {"report_id": "string", "usual_speed": "double"}
ALERTS_SCHEMA = {
    "report_id": "string",
    "started_at": TIME,
    "last_slow_at": TIME,
    "n": "bigint",
    "speed_min": "double",
    "usual_speed": "double",
}
ACTIVITY_SPANS_SCHEMA = {
    "report_id": "string",
    "first_at": TIME,
    "last_at": TIME,
    "next_at": TIME,
}
SILENCES_SCHEMA = {"report_id": "string", "last_heard_at": TIME, "heard_again_at": TIME}


@dataclass
class LatestState(StreamJob):
    """Writes `latest`: each segment's latest reading by event time, and its reading count."""

    output_mode: ClassVar[str] = "update"

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Structs compare field by field, and the first four fields define a total order.
        order_cols = ("measured_at", "arrived_at", "topic_partition", "msg_offset")
        latest_reading = F.max(struct(*order_cols, *MEASURES.values()))
        return (
            filter_valid(parse_messages(messages, TIMED_READING_FORMAT))
            .filter(col("vehicle_count") >= 0)
            .groupBy("report_id")
            .agg(latest_reading.alias("newest"), count("*").alias("n"))
            .select("report_id", "newest.*", "n")
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        return self._latest().upsert(batch, ["report_id"], epoch)

    def result(self) -> DataFrame:
        return self._latest().read()

    def _latest(self) -> Table:
        return self.table_by_key("latest", LATEST_STATE_SCHEMA, "report_id")


@dataclass
class SlowdownAlerts(StreamJob):
    """Writes `alerts`: sessions of readings below `slow_share` of their segment's baseline speed.

    Slow readings at most `gap_seconds` apart form one alert, and a late reading can merge two
    alerts. Baselines are archive means, persisted on the first run so that restarts reuse them.
    """

    archive: DataFrame
    slow_share: float = 0.5
    gap_seconds: int = 10 * MINUTE

    def prepare(self, messages: DataFrame) -> DataFrame:
        baseline_table = self.table("usual_speeds", BASELINE_SPEEDS_SCHEMA)
        if not baseline_table.is_filled():
            baseline_table.overwrite(
                filter_with_vehicles(self.archive)
                .filter(is_finite("avg_speed"))
                .groupBy("report_id")
                .agg(avg("avg_speed").alias("usual_speed"))
            )
        speeds = filter_with_vehicles(
            filter_valid(parse_messages(messages, TIMED_READING_FORMAT))
        ).select("report_id", "measured_at", "avg_speed")
        # A stream can't be sampled, so estimate the hot keys from the archive.
        with_baseline = lookup_join(
            speeds, baseline_table.read(), "report_id", like=self.archive
        )
        return with_baseline.filter(
            col("avg_speed") < col("usual_speed") * self.slow_share
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        key_cols = ["report_id", "usual_speed"]
        span_aggs = (count("*").alias("n"), F.min("avg_speed").alias("speed_min"))
        spans = materialize(
            bucket_into_spans(
                batch, key_cols, "measured_at", self.gap_seconds, *span_aggs
            )
        )
        span_to_alert = {"first_at": "started_at", "last_at": "last_slow_at"}
        alert_to_span = {
            alert_col: span_col for span_col, alert_col in span_to_alert.items()
        }

        def merge_new_spans(alerts: DataFrame) -> DataFrame:
            combined = alerts.withColumnsRenamed(alert_to_span).unionByName(spans)
            merge_aggs = (
                *aggregate_columns(F.sum, "n"),
                *aggregate_columns(F.min, "speed_min"),
            )
            return merge_spans(
                combined, key_cols, self.gap_seconds, *merge_aggs
            ).withColumnsRenamed(span_to_alert)

        # Only alerts within `gap_seconds` of a new reading for the same segment can change.
        gap = duration(self.gap_seconds)
        table = self._alerts()
        lower_bounds = spans.select((col("first_at") - gap).alias("last_slow_at"))
        affected_partitions = table.partitions_from(lower_bounds)
        if affected_partitions:
            candidates = table.read(affected_partitions)
            within_gap = (candidates.started_at <= spans.last_at + gap) & (
                candidates.last_slow_at >= spans.first_at - gap
            )
            matched = candidates.join(
                spans,
                (candidates.report_id == spans.report_id) & within_gap,
                "left_semi",
            )
            affected_partitions = table.partitions_of(
                matched.unionByName(spans.withColumnsRenamed(span_to_alert))
            )
        return table.rewrite(affected_partitions, merge_new_spans, epoch)

    def result(self) -> DataFrame:
        return self._alerts().read()

    def _alerts(self) -> Table:
        return self.table_by_time("alerts", ALERTS_SCHEMA, "last_slow_at")


@dataclass
class SilentSegments(StreamJob):
    """Writes `silences`: periods in which a segment sent nothing for more than `gap_seconds`.

    A gap is recorded as soon as stream time passes that threshold, and `heard_again_at` is set
    when the segment resumes. Stream time is the latest arrival time, never wall-clock time.

    State is stored in the `spans` table as periods of continuous activity. Both tables are
    partitioned by the start of the next span, so all open rows share one final partition.
    """

    gap_seconds: int = 15 * MINUTE

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Invalid messages also advance stream time; they are tracked under a null key.
        return parse_messages(messages, READING_KEY_FORMAT).select(
            null_unless_valid("report_id"), "arrived_at"
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        new_spans = materialize(
            bucket_into_spans(batch, ["report_id"], "arrived_at", self.gap_seconds)
        )
        segment_window = Window.partitionBy("report_id").orderBy("first_at")

        def merge_new_spans(stored: DataFrame) -> DataFrame:
            combined = stored.drop("next_at").unionByName(new_spans)
            merged = merge_spans(combined, ["report_id"], self.gap_seconds)
            return merged.withColumn("next_at", lead("first_at").over(segment_window))

        state_table = self.table_by_time("spans", ACTIVITY_SPANS_SCHEMA, "next_at")
        affected_partitions = state_table.partitions_from(
            new_spans.select(col("first_at").alias("next_at"))
        )
        spans = state_table.rewrite(affected_partitions, merge_new_spans, epoch)

        stream_time = spans.agg(F.max("last_at")).scalar()
        is_closed = col("last_at") + duration(self.gap_seconds) < stream_time
        closed_spans = spans.filter(is_closed & col("report_id").isNotNull())
        silences = closed_spans.drop("first_at").toDF(*SILENCES_SCHEMA)
        self._silences().replace_partitions(silences, affected_partitions)
        return silences

    def result(self) -> DataFrame:
        return self._silences().read()

    def _silences(self) -> Table:
        return self.table_by_time("silences", SILENCES_SCHEMA, "heard_again_at")
