"""Streaming street and city statistics: rankings, running totals and sliding windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, struct, when

from lanewise.analytics.statistics import place_summaries
from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import (
    MINUTE,
    SLOT,
    duration,
    epoch_seconds,
    interval_start,
)
from lanewise.operators.ordering import add_row_numbers
from lanewise.operators.places import (
    city_name,
    segment_cities,
    segment_places,
    segment_streets,
    total_over_copies,
)
from lanewise.operators.readings import having, filter_with_vehicles
from lanewise.operators.skew import preaggregated_join
from lanewise.operators.summaries import (
    MEASURES,
    REPORT_CONVENTION,
    SUMMARY_SCHEMA,
    ReportingConvention,
    finalize_statistics,
    summarize_readings,
    merge_summaries,
)
from lanewise.operators.timelines import as_of_join
from lanewise.schemas import TIME
from lanewise.sinks.quarantine import (
    MESSAGE_ID_COLUMNS,
    MessageQuarantine,
    aggregate_keeping_rejects,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    COUNTED_READING_FORMAT,
    TIMED_READING_FORMAT,
    null_unless_rejected,
    null_unless_valid,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import (
    BATCH_SECONDS,
    Lookup,
    StreamJob,
    resolve_lookup,
    aggregate_columns,
)

_PLACE_KEY_SCHEMA = {"scope": "string", "name": "string"}
_VOLUME_COLUMNS = ("n", "vehicles", "speed_mass")

RANKINGS_SCHEMA = {
    "batch_start": TIME,
    **_PLACE_KEY_SCHEMA,
    "count_max": "bigint",
    "rank": "bigint",
}
RUNNING_SUMMARIES_SCHEMA = {
    **_PLACE_KEY_SCHEMA,
    **SUMMARY_SCHEMA,
    "last_arrived_at": TIME,
}
STREET_WINDOWS_SCHEMA = {
    "window_start": TIME,
    "city": "string",
    "street": "string",
    "n": "bigint",
    "vehicles": "bigint",
    "speed_weighted": "double",
    "speed_mass": "double",
}
CITY_BATCHES_SCHEMA = {
    "batch_start": TIME,
    "city": "string",
    "n": "bigint",
    "speed_avg": "double",
    "count_max": "bigint",
    "speed_sum": "double",
}


def get_readings_with_vehicles(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid readings with at least one vehicle."""
    return filter_with_vehicles(
        filter_valid(parse_messages(messages, COUNTED_READING_FORMAT))
    )


@dataclass
class PlaceRankings(StreamJob):
    """Writes `rankings`: streets and cities, each ranked by maximum vehicle count per batch."""

    segments: Lookup
    batch_seconds: int = BATCH_SECONDS

    def prepare(self, messages: DataFrame) -> DataFrame:
        batch_start = interval_start("arrived_at", self.batch_seconds).alias(
            "batch_start"
        )
        vehicle_count = col("vehicle_count").alias("count_max")
        return get_readings_with_vehicles(messages).select(
            batch_start, "report_id", vehicle_count
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        places = segment_places(resolve_lookup(self.segments))
        joined = preaggregated_join(
            batch,
            places,
            "report_id",
            ["batch_start"],
            aggregate_columns(F.max, "count_max"),
        )
        rankings = self._rankings().merge(_aggregate_max_counts(joined), _rerank, epoch)
        return rankings.orderBy(desc("batch_start"), "rank", "scope")

    def result(self) -> DataFrame:
        return self._rankings().read()

    def _rankings(self) -> Table:
        return self.table_by_span(
            "rankings", RANKINGS_SCHEMA, epoch_seconds("batch_start")
        )


def _aggregate_max_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("batch_start", *_PLACE_KEY_SCHEMA).agg(
        *aggregate_columns(F.max, "count_max")
    )


def _rerank(stored: DataFrame, peaks: DataFrame) -> DataFrame:
    max_counts = _aggregate_max_counts(stored.drop("rank").unionByName(peaks))
    return add_row_numbers(
        max_counts, ["batch_start", "scope"], [desc("count_max"), "name"], "rank"
    )


@dataclass
class RunningPlaceStatistics(StreamJob):
    """Writes `summaries`: cumulative street and city statistics since the stream started."""

    segments: Lookup
    convention: ReportingConvention = REPORT_CONVENTION

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_readings_with_vehicles(messages).select(
            "report_id", "arrived_at", *MEASURES.values()
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        last_arrival_aggs = aggregate_columns(F.max, "last_arrived_at")
        per_segment = batch.groupBy("report_id").agg(
            *summarize_readings(), F.max("arrived_at").alias("last_arrived_at")
        )
        updates = place_summaries(
            per_segment, resolve_lookup(self.segments), *last_arrival_aggs
        )
        aggs = [*merge_summaries(), *last_arrival_aggs]
        return self._summaries().accumulate(
            updates, list(_PLACE_KEY_SCHEMA), aggs, epoch
        )

    def result(self) -> DataFrame:
        summaries = self._summaries().read()
        return summaries.select(
            *_PLACE_KEY_SCHEMA,
            "n",
            "last_arrived_at",
            *finalize_statistics(self.convention),
        )

    def _summaries(self) -> Table:
        return self.table_by_key("summaries", RUNNING_SUMMARIES_SCHEMA, "name")


@dataclass
class SlidingStreetSpeeds(StreamJob):
    """Writes `windows`: volume and speed per street over windows that slide by one slot.

    Lateness is checked per message by comparing arrival time with event time. With a watermark,
    one device clock running ahead would make all other messages late. Late and malformed
    messages go to `quarantine`.
    """

    segments: Lookup
    window_slots: int = 3
    max_delay_seconds: int = 30 * MINUTE

    def prepare(self, messages: DataFrame) -> DataFrame:
        deadline = col("measured_at") + duration(self.max_delay_seconds)
        reject_reason = coalesce(
            "reason", when(col("arrived_at") > deadline, "too_late")
        )
        return (
            parse_messages(messages, TIMED_READING_FORMAT)
            .withColumn("reason", reject_reason)
            .filter(col("reason").isNotNull() | (col("vehicle_count") > 0))
            .select(
                # Rejected rows may lack an event time; use arrival time so they aren't dropped.
                interval_start(coalesce("measured_at", "arrived_at"), SLOT).alias(
                    "slot_start"
                ),
                "reason",
                *null_unless_rejected(*MESSAGE_ID_COLUMNS),
                null_unless_valid("report_id"),
                lit(1).alias("n"),
                col("vehicle_count").alias("vehicles"),
                (col("avg_speed") * col("vehicle_count")).alias("speed_mass"),
            )
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        streets = segment_streets(resolve_lookup(self.segments))
        group_cols = ["slot_start", "reason", *MESSAGE_ID_COLUMNS]
        joined = preaggregated_join(
            batch,
            streets,
            "report_id",
            group_cols,
            aggregate_columns(F.sum, *_VOLUME_COLUMNS),
            "left",
        )
        key_cols = ["slot_start", "city", "street"]
        per_slot = aggregate_keeping_rejects(
            joined,
            MESSAGE_ID_COLUMNS,
            key_cols,
            *aggregate_columns(total_over_copies, *_VOLUME_COLUMNS),
        )
        windows, _ = run_concurrently(
            self.spark,
            lambda: self._add_to_windows(having(per_slot, "street"), epoch),
            lambda: MessageQuarantine(self.spark, self.output).add(per_slot, epoch),
        )
        return windows

    def result(self) -> DataFrame:
        return self._windows().read().drop("speed_mass")

    def _add_to_windows(self, per_slot: DataFrame, epoch: int) -> DataFrame:
        """Update the overlapping windows, replicating only the totals per street and slot."""
        window = F.window(
            "slot_start", f"{self.window_slots * SLOT} seconds", f"{SLOT} seconds"
        )
        updates = per_slot.select(
            window.start.alias("window_start"), "city", "street", *_VOLUME_COLUMNS
        )
        weighted_speed = (F.sum("speed_mass") / F.sum("vehicles")).alias(
            "speed_weighted"
        )
        key_cols = ["window_start", "city", "street"]
        return self._windows().accumulate(
            updates,
            key_cols,
            [*aggregate_columns(F.sum, *_VOLUME_COLUMNS), weighted_speed],
            epoch,
        )

    def _windows(self) -> Table:
        return self.table_by_span(
            "windows", STREET_WINDOWS_SCHEMA, epoch_seconds("window_start")
        )


@dataclass
class MetadataRefresh(StreamJob):
    """Writes `cities`: statistics per batch, using segment metadata as of the batch start.

    Pass `edits` as a function that reads the edit log to pick up new edits without a restart.
    """

    segments: Lookup
    edits: Lookup
    batch_seconds: int = BATCH_SECONDS

    def prepare(self, messages: DataFrame) -> DataFrame:
        batch_start = interval_start("arrived_at", self.batch_seconds).alias(
            "batch_start"
        )
        return get_readings_with_vehicles(messages).select(
            batch_start, "report_id", "avg_speed", "vehicle_count"
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        per_segment = batch.groupBy("batch_start", "report_id").agg(
            count("*").alias("n"),
            F.sum("avg_speed").alias("speed_sum"),
            F.max("vehicle_count").alias("count_max"),
        )
        base_cities = segment_cities(resolve_lookup(self.segments)).withColumnRenamed(
            "report_id", "stored_id"
        )
        is_unedited_match = (col("report_id") == col("stored_id")) & col(
            "state"
        ).isNull()
        multiplicity = coalesce("copies", lit(1))
        updates = (
            as_of_join(per_segment, self._edits_by_batch(), "report_id", "batch_start")
            .join(base_cities, is_unedited_match, "left")
            .select(
                "batch_start",
                coalesce("state.city", "city").alias("city"),
                (col("n") * multiplicity).alias("n"),
                (col("speed_sum") * multiplicity).alias("speed_sum"),
                "count_max",
            )
        )
        mean_speed = (F.sum("speed_sum") / F.sum("n")).alias("speed_avg")
        aggs = [
            *aggregate_columns(F.sum, "n", "speed_sum"),
            *aggregate_columns(F.max, "count_max"),
            mean_speed,
        ]
        key_cols = ["batch_start", "city"]
        return self._cities().accumulate(having(updates, "city"), key_cols, aggs, epoch)

    def result(self) -> DataFrame:
        return self._cities().read().drop("speed_sum")

    def _edits_by_batch(self) -> DataFrame:
        """Group edits by segment and the first batch they apply to, keeping the latest in each."""
        edited_at = col("edited_at")
        batch_start = interval_start("edited_at", self.batch_seconds)
        effective_from = when(edited_at == batch_start, edited_at).otherwise(
            batch_start + duration(self.batch_seconds)
        )
        state = struct(when(~col("removed"), city_name()).alias("city"))
        return (
            resolve_lookup(self.edits)
            .groupBy("report_id", effective_from.alias("batch_start"))
            .agg(max_by(state, struct("edited_at", "edit_id")).alias("state"))
        )

    def _cities(self) -> Table:
        return self.table_by_span(
            "cities", CITY_BATCHES_SCHEMA, epoch_seconds("batch_start")
        )
