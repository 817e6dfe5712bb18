"""Detect likely incidents in the stream, as distinct from daily congestion and sensor faults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, struct

from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import SLOT, duration, slot_number, slot_start
from lanewise.functions.fields import as_text
from lanewise.ml.normal_traffic import (
    MAX_STEP_SLOTS,
    NORMAL_TRAFFIC_SCHEMA,
    POOLED_TRAFFIC_SCHEMA,
    SLOT_METRICS_SCHEMA,
    SLOWDOWNS_SCHEMA,
    aggregate_half_hours,
    classify_slowdowns,
    learn_normal_traffic,
    learn_pooled_traffic,
    aggregate_slot_metrics,
    find_affected_slots,
)
from lanewise.operators.summaries import MEASURES
from lanewise.scratch import materialize, scratch_scope
from lanewise.sinks.table import Table
from lanewise.sources.formats import TIMED_READING_FORMAT, parse_messages, filter_valid
from lanewise.streaming.job import Lookup, StreamJob, resolve_lookup, aggregate_columns


@dataclass
class IncidentDetection(StreamJob):
    """Writes the `slowdowns` table: each run of slow slots, reclassified as new data arrives.

    Traffic baselines are learned from the archive on the first run and stored in `normal` and
    `pooled`. Metrics per segment and slot accumulate in `evidence`. Late readings are never
    dropped, and each one only triggers recomputation of slowdowns near its slot and segment.
    """

    archive: DataFrame
    segments: Lookup

    def prepare(self, messages: DataFrame) -> DataFrame:
        if not self._pooled().is_filled():
            with scratch_scope():
                history = materialize(aggregate_half_hours(self.archive))
                baseline = self._normal().overwrite(learn_normal_traffic(history))
                pooled = learn_pooled_traffic(
                    history, baseline, resolve_lookup(self.segments)
                )
                self._pooled().overwrite(pooled)
        readings = filter_valid(
            parse_messages(messages, TIMED_READING_FORMAT.allowing(status=as_text))
        )
        return readings.select("report_id", "measured_at", "status", *MEASURES.values())

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        metrics_table = self.table_by_time(
            "evidence", SLOT_METRICS_SCHEMA, "slot_start"
        )
        slowdowns = self.slowdowns()
        segments = resolve_lookup(self.segments)
        new_metrics = materialize(aggregate_slot_metrics(batch))
        merge_aggs = aggregate_columns(
            F.sum, "n", "n_flagged", "speed_sum", "metres_sum"
        )
        merge_aggs += [
            *aggregate_columns(F.min, "least_print"),
            *aggregate_columns(F.max, "greatest_print"),
        ]
        _, affected_slots = run_concurrently(
            self.spark,
            lambda: metrics_table.accumulate(
                new_metrics, ["report_id", "slot_start"], merge_aggs, epoch
            ),
            lambda: materialize(find_affected_slots(new_metrics, segments)),
        )

        earliest_end = col("slot_start") - duration((MAX_STEP_SLOTS - 1) * SLOT)
        candidates = slowdowns.read(
            slowdowns.partitions_from(new_metrics.withColumn("ended_at", earliest_end))
        )
        affected_slowdowns = materialize(
            _join_nearby_slots(candidates, affected_slots, "left_semi")
        )
        slot_numbers = explode(
            sequence(slot_number("started_at"), slot_number("ended_at") - 1)
        )
        slowdown_slots = affected_slowdowns.select(slot_numbers.alias("slot")).select(
            slot_start("slot")
        )
        nearby_metrics = metrics_table.read(
            metrics_table.partitions_of(
                new_metrics.select("slot_start").union(slowdown_slots)
            )
        )
        classified = classify_slowdowns(
            nearby_metrics, self._normal().read(), self._pooled().read(), segments
        )
        classified = materialize(
            _join_nearby_slots(classified, affected_slots, "left_semi")
        )

        def replace_affected_slowdowns(stored: DataFrame) -> DataFrame:
            return _join_nearby_slots(stored, affected_slots, "left_anti").unionByName(
                classified
            )

        affected_partitions = slowdowns.partitions_of(
            affected_slowdowns.unionByName(classified)
        )
        return slowdowns.rewrite(affected_partitions, replace_affected_slowdowns, epoch)

    def result(self) -> DataFrame:
        """Return slowdowns classified as incidents, with their segment's start city and street."""
        place = struct(col("city1").alias("city"), col("street1").alias("street"))
        places = (
            resolve_lookup(self.segments)
            .groupBy("report_id")
            .agg(F.max(place).alias("place"))
        )
        return (
            self.slowdowns()
            .read()
            .filter(col("verdict") == "incident")
            .join(places, "report_id", "left")
            .select("*", "place.*")
            .drop("verdict", "place")
        )

    def slowdowns(self) -> Table:
        return self.table_by_time("slowdowns", SLOWDOWNS_SCHEMA, "ended_at")

    def _normal(self) -> Table:
        return self.table("normal", NORMAL_TRAFFIC_SCHEMA)

    def _pooled(self) -> Table:
        return self.table("pooled", POOLED_TRAFFIC_SCHEMA)


def _join_nearby_slots(slowdowns: DataFrame, slots: DataFrame, how: str) -> DataFrame:
    """Join slowdowns to slots on the same segment that overlap or could extend them."""
    max_step = duration(MAX_STEP_SLOTS * SLOT)
    lower_bound = col("started_at") - max_step
    upper_bound = col("ended_at") - duration(SLOT) + max_step
    join_condition = (col("report_id") == col("segment")) & col("at").between(
        lower_bound, upper_bound
    )
    return slowdowns.join(slots.toDF("segment", "at"), join_condition, how)
