"""Queue spillback detection: a jam on one segment, soon followed by one directly upstream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from lanewise.analytics.network import JAM_SPEED
from lanewise.functions.clock import MINUTE, SLOT, duration, interval_start, slot_number
from lanewise.operators.network import join_downstream_roads, road_edges
from lanewise.operators.readings import filter_with_vehicles
from lanewise.schemas import TIME, Schema
from lanewise.scratch import materialize
from lanewise.sinks.table import Table
from lanewise.sources.formats import TIMED_READING_FORMAT, parse_messages, filter_valid
from lanewise.streaming.job import Lookup, StreamJob, resolve_lookup, aggregate_columns

JAMS_SCHEMA = {"report_id": "string", "slot_start": TIME}
SPILLBACKS_SCHEMA = {
    "upstream_id": "string",
    "downstream_id": "string",
    "slot_start": TIME,
    "lag_minutes": "int",
}


@dataclass
class QueueSpillback(StreamJob):
    """Writes `spillbacks`: jammed slots followed by an upstream jam within `max_lag_slots`.

    Jams can arrive out of order, so all jammed slots are stored in the `jams` table and each
    micro-batch matches its jams against those in the surrounding slots.
    """

    segments: Lookup
    jam_speed: float = JAM_SPEED
    max_lag_slots: int = 3

    def prepare(self, messages: DataFrame) -> DataFrame:
        readings = filter_with_vehicles(
            filter_valid(parse_messages(messages, TIMED_READING_FORMAT))
        )
        return readings.filter(col("avg_speed") < self.jam_speed).select(
            "report_id", interval_start("measured_at", SLOT).alias("slot_start")
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        new_jams = materialize(batch.distinct())
        jams_table = self._by_slot("jams", JAMS_SCHEMA)
        jams_table.append_new(new_jams)
        nearby_slots = _expand_by_lag(
            new_jams, range(-self.max_lag_slots, self.max_lag_slots + 1)
        )
        edges = (
            road_edges(resolve_lookup(self.segments))
            .select("report_id", "src", "dst")
            .distinct()
        )
        nearby_jams = jams_table.read(jams_table.partitions_of(nearby_slots))
        flagged = nearby_jams.join(
            new_jams.withColumn("is_new", lit(True)), list(JAMS_SCHEMA), "left"
        )
        jammed_edges = materialize(flagged.join(edges, "report_id"))
        # Shift upstream jams back by each lag so that matching is an equi-join on the slot.
        upstream = _expand_by_lag(jammed_edges, range(1, self.max_lag_slots + 1))
        downstream = jammed_edges.withColumnRenamed("is_new", "is_new_ahead")
        key_cols = ["upstream_id", "downstream_id", "slot_start"]
        min_lag_aggs = aggregate_columns(F.min, "lag_minutes")
        # If the minimum lag is between two previously seen jams, the match is already stored.
        is_new = expr("min_by(is_new OR is_new_ahead, lag_minutes) AS is_new")
        matches = (
            join_downstream_roads(upstream, downstream, "slot_start")
            .groupBy(*key_cols)
            .agg(*min_lag_aggs, is_new)
        )
        return self._spillbacks().accumulate(
            matches.filter("is_new"), key_cols, min_lag_aggs, epoch
        )

    def result(self) -> DataFrame:
        return self._spillbacks().read()

    def _spillbacks(self) -> Table:
        return self._by_slot("spillbacks", SPILLBACKS_SCHEMA)

    def _by_slot(self, name: str, schema: Schema) -> Table:
        return self.table_by_span(name, schema, slot_number("slot_start") * SLOT)


def _expand_by_lag(jams: DataFrame, lag_slots: range) -> DataFrame:
    """Explode each jam into one row per lag, shifting `slot_start` back by `lag_minutes`."""
    lags = explode(lit([slots * SLOT // MINUTE for slots in lag_slots]))
    shifted_start = col("slot_start") - duration(col("lag_minutes") * MINUTE)
    return jams.withColumn("lag_minutes", lags).withColumn("slot_start", shifted_start)
