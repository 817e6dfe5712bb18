"""Track heavy-hitter streets by share of total vehicles, using a fixed number of counters.

The counters form a Misra-Gries summary. Each micro-batch adds its exact totals, then all counters
are decremented by the largest count beyond the summary's capacity. Regardless of message order or
micro-batch boundaries, no street is undercounted by more than total / (counters + 1)
(Agarwal et al., "Mergeable summaries", PODS 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from lanewise.operators.places import segments_by, street_name, total_over_copies
from lanewise.scratch import materialize_observing
from lanewise.sinks.partitioning import single_partition
from lanewise.sinks.table import Table
from lanewise.streaming.job import Lookup, StreamJob, resolve_lookup, aggregate_columns
from lanewise.streaming.places import get_readings_with_vehicles

# The row with a null street holds the residual: the vehicles subtracted from the counters.
COUNTERS_SCHEMA = {"street": "string", "vehicles": "bigint"}


@dataclass
class HeavyStreets(StreamJob):
    """Reports every street with at least `share` of all vehicles; may include some just below."""

    segments: Lookup
    share: float = 0.01
    counters: int = 1000

    def __post_init__(self) -> None:
        if self.share * (self.counters + 1) <= 1:
            raise ValueError(
                f"{self.counters} counters can miss a share of {self.share}"
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_readings_with_vehicles(messages).select("report_id", "vehicle_count")

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        volumes = (
            batch.groupBy("report_id")
            .agg(F.sum("vehicle_count").alias("vehicles"))
            .join(
                segments_by(resolve_lookup(self.segments), street=street_name()),
                "report_id",
            )
            .groupBy("street")
            .agg(*aggregate_columns(total_over_copies, "vehicles"))
        )
        self._summary().merge(volumes, self._add_and_trim, epoch)
        return self.result()

    def result(self) -> DataFrame:
        summary = self._summary().read()
        min_share = self.share - 1 / (self.counters + 1)
        return (
            summary.filter(col("street").isNotNull())
            .withColumn("total_vehicles", summary.agg(F.sum("vehicles")).scalar())
            .filter(col("vehicles") >= min_share * col("total_vehicles"))
        )

    def _add_and_trim(self, stored: DataFrame, volumes: DataFrame) -> DataFrame:
        merged, metrics = materialize_observing(
            stored.unionByName(volumes)
            .groupBy("street")
            .agg(*aggregate_columns(F.sum, "vehicles")),
            count("street").alias("n_streets"),
        )
        if metrics["n_streets"] <= self.counters:
            return merged
        ranked = merged.filter(col("street").isNotNull()).orderBy(desc("vehicles"))
        decrement = ranked.offset(self.counters).first().vehicles
        is_retained = col("street").isNotNull() & (col("vehicles") > decrement)
        residual = merged.agg(
            F.sum(when(is_retained, decrement).otherwise(col("vehicles")))
        )
        return (
            merged.filter(is_retained)
            .withColumn("vehicles", col("vehicles") - decrement)
            .unionByName(residual.toDF("vehicles"), allowMissingColumns=True)
        )

    def _summary(self) -> Table:
        return Table(
            self.spark, f"{self.output}/counters", COUNTERS_SCHEMA, single_partition()
        )
