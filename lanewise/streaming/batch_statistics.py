"""Statistics per batch of messages, written to four tables for downstream consumers.

- `count`: the number of readings matched to a segment.
- `aggregated`: their mean travel time, speed and vehicle count.
- `folded`: the minimum and maximum of the same measures.
- `combined`: all nine statistics per street and per city, in long format.

Batches are defined by the messages, not by Spark's trigger, and may span several micro-batches.
The job therefore maintains a fifth table, `summaries`, and derives the other four incrementally.
A batch is rewritten only if a later micro-batch updates it or another batch in the same partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import epoch_seconds, interval_start
from lanewise.operators.places import segment_places
from lanewise.operators.skew import preaggregated_join
from lanewise.operators.summaries import (
    MEASURES,
    STATISTICS_SCHEMA,
    STREAM_REPORT_CONVENTION,
    SUMMARY_SCHEMA,
    ReportingConvention,
    finalize_statistics,
    reading_as_summary,
    merge_summaries,
)
from lanewise.schemas import TIME, Schema
from lanewise.sinks.live_tables import PARTITION_COLUMN, FirstSeenPartitionedTable
from lanewise.sinks.partitioning import by_column
from lanewise.sinks.quarantine import (
    MESSAGE_ID_COLUMNS,
    MessageQuarantine,
    aggregate_keeping_rejects,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    COUNTED_READING_FORMAT,
    null_unless_rejected,
    null_unless_valid,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import BATCH_SECONDS, Lookup, StreamJob, resolve_lookup

MEANS = [f"{measure}_avg" for measure in MEASURES]
EXTREMES = [f"{measure}_{stat}" for stat in ("min", "max") for measure in MEASURES]

RESULT_COLUMNS = {
    "count": {"n": "bigint"},
    "aggregated": dict.fromkeys(MEANS, "double"),
    "folded": dict.fromkeys(EXTREMES, "double"),
    "combined": dict.fromkeys(("scope", "name", "measure", "stat"), "string")
    | {"value": "double"},
}


def unpivot_statistics(*columns: str) -> Column:
    """Unpivot columns named `<measure>_<stat>` into (`measure`, `stat`, `value`) rows."""
    stack_args = (
        "'{}', '{}', double({})".format(*column.split("_"), column)
        for column in columns
    )
    return expr(
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (measure, stat, value)"
    )


@dataclass
class BatchStatistics(StreamJob):
    """Writes the four tables per tumbling arrival-time window, using readings with vehicles.

    Messages that fail to decode or parse go to the `quarantine` table.
    """

    batch_column: ClassVar[str] = "batch_start"
    batch_type: ClassVar[str] = TIME

    segments: Lookup
    batch_seconds: int = BATCH_SECONDS
    convention: ReportingConvention = STREAM_REPORT_CONVENTION

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add the parsed fields, rejection `reason` and batch column to the messages."""
        batch_start = interval_start("arrived_at", self.batch_seconds)
        return parse_messages(messages, COUNTED_READING_FORMAT).withColumn(
            self.batch_column, batch_start
        )

    def summary_table(self, schema: Schema) -> Table:
        return self.table_by_span("summaries", schema, epoch_seconds(self.batch_column))

    def result_tables(self) -> dict[str, Table]:
        return {
            name: self.table_following(
                name, {self.batch_column: self.batch_type, **columns}
            )
            for name, columns in RESULT_COLUMNS.items()
        }

    def result_rows(self, summaries: DataFrame) -> dict[str, DataFrame]:
        """Map each result table's name to a DataFrame that includes its columns."""
        stats = self._statistics(summaries)
        overall = stats.filter("scope = 'all'")
        places = stats.filter("scope != 'all'")
        return {
            **dict.fromkeys(("count", "aggregated", "folded"), overall),
            "combined": places.select(
                *self._place, PARTITION_COLUMN, unpivot_statistics(*STATISTICS_SCHEMA)
            ),
        }

    def prepare(self, messages: DataFrame) -> DataFrame:
        for table in self.result_tables().values():
            table.create()
        rejected_or_has_vehicles = col("reason").isNotNull() | (
            col("vehicle_count") > 0
        )
        group_columns = (
            self.batch_column,
            "reason",
            *null_unless_rejected(*MESSAGE_ID_COLUMNS),
        )
        readings = self.parse(messages).filter(rejected_or_has_vehicles)
        return readings.select(
            *group_columns, null_unless_valid("report_id"), *reading_as_summary()
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        places = segment_places(resolve_lookup(self.segments), all=lit(""))
        group_columns = [self.batch_column, "reason", *MESSAGE_ID_COLUMNS]
        joined = preaggregated_join(
            batch, places, "report_id", group_columns, merge_summaries(), "left"
        )
        per_place = aggregate_keeping_rejects(
            joined, MESSAGE_ID_COLUMNS, self._place, *merge_summaries("copies")
        )
        summaries, _ = run_concurrently(
            self.spark,
            partial(self._add_to_summaries, filter_valid(per_place), epoch),
            partial(MessageQuarantine(self.spark, self.output).add, per_place, epoch),
        )
        self.publish(summaries, epoch)
        updated_stats = self._statistics(summaries.filter(col("epoch") == epoch)).drop(
            PARTITION_COLUMN
        )
        return updated_stats.orderBy(
            desc(self.batch_column), "scope", desc("count_max"), "name"
        )

    def publish(self, summaries: DataFrame, epoch: int) -> None:
        """Overwrite the result table partitions that correspond to rewritten summary partitions."""
        results = self.result_rows(summaries)
        tables = self.result_tables()
        run_concurrently(
            self.spark,
            *(
                partial(tables[name].replace_partitions, results[name])
                for name in tables
            ),
        )

    def result(self) -> DataFrame:
        """Union all four tables in the `combined` schema, using scope `all` for the other three."""
        stored = {name: table.read() for name, table in self.result_tables().items()}
        overall_keys = self._overall()
        counts = stored["count"].withColumnRenamed("n", "pairs_n")
        return (
            counts.select(*overall_keys, unpivot_statistics("pairs_n"))
            .unionByName(
                stored["aggregated"].select(*overall_keys, unpivot_statistics(*MEANS))
            )
            .unionByName(
                stored["folded"].select(*overall_keys, unpivot_statistics(*EXTREMES))
            )
            .unionByName(stored["combined"])
        )

    def pair_counts(self) -> DataFrame:
        """Return the reading-segment pair count per batch, regardless of result table schemas."""
        overall = self._summaries().read().filter("scope = 'all'")
        return overall.select(self.batch_column, col("n").alias("n_pairs"))

    def _summaries(self) -> Table:
        columns = {
            "scope": "string",
            "name": "string",
            **SUMMARY_SCHEMA,
            "epoch": "bigint",
        }
        return self.summary_table({self.batch_column: self.batch_type, **columns})

    @property
    def _place(self) -> list[str]:
        return [self.batch_column, "scope", "name"]

    def _add_to_summaries(self, per_place: DataFrame, epoch: int) -> DataFrame:
        """Merge into `summaries`. A batch with no segment matches still gets an empty `all` row."""
        is_unmatched = col("scope").isNull()
        empty_summaries = per_place.filter(is_unmatched).select(*self._overall())
        updates = per_place.filter(~is_unmatched).select(*self._place, *SUMMARY_SCHEMA)
        return self._summaries().accumulate(
            updates.unionByName(empty_summaries, allowMissingColumns=True).withColumn(
                "epoch", lit(epoch)
            ),
            self._place,
            [*merge_summaries(), F.max("epoch").alias("epoch")],
            epoch,
        )

    def _overall(self) -> list[Column | str]:
        return [self.batch_column, lit("all").alias("scope"), lit("").alias("name")]

    def _statistics(self, summaries: DataFrame) -> DataFrame:
        return summaries.select(
            *self._place, PARTITION_COLUMN, "n", *finalize_statistics(self.convention)
        )


@dataclass
class FileStatistics(BatchStatistics):
    """Writes the four tables for feeder messages, treating each replayed file as one batch."""

    batch_column: ClassVar[str] = "file_name"
    batch_type: ClassVar[str] = "string"

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_messages(
            messages.filter(col("file_name").isNotNull()), COUNTED_READING_FORMAT
        )

    def summary_table(self, schema: Schema) -> Table:
        path = f"{self.output}/summaries"
        return FirstSeenPartitionedTable(
            self.spark, path, schema, by_column(PARTITION_COLUMN), key="file_name"
        )

    def result(self) -> DataFrame:
        """Return one row per file with its count and its mean, minimum and maximum values."""
        tables = self.result_tables()
        return (
            tables["count"]
            .read()
            .join(tables["aggregated"].read(), "file_name")
            .join(tables["folded"].read(), "file_name")
            .select("file_name", "n", *STATISTICS_SCHEMA)
        )
