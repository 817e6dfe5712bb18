"""Base class for streaming jobs: output directory, checkpointing and two trigger modes."""

from __future__ import annotations

import json
import logging
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from functools import partial
from time import monotonic
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewise import files
from lanewise.functions.clock import MINUTE
from lanewise.schemas import Schema
from lanewise.scratch import scratch_scope
from lanewise.sinks.live_tables import PARTITION_COLUMN, SpanPartitionedTable
from lanewise.sinks.partitioning import by_column, by_hash, by_period
from lanewise.sinks.table import OutputFolderError, Table

log = logging.getLogger(__name__)

# Duration of the arrival-time batches that statistics are reported for.
BATCH_SECONDS = 10

# A lookup table to join with: a DataFrame, or a function that reloads it for each micro-batch.
Lookup = DataFrame | Callable[[], DataFrame]


@dataclass
class StreamJob(ABC):
    """A job that incrementally updates tables under `output` from a message stream.

    Restarting with the same directory resumes from the checkpoint. Each micro-batch rewrites
    the affected partitions, none of which spans more than `period_minutes`.
    """

    output_mode: ClassVar[str] = "append"

    spark: SparkSession
    output: str
    _: KW_ONLY
    period_minutes: int = 60
    buckets: int = 4

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Run any setup needed before the query starts and return the streaming DataFrame."""

    @abstractmethod
    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Write one micro-batch and return the resulting rows for display.

        After a failure, Spark replays the micro-batch with the same `epoch`.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current results."""

    def start(
        self, messages: DataFrame, every_seconds: int | None = None, show: int = 0
    ) -> StreamingQuery:
        """Start the query with a trigger interval of `every_seconds`, or `availableNow` if None.

        Up to `show` output rows are printed after each micro-batch.
        """
        self._claim_output()
        writer = (
            self.prepare(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(partial(self._apply, show=show))
        )
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def drain(self, messages: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.start(messages).awaitTermination()
        return self.result()

    def table(self, name: str, schema: Schema) -> Table:
        return Table(self.spark, f"{self.output}/{name}", schema)

    def table_by_time(self, name: str, schema: Schema, time_col: str) -> Table:
        partitioning = by_period(time_col, self.period_minutes)
        return Table(self.spark, f"{self.output}/{name}", schema, partitioning)

    def table_by_span(self, name: str, schema: Schema, start_seconds: Column) -> Table:
        """Return a table partitioned on `start_seconds`, the start of each row's batch or slot."""
        span_options = {
            "moment": start_seconds,
            "period_seconds": self.period_minutes * MINUTE,
        }
        return SpanPartitionedTable(
            self.spark,
            f"{self.output}/{name}",
            schema,
            by_column(PARTITION_COLUMN),
            **span_options,
        )

    def table_following(self, name: str, schema: Schema) -> Table:
        """Return a derived table that inherits the partitioning of its live source table."""
        return Table(
            self.spark, f"{self.output}/{name}", schema, by_column(PARTITION_COLUMN)
        )

    def table_by_key(self, name: str, schema: Schema, key: str) -> Table:
        return Table(
            self.spark, f"{self.output}/{name}", schema, by_hash(key, self.buckets)
        )

    def _claim_output(self) -> None:
        """Claim the output directory; fail if its recorded job or numeric settings differ."""
        numeric_settings = {
            name: v for name, v in vars(self).items() if isinstance(v, int | float)
        }
        job_config = {"job": type(self).__name__, **numeric_settings}
        marker_path = f"{self.output}/_job"
        stored_config = files.read_marker_file(self.spark, marker_path)
        if stored_config is None:
            files.write_note(self.spark, marker_path, json.dumps(job_config))
        elif json.loads(stored_config) != job_config:
            raise OutputFolderError(
                f"{self.output} belongs to {stored_config}; choose another output"
            )

    def _apply(self, batch: DataFrame, epoch: int, show: int) -> None:
        start_time = monotonic()
        with scratch_scope():
            written = self.write(batch, epoch)
            log.info(
                "micro-batch %d of %s took %.1f s",
                epoch,
                self.output,
                monotonic() - start_time,
            )
            if show:
                written.show(show)
                sys.stdout.flush()


def resolve_lookup(lookup: Lookup) -> DataFrame:
    return lookup() if callable(lookup) else lookup


def aggregate_columns(agg_func: Callable[[str], Column], *names: str) -> list[Column]:
    """Apply the same aggregate function to each column, preserving the column names."""
    return [agg_func(name).alias(name) for name in names]
