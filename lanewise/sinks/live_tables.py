"""Tables partitioned dynamically as data arrives, so write cost scales with the update size.

With fixed partitions, a streaming job either rewrites a whole period or bucket per micro-batch or
splits a backlog into many small files. Here, new batches create as few new partitions as needed,
and an existing partition is rewritten only when a row arrives for a batch it already contains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

from lanewise.schemas import Schema
from lanewise.scratch import materialize, materialize_observing
from lanewise.sinks.table import Table

PARTITION_COLUMN = "part"

# A span's partition ID is `start * _SPAN_ENCODING_BASE + end - start`, with times in seconds.
_SPAN_ENCODING_BASE = 1_000_000


class PartitionAssignment(NamedTuple):
    """The result of assigning incoming rows to partitions.

    `rows` is safe to re-read, `stored_parts` lists the existing partitions affected, and `locate`
    adds `PARTITION_COLUMN` to a DataFrame.
    """

    rows: DataFrame
    stored_parts: list[int]
    locate: Callable[[DataFrame], DataFrame]


class LiveTable(Table, ABC):
    """Base class for dynamically partitioned tables.

    Updates return rows with `PARTITION_COLUMN` so that derived tables can reuse the partitioning.
    """

    @abstractmethod
    def place(self, df: DataFrame, step: int | None) -> PartitionAssignment:
        """Assign rows to partitions based on the table's existing partitions."""

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: int | None = None,
    ) -> DataFrame:
        self.recover()
        updates_df, partitions, with_partition = self.place(updates_df, step)
        return self.rewrite(
            partitions, lambda df: with_partition(merge_fn(df, updates_df)), step
        )

    def _reach(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        self.recover()
        df, partitions, with_partition = self.place(df, None)
        return with_partition(df), partitions

    @property
    def _written_schema(self) -> Schema:
        return {**self.schema, PARTITION_COLUMN: "bigint"}


@dataclass(frozen=True, eq=False)
class SpanPartitionedTable(LiveTable):
    """A table partitioned into time spans, each within a single period.

    The latest timestamp gets its own partition unless an existing span covers it.
    `moment` is a row's timestamp in seconds, rounded to its batch or time slot.
    """

    _: KW_ONLY
    moment: Column
    period_seconds: int

    def place(self, df: DataFrame, step: int | None) -> PartitionAssignment:
        df, metrics = materialize_observing(
            df, collect_set(self.moment).alias("moments")
        )
        existing_spans = self.partitions()
        spans = self._spans(metrics["moments"], existing_spans)

        def with_partition(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn(PARTITION_COLUMN, self.moment).withColumn(
                PARTITION_COLUMN, expr(_binary_search_sql(spans))
            )

        return PartitionAssignment(
            df, sorted(set(spans).intersection(existing_spans)), with_partition
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        return self._spans(
            df.agg(collect_set(self.moment)).first()[0], self.partitions()
        )

    def _spans(self, timestamps: Sequence[int], existing_spans: list[int]) -> list[int]:
        return _covering_spans(
            sorted(timestamps),
            existing_spans,
            min(self.period_seconds, _SPAN_ENCODING_BASE),
        )


@dataclass(frozen=True, eq=False)
class FirstSeenPartitionedTable(LiveTable):
    """A table partitioned by the step in which each `key` value first appeared."""

    _: KW_ONLY
    key: str

    def place(self, df: DataFrame, step: int | None) -> PartitionAssignment:
        if not self.partitions():
            return PartitionAssignment(
                df,
                [],
                lambda input_df: input_df.withColumn(
                    PARTITION_COLUMN, expr(f"{step}L")
                ),
            )
        df = materialize(df)
        existing_df = self._scan(self._written_schema, self.path).select(
            self.key, PARTITION_COLUMN
        )
        key_partitions_df, metrics = materialize_observing(
            existing_df.join(df, self.key, "left_semi").distinct(),
            collect_set(PARTITION_COLUMN).alias("parts"),
        )

        def with_partition(input_df: DataFrame) -> DataFrame:
            return input_df.join(key_partitions_df, self.key, "left").fillna(
                step, PARTITION_COLUMN
            )

        return PartitionAssignment(df, sorted(metrics["parts"]), with_partition)


def _covering_spans(
    timestamps: list[int], existing_spans: list[int], period_seconds: int
) -> list[int]:
    """Return spans that cover the sorted `timestamps`, reusing existing spans where possible."""

    def get_span_key(timestamp: int) -> int | tuple:
        index = bisect_right(existing_spans, (timestamp + 1) * _SPAN_ENCODING_BASE - 1)
        if index and timestamp <= sum(
            divmod(existing_spans[index - 1], _SPAN_ENCODING_BASE)
        ):
            return existing_spans[index - 1]
        return index, timestamp // period_seconds, timestamp == timestamps[-1]

    spans = []
    for span_key, group in groupby(timestamps, get_span_key):
        start, *_, end = 2 * list(group)
        spans.append(
            span_key
            if isinstance(span_key, int)
            else start * _SPAN_ENCODING_BASE + end - start
        )
    return spans


def _binary_search_sql(spans: Sequence[int]) -> str:
    """Build a SQL binary search that maps the timestamp in `PARTITION_COLUMN` to its span."""
    if len(spans) < 2:
        return f"{spans[0] if spans else 0}L"
    mid = len(spans) // 2
    left_sql = _binary_search_sql(spans[:mid])
    right_sql = _binary_search_sql(spans[mid:])
    return f"if({PARTITION_COLUMN} < {spans[mid] // _SPAN_ENCODING_BASE}, {left_sql}, {right_sql})"
