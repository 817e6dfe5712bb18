"""Per-key time series operators: state runs (gaps and islands), span merging and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    when,
)

from lanewise.functions.clock import HOUR, duration, interval_start

RUN_CHUNK_SECONDS = 4 * HOUR


def collapse_state_runs(
    points: DataFrame,
    key: str,
    min_length: int = 1,
    chunk_seconds: int = RUN_CHUNK_SECONDS,
    n_tasks: int | None = None,
    combine: Column | None = None,
) -> DataFrame:
    """Collapse consecutive equal states of each key into runs of at least `min_length` points.

    `points` has one row per key and time `at`, with a `state`; null is treated as a regular state.
    Multiple rows per time are allowed if the aggregate `combine` reduces them to a single state.
    Each run has the key, `state`, `first_at`, `last_at`, `n` and `next_at` (the next run's start).

    To avoid sorting a hot key in one task, runs are first computed within time chunks, and only
    those at chunk boundaries are then merged across chunks. If `n_tasks` is set, both stages use
    that many partitions, and `combine` reuses the first stage's shuffle and sort.
    """

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return df if n_tasks is None else df.repartition(n_tasks, key, "part")

    chunk_start = interval_start("at", chunk_seconds).alias("part")
    chunks = maybe_repartition(points.select(key, chunk_start, "at", "state"))
    if combine is not None:
        chunks = chunks.groupBy(key, "part", "at").agg(combine.alias("state"))
    point_runs = chunks.select(
        key,
        "part",
        "state",
        col("at").alias("first_at"),
        col("at").alias("last_at"),
        lit(1).alias("n"),
        lit(None).cast(points.schema["at"].dataType).alias("next_at"),
    )
    is_long = col("n") >= min_length
    chunk_runs = _merge_adjacent_runs(point_runs, key, is_long).filter(
        col("at_edge") | is_long
    )
    # Interior runs are already complete, so each passes through in its own window partition.
    runs = chunk_runs.withColumn("part", when(~col("at_edge"), col("first_at")))
    return (
        _merge_adjacent_runs(maybe_repartition(runs), key, is_long)
        .filter(is_long)
        .drop("part", "at_edge")
    )


def _merge_adjacent_runs(runs: DataFrame, key: str, is_long: Column) -> DataFrame:
    """Merge adjacent runs with the same state within each key and `part`.

    Short interior runs with nothing to merge with (the common case) are dropped before grouping.
    """
    window = Window.partitionBy(key, "part").orderBy("first_at")
    prev_start = lag("first_at").over(window)
    next_start = lead("first_at").over(window)
    flagged = runs.withColumns(
        {
            "changes": ~col("state").eqNullSafe(lag("state").over(window)),
            "goes_on": col("state").eqNullSafe(lead("state").over(window)),
            "at_edge": prev_start.isNull() | next_start.isNull(),
            "next_at": coalesce("next_at", next_start),
            # A run with `next_at` set is closed, even if its successor is not in this partition.
            "after_end": lag("next_at").over(window).isNotNull(),
        }
    )
    run_id = count_if(col("changes") | col("after_end")).over(window)
    return (
        flagged.filter(~col("changes") | col("goes_on") | col("at_edge") | is_long)
        .withColumn("run", run_id)
        .groupBy(key, "part", "run", "state")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
            max_by("next_at", "last_at").alias("next_at"),
            bool_or("at_edge").alias("at_edge"),
        )
        .drop("run")
    )


def bucket_into_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate events into spans (`first_at`, `last_at`) with no gap above `gap_seconds`.

    Each span covers the events in one tumbling window of that length. The number of spans per key
    is bounded by the time range, so window functions over them are safe even for hot keys.
    """
    return (
        df.groupBy(*keys, interval_start(time_col, gap_seconds).alias("_interval"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *aggregates,
        )
        .drop("_interval")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", col("first_at") > max_prev_end + duration(gap_seconds)
        )
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("_span")
    )


def as_of_join(df: DataFrame, changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add to each row the latest `state` for its key at or before its time, or null if none.

    `changes` has one row per key and time, with a non-null `state`. Both inputs are sorted in one
    window partition per key, so both should be aggregated into time buckets first.
    """
    window = (
        Window.partitionBy(key)
        .orderBy(time_col, col("state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes.select(key, time_col, "state"), allowMissingColumns=True)
        .select(
            *df.columns,
            col("state").isNull().alias("_is_row"),
            last("state", ignorenulls=True).over(window).alias("state"),
        )
        .filter("_is_row")
        .drop("_is_row")
    )
