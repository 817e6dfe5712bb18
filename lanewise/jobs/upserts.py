"""Upsert newly delivered files into the archive and register tables.

Both tables store the run ID and action of each row's last write. This lets a run report its action
for the rows it wrote, and `kept` for the rest, without rewriting untouched partitions. Rejected
lines from all runs accumulate in the `quarantine` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, when

from lanewise.concurrency import run_concurrently
from lanewise.operators.skew import (
    SAMPLE_FRACTION,
    find_oversized_keys,
    lookup_join,
    task_count,
)
from lanewise.schemas import READINGS_SCHEMA, SEGMENT_ATTRIBUTES, SEGMENTS_SCHEMA
from lanewise.scratch import materialize
from lanewise.session import bind_to_session, clone_session
from lanewise.sinks.partitioning import by_hash, by_id_range
from lanewise.sinks.quarantine import (
    aggregate_keeping_rejects,
    tag_reading_lines,
    tag_segment_lines,
    incremental_quarantine,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    IDENTIFIED_READING_FORMAT,
    LOCATED_SEGMENT_FORMAT,
    null_unless_rejected,
    null_unless_valid,
    parse_lines,
    filter_rejected,
    filter_valid,
)
from lanewise.sources.text import filter_csv_files

# Source IDs increase over time, so a delivery only touches a few ID ranges.
ARCHIVE_ID_SPAN = 2**31
ARCHIVE_BUCKETS = 4096
REGISTER_BUCKETS = 4

# Rows being sorted take about 20x their Parquet size and 6x their shuffle size.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
LINE_BYTES_PER_TASK = 2 * 1024 * 1024
SHUFFLED_BYTES_PER_TASK = 8 * 1024 * 1024
# A task that writes more ID ranges than this limit falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 16

_LAST_WRITE = {"action": "string", "run_id": "string"}


def merge_into_archive(
    archive: DataFrame, reading_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert readings from `.csv` files into the `archive` table by `reading_id`, and return it.

    The table is initialized from `archive` on the first run. For each ID, the last line by file
    name and line number replaces all stored rows with that ID.
    """
    spark = _merge_session(archive, reading_lines)
    partitioning = by_id_range("reading_id", ARCHIVE_ID_SPAN, ARCHIVE_BUCKETS)
    table = Table(
        spark, f"{output}/archive", {**READINGS_SCHEMA, **_LAST_WRITE}, partitioning
    )
    lines = bind_to_session(
        spark, tag_reading_lines(_latest_per_id(filter_csv_files(reading_lines)))
    )
    quarantine = incremental_quarantine(spark, output)
    merged = _upsert(
        table, bind_to_session(spark, archive), lines, _reading_actions, quarantine
    )
    return bind_to_session(archive.sparkSession, merged)


def load_register(
    register: DataFrame, segment_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert a metadata file into the `register` table by `report_id`, and return the table.

    The table is initialized from `register` on the first run. A valid line must have four finite
    coordinates, and the last valid line per key is used. Keys absent from the file are unchanged.
    """
    spark = register.sparkSession
    partitioning = by_hash("report_id", REGISTER_BUCKETS)
    table = Table(
        spark, f"{output}/register", {**SEGMENTS_SCHEMA, **_LAST_WRITE}, partitioning
    )
    parsed = parse_lines(segment_lines, LOCATED_SEGMENT_FORMAT)
    lines = tag_segment_lines(
        _latest_per_key(parsed, list(SEGMENTS_SCHEMA), ["line_no"])
    )
    return _upsert(
        table, register, lines, _segment_actions, incremental_quarantine(spark, output)
    )


def _merge_session(*inputs: DataFrame) -> SparkSession:
    """Clone the session with small shuffle partitions for joins and concurrent file writers.

    By default a task writes one file at a time, which requires sorting all its rows by partition.
    """
    spark = inputs[0].sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    n_tasks = max(task_count(df, STORED_BYTES_PER_TASK) for df in inputs)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        partitions_key: max(int(spark.conf.get(partitions_key)), n_tasks),
        size_key: min(parse_bytes(spark.conf.get(size_key)), SHUFFLED_BYTES_PER_TASK),
        "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK,
    }
    return clone_session(spark, settings)


def _latest_per_id(lines: DataFrame) -> DataFrame:
    """Apply `_latest_per_key` to reading lines, shuffling into small partitions before sorting.

    Duplicate IDs are rare, so sorting whole input splits for map-side aggregation would gain little.
    Rejected lines and hot keys are salted across all tasks, and a second aggregation combines the
    per-task results for each hot key.
    """
    position = ["file_name", "line_no"]
    sample = parse_lines(
        lines.sample(SAMPLE_FRACTION, seed=0), IDENTIFIED_READING_FORMAT
    )
    hot_keys = find_oversized_keys(filter_valid(sample), "reading_id")
    is_rejected = col("reason").isNotNull()
    is_hot_key = ~is_rejected & col("reading_id").isin(hot_keys)
    partition_hash = when(is_rejected | is_hot_key, F.hash(*position)).otherwise(
        F.hash("reading_id")
    )
    n_tasks = task_count(lines, LINE_BYTES_PER_TASK)
    parsed = parse_lines(lines, IDENTIFIED_READING_FORMAT).select(
        null_unless_valid("reading_id"),
        *(name for name in READINGS_SCHEMA if name != "reading_id"),
        *position,
        *null_unless_rejected("line"),
        "reason",
        pmod(partition_hash, lit(n_tasks)).alias("task"),
    )
    repartitioned = parsed.repartitionById(n_tasks, "task")
    if not hot_keys:
        return _latest_per_key(
            repartitioned, list(READINGS_SCHEMA), position, within=["task"]
        )
    with_position = repartitioned.withColumn(
        "place", when(is_hot_key, struct(*position))
    )
    per_task = _latest_per_key(
        with_position, [*READINGS_SCHEMA, "place"], position, within=["task"]
    )
    latest = max_by("last", "last.place").alias("last")
    hot_key_latest = materialize(
        per_task.filter(is_hot_key).groupBy("reading_id").agg(latest)
    )
    return per_task.filter(~is_hot_key).unionByName(
        hot_key_latest, allowMissingColumns=True
    )


def _latest_per_key(
    parsed: DataFrame,
    columns: list[str],
    position: list[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid lines by key, keeping the latest, and pass rejected lines through.

    The first entry in `columns` is the key. The others are returned in the `last` struct.
    """
    key, *value_cols = columns
    latest = max_by(struct(*value_cols), struct(*position)).alias("last")
    return aggregate_keeping_rejects(
        parsed, [*position, "line"], [key, *within], latest
    )


def _reading_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    existing = stored.select("reading_id", lit("replaced").alias("action")).distinct()
    return incoming.join(existing, "reading_id", "left").fillna("inserted", "action")


def _segment_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    attributes = struct(*SEGMENT_ATTRIBUTES)
    # All stored rows for a key match the incoming row if and only if their min and max both do.
    existing = stored.groupBy("report_id").agg(
        F.min(attributes).alias("least"), F.max(attributes).alias("greatest")
    )
    action = (
        when(col("least").isNull(), "inserted")
        .when(
            (col("least") == attributes) & (col("greatest") == attributes), "unchanged"
        )
        .otherwise("updated")
    )
    return incoming.join(existing, "report_id", "left").select(
        *SEGMENTS_SCHEMA, action.alias("action")
    )


def _upsert(
    table: Table,
    initial: DataFrame,
    lines: DataFrame,
    with_actions: Callable[[DataFrame, DataFrame], DataFrame],
    quarantine: Table,
) -> DataFrame:
    """Upsert the output of `_latest_per_key`, using the table's first column as the merge key.

    The table is initialized from `initial` on the first run.
    """
    key = next(iter(table.schema))
    run_id = uuid.uuid4().hex
    incoming = filter_valid(lines).select(key, "last.*")

    def merge_incoming(stored: DataFrame) -> DataFrame:
        untouched = lookup_join(stored, incoming.select(key), key, "left_anti")
        upserted = with_actions(stored, incoming).withColumn("run_id", lit(run_id))
        return untouched.unionByName(upserted, allowMissingColumns=True)

    def update_table() -> None:
        table.rewrite(table.partitions_of(incoming), merge_incoming)

    def initialize_table() -> None:
        """Copy and upsert in one write. Rows outside the incoming key range are not shuffled."""
        in_key_range = col(key).between(*incoming.agg(F.min(key), F.max(key)).first())
        out_of_range = initial.filter(~in_key_range.eqNullSafe(True))
        merged = merge_incoming(initial.filter(in_key_range))
        table.overwrite(merged.unionByName(out_of_range, allowMissingColumns=True))

    write = update_table if table.is_filled() else initialize_table
    run_concurrently(
        table.spark, write, lambda: quarantine.append_new(filter_rejected(lines))
    )
    action = when(col("run_id") == run_id, col("action")).otherwise("kept")
    return table.read().withColumn("action", action).drop("run_id")
