"""Producers that publish the lines of the `.csv` reading files to a topic.

All lines of a file go to the same topic partition, with offsets increasing in line order. As in
Kafka, offsets may have gaps. A checksum ledger (see `ledger`) identifies new lines, even in files
that were appended to or replaced. The topic itself is only read after an interruption, to recover
the producer's progress, so an interrupted producer can safely be restarted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from lanewise import files
from lanewise.concurrency import await_query
from lanewise.functions.clock import duration, time_literal
from lanewise.functions.payloads import encode_payload
from lanewise.jobs.ledger import FileLedger, with_line_hash, compute_page_checksums
from lanewise.operators.ordering import add_row_numbers, add_running_totals
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize, materialize_observing, scratch_folder
from lanewise.sinks.partitioning import Partitioning
from lanewise.sinks.table import Table
from lanewise.sources.text import filter_csv_files
from lanewise.sources.topics import ORIGIN_SCHEMA, Topic

TOPIC_PARTITIONS = 4
PAUSE_SECONDS = 10
MESSAGES_PER_CHUNK = 10_000
LINES_PER_PAGE = 10_000

SCHEDULE = {
    **ORIGIN_SCHEMA,
    "send_no": "bigint",
    "due_second": "bigint",
    "payload": "string",
    "line_hash": "bigint",
}

_IDS_PER_TASK = 2**33


def replay(
    reading_lines: DataFrame,
    topic: Topic,
    partitions: int = TOPIC_PARTITIONS,
    pause_seconds: int = 0,
) -> None:
    """Publish each new line as a message with a null key, without rate limiting.

    Messages from one file share an arrival timestamp, `pause_seconds` after the previous file's.
    The pause only affects the timestamps and does not delay publishing.
    """
    spark = reading_lines.sparkSession
    lines = filter_csv_files(reading_lines).withColumn(
        "payload", encode_payload(col("line"))
    )
    with _delivery_attempt(lines, topic) as (unsent, checksums, started_at):
        arrived_at = time_literal(started_at)
        if pause_seconds:
            file_names = checksums.select("file_name").distinct()
            numbered_files = add_row_numbers(file_names, [], ["file_name"], "file_no")
            unsent = lookup_join(
                unsent, materialize(numbered_files), "file_name", like=lines
            )
            arrived_at += duration((col("file_no") - 1) * pause_seconds)
        ordered = (
            unsent.drop("line")
            .repartitionByRange(*ORIGIN_SCHEMA)
            .sortWithinPartitions(*ORIGIN_SCHEMA)
        )
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        offset = (
            topic.reserve_offsets(n_tasks * _IDS_PER_TASK)
            + monotonically_increasing_id()
        )
        topic.send(_with_message_metadata(ordered, offset, arrived_at, partitions))


@dataclass(frozen=True)
class PacedReplay:
    """Rate-limited producer that sends `rate` messages per second and pauses after each file.

    `stage` writes the full schedule to the `schedule` table; `release` then publishes from it.
    """

    spark: SparkSession
    output: str
    rate: int = 1
    pause_seconds: int = PAUSE_SECONDS

    def __post_init__(self) -> None:
        if self.rate < 1 or self.pause_seconds < 0:
            raise ValueError(
                "the rate must be at least 1, and the pause must not be negative"
            )

    def stage(self, reading_lines: DataFrame) -> DataFrame:
        """Write the schedule, assigning each line a sequence number and due time in file order."""
        due_second = expr(
            f"(send_no - 1) div {self.rate} + (file_no - 1) * {self.pause_seconds}"
        )
        columns = {"due_second": due_second, "payload": encode_payload(col("line"))}
        schedule = with_line_hash(
            _with_send_order(filter_csv_files(reading_lines))
        ).withColumns(columns)
        return self._schedule().overwrite(schedule).drop("line_hash")

    def release(
        self, topic: Topic, tick_seconds: int = 1, partitions: int = TOPIC_PARTITIONS
    ) -> None:
        """Publish unsent staged messages on schedule, blocking until all have been sent.

        Messages are first partitioned into small chunks by due time to limit each tick's scan.
        """
        chunk_seconds = tick_seconds * max(
            1, MESSAGES_PER_CHUNK // (self.rate * tick_seconds)
        )
        by_chunk = Partitioning("chunk", expr(f"due_second div {chunk_seconds}"))
        pending = Table(
            self.spark, f"{scratch_folder(self.spark)}/waiting", SCHEDULE, by_chunk
        )
        with _delivery_attempt(self._schedule().read(), topic) as (unsent, _, _):
            ordered = pending.cluster(unsent).sortWithinPartitions("chunk", "send_no")
            stored = pending.overwrite(ordered)
            bounds = stored.agg(
                F.min("due_second"), F.max("due_second"), F.max("send_no")
            )
            min_due, max_due, max_send_no = bounds.first()
            if min_due is None:
                return
            offset = topic.reserve_offsets(max_send_no + 1) + col("send_no")

            def send_batch(start: int) -> None:
                chunk = pending.read([start // chunk_seconds])
                batch = chunk.filter(
                    col("due_second").between(start, start + tick_seconds - 1)
                )
                topic.send(
                    _with_message_metadata(
                        batch, offset, time_literal(_utc_now()), partitions
                    )
                )

            self._tick(
                range(min_due - min_due % tick_seconds, max_due + 1, tick_seconds),
                send_batch,
            )

    def _tick(self, seconds: range, callback: Callable[[int], None]) -> None:
        """Call `callback` with each value in `seconds`, using a streaming trigger as the timer.

        If the cluster falls behind, ticks are delayed rather than fired in a burst.
        """

        def on_tick(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < len(seconds):
                callback(seconds[batch_id])

        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        query = (
            ticks.writeStream.foreachBatch(on_tick)
            .option("checkpointLocation", scratch_folder(self.spark))
            .trigger(processingTime=f"{seconds.step} seconds")
            .start()
        )
        last_batch_id = len(seconds) - 1
        await_query(
            query,
            lambda: (query.lastProgress or {"batchId": -1})["batchId"] >= last_batch_id,
        )

    def _schedule(self) -> Table:
        return Table(self.spark, f"{self.output}/schedule", SCHEDULE)


def _with_send_order(lines: DataFrame) -> DataFrame:
    """Add `send_no`, a line sequence number across all files, and `file_no`.

    Lines are only sorted within pages, so a large file is distributed across many tasks. Each
    page's starting offset is computed from the page row counts alone.
    """
    page_key = ["file_name", "page"]
    paged = lines.withColumn("page", expr(f"line_no div {LINES_PER_PAGE}"))
    page_counts = paged.groupBy(*page_key).count()
    # A sentinel row with a null page sorts before each file's pages and increments `file_no`.
    sentinels = lines.select("file_name", lit(0).alias("count")).distinct()
    page_offsets = add_running_totals(
        page_counts.unionByName(sentinels, allowMissingColumns=True),
        group=[],
        order=page_key,
        amounts={"sent": col("count"), "file_no": col("page").isNull().cast("bigint")},
    ).select(*page_key, "file_no", (col("sent") - col("count")).alias("sent_before"))
    page_row_number = row_number().over(
        Window.partitionBy(*page_key).orderBy("line_no")
    )
    return (
        paged.withColumn("on_page", page_row_number)
        .join(page_offsets, page_key)
        .withColumn("send_no", col("sent_before") + col("on_page"))
    )


@contextmanager
def _delivery_attempt(
    lines: DataFrame, topic: Topic
) -> Iterator[tuple[DataFrame, DataFrame, datetime]]:
    """Yield the unsent lines, the checksums of all pages, and the first attempt's start time.

    The lines are committed to the ledger when the block exits successfully. Until then, a marker
    file lists the delivery as pending. If that file is missing or lists any pending delivery, the
    ledger may lag behind the topic.
    """
    spark = lines.sparkSession
    state_dir = topic.feeder_folder or scratch_folder(spark)
    ledger = FileLedger(spark, state_dir)
    marker_path = f"{state_dir}/unfinished"
    delivery_no = ledger.last_delivery() + 1
    checksums, metrics = materialize_observing(
        compute_page_checksums(lines), bit_xor("mark").alias("all")
    )
    fingerprint = str(metrics["all"])
    marker_json = files.read_marker_file(spark, marker_path)
    pending = json.loads(marker_json or "{}")

    unsent = ledger.unseen(lines, delivery_no)
    if (pending or marker_json is None) and not topic.is_empty():
        unsent = unsent.join(topic.read(), [*ORIGIN_SCHEMA, "payload"], "left_anti")
    started_at = pending.setdefault(fingerprint, _utc_now().isoformat())
    files.write_note(spark, marker_path, json.dumps(pending))
    yield unsent, checksums, datetime.fromisoformat(started_at)
    ledger.record(checksums, delivery_no)
    del pending[fingerprint]
    files.write_note(spark, marker_path, json.dumps(pending))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _with_message_metadata(
    payloads: DataFrame, offset: Column, arrived_at: Column, partitions: int
) -> DataFrame:
    return payloads.withColumns(
        {
            "msg_offset": offset,
            "topic_partition": pmod(xxhash64("file_name"), lit(partitions)),
            "arrived_at": arrived_at,
            "msg_key": lit(None).cast("string"),
        }
    )
