"""Tests that rows written per micro-batch don't grow as batches accumulate within a period."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise import schemas
from lanewise.sources.topics import TOPIC_SCHEMA
from lanewise.streaming.batch_statistics import BatchStatistics, FileStatistics
from lanewise.streaming.places import PlaceRankings
from lanewise.streaming.segments import SlowdownAlerts
from lanewise.streaming.spillback import QueueSpillback
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    make_reading_line,
    segment,
)
from tests.comparing import assert_same_rows

JOBS = {
    "statistics": (BatchStatistics, 20),
    "rankings": (PlaceRankings, 8),
    "files": (FileStatistics, 8),
}


def apply_batch_and_count_written_rows(job, messages: list[dict], epoch: int) -> int:
    """Apply one micro-batch and return the row count of the newly written Parquet files."""
    existing_files = set(Path(job.output).rglob("*.parquet"))
    job.write(job.prepare(make_df(job.spark, TOPIC_SCHEMA, messages)), epoch)
    new_files = set(Path(job.output).rglob("*.parquet")) - existing_files
    return sum(pq.ParquetFile(file).metadata.num_rows for file in new_files)


def make_batch_message(batch_index: int, vehicle_count: int) -> dict:
    line = make_reading_line(vehicle_count=vehicle_count)
    return make_message(
        line, timestamp_at(seconds=10 * batch_index), file_name=f"{batch_index}.csv"
    )


@pytest.mark.parametrize("name", JOBS)
def test_write_volume_is_bounded_and_late_messages_give_exact_results(
    spark, name, tmp_path, side_by_side
):
    segments_df = make_df(spark, schemas.SEGMENTS_SCHEMA, [segment()])

    def check(name: str) -> None:
        job_class, n_batches = JOBS[name]
        job, single_batch_job = (
            job_class(spark, f"{tmp_path}/{name}{n}", segments_df) for n in (1, 2)
        )
        # Each trigger splits a logical batch, and the last one delivers two late messages.
        micro_batches = [
            [make_batch_message(i, 1), make_batch_message(i + 1, 2)]
            for i in range(n_batches)
        ]
        micro_batches.append([make_batch_message(3, 9), make_batch_message(-5, 9)])
        rows_written = [
            apply_batch_and_count_written_rows(job, messages, epoch)
            for epoch, messages in enumerate(micro_batches)
        ]
        assert (
            max(rows_written) <= 1.5 * rows_written[2]
            and rows_written[-2] == rows_written[2]
        )
        apply_batch_and_count_written_rows(
            single_batch_job,
            [message for messages in micro_batches for message in messages],
            0,
        )
        assert_same_rows(job.result(), single_batch_job.result())

    side_by_side(check)


def test_late_slow_reading_does_not_rewrite_later_alerts(spark, output):
    def make_low_speed_messages(*hours: int) -> list[dict]:
        return [
            make_message(
                make_reading_line(avg_speed=10, measured_at=timestamp_at(hours=hour))
            )
            for hour in hours
        ]

    job = SlowdownAlerts(
        spark, output, make_df(spark, schemas.READINGS_SCHEMA, [make_reading()])
    )
    assert (
        apply_batch_and_count_written_rows(job, make_low_speed_messages(*range(10)), 0)
        == 10 + 1
    )
    # The affected alert is written twice: once to stage it and once to publish it.
    assert apply_batch_and_count_written_rows(job, make_low_speed_messages(0), 1) == 2


def test_ongoing_congestion_writes_only_latest_spillback(spark, output):
    downstream_segment = segment("ahead", start=(56.2, 10.2), end=(56.3, 10.3))
    job = QueueSpillback(
        spark,
        output,
        make_df(
            spark, schemas.SEGMENTS_SCHEMA, [segment("behind"), downstream_segment]
        ),
    )

    def make_jam_messages(slot: int) -> list[dict]:
        jam_fields = {"avg_speed": 5, "measured_at": timestamp_at(5 * slot)}
        return [
            make_message(make_reading_line(report_id, **jam_fields))
            for report_id in ("ahead", "behind")
        ]

    # Each batch appends two jam rows. Every match after the first is written twice (staged, then published).
    assert [
        apply_batch_and_count_written_rows(job, make_jam_messages(slot), slot)
        for slot in range(4)
    ] == [2, 3, 4, 4]
    assert sorted(job.result().collect()) == [
        ("behind", "ahead", timestamp_at(5 * n), 5) for n in range(3)
    ]
