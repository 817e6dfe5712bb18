"""Test the persisted output of streaming jobs after each batch of synthetic messages."""

import uuid
from collections import Counter
from pathlib import Path

import pytest

from lanewise import schemas
from lanewise.sinks.keyed_store import KeyedStore
from lanewise.sinks.quarantine import MessageQuarantine
from lanewise.sinks.table import OutputFolderError
from lanewise.sources.topics import FolderTopic
from lanewise.streaming.batch_statistics import BatchStatistics
from lanewise.streaming.heavy_streets import HeavyStreets
from lanewise.streaming.learning import TrainAndScore
from lanewise.streaming.legacy_tables import LegacyResultTables
from lanewise.streaming.places import MetadataRefresh, SlidingStreetSpeeds
from lanewise.streaming.segments import SilentSegments, SlowdownAlerts
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    publish,
    make_reading,
    make_reading_lines_df,
    make_reading_line,
    segment,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def register(spark):
    return make_df(spark, schemas.SEGMENTS_SCHEMA, [segment()])


def test_batch_statistics_writes_result_tables_and_quarantine(
    spark, output, register, deliver
):
    job = BatchStatistics(spark, output, register, batch_seconds=60)
    deliver(
        job,
        make_message(make_reading_line(avg_speed=40), timestamp_at(0)),
        make_message(make_reading_line("Z99999"), timestamp_at(1)),
        make_message(make_reading_line(vehicle_count=0), timestamp_at(2)),
        make_message("", timestamp_at(3), payload="{}"),
    )
    deliver(
        job,
        make_message(make_reading_line(avg_speed=60), timestamp_at(0.5)),
        make_message("OK,1", timestamp_at(4)),
    )
    tables = {name: table.read() for name, table in job.result_tables().items()}
    assert_same_rows(tables["count"], [(timestamp_at(0), 2), (timestamp_at(1), 0)])
    assert_same_rows(
        tables["aggregated"],
        [(timestamp_at(0), 60.0, 50.0, 3.0), (timestamp_at(1), 0.0, 0.0, 0.0)],
    )
    expected_min_max = [
        (timestamp_at(0), 60.0, 40.0, 3.0, 60.0, 60.0, 3.0),
        (timestamp_at(1), *[500.0] * 3, *[0.0] * 3),
    ]
    assert_same_rows(tables["folded"], expected_min_max)
    assert_same_rows(
        tables["combined"].groupBy("name").count(), [("Ashby", 9), ("Elm Road", 9)]
    )
    rejects = MessageQuarantine(spark, output).read().select("payload", "reason")
    assert_same_rows(rejects, [("{}", "undecodable"), (r'"OK,1\n"', "short")])


def test_rewritten_legacy_batch_preserves_ids(spark, output, register, deliver):
    # A Parquet table retains every write, whereas a keyed store would upsert by id.
    spark.sql("CREATE DATABASE legacy")
    job = LegacyResultTables(
        spark, output, register, store=KeyedStore(spark, "legacy", "parquet")
    )
    first_ids = [
        row.id for row in deliver(job, make_message(make_reading_line())).collect()
    ]
    second_ids = [
        row.id for row in deliver(job, make_message(make_reading_line())).collect()
    ]
    assert (
        sorted(first_ids)
        == sorted(second_ids)
        == sorted({str(uuid.UUID(row_id)) for row_id in first_ids})
    )
    counts = spark.table("legacy.count")
    assert counts.dtypes == [("val1", "int"), ("id", "string")]
    assert_same_rows(counts, [(n, counts.first().id) for n in (1, 2)])


def test_running_job_applies_segment_edits(spark, output, register, tmp_path):
    edits, topic_dir = [], tmp_path / "topic"
    job = MetadataRefresh(
        spark,
        output,
        register,
        lambda: make_df(spark, schemas.SEGMENT_EDITS_SCHEMA, edits),
    )
    publish(topic_dir, [make_message(make_reading_line(), timestamp_at(0))])
    query = job.start(
        FolderTopic(spark, str(topic_dir)).stream(), every_seconds=1, show=3
    )
    try:
        query.processAllAvailable()
        edits.append(
            {"edit_id": 1, "edited_at": timestamp_at(1), "removed": False}
            | segment(city="Birk")
        )
        publish(topic_dir, [make_message(make_reading_line(), timestamp_at(1))])
        query.processAllAvailable()
    finally:
        query.stop()
    cities = job.result().select("batch_start", "city")
    assert_same_rows(cities, [(timestamp_at(0), "Ashby"), (timestamp_at(1), "Birk")])


def test_reporting_gap_is_opened_closed_and_retracted(spark, output, deliver):
    def make_segment_message(minutes: int) -> dict:
        return make_message(make_reading_line("A"), timestamp_at(minutes))

    job = SilentSegments(spark, output, period_minutes=10)
    assert_same_rows(
        deliver(job, make_segment_message(0), make_message("", timestamp_at(15))), []
    )
    assert_same_rows(
        deliver(job, make_message("", timestamp_at(16))), [("A", timestamp_at(0), None)]
    )
    assert_same_rows(
        deliver(job, make_segment_message(30)),
        [("A", timestamp_at(0), timestamp_at(30))],
    )
    assert_same_rows(deliver(job, make_segment_message(15)), [])


def test_late_slow_reading_merges_two_alerts(spark, output, deliver):
    def make_low_speed_message(minutes: int) -> dict:
        return make_message(
            make_reading_line(avg_speed=10, measured_at=timestamp_at(minutes))
        )

    archive = make_df(spark, schemas.READINGS_SCHEMA, [make_reading()])
    job = SlowdownAlerts(spark, output, archive, period_minutes=10)
    assert (
        deliver(job, make_low_speed_message(0), make_low_speed_message(20)).count() == 2
    )
    assert_same_rows(
        deliver(job, make_low_speed_message(10)),
        [("A00001", timestamp_at(0), timestamp_at(20), 3, 10.0, 50.0)],
    )


def test_messages_beyond_allowed_lateness_are_quarantined(
    spark, output, register, deliver
):
    line = make_reading_line(measured_at=timestamp_at(0))
    bad_time_line = make_reading_line(measured_at="soon")
    messages = (
        make_message(line, timestamp_at(30)),
        make_message(line, timestamp_at(30, seconds=1)),
        make_message(bad_time_line),
    )
    windows = deliver(SlidingStreetSpeeds(spark, output, register), *messages)
    assert_same_rows(
        windows.select("window_start", "n"),
        [(timestamp_at(m), 1) for m in (-10, -5, 0)],
    )
    rejects = MessageQuarantine(spark, output).read().select("msg_offset", "reason")
    assert_same_rows(rejects, [(1, "too_late"), (2, "bad_time")])


def test_restart_reuses_model_from_first_run(spark, output, deliver):
    training_lines = [
        make_reading_line(avg_measured_time=t, avg_speed=s)
        for t, s in ((1, 1), (2, 1), (1, 2))
    ]
    deliver(
        TrainAndScore(
            spark, output, make_reading_lines_df(spark, {"a.csv": training_lines})
        ),
        make_message(",1,0"),
    )
    scores = deliver(
        TrainAndScore(spark, output, make_reading_lines_df(spark, {})),
        make_message(",0,1"),
    )
    assert_same_rows(scores.select("prediction"), [(3.55,), (6.22,)])


def test_heavy_hitters_stay_within_error_bound_when_counters_are_full(
    spark, output, deliver
):
    streets = [f"S{number:05d}" for number in range(120)]
    register = make_df(
        spark, schemas.SEGMENTS_SCHEMA, [segment(name, name) for name in streets]
    )
    job = HeavyStreets(spark, output, register, share=0.1, counters=20)
    exact_counts = Counter()
    for batch_index in range(3):
        volumes = {name: 1 + i % 7 for i, name in enumerate(streets[batch_index::3])}
        volumes |= {streets[0]: 40, streets[1]: 100 if batch_index == 2 else 1}
        exact_counts.update(volumes)
        messages = (
            make_message(make_reading_line(name, vehicle_count=n))
            for name, n in volumes.items()
        )
        heavy_hitters = deliver(job, *messages).collect()
    assert {row.street for row in heavy_hitters} == {streets[0], streets[1]}
    for row in heavy_hitters:
        assert row.total_vehicles == exact_counts.total()
        assert (
            0
            < exact_counts[row.street] - row.vehicles
            <= exact_counts.total() / (job.counters + 1)
        )
    assert spark.read.parquet(f"{output}/counters").count() <= job.counters + 1


def test_rejects_resuming_state_with_different_job_or_batch_interval(
    spark, output, register, deliver
):
    deliver(BatchStatistics(spark, output, register), make_message(make_reading_line()))
    longer_interval_job = BatchStatistics(spark, output, register, batch_seconds=60)
    for incompatible_job in (
        longer_interval_job,
        LegacyResultTables(spark, output, register),
    ):
        with pytest.raises(OutputFolderError):
            deliver(incompatible_job)


def test_micro_batches_clean_up_temp_directories(spark, output, register, deliver):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    deliver(BatchStatistics(spark, output, register), make_message(make_reading_line()))
    assert set(checkpoint_dir.iterdir()) == paths_before
