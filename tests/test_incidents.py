"""Tests for incident detection on synthetic data with crashes, congestion and sensor faults."""

from pathlib import Path

from lanewise import schemas
from lanewise.streaming.incidents import IncidentDetection
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    make_reading_line,
    segment,
)
from tests.comparing import assert_same_rows


def make_slot_reading(report_id: str, day: int, slot: int, speed: float) -> dict:
    measured_at = timestamp_at(5 * slot, days=day)
    return make_reading(
        report_id,
        measured_at=measured_at,
        avg_speed=speed,
        avg_measured_time=3000 / speed,
    )


def make_slowdown_messages(
    report_id: str, day: int, slots: range, speed: float
) -> list[dict]:
    lines = (
        make_reading_line(**make_slot_reading(report_id, day, slot, speed + slot % 2))
        for slot in slots
    )
    return [make_message(line, timestamp_at(days=4, hours=12)) for line in lines]


def test_distinguishes_incidents_from_rush_hour_and_sensor_faults(
    spark, output, deliver
):
    def make_live_messages(slot: int) -> list[dict]:
        low_speed = 15.0 + slot
        rows = [
            make_slot_reading(report_id, 3, slot, low_speed)
            for report_id in ("crash", "queue", "unknown")
        ]
        rows.append(make_slot_reading("frozen", 3, slot, 15.0))
        rows.append(
            make_slot_reading("flagged", 3, slot, low_speed) | {"status": "CALIBRATING"}
        )
        rows.append(
            make_slot_reading("absurd", 3, slot, low_speed)
            | {"avg_measured_time": 60.0}
        )
        rows.append(
            make_slot_reading("blip", 3, slot, low_speed if slot == 1 else 60.0)
        )
        rows.append(
            make_slot_reading("behind", 3, slot, low_speed if slot > 1 else 60.0)
        )
        return [
            make_message(make_reading_line(**row))
            for row in [*rows, make_slot_reading("fine", 3, slot, 55.0)]
        ]

    expected_verdicts = {
        "crash": "incident",
        "behind": "incident",
        "queue": "rush_hour",
    }
    expected_verdicts |= dict.fromkeys(("frozen", "flagged", "absurd"), "sensor_fault")
    expected_verdicts |= {"blip": "too_short"}
    archive_rows = [
        make_slot_reading(
            report_id, day, slot, 18.0 if report_id == "queue" and slot < 6 else 60.0
        )
        for report_id in (*expected_verdicts, "fine")
        for day in range(3)
        for slot in range(24)
    ]
    expected_verdicts |= {"unknown": "incident"}
    segment_rows = [
        segment("crash"),
        segment("behind", start=(56.0, 10.0), end=(56.1, 10.1)),
    ]
    inputs = make_df(spark, schemas.READINGS_SCHEMA, archive_rows), make_df(
        spark, schemas.SEGMENTS_SCHEMA, segment_rows
    )
    job = IncidentDetection(spark, output, *inputs, period_minutes=10)
    assert deliver(job, *make_live_messages(0), *make_live_messages(1)).collect() == []
    incidents_df = deliver(job, *make_live_messages(2), *make_live_messages(3)).select(
        "report_id", "started_at", "n_slots"
    )
    full_length_incidents = [
        (report_id, timestamp_at(days=3), 4) for report_id in ("crash", "unknown")
    ]
    assert_same_rows(
        incidents_df, [*full_length_incidents, ("behind", timestamp_at(10, days=3), 2)]
    )
    assert_same_rows(
        job.slowdowns().read().select("report_id", "verdict"), expected_verdicts.items()
    )


def test_infers_rush_hour_from_other_segments(spark, output, deliver):
    archive_rows = [
        make_slot_reading(report_id, day, slot, 24.0 if slot < 6 else 60.0)
        for report_id, first_slot in {
            "a": 0,
            "b": 0,
            "c": 0,
            "noon only": 12,
            "crash": 12,
        }.items()
        for day in range(2)
        for slot in range(first_slot, 24)
    ]
    segments_df = make_df(
        spark, schemas.SEGMENTS_SCHEMA, [segment("a"), segment("new road")]
    )
    job = IncidentDetection(
        spark,
        output,
        make_df(spark, schemas.READINGS_SCHEMA, archive_rows),
        segments_df,
    )
    speeds = {"noon only": 23, "new road": 23, "crash": 6}
    deliver(
        job,
        *(
            message
            for report_id, speed in speeds.items()
            for message in make_slowdown_messages(report_id, 3, range(4), speed)
        )
    )
    expected_verdicts = [
        ("noon only", "rush_hour"),
        ("new road", "rush_hour"),
        ("crash", "incident"),
    ]
    assert_same_rows(
        job.slowdowns().read().select("report_id", "verdict"), expected_verdicts
    )


def test_message_two_days_late_updates_only_affected_slowdown(spark, output, deliver):
    archive_rows = [
        make_slot_reading("a", day, slot, 60.0)
        for day in range(2)
        for slot in range(24)
    ]
    inputs = make_df(spark, schemas.READINGS_SCHEMA, archive_rows), make_df(
        spark, schemas.SEGMENTS_SCHEMA, []
    )
    job = IncidentDetection(spark, output, *inputs, period_minutes=10)
    assert (
        deliver(
            job,
            *make_slowdown_messages("a", 2, range(2), 15),
            *make_slowdown_messages("a", 4, range(3), 15)
        ).count()
        == 1
    )
    latest_partition_file = max(Path(output, "slowdowns").glob("*/*.parquet"))
    incidents_df = deliver(
        job, *make_slowdown_messages("a", 2, range(3, 4), 15)
    ).select("started_at", "n_slots")
    assert_same_rows(
        incidents_df, [(timestamp_at(days=2), 3), (timestamp_at(days=4), 3)]
    )
    assert latest_partition_file.exists() and job.slowdowns().read().count() == 2
