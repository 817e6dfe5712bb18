"""Tests on small synthetic datasets with hand-calculated expected results."""

import logging

import pytest

from lanewise import schemas
from lanewise.analytics.feed import message_delay_profile
from lanewise.analytics.speed_map import estimate_unmeasured_speeds
from lanewise.plans import catalogue
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    make_reading_line,
    segment,
    write_table,
)
from tests.comparing import assert_same_rows

SCHEMAS = {
    "readings": schemas.READINGS_SCHEMA,
    "segments": schemas.SEGMENTS_SCHEMA,
    "segment_edits": schemas.SEGMENT_EDITS_SCHEMA,
    "reading_lines": schemas.READING_LINES_SCHEMA,
    "reading_messages": schemas.MESSAGES_SCHEMA,
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, **tables):
        for table_name, schema in SCHEMAS.items():
            write_table(
                tmp_path / f"{table_name}.parquet", schema, tables.get(table_name, [])
            )
        return catalogue()[query_name](spark, str(tmp_path))

    return run_query


def make_road_segment(report_id: str, start: int, end: int, **overrides) -> dict:
    return segment(
        report_id,
        start=(56 + start / 1000, 10.5),
        end=(56 + end / 1000, 10.5),
        **overrides,
    )


def test_clamped_extremes_reports_clamped_and_measured_values(answer):
    readings = [
        make_reading(avg_measured_time=travel_time, avg_speed=-1.0)
        for travel_time in (620.0, 700.0)
    ]
    clamped_df = answer(
        "clamped_extremes", readings=readings, segments=[segment(street=None)]
    )
    expected_extremes = [("time", "min", 500.0, 620.0), ("speed", "max", 0.0, -1.0)]
    assert_same_rows(clamped_df, [("city", "Ashby", *row) for row in expected_extremes])


def test_place_statistics_use_segment_version_at_event_time(answer):
    update_edit = {
        "edit_id": 1,
        "edited_at": timestamp_at(10),
        "removed": False,
    } | segment(city="Birk")
    delete_edit = {
        "edit_id": 2,
        "edited_at": timestamp_at(30),
        "removed": True,
        "report_id": "A00001",
    }
    readings = [
        make_reading(measured_at=timestamp_at(minute), avg_speed=minute + 5.0)
        for minute in (0, 10, 20, 30)
    ]
    tables = {
        "readings": readings,
        "segments": [segment()],
        "segment_edits": [update_edit, delete_edit],
    }
    place_stats_df = answer("place_statistics_as_edited", **tables).select(
        "name", "n", "speed_avg"
    )
    assert_same_rows(
        place_stats_df, [("Ashby", 1, 5.0), ("Birk", 2, 20.0), ("Elm Road", 3, 15.0)]
    )


def test_detects_device_speed_bias(answer):
    readings = [
        make_reading(
            device_id=device_id,
            measured_at=timestamp_at(5 * slot),
            avg_speed=40.0 + slot + speed_offset,
        )
        for device_id, speed_offset in ((1, 0), (2, 0), (3, 6))
        for slot in range(12)
    ]
    bias_df = answer("device_speed_bias", readings=readings).select(
        "device_id", "speed_bias"
    )
    assert_same_rows(bias_df, [(1, -3.0), (2, -3.0), (3, 6.0)])


def test_directional_flow_reverses_between_morning_and_evening(answer):
    counts = [
        ("up", 8, 30),
        ("down", 8, 10),
        ("up", 17, 5),
        ("down", 17, 45),
        ("up", 12, 9),
    ]
    readings = [
        make_reading(report_id, measured_at=timestamp_at(hours=hour), vehicle_count=n)
        for report_id, hour, n in counts
    ]
    flows_df = answer(
        "tidal_flows",
        readings=readings,
        segments=[make_road_segment("up", 0, 1), make_road_segment("down", 1, 0)],
    )
    assert_same_rows(flows_df.select("hour", "share_forth"), [(8, 0.75), (17, 0.1)])


def test_reports_junction_imbalance_when_inflow_exceeds_outflow(answer):
    readings = [
        make_reading(report_id, vehicle_count=n)
        for report_id, n in (("in", 60), ("left", 25), ("right", 15))
    ]
    readings.append(make_reading("in", measured_at=timestamp_at(hours=1)))
    segments = [
        make_road_segment("in", 0, 1),
        make_road_segment("left", 1, 2),
        make_road_segment("right", 1, 3),
    ]
    balance_df = answer("junction_balance", readings=readings, segments=segments)
    assert_same_rows(balance_df, [(56.001, 10.5, 1, 60, 40, 0.2)])


def test_reports_only_queue_head_as_bottleneck(answer):
    speeds = {"tail": 9.0, "middle": 9.0, "front": 9.0, "free": 70.0, "lone": 9.0}
    readings = [
        make_reading(report_id, avg_speed=speed) for report_id, speed in speeds.items()
    ]
    segments = [
        make_road_segment(report_id, position, position + 1)
        for position, report_id in enumerate(speeds)
    ]
    bottlenecks_df = answer("queue_bottlenecks", readings=readings, segments=segments)
    assert_same_rows(bottlenecks_df, [("front", 1, 1, 1, 3)])


def test_longer_delay_tolerance_drops_fewer_messages(spark):
    messages = [
        make_message(make_reading_line(), timestamp_at(seconds=delay))
        for delay in (-5, 60, 61, 4000)
    ]
    profile_df = message_delay_profile(
        make_df(spark, schemas.MESSAGES_SCHEMA, messages), (60, 3600)
    )
    assert_same_rows(profile_df, [(0, 60, 2, 4, 0.5), (0, 3600, 1, 4, 0.25)])


def test_values_far_outside_training_range_count_as_drift(answer):
    def make_line(travel_time: float, speed: float) -> str:
        return make_reading_line(avg_measured_time=travel_time, avg_speed=speed)

    training_line = make_line(10_000, -1)
    outlier_line = make_line(5_000_000, -900)
    messages = [
        make_message(outlier_line),
        *(
            make_message(line, timestamp_at(60))
            for line in [outlier_line] + [training_line] * 3
        ),
    ]
    tables = {"reading_lines": [("a", 1, training_line)], "reading_messages": messages}
    drift_df = answer("stream_feature_drift", **tables)
    expected = [(timestamp_at(0), 1.0, 1.0), (timestamp_at(60), 0.25, 0.25)] * 2
    assert_same_rows(drift_df.select("hour_start", "drift", "share_unseen"), expected)


@pytest.mark.parametrize(("edges_per_block", "most_passes"), [(100_000, 2), (1000, 12)])
def test_speeds_propagate_200_hops_within_pass_limit(
    spark, caplog, edges_per_block, most_passes
):
    segments_df = make_df(
        spark,
        schemas.SEGMENTS_SCHEMA,
        [make_road_segment(str(n), n, n + 1) for n in range(401)],
    )
    endpoint_readings = [
        make_reading("0", avg_speed=30.0),
        make_reading("400", avg_speed=90.0),
    ]
    with caplog.at_level(logging.INFO, "lanewise.operators"):
        speeds_df = estimate_unmeasured_speeds(
            make_df(spark, schemas.READINGS_SCHEMA, endpoint_readings),
            segments_df,
            edges_per_block,
        )
    expected_without_midpoint = [
        (str(n), 30.0 if n < 200 else 90.0, min(n, 400 - n))
        for n in range(401)
        if n != 200
    ]
    assert_same_rows(speeds_df, [*expected_without_midpoint, ("200", 60.0, 200)])
    assert 0 < len(caplog.records) <= most_passes
