"""Test how stuck sensor detection limits data per task and handles duplicate timestamps."""

import math
import re

import pytest

from lanewise import schemas
from lanewise.analytics import sensors
from lanewise.operators import skew
from lanewise.sources.tables import Tables
from tests.building import timestamp_at, make_df, make_reading
from tests.comparing import assert_same_rows, plan_of


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_readings_are_buffered_only_after_size_based_repartition(
    spark, awkward, monkeypatch, tasks_per_core
):
    readings = Tables(spark, awkward).readings()
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    bytes_per_task = skew.estimated_bytes(readings) // n_tasks
    monkeypatch.setattr(sensors, "STORED_BYTES_PER_TASK", bytes_per_task, raising=False)
    plan = plan_of(sensors.stuck_sensor_runs(readings))

    operators = re.findall(r"\(\d+\) (Exchange|Sort|HashAggregate)\b", plan)
    assert (
        operators[:2] == ["Exchange", "Sort"]
        and operators.count("Exchange") == operators.count("Sort") == 2
    )
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= n_tasks


@pytest.mark.parametrize("crowded_rows", [0, 10**6])
def test_duplicates_continue_run_and_conflicting_or_invalid_readings_end_it(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows, raising=False)
    anomalies = [
        {"avg_speed": 51.0},
        {"avg_speed": None},
        {"avg_measured_time": math.nan},
        {"avg_measured_time": math.inf},
        {"vehicle_count": 0},
        {"vehicle_count": None},
    ]
    rows, expected = [], []
    for device_id, anomaly in enumerate(anomalies):
        rows += [
            make_reading(device_id=device_id, measured_at=timestamp_at(hours=n))
            for n in range(13)
        ] * 40
        rows += [
            make_reading(device_id=device_id, measured_at=t, **anomaly)
            for t in (timestamp_at(hours=6), None)
        ]
        expected += [
            (
                device_id,
                timestamp_at(hours=n),
                timestamp_at(hours=n + 5),
                6,
                60.0,
                50.0,
                3,
            )
            for n in (0, 7)
        ]
    rows += [
        make_reading(device_id=None, measured_at=timestamp_at(n)) for n in range(9)
    ]
    rows += [
        make_reading(measured_at=timestamp_at(n), avg_speed=zero)
        for n in range(6)
        for zero in (0.0, -0.0)
    ]
    expected.append((7, timestamp_at(0), timestamp_at(5), 6, 60.0, 0.0, 3))
    assert_same_rows(
        sensors.stuck_sensor_runs(make_df(spark, schemas.READINGS_SCHEMA, rows)),
        expected,
    )
    assert sensors.stuck_sensor_runs(
        make_df(spark, schemas.READINGS_SCHEMA, [])
    ).isEmpty()


def test_skewed_timestamp_is_pre_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1000)
    rows = [make_reading(vehicle_count=n) for n in range(1, 5000)] + [
        make_reading(device_id=8)
    ] * 2
    states = sensors._device_states(make_df(spark, schemas.READINGS_SCHEMA, rows))
    assert_same_rows(
        states.select("device_id", "state.vehicle_count"), [(7, None), (8, 3), (8, 3)]
    )
