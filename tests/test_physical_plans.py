"""Test the physical plan properties that queries need to scale to a large archive."""

import re
from pathlib import Path

import pytest

from lanewise.operators import slots
from lanewise.plans import catalogue
from lanewise.sources.formats import (
    COUNTED_READING_FORMAT,
    parse_messages,
    filter_valid,
)
from lanewise.sources.tables import Tables
from tests.comparing import plan_of


@pytest.mark.parametrize("name", ["regular_speed_series", "segment_peak_hour"])
@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_slot_sort_partition_count_scales_with_archive_size(
    spark, awkward, monkeypatch, name, tasks_per_core
):
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    bytes_per_task = Path(awkward, "readings.parquet").stat().st_size // n_tasks
    monkeypatch.setattr(slots, "STORED_BYTES_PER_TASK", bytes_per_task, raising=False)
    assert catalogue()[name](spark, awkward).rdd.getNumPartitions() >= n_tasks


def test_measure_filters_are_pushed_down(spark, awkward):
    plan = plan_of(catalogue()["grid_heat_map"](spark, awkward))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThan(vehicle_count,0)" in pushed_filters
    assert "GreaterThan(avg_speed,0.0)" in pushed_filters


def test_message_is_decoded_and_split_once(spark, awkward):
    parsed = filter_valid(
        parse_messages(Tables(spark, awkward).messages(), COUNTED_READING_FORMAT)
    )
    plan = plan_of(parsed.filter("vehicle_count > 0 AND avg_speed < 20"))
    assert plan.count("split(") == 1
