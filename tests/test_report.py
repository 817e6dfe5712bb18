"""Test the batch report on a small synthetic input against hand-computed results."""

from math import nan

import pytest

from lanewise.functions.geo import BoundingBox
from lanewise.jobs.report import run_report
from lanewise.operators.summaries import UNCAPPED_CONVENTION
from lanewise.sinks.quarantine import line_quarantine
from tests.building import (
    make_segment_lines_df,
    make_reading_lines_df,
    make_reading_line,
    make_segment_line,
)
from tests.comparing import assert_same_rows

DISTANT_ENDPOINTS = {"start": (55.5, 9.5), "end": (55.6, 9.6)}
SEGMENTS = [
    make_segment_line("INSIDE", "Twice", "Ashby"),
    make_segment_line("INSIDE", "Twice", "Ashby"),
    make_segment_line("ONEDGE", "Slow", "Birk", start=(56.0, 10.5)),
    make_segment_line("ONEEND", "Spoilt", "Birk", end=(57.5, 10.5), city2="Ashby"),
    make_segment_line("", "", "", **DISTANT_ENDPOINTS),
    make_segment_line("SILENT", "Unheard", "Nowhere"),
    "CUTOFF,Elm Road",
]
READINGS = [
    make_reading_line("INSIDE", avg_measured_time=10, avg_speed=30, vehicle_count=0),
    make_reading_line("INSIDE", avg_measured_time=20, avg_speed=50, vehicle_count=2.5),
    make_reading_line("ONEDGE", avg_measured_time=600, avg_speed=-1),
    make_reading_line("ONEDGE", avg_measured_time=700, avg_speed=-3),
    make_reading_line("ONEEND", avg_measured_time="nan", avg_speed="nan"),
    make_reading_line("ONEEND", avg_measured_time="nan"),
    make_reading_line(""),
    make_reading_line("inside"),
    make_reading_line("INSIDE", avg_speed="fast"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return make_reading_lines_df(spark, {"a.csv": READINGS}), make_segment_lines_df(
        spark, SEGMENTS
    )


def test_report_aggregates_readings_and_quarantines_invalid_lines(
    spark, inputs, output
):
    duplicated_stats = (4, 15.0, 10.0, 20.0, 40.0, 30.0, 50.0, 1.25, 0.0, 2.5)
    clamped_stats = (2, 650.0, 500.0, 700.0, -2.0, -3.0, 0.0, 3.0, 3.0, 3.0)
    default_stats = (1, 60.0, 60.0, 60.0, 50.0, 50.0, 50.0, 3.0, 3.0, 3.0)
    expected = [
        ("box", "", *duplicated_stats),
        ("street", "Twice", *duplicated_stats),
        ("city", "Ashby", *duplicated_stats),
        ("street", "Slow", *clamped_stats),
        ("city", "Birk", *clamped_stats),
        ("street", "Spoilt", 2, nan, 500.0, 0.0, nan, 50.0, 50.0, 3.0, 3.0, 3.0),
        ("street", "", *default_stats),
        ("city", "", *default_stats),
    ]
    assert_same_rows(run_report(*inputs, output), expected)
    rejects = [
        ("readings", "a.csv", 9, READINGS[-1], "bad_speed"),
        ("segments", "", 7, SEGMENTS[-1], "short"),
    ]
    assert_same_rows(line_quarantine(spark, output).read(), rejects)


def test_empty_bounding_box_still_produces_row(inputs, output):
    box_stats = run_report(*inputs, output, BoundingBox(0, 1, 0, 1)).filter(
        "scope = 'box'"
    )
    assert_same_rows(box_stats, [("box", "", 0, *(None, 500.0, 0.0) * 3)])


def test_uncapped_convention_does_not_clamp_min_or_max(inputs, output):
    street_stats = (
        run_report(*inputs, output, convention=UNCAPPED_CONVENTION)
        .filter("name = 'Slow'")
        .first()
    )
    assert (street_stats.time_min, street_stats.speed_max) == (600, -1)
