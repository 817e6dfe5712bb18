"""Tests for trip matrix estimation on synthetic networks with one junction per city."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from lanewise import schemas
from lanewise.analytics.trips import route_trips
from lanewise.ml.trip_balancing import LEGS_PER_BLOCK, TOLERANCE
from tests.building import make_df, make_reading, segment


def make_road_segment(
    origin: str, destination: str, report_id: str | None = None
) -> dict:
    start, end = ((50 + ord(city) / 10, 10.0) for city in (origin, destination))
    return segment(
        report_id or origin + destination, "", origin, start, end, city2=destination
    )


def estimate_and_verify_trips(
    spark, segments, observed_counts, seconds=600.0, **options
) -> dict[str, float]:
    """Return estimated trips by city pair, asserting that they reproduce every observed count."""
    overrides = {"avg_measured_time": seconds}
    readings = [
        make_reading(report_id, vehicle_count=n, **overrides)
        for report_id, n in observed_counts.items()
    ]
    readings += [
        make_reading(None),
        make_reading(next(iter(observed_counts)), measured_at=None),
    ]
    input_dfs = make_df(spark, schemas.READINGS_SCHEMA, readings), make_df(
        spark, schemas.SEGMENTS_SCHEMA, segments * 2
    )
    routes = route_trips(*input_dfs, **options).collect()
    for report_id, vehicle_count in observed_counts.items():
        estimated_count = sum(
            route.trips * route.crossings.count(report_id) for route in routes
        )
        assert vehicle_count is None or estimated_count == pytest.approx(
            vehicle_count, rel=TOLERANCE
        )
    assert all(route.residual <= TOLERANCE for route in routes)
    return {route.origin_city + route.destination_city: route.trips for route in routes}


def test_estimates_multi_hour_trips(spark):
    segments = [make_road_segment(*pair) for pair in ("AB", "BC", "CB", "BA")]
    trips = estimate_and_verify_trips(
        spark, segments, {"AB": 100, "BC": 60, "CB": 30, "BA": None}, seconds=30_000.0
    )
    assert 5 < trips["AC"] < 60


def test_crossing_without_count_adds_no_constraint(spark):
    trips = estimate_and_verify_trips(
        spark,
        [make_road_segment(*pair) for pair in ("AB", "BC", "CD")],
        {"AB": 100, "CD": 60},
    )
    assert trips.keys() == {"AB", "AC", "AD", "BD", "CD"} and min(trips.values()) > 5


def test_count_is_split_across_segments_with_duplicate_key(spark):
    trips = estimate_and_verify_trips(
        spark,
        [make_road_segment("A", "B", "twice"), make_road_segment("C", "F", "twice")],
        {"twice": 100},
    )
    assert trips == pytest.approx({"AB": 50, "CF": 50})


@pytest.mark.parametrize("legs_per_block", [LEGS_PER_BLOCK, 20])
def test_recovers_ground_truth_matrix_from_counts(spark, legs_per_block):
    cities, rng = "ABCDEF", np.random.default_rng(0)
    true_trips = {
        a + b: round(3000 * rng.uniform(0.85, 1.15) * 0.65 ** (ord(b) - ord(a)))
        for a, b in combinations(cities, 2)
    }
    observed_counts = {
        a + b: sum(n for (start, end), n in true_trips.items() if start <= a < end)
        for a, b in pairwise(cities)
    }
    trips = estimate_and_verify_trips(
        spark,
        [make_road_segment(*pair) for pair in observed_counts],
        observed_counts,
        legs_per_block=legs_per_block,
    )
    error, baseline_error = (
        sum(abs(estimate.get(pair, 0) - n) for pair, n in true_trips.items())
        for estimate in (trips, observed_counts)
    )
    assert error < 0.1 * baseline_error
