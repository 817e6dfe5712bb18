"""Test exports, segment register repairs and planning metrics against plain Python."""

import math
import random
from collections import defaultdict
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from lanewise import files, schemas
from lanewise.analytics.detours import closure_detours
from lanewise.analytics.journeys import street_journey_times
from lanewise.analytics.junctions import snap_endpoints
from lanewise.jobs.export import export_archive
from lanewise.ml.daily_traffic import average_daily_traffic
from lanewise.sources.tables import Tables
from tests.building import timestamp_at, make_df, make_reading, segment
from tests.comparing import assert_same_rows, connect_duckdb, plan_of


def make_road_segment(key: str, start: int, end: int, street: str = "Elm Road") -> dict:
    return segment(key, street, start=(float(start), 10.0), end=(float(end), 10.0))


def test_export_overwrites_previous_output_and_round_trips(
    spark, awkward, output, many_partitions
):
    export_archive(
        make_df(spark, schemas.READINGS_SCHEMA, [make_reading("stale")]), output
    )
    edge_cases = [
        make_reading("a,b"),
        make_reading(status="two\nlines"),
        make_reading("../é", avg_speed=1e-300),
    ]
    archive = (
        Tables(spark, awkward)
        .readings()
        .union(make_df(spark, schemas.READINGS_SCHEMA, edge_cases))
    )
    lines = sorted(export_archive(archive, output).collect(), key=lambda line: line[:2])

    expected = [
        row.asDict()
        | {"status": row.status or ""}
        | {"measured_at": row.measured_at and row.measured_at.replace(microsecond=0)}
        for row in archive.collect()
        if None
        not in (row.report_id, row.avg_measured_time, row.avg_speed, row.vehicle_count)
        and not set(",\r\n") & set(row.report_id + (row.status or ""))
    ]
    assert_same_rows([line[2:] for line in lines], [row.values() for row in expected])
    assert spark.read.parquet(f"{output}/quarantine").count() == archive.count() - len(
        lines
    )
    lines_by_key = groupby(lines, lambda line: line.report_id)
    timestamp_groups = [
        [line.measured_at for line in group] for _, group in lines_by_key
    ]
    assert len(timestamp_groups) == len({line.report_id for line in lines})
    assert all(
        times == sorted(times, key=lambda t: (t is None, t or 0))
        for times in timestamp_groups
    )
    file_names = {path.name for path in Path(output, "readings").glob("[!._]*")}
    assert file_names == {line.file_name for line in lines} and len(file_names) > len(
        timestamp_groups
    )


def test_export_tasks_write_files_in_place(spark, output, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(
        files, "flatten", lambda *_: pytest.fail("files were moved one by one")
    )
    archive = [
        make_reading(str(n % 20), reading_id=n, measured_at=timestamp_at(n))
        for n in range(200)
    ]
    export_archive(make_df(spark, schemas.READINGS_SCHEMA, archive[:1]), output)
    # Simulate a partial file left by a task that was killed mid-line.
    Path(output, "readings", "_draft-0").write_text("OK,60")

    lines = export_archive(
        make_df(spark, schemas.READINGS_SCHEMA, archive[::-1]), output
    ).collect()
    numbered_lines = [(line.report_id, line.line_no, line.reading_id) for line in lines]
    assert_same_rows(
        numbered_lines, [(str(n % 20), n // 20 + 1, n) for n in range(200)]
    )
    file_names = {path.name for path in Path(output, "readings").glob("[!.]*")}
    assert (
        file_names == {"_SUCCESS", *(line.file_name for line in lines)}
        and len(file_names) == 21
    )


def test_export_to_hadoop_filesystem_matches_local_export(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.exports.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    rows = [
        make_reading(key, measured_at=timestamp_at(-n))
        for key in ("a", "A", "")
        for n in range(5)
    ]
    archive = make_df(spark, schemas.READINGS_SCHEMA, rows)
    remote_rows = export_archive(archive, "viewfs://exports/store/remote").collect()
    assert len(remote_rows) == len(rows)
    assert_same_rows(remote_rows, export_archive(archive, f"{tmp_path}/mounted 50%"))


def haversine_metres(a: tuple, b: tuple) -> float:
    (lat1, lng1), (lat2, lng2) = np.radians([a, b])
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term))
    )


def test_snap_endpoints_handles_chains_dense_clusters_pole_and_antimeridian(spark):
    uniform = random.Random(0).uniform
    points = [(56 + uniform(0, 0.008), 10 + uniform(0, 0.012)) for _ in range(300)]
    points += [
        (57 + uniform(0, 0.0001) + 0.00051 * (n % 2), 10 + uniform(0, 0.0001))
        for n in range(80)
    ]
    points += [(10 + 0.0004 * n, 20.0) for n in range(150)]
    points += [(90.0, 0.0), (89.9999, 170.0), (0.0, 180.0), (0.0, -179.9999)]
    rows = [
        segment(str(n), start=point, end=points[n // 3])
        for n, point in enumerate(points)
    ]
    junctions = {point: {point} for point in points}
    for a, b in combinations(points, 2):
        if b not in junctions[a] and haversine_metres(a, b) <= 50:
            merged = junctions[a] | junctions[b]
            junctions |= dict.fromkeys(merged, merged)
    keys_by_point = defaultdict(set)
    for n, point in enumerate(points):
        keys_by_point[point].add(n)
        keys_by_point[points[n // 3]].add(n)
    snap_targets = {
        p: min(junctions[p], key=lambda q: (-len(keys_by_point[q]), q)) for p in points
    }

    invalid_segment = segment("stay", start=(91.0, 0.0), end=(None, math.nan))
    expected = [(*invalid_segment.values(), 0)] * 2
    for n, endpoints in enumerate(
        (point, points[n // 3]) for n, point in enumerate(points)
    ):
        snapped = segment(
            str(n), start=snap_targets[endpoints[0]], end=snap_targets[endpoints[1]]
        )
        expected.append(
            (
                *snapped.values(),
                sum(snap_targets[endpoint] != endpoint for endpoint in endpoints),
            )
        )
    repaired = snap_endpoints(
        make_df(
            spark, schemas.SEGMENTS_SCHEMA, [*rows, invalid_segment, invalid_segment]
        )
    )
    assert_same_rows(repaired, expected)
    assert snap_endpoints(repaired.drop("n_moved")).filter("n_moved > 0").isEmpty()


def test_journey_time_uses_arrival_slot_of_each_segment(spark):
    register = [
        make_road_segment("a", 1, 2),
        make_road_segment("b", 2, 3),
        make_road_segment("back", 2, 1),
        make_road_segment("side", 2, 9, "Oak Way"),
    ]
    register += [make_road_segment("left", 3, 4), make_road_segment("right", 3, 5)]
    register += [
        make_road_segment("r2", 20, 21),
        make_road_segment("r1", 21, 22),
        make_road_segment("r3", 22, 20),
    ]
    register += [
        make_road_segment("timed", 30, 31),
        make_road_segment("untimed", 31, 32),
    ]
    travel_times = {
        "a": [299.2, 10, 1e300, 10],
        "b": [7, 500, 9],
        "r1": [1],
        "r2": [2],
        "r3": [3],
    }
    archive = [
        make_reading(
            key, measured_at=timestamp_at(5 * slot), avg_measured_time=float(seconds)
        )
        for key, series in (
            travel_times | dict.fromkeys(("left", "side", "timed"), [1])
        ).items()
        for slot, seconds in enumerate(series)
    ]
    inputs = make_df(spark, schemas.READINGS_SCHEMA, archive), make_df(
        spark, schemas.SEGMENTS_SCHEMA, register * 2
    )
    expected = [
        ("a", "b", 2, timestamp_at(0), 800.0),
        ("a", "b", 2, timestamp_at(5), 510.0),
    ]
    expected.append(("r1", "r2", 3, timestamp_at(0), 6.0))
    assert_same_rows(street_journey_times(*inputs), expected)


@pytest.mark.parametrize("edges_per_block", [25, 1000])
def test_detours_are_shortest_paths_excluding_closed_segment(spark, edges_per_block):
    rng = random.Random(4)
    edges = {(str(rng.randrange(65)), *rng.choices(range(28), k=2)) for _ in range(85)}
    costs = {str(key): rng.uniform(1, 99) for key in range(58)}

    def compute_detour_cost(closed_key: str, start: int, goal: int) -> float | None:
        min_costs = {start: 0.0}
        for key, src, dst in [
            edge for edge in edges if edge[0] in costs and edge[0] != closed_key
        ] * 28:
            if src in min_costs:
                min_costs[dst] = min(
                    min_costs.get(dst, math.inf), min_costs[src] + costs[key]
                )
        return min_costs.get(goal)

    archive = [
        make_reading(key, avg_measured_time=seconds) for key, seconds in costs.items()
    ]
    register = make_df(
        spark, schemas.SEGMENTS_SCHEMA, [make_road_segment(*edge) for edge in edges] * 2
    )
    detours = closure_detours(
        make_df(spark, schemas.READINGS_SCHEMA, archive), register, edges_per_block
    )
    expected = [
        (k, float(a), float(b), costs.get(k), compute_detour_cost(k, a, b))
        for k, a, b in edges
    ]
    assert_same_rows(detours.drop("lng1", "lng2"), expected)


def test_detour_search_never_broadcasts_road_network(spark, monkeypatch):
    edges = {f"{a}-{b}": (a, b) for a in range(4) for b in ((a + 1) % 4, (a - 1) % 4)}
    archive = make_df(
        spark, schemas.READINGS_SCHEMA, [make_reading(key) for key in edges]
    )
    register = make_df(
        spark,
        schemas.SEGMENTS_SCHEMA,
        [make_road_segment(key, *endpoints) for key, endpoints in edges.items()],
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    detours = closure_detours(archive, register, edges_per_block=4)
    assert [row.detour_seconds for row in detours.collect()] == [180.0] * len(edges)
    assert plans and not any("Broadcast" in plan for plan in [*plans, plan_of(detours)])


def test_night_only_counts_are_scaled_by_segments_with_day_and_night_counts(spark):
    counts = [
        ("both", 3, 2),
        ("both", 8, 18),
        ("night", 3, 1),
        ("night", 3, 5),
        ("empty", 8, 0),
    ]
    archive = [
        make_reading(key, measured_at=timestamp_at(hours=hour), vehicle_count=n)
        for key, hour, n in counts
    ]
    traffic = average_daily_traffic(
        make_df(spark, schemas.READINGS_SCHEMA, archive * 2)
    ).collect()
    assert {row[:3] for row in traffic} == {
        ("both", 2, 10.0),
        ("night", 1, 3.0),
        ("empty", 1, 0.0),
    }
    daily_vehicles = {row.report_id: row.daily_vehicles for row in traffic}
    assert daily_vehicles == pytest.approx(
        {"both": 288 * 10, "night": 288 * 15, "empty": 0}
    )


def test_daily_traffic_matches_iterative_proportional_fitting(spark, data_root):
    with connect_duckdb(f"{data_root}/sf0.01") as connection:
        cells = connection.sql("""
            SELECT
                report_id, dayofweek(slot) * 24 + hour(slot) AS hour,
                count(*) AS n, sum(seen) AS seen
            FROM (
                SELECT report_id, time_bucket(INTERVAL 5 MINUTE, measured_at), avg(vehicle_count)
                FROM readings
                WHERE report_id IS NOT NULL AND measured_at IS NOT NULL AND vehicle_count >= 0
                GROUP BY ALL
            ) AS slots(report_id, slot, seen)
            GROUP BY ALL
            """).df()
    (key_codes, keys), (hour_codes, hours) = (
        cells.report_id.factorize(),
        cells.hour.factorize(),
    )
    n_slots = cells.n.to_numpy()
    observed = cells.seen.to_numpy()
    factors = np.ones(len(hours))
    for _ in range(5000):
        levels = np.bincount(key_codes, observed) / np.bincount(
            key_codes, n_slots * factors[hour_codes]
        )
        factors = np.bincount(hour_codes, observed) / np.bincount(
            hour_codes, n_slots * levels[key_codes]
        )
    traffic = average_daily_traffic(Tables(spark, f"{data_root}/sf0.01").readings())
    expected = dict(zip(keys, 288 * levels * factors.mean()))
    assert dict(
        traffic.select("report_id", "daily_vehicles").collect()
    ) == pytest.approx(expected)
