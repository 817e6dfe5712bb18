"""Tests for batch job idempotency, incremental loading and crash recovery."""

from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from lanewise import schemas
from lanewise.analytics import sensors
from lanewise.jobs import ledger
from lanewise.jobs.archive import store_daily_summary, store_distinct, store_enriched
from lanewise.jobs.loading import load_readings
from lanewise.jobs.refresh import refresh_statistics
from lanewise.jobs.upserts import load_register, merge_into_archive
from lanewise.jobs.validation import FatalInputError, validate
from lanewise.plans import catalogue
from lanewise.plans.definitions import load_sql_definition
from lanewise.sources.tables import Tables
from tests.building import (
    timestamp_at,
    make_df,
    make_segment_lines_df,
    make_reading,
    make_reading_lines_df,
    make_reading_line,
    segment,
    make_segment_line,
)
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of
from tests.crashing import killed_before_commit

# Incremental jobs, wrapped to share the signature (tables, input lines, output path).
INCREMENTAL_JOBS = {
    "load_reading_files": lambda tables, *args: load_readings(*args),
    "merge_files_into_archive": lambda tables, *args: merge_into_archive(
        tables.readings(), *args
    ),
    "load_segment_file": lambda tables, *args: load_register(tables.segments(), *args),
    "refresh_place_statistics": lambda tables, lines_df, output: refresh_statistics(
        tables.readings(), lines_df, tables.segments(), output
    ),
}


@pytest.mark.parametrize("name", list(product(INCREMENTAL_JOBS, range(1, 8))), ids=str)
def test_incremental_job_recovers_from_crash_in_each_batch(
    spark, name, awkward, tmp_path, saboteur, side_by_side
):
    def check(name: tuple[str, int]) -> None:
        job_name, fail_at_write = name
        tables = Tables(spark, awkward)
        output = f"{tmp_path}/{job_name}-{fail_at_write}"
        if job_name == "load_segment_file":
            lines_df = tables.segment_lines()
            in_first_batch = col("line_no") < 50
        else:
            lines_df = tables.reading_lines()
            in_first_batch = col("file_name") < "b"
        for batch_df in (lines_df.filter(in_first_batch), lines_df):
            run_job = partial(INCREMENTAL_JOBS[job_name], tables, batch_df, output)
            # Every run writes at least three times, so only later failure points may be missed.
            assert (
                saboteur.stops(run_job, output, fail_at_write, torn=True)
                or fail_at_write > 3
            )
            result_df = run_job()
        # Exclude the action column, since it depends on which batch a row arrived in.
        sql = f"SELECT COLUMNS(lambda c: c <> 'action') FROM ({load_sql_definition(catalogue()[job_name])})"
        assert_matches_sql(result_df.drop("action"), sql, awkward)

    side_by_side(check)


def test_each_line_is_loaded_or_quarantined_once(spark, awkward, output):
    lines_df = Tables(spark, awkward).reading_lines()
    load_readings(lines_df, output)
    key_columns = ["file_name", "line_no"]
    loaded_df = load_readings(lines_df, output).select(*key_columns)
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(*key_columns)
    assert_same_rows(loaded_df.union(quarantined_df), lines_df.select(*key_columns))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_land_readings", "readings"),
        ("replay_files_to_topic", "topic"),
        ("replayed_file_statistics", "topic"),
        ("replay_to_both_jobs", "scores"),
    ],
)
def test_retry_after_crash_does_not_duplicate_rows(spark, name, table, awkward, output):
    query = catalogue()[name]
    with killed_before_commit(f"/{table}"):
        query(spark, awkward, output)
    assert_matches_sql(
        query(spark, awkward, output), load_sql_definition(query), awkward
    )


def test_retry_after_crash_does_not_duplicate_rejects(spark, output):
    inputs = make_df(spark, schemas.READINGS_SCHEMA, []), make_reading_lines_df(
        spark, {"a.csv": ["cut"]}
    )
    with killed_before_commit("/quarantine"):
        merge_into_archive(*inputs, output)
    merge_into_archive(*inputs, output)
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


@pytest.mark.parametrize("name", ["load", "refresh"])
def test_handles_unchanged_appended_and_replaced_files(
    spark, name, output, monkeypatch, side_by_side
):
    monkeypatch.setattr(ledger, "LINES_PER_MARK", 2)
    original = [make_reading_line(vehicle_count=count) for count in (1, 2)]
    appended = [*original, make_reading_line(vehicle_count=4), "cut"]
    replaced = [make_reading_line(vehicle_count=8)]
    archive_df = make_df(spark, schemas.READINGS_SCHEMA, [])
    segments_df = make_df(spark, schemas.SEGMENTS_SCHEMA, [segment()])

    def check(name: str) -> None:
        for lines, expected_total in (
            (original, 3),
            (original, 3),
            (appended, 7),
            (replaced, 15),
            (appended, 15),
        ):
            lines_df = make_reading_lines_df(spark, {"a.csv": lines})
            if name == "load":
                total_df = load_readings(lines_df, f"{output}/load").agg(
                    F.sum("vehicle_count")
                )
            else:
                statistics_df = refresh_statistics(
                    archive_df, lines_df, segments_df, output
                )
                total_df = statistics_df.selectExpr("n * count_avg")
            assert total_df.first()[0] == pytest.approx(expected_total)
        if name == "load":
            assert spark.read.parquet(f"{output}/load/quarantine").count() == 1

    side_by_side(check)


def test_merge_reports_current_run_actions_and_preserves_earlier_rejects(spark, output):
    def merge_files(**files):
        lines_df = make_reading_lines_df(
            spark, {f"{name}.csv": lines for name, lines in files.items()}
        )
        merged_df = merge_into_archive(archive_df, lines_df, output)
        return merged_df.select("reading_id", "vehicle_count", "action")

    archive_df = make_df(
        spark,
        schemas.READINGS_SCHEMA,
        [make_reading(reading_id=i) for i in (1, 1, 2, None)],
    )
    first_merge_df = merge_files(
        a=[
            make_reading_line(reading_id=1, vehicle_count=4),
            make_reading_line(reading_id=3),
            "cut",
        ],
        b=[make_reading_line(reading_id=1, vehicle_count=5)],
    )
    unchanged_rows = [(2, 3, "kept"), (None, 3, "kept")]
    assert_same_rows(
        first_merge_df, [(1, 5, "replaced"), (3, 3, "inserted"), *unchanged_rows]
    )
    second_merge_df = merge_files(
        c=[make_reading_line(reading_id=3, vehicle_count=6), "off"]
    )
    assert_same_rows(
        second_merge_df, [(1, 5, "kept"), (3, 6, "replaced"), *unchanged_rows]
    )
    rejects_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "line_no", "reason"
    )
    assert_same_rows(rejects_df, [("a.csv", 3, "short"), ("c.csv", 2, "short")])


def test_metadata_load_is_idempotent(spark, output):
    segments_df = make_df(
        spark, schemas.SEGMENTS_SCHEMA, [segment("A", street=None), segment("B")]
    )
    lines_df = make_segment_lines_df(
        spark, [make_segment_line("A", street=""), make_segment_line("C")]
    )
    for action_a, action_c in (("updated", "inserted"), ("unchanged", "unchanged")):
        loaded_df = load_register(segments_df, lines_df, output).select(
            "report_id", "action"
        )
        assert_same_rows(loaded_df, [("A", action_a), ("B", "kept"), ("C", action_c)])


def test_refresh_reads_archive_only_once(spark, output):
    archive_df = make_df(spark, schemas.READINGS_SCHEMA, [make_reading()])
    segments_df = make_df(spark, schemas.SEGMENTS_SCHEMA, [segment(street=None)])
    files = {"a.csv": [make_reading_line()]}
    refresh_statistics(
        archive_df, make_reading_lines_df(spark, files), segments_df, output
    )
    unreadable_archive_df = archive_df.filter(
        raise_error("the archive was read again").isNull()
    )
    all_lines_df = make_reading_lines_df(
        spark, files | {"b.csv": [make_reading_line()] * 2}
    )
    refreshed_df = refresh_statistics(
        unreadable_archive_df, all_lines_df, segments_df, output
    )
    assert_same_rows(refreshed_df.select("name", "n", "n_new"), [("Ashby", 4, 3)])


def test_daily_summary_rerun_overwrites_only_requested_days(spark, output):
    def make_archive_df(*days: int):
        return make_df(
            spark,
            schemas.READINGS_SCHEMA,
            [make_reading(measured_at=timestamp_at(days=day)) for day in days],
        )

    dates = [timestamp_at(days=day).date() for day in range(3)]
    store_daily_summary(make_archive_df(0, 1, 2), output)
    summary_df = store_daily_summary(make_archive_df(0, 0, 1, 1), output, dates[1:])
    assert_same_rows(summary_df.select("day", "n"), [(dates[0], 1), (dates[1], 2)])


def test_deduplication_handles_odd_and_even_duplicate_counts(spark, output):
    counts_by_id = {
        -(2**63): 2,
        -1: 3,
        0: 1,
        1: 2,
        63: 2,
        64: 1,
        65: 3,
        128: 4,
        129: 1,
        2**63 - 1: 2,
    }
    rows = [
        make_reading(reading_id=key)
        for key, n in counts_by_id.items()
        for _ in range(n)
    ]
    distinct_df = store_distinct(make_df(spark, schemas.READINGS_SCHEMA, rows), output)
    assert_same_rows(distinct_df.select("reading_id", "n_copies"), counts_by_id.items())


def test_deduplication_shuffles_the_archive_once(spark, awkward):
    plan = plan_of(sensors.distinct_readings(Tables(spark, awkward).readings()))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)


def test_deduplication_distributes_skewed_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(sensors, "ROWS_PER_ID", 500)
    rows = [
        make_reading(reading_id=key, device_id=n % 3)
        for key in (1, None)
        for n in range(3000)
    ]
    rows.append(make_reading(reading_id=2))
    distinct_df = sensors.distinct_readings(
        make_df(spark, schemas.READINGS_SCHEMA, rows)
    )
    assert "Union" in plan_of(distinct_df)
    expected = [(1, 1000, 3), (None, 1000, None)] * 3 + [(2, 1, 1)]
    assert_same_rows(
        distinct_df.select("reading_id", "n_copies", "n_versions"), expected
    )


def test_enrichment_rerun_overwrites_table(spark, output):
    archive_df = make_df(spark, schemas.READINGS_SCHEMA, [make_reading()])
    for city in ("Ashby", "Birk"):
        segments_df = make_df(spark, schemas.SEGMENTS_SCHEMA, [segment(city=city)])
        enriched_df = store_enriched(archive_df, segments_df, output)
        assert_same_rows(enriched_df.select("city1", "in_box"), [(city, True)])


def test_strict_validation_fails_only_on_invalid_lines_with_matching_join_key(
    spark, output
):
    lines_df = make_reading_lines_df(
        spark, {"a.csv": [make_reading_line("A", avg_speed="fast")]}
    )
    nonfatal_rejects_df = validate(
        lines_df,
        make_segment_lines_df(spark, [make_segment_line("B")]),
        output,
        strict=True,
    )
    assert_same_rows(
        nonfatal_rejects_df.select("reason", "fatal"), [("bad_speed", False)]
    )
    with pytest.raises(FatalInputError):
        validate(
            lines_df,
            make_segment_lines_df(spark, [make_segment_line("A")]),
            output,
            strict=True,
        )
    assert spark.read.parquet(f"{output}/rejects").first().fatal
