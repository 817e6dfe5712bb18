"""Tests for merge task sizing and for consistent results regardless of partitioning."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from lanewise import schemas
from lanewise.jobs import upserts
from lanewise.operators import skew
from lanewise.plans.definitions import load_sql_definition
from lanewise.plans.ingest import merge_files_into_archive
from tests.building import (
    make_df,
    make_reading,
    make_reading_lines_df,
    make_reading_line,
)
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the DataFrames written as Parquet during a test, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return dfs_by_path


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_sorts_after_shuffle_and_scales_partition_count_with_input_size(
    spark, output, written, monkeypatch, tasks_per_core
):
    lines_df = make_reading_lines_df(
        spark, {"a.csv": [make_reading_line(reading_id=n) for n in range(500)]}
    )
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    bytes_per_task = skew.estimated_bytes(lines_df) // n_tasks
    monkeypatch.setattr(upserts, "LINE_BYTES_PER_TASK", bytes_per_task, raising=False)
    upserts.merge_into_archive(
        make_df(spark, schemas.READINGS_SCHEMA, []), lines_df, output
    )

    (plan,) = (plan for plan in map(plan_of, written.values()) if "max_by" in plan)
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", plan) == ["Exchange", "Sort"]
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= n_tasks


def test_archive_write_uses_concurrent_writers_without_changing_session_config(
    spark, output, written
):
    ids = [None, None, *(n % 20 * upserts.ARCHIVE_ID_SPAN + n // 20 for n in range(60))]
    archive_df = make_df(
        spark, schemas.READINGS_SCHEMA, [make_reading(reading_id=n) for n in ids]
    )
    lines_df = make_reading_lines_df(
        spark, {"a.csv": [make_reading_line(reading_id=1)]}
    )
    original_conf = spark.conf.getAll
    for _ in range(2):
        merged_df = upserts.merge_into_archive(archive_df, lines_df, output)
        expected = [(n, "replaced" if n == 1 else "kept") for n in ids]
        assert_same_rows(merged_df.select("reading_id", "action"), expected)
        writer_session = written.pop(f"{output}/archive").sparkSession
        assert (
            int(writer_session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
        )
        assert merged_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_keeps_last_valid_line_for_skewed_id_across_partitions(
    spark, output, written, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 500, raising=False)
    versions = [make_reading_line(reading_id=7, vehicle_count=n) for n in range(2000)]
    # Synthetic malformed lines. The final one has the skewed ID and is last in the input.
    malformed_lines = [
        "",
        "cut",
        make_reading_line(reading_id=None),
        make_reading_line(reading_id=7, avg_speed="?"),
    ]
    files = {
        "b.csv": [*versions, *malformed_lines],
        "a.csv": [*versions[::-1], make_reading_line(reading_id=8)],
    }
    archive_df = make_df(
        spark,
        schemas.READINGS_SCHEMA,
        [make_reading(reading_id=n) for n in (7, 7, 9, 9, None)],
    )
    merged_df = upserts.merge_into_archive(
        archive_df, make_reading_lines_df(spark, files), output
    )

    unchanged_rows = [(n, 3, "kept") for n in (9, 9, None)]
    result_df = merged_df.select("reading_id", "vehicle_count", "action")
    assert_same_rows(
        result_df, [(7, 1999, "replaced"), (8, 3, "inserted"), *unchanged_rows]
    )
    rejects_df = spark.read.parquet(f"{output}/quarantine").select("line_no", "line")
    assert_same_rows(rejects_df, enumerate(malformed_lines, 2001))
    latest_per_task_df = spark.read.parquet(next(iter(written))).filter(
        "reading_id = 7 AND reason IS NULL"
    )
    assert latest_per_task_df.count() == spark.sparkContext.defaultParallelism


def test_edge_case_and_empty_tables_match_sql_with_zero_skew_threshold(
    spark, awkward, empty, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 0, raising=False)
    for data_dir in (awkward, empty):
        merged_df = merge_files_into_archive(spark, data_dir)
        assert_matches_sql(
            merged_df, load_sql_definition(merge_files_into_archive), data_dir
        )
