from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from lanewise.sinks.partitioning import by_column, by_hash
from lanewise.sinks.table import OutputFolderError, Table
from tests.building import make_df
from tests.comparing import assert_same_rows

TOTALS_SCHEMA = {"part": "bigint", "key": "string", "n": "bigint"}


@pytest.fixture
def table(spark, output) -> Table:
    return Table(spark, f"{output}/totals", TOTALS_SCHEMA, by_column("part"))


def add(table: Table, rows: list[tuple], step: int) -> None:
    totals_df = make_df(table.spark, TOTALS_SCHEMA, rows)
    table.accumulate(totals_df, ["part", "key"], [F.sum("n").alias("n")], step)


def list_data_files(table: Table, partition: int) -> set[Path]:
    return set(Path(table.path, f"part={partition}").glob("*.parquet"))


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == list(TOTALS_SCHEMA.items())
    assert table.read().collect() == []
    assert not table.is_filled()


@pytest.mark.parametrize("file_name", ["notes.txt", ".hidden"])
def test_overwrite_rejects_and_preserves_folder_with_unrelated_files(
    spark, table, file_name
):
    unrelated_file = Path(table.path, file_name)
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(OutputFolderError):
        table.overwrite(make_df(spark, TOTALS_SCHEMA, [(0, "a", 1)]))
    assert unrelated_file.read_text() == "keep"


def test_create_rejects_mismatched_partitioning(spark, table):
    table.create()
    with pytest.raises(OutputFolderError):
        Table(spark, table.path, TOTALS_SCHEMA, by_hash("key", 2)).create()


def test_failed_overwrite_preserves_existing_rows(spark, table):
    original_df = make_df(spark, TOTALS_SCHEMA, [(0, "a", 1)])
    table.overwrite(original_df)
    with pytest.raises(Exception, match="on purpose"):
        table.overwrite(original_df.filter(raise_error("on purpose").isNull()))
    assert_same_rows(table.read(), original_df)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.overwrite(
        make_df(
            spark, TOTALS_SCHEMA, [(0, "a", 1), (1, "b", 1), (1, "b", 2), (1, "c", 1)]
        )
    )
    files_before = list_data_files(table, 0)
    table.upsert(make_df(spark, TOTALS_SCHEMA, [(1, "b", 9), (-2, "d", 9)]), ["key"])
    assert_same_rows(
        table.read(), [(0, "a", 1), (1, "b", 9), (1, "c", 1), (-2, "d", 9)]
    )
    assert list_data_files(table, 0) == files_before
    assert table.partitions() == [-2, 0, 1]


def test_rewrite_can_move_last_row_out_of_partition(spark, table):
    table.overwrite(make_df(spark, TOTALS_SCHEMA, [(0, "a", 1)]))
    table.rewrite([0], lambda df: df.withColumn("part", lit(5)))
    assert_same_rows(table.read(), [(5, "a", 1)])


def test_append_new_deduplicates_with_null_safe_equality(spark, table):
    table.append_new(
        make_df(spark, TOTALS_SCHEMA, [(0, None, 1), (0, None, 1), (0, "", None)])
    )
    table.append_new(
        make_df(spark, TOTALS_SCHEMA, [(0, None, 1), (0, "", None), (1, "a", 1)])
    )
    assert_same_rows(table.read(), [(0, None, 1), (0, "", None), (1, "a", 1)])


@pytest.mark.parametrize("torn", [False, True])
@pytest.mark.parametrize("at_write", range(1, 5))
def test_accumulate_is_idempotent_after_failure_at_any_write(
    table, output, saboteur, at_write, torn
):
    batches = [[(0, "a", 1), (1, "b", 1)], [(0, "a", 10), (2, "c", 10)]]
    for step, rows in enumerate(batches):
        assert saboteur.stops(partial(add, table, rows, step), output, at_write, torn)
        add(table, rows, step)
    assert_same_rows(table.read(), [(0, "a", 11), (1, "b", 1), (2, "c", 10)])


def test_retried_step_targeting_different_partitions_preserves_their_rows(table):
    """A retried micro-batch may read a newer segment table and so map to different places."""
    add(table, [(0, "a", 1), (1, "b", 1)], step=0)
    add(table, [(0, "a", 10)], step=1)
    add(table, [(1, "b", 10)], step=1)
    assert_same_rows(table.read(), [(0, "a", 11), (1, "b", 1)])
