"""Read text files as (`file_name`, `line_no`, `line`) rows with 1-based line numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    spark_partition_id,
    split,
    url_decode,
    xxhash64,
)

from lanewise import schemas
from lanewise.sources.tables import read_table

SMALL_FILE_BYTES = 16 * 1024 * 1024
# Estimated cost of opening a file, in bytes of text to parse, used to pack files into partitions.
OPEN_COST_BYTES = 32 * 1024


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a directory of reading files or an equivalent `.parquet` table."""
    if _is_parquet_path(path):
        return read_table(spark, path, schemas.READING_LINES_SCHEMA)
    return read_text_lines(spark, path)


def read_segment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the segment metadata file or an equivalent `.parquet` table."""
    if _is_parquet_path(path):
        return read_table(spark, path, schemas.SEGMENT_LINES_SCHEMA)
    return read_text_lines(spark, path).drop("file_name")


def filter_csv_files(lines: DataFrame) -> DataFrame:
    """Keep lines from `.csv` files, excluding backups and other unrelated files."""
    return lines.filter(col("file_name").endswith(".csv"))


def read_text_lines(
    spark: SparkSession, path: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read and number the lines of a file, directory or glob.

    Small files are read whole, so numbering needs no extra pass. Large files are read in parallel
    splits, with a separate counting pass to find each split's first line number.
    """
    is_small = col("_metadata.file_size") <= small_file_bytes
    small_file_lines = _lines_of_whole_files(
        _read_whole_files(spark, path).filter(is_small)
    )
    return _lines_of_splits(spark.read.text(path).filter(~is_small)).unionByName(
        small_file_lines
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with the number of tasks driven by data size.

    Spark's default open cost of 4 MB creates a task for every 32 files, however small they are.
    A scan uses its own session's config, so override it in a clone to leave the caller's unchanged.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.files.openCostInBytes", str(OPEN_COST_BYTES))
    return DataFrame(
        cloned_session.read().option("wholetext", "true").text(path), spark
    )


def _lines_of_whole_files(text_df: DataFrame) -> DataFrame:
    text = replace(replace("value", lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    # Strip the byte order mark and the trailing newline to match Spark's line reader.
    body = regexp_replace(regexp_replace(text, r"\A\x{FEFF}", ""), r"\n\z", "")
    lines = (
        text_df.filter(col("value") != "")
        .select(_file_name(), "value")
        .select(
            "file_name", posexplode(split(body, "\n", -1)).alias("position", "line")
        )
    )
    line_no = col("position").cast("bigint") + 1
    return lines.select("file_name", line_no.alias("line_no"), "line")


def _lines_of_splits(text_df: DataFrame) -> DataFrame:
    split_keys = ["path", "split_start", "split_length", "task"]
    lines = text_df.select(
        _file_name(),
        col("value").alias("line"),
        xxhash64("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_length"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("row_id"),
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = coalesce(F.sum("n").over(preceding_splits), lit(0)) + 1
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n"), F.min("row_id").alias("first_row_id"))
        .select(*split_keys, (first_line_no - col("first_row_id")).alias("shift"))
    )
    # Split size depends on the cluster's core count, which can change between the two passes.
    split_error = raise_error(
        "files were split in two ways; set spark.sql.files.minPartitionNum"
    )
    line_no = col("row_id") + coalesce("shift", split_error)
    return lines.join(offsets, split_keys, "left").select(
        "file_name", line_no.alias("line_no"), "line"
    )


def _file_name() -> Column:
    # The name is percent-encoded, but plus signs are literal, so escape them before decoding.
    encoded = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
