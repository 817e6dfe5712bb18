"""Export the archive as reading files so that file-based jobs can run on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    regexp_replace,
    replace,
    substring,
    when,
    xxhash64,
)

from lanewise.concurrency import run_concurrently
from lanewise.operators.summaries import MEASURES
from lanewise.schemas import READINGS_SCHEMA
from lanewise.sinks.table import Table
from lanewise.sinks.text_files import overwrite_text_files
from lanewise.sources.formats import (
    READING_FIELDS,
    FULL_READING_FORMAT,
    parse_lines,
    filter_rejected,
    filter_valid,
)
from lanewise.sources.text import read_text_lines


def export_archive(readings: DataFrame, output: str) -> DataFrame:
    """Overwrite the `readings` folder with `.csv` files and return the rows read back from them.

    Each file contains one segment. A high-volume segment spans several files, whose name order is
    chronological. Readings that cannot be serialised as a line go to the `quarantine` table.
    """
    spark = readings.sparkSession
    export_table = Table(spark, f"{output}/readings", {"value": "string"})
    quarantine = Table(
        spark, f"{output}/quarantine", {**READINGS_SCHEMA, "reason": "string"}
    )
    validated = readings.withColumn("reason", _export_rejection_reason())
    run_concurrently(
        spark,
        lambda: _write_files(filter_valid(validated), export_table),
        lambda: quarantine.overwrite(filter_rejected(validated)),
    )
    lines = parse_lines(read_text_lines(spark, export_table.path), FULL_READING_FORMAT)
    return lines.select("file_name", "line_no", *READINGS_SCHEMA)


def _export_rejection_reason() -> Column:
    has_null_measure = expr(
        " OR ".join(f"{name} IS NULL" for name in MEASURES.values())
    )
    return (
        when(col("report_id").isNull(), "no_key")
        .when(has_null_measure, "no_measure")
        .when(
            concat_ws("", "report_id", "status").rlike(r"[,\r\n]"), "separator_in_text"
        )
    )


def _write_files(readings: DataFrame, export_table: Table) -> None:
    """Range-partition the readings in one shuffle and write one file per segment per task."""
    # Keys may differ only in case or contain any character, so a hash keeps file names unique.
    sanitised_id = regexp_replace(substring("report_id", 1, 16), r"\W", "-")
    stem = concat_ws("_", lit("link"), sanitised_id, md5("report_id"))
    iso_timestamp = replace(
        col("measured_at").cast("string").substr(1, 19), lit(" "), lit("T")
    )
    fields = {name: col(name).cast("string") for name in READING_FIELDS} | {
        "measured_at": iso_timestamp
    }
    line = array_join(array(*fields.values()), ",", "").alias("value")
    time_order = col("measured_at").asc_nulls_last()
    # The hash limits skew: rows with the same segment and timestamp (e.g. null) can span partitions.
    partitioned = readings.repartitionByRange(
        "report_id", time_order, xxhash64(*READINGS_SCHEMA)
    )
    lines = partitioned.select("report_id", "measured_at", line)
    export_table.create()
    overwrite_text_files(
        lines, export_table.path, "report_id", [time_order, "value"], stem, ".csv"
    )
