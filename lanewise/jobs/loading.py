"""Incrementally load raw reading files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.concurrency import run_concurrently
from lanewise.jobs.ledger import DELIVERY, FileLedger, compute_page_checksums
from lanewise.schemas import READINGS_SCHEMA
from lanewise.sinks.partitioning import by_column
from lanewise.sinks.quarantine import REJECTED_LINES_SCHEMA, tag_reading_lines
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    COUNTED_READING_FORMAT,
    FULL_READING_FORMAT,
    parse_lines,
    filter_rejected,
    filter_valid,
)

LOADED_READINGS = {"file_name": "string", "line_no": "bigint", **READINGS_SCHEMA}


def load_readings(reading_lines: DataFrame, output: str) -> DataFrame:
    """Load new lines into the `readings` and `quarantine` tables, and return `readings`.

    Each line goes to exactly one table. A redelivered file contributes only its appended lines,
    while a different file that reuses a name is loaded in full. The ledger is written last, so the
    next run retries an interrupted delivery and overwrites its partial output.
    """
    spark = reading_lines.sparkSession
    by_delivery = by_column("delivery")
    readings = Table(
        spark, f"{output}/readings", {**LOADED_READINGS, **DELIVERY}, by_delivery
    )
    quarantine = Table(
        spark,
        f"{output}/quarantine",
        {**REJECTED_LINES_SCHEMA, **DELIVERY},
        by_delivery,
    )
    ledger = FileLedger(spark, output)

    delivery = ledger.last_delivery() + 1
    new_lines = ledger.unseen(reading_lines, delivery)
    valid_readings = filter_valid(parse_lines(new_lines, FULL_READING_FORMAT))
    # Rescanning for the few rejected lines is cheaper than caching the whole delivery.
    rejected_lines = tag_reading_lines(
        filter_rejected(parse_lines(new_lines, COUNTED_READING_FORMAT))
    )
    run_concurrently(
        spark,
        lambda: readings.replace_partition(delivery, valid_readings),
        lambda: quarantine.replace_partition(delivery, rejected_lines),
    )
    ledger.record(compute_page_checksums(reading_lines), delivery)
    return readings.read().drop("delivery")
