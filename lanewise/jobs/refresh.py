"""Incrementally update street and city statistics from new files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanewise.analytics.statistics import place_summaries, segment_summaries
from lanewise.concurrency import run_concurrently
from lanewise.jobs.ledger import DELIVERY, FileLedger, compute_page_checksums
from lanewise.operators.summaries import (
    REPORT_CONVENTION,
    SUMMARY_SCHEMA,
    ReportingConvention,
    finalize_statistics,
    merge_summaries,
)
from lanewise.sinks.partitioning import by_hash
from lanewise.sinks.table import Table
from lanewise.sources.formats import MEASURED_READING_FORMAT, parse_lines, filter_valid

PLACE_SUMMARIES = {
    "scope": "string",
    "name": "string",
    **SUMMARY_SCHEMA,
    "n_new": "bigint",
    **DELIVERY,
}
BUCKETS = 4


def refresh_statistics(
    archive: DataFrame,
    reading_lines: DataFrame,
    segments: DataFrame,
    output: str,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Merge new lines into the `summaries` table and return the updated statistics.

    Only the first run reads the archive. `n_new` counts the readings added from files since then.

    A delivery is recorded in the ledger before it is merged, and the summaries store the number of
    the last merged delivery. A delivery that was recorded but not merged is retried.
    """
    spark = archive.sparkSession
    table = Table(
        spark, f"{output}/summaries", PLACE_SUMMARIES, by_hash("name", BUCKETS)
    )
    table.recover()
    last_delivery = (
        table.read().agg(F.max("delivery")).first()[0] if table.is_filled() else None
    )
    delivery = (last_delivery or 0) + 1
    ledger = FileLedger(spark, output)
    new_lines = ledger.unseen(reading_lines, delivery)

    def bootstrap_summaries() -> None:
        if not table.is_filled():
            table.overwrite(_summarize_delivery(archive, segments, delivery=0))

    run_concurrently(
        spark,
        bootstrap_summaries,
        lambda: ledger.record(compute_page_checksums(reading_lines), delivery),
    )
    new_summaries = _summarize_delivery(
        filter_valid(parse_lines(new_lines, MEASURED_READING_FORMAT)),
        segments,
        delivery,
    )
    progress_aggs = (F.sum("n_new").alias("n_new"), F.max("delivery").alias("delivery"))
    table.accumulate(
        new_summaries, ["scope", "name"], [*merge_summaries(), *progress_aggs]
    )
    return table.read().select(
        "scope", "name", "n", "n_new", *finalize_statistics(convention)
    )


def _summarize_delivery(
    readings: DataFrame, segments: DataFrame, delivery: int
) -> DataFrame:
    return place_summaries(segment_summaries(readings), segments).withColumns(
        {"n_new": col("n") if delivery else lit(0), "delivery": lit(delivery)}
    )
