"""Track which lines of each reading file an incremental job has ingested.

Files are named after their segment, so names are reused and files must be identified by content.
The ledger stores a checksum (the `mark` column) for each page, a fixed-size range of line numbers.
If a prefix of a page matches a stored checksum, only the lines appended after that prefix are new.
Otherwise the page has been replaced, and all of its lines are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    collect_set,
    expr,
    when,
    xxhash64,
)

from lanewise.sinks.partitioning import by_column
from lanewise.sinks.table import Table

DELIVERY = {"delivery": "bigint"}
# Split files into pages so that a large file is not compared in a single task.
LINES_PER_MARK = 10_000

_PAGE_KEY = ["file_name", "marked_page"]
_CHECKSUM_SCHEMA = {
    "file_name": "string",
    "marked_page": "bigint",
    "mark": "bigint",
    **DELIVERY,
}


class FileLedger:
    """Ingestion state stored in an output folder's `files` table. Deliveries are numbered from 1."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = Table(
            spark, f"{output}/files", _CHECKSUM_SCHEMA, by_column("delivery")
        )

    def last_delivery(self) -> int:
        """Return the number of the last fully recorded delivery, or 0 if there is none."""
        return next(
            filter(self._table.is_filled, reversed(self._table.partitions())), 0
        )

    def unseen(self, lines: DataFrame, delivery: int) -> DataFrame:
        """Return the lines that were not ingested by an earlier delivery."""
        if delivery == 1:
            return lines
        previous_deliveries = self._table.read().filter(col("delivery") < delivery)
        checksums = previous_deliveries.groupBy(*_PAGE_KEY).agg(
            collect_set("mark").alias("marks")
        )
        page_window = Window.partitionBy(*_PAGE_KEY)
        prefix_matches = array_contains(
            "marks", bit_xor("line_hash").over(page_window.orderBy("line_no"))
        )
        return (
            _with_page_number(lines)
            .join(checksums, _PAGE_KEY, "left")
            .withColumn("seen_to", when(prefix_matches, col("line_no")))
            .withColumn("seen_to", F.max("seen_to").over(page_window))
            .filter("seen_to IS NULL OR line_no > seen_to")
            .select(*lines.columns)
        )

    def record(self, checksums: DataFrame, delivery: int) -> None:
        """Store a delivery's `compute_page_checksums` output, overwriting any interrupted attempt."""
        self._table.replace_partition(delivery, checksums)


def compute_page_checksums(lines: DataFrame) -> DataFrame:
    return (
        _with_page_number(lines)
        .groupBy(*_PAGE_KEY)
        .agg(bit_xor("line_hash").alias("mark"))
    )


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add a `line_hash` column if missing. The ledger needs only this hash, not the line's text."""
    if "line_hash" in lines.columns:
        return lines
    return lines.withColumn("line_hash", xxhash64("file_name", "line_no", "line"))


def _with_page_number(lines: DataFrame) -> DataFrame:
    return with_line_hash(lines).withColumn(
        "marked_page", expr(f"line_no div {LINES_PER_MARK}")
    )
