"""Validate the reading files and the metadata file before running downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.operators.skew import lookup_join
from lanewise.schemas import READING_LINES_SCHEMA
from lanewise.scratch import materialize
from lanewise.sinks.quarantine import (
    REJECTED_LINES_SCHEMA,
    tag_reading_lines,
    tag_segment_lines,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    MEASURED_READING_FORMAT,
    NUMERIC_SEGMENT_FORMAT,
    SHORT,
    null_unless_rejected,
    parse_lines,
    filter_rejected,
)

FAULTY_LINES = {**REJECTED_LINES_SCHEMA, "fatal": "boolean"}


class FatalInputError(ValueError):
    """Raised when strict validation rejects lines whose omission would change the report."""


def validate(
    reading_lines: DataFrame,
    segment_lines: DataFrame,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write all malformed lines to the `rejects` table and return them.

    A line is `fatal` if it is too short to contain a join key, or if its key appears in the other
    input, meaning it would have matched in the join. With `strict`, any fatal line raises
    `FatalInputError` after the table has been written.
    """
    readings = tag_reading_lines(parse_lines(reading_lines, MEASURED_READING_FORMAT))
    segments = tag_segment_lines(parse_lines(segment_lines, NUMERIC_SEGMENT_FORMAT))
    # In a single pass, reduce valid lines to their distinct keys and keep every rejected line.
    keys_and_rejects = materialize(
        readings.unionByName(segments, allowMissingColumns=True)
        .select(
            "source",
            "report_id",
            "reason",
            *null_unless_rejected(*READING_LINES_SCHEMA),
        )
        .distinct()
    )
    is_short = col("reason").eqNullSafe(SHORT)
    join_keys = (
        keys_and_rejects.filter(~is_short)
        .groupBy("report_id")
        .agg((F.min("source") != F.max("source")).alias("joins"))
    )
    rejects = lookup_join(
        filter_rejected(keys_and_rejects), join_keys, "report_id", "left"
    )
    table = Table(reading_lines.sparkSession, f"{output}/rejects", FAULTY_LINES)
    stored = table.overwrite(rejects.withColumn("fatal", is_short | col("joins")))
    if strict and (n_fatal := stored.filter("fatal").count()):
        raise FatalInputError(f"{n_fatal} fatal lines, listed in {table.path}")
    return stored
