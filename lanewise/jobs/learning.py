"""Train the reading model on files and score the archive with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lanewise.concurrency import run_concurrently
from lanewise.ml.reading_model import FEATURES, ReadingModel, preview_training_rows
from lanewise.schemas import READING_LINES_SCHEMA
from lanewise.sinks.quarantine import (
    aggregate_keeping_rejects,
    tag_reading_lines,
    line_quarantine,
)
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    TRAINING_READING_FORMAT,
    parse_lines,
    filter_rejected,
    filter_valid,
)

PREDICTIONS = {
    "reading_id": "bigint",
    **dict.fromkeys(FEATURES, "double"),
    "prediction": "double",
}


def train(reading_lines: DataFrame, output: str) -> ReadingModel:
    """Fit the model and save it to `output`, writing rejected lines to the `quarantine` table."""
    spark = reading_lines.sparkSession
    parsed = parse_lines(reading_lines, TRAINING_READING_FORMAT)
    aggregated = aggregate_keeping_rejects(
        parsed, READING_LINES_SCHEMA, FEATURES, count("*").alias("copies")
    )
    model, _ = run_concurrently(
        spark,
        lambda: ReadingModel.fit(filter_valid(aggregated).select(*FEATURES, "copies")),
        lambda: line_quarantine(spark, output).overwrite(
            tag_reading_lines(filter_rejected(aggregated))
        ),
    )
    model.save(spark, output)
    return model


def training_preview(reading_lines: DataFrame) -> DataFrame:
    """Return the first ten labelled rows that `train` would use."""
    return preview_training_rows(
        filter_valid(parse_lines(reading_lines, TRAINING_READING_FORMAT))
    )


def score_archive(readings: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score each reading with a saved model and overwrite the `predictions` table."""
    spark = readings.sparkSession
    scored = ReadingModel.load(spark, model_path).score(
        readings.select("reading_id", *FEATURES)
    )
    return Table(spark, f"{output}/predictions", PREDICTIONS).overwrite(scored)
