"""Monitor feature drift between the reading model's training data and the messages it scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from lanewise.functions.clock import HOUR, interval_start
from lanewise.ml.reading_model import FEATURES
from lanewise.schemas import TIME
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    SCORED_READING_FORMAT,
    TRAINING_READING_FORMAT,
    parse_lines,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import StreamJob, aggregate_columns

# Bins use a symmetric log scale, so a few thousand of them cover all finite values.
BINS_PER_LOG_UNIT = 5

_BIN_SCHEMA = {"feature": "string", "bin": "bigint"}
BIN_COUNTS_SCHEMA = {**_BIN_SCHEMA, "n": "bigint"}
DRIFT_SCHEMA = {
    "hour_start": TIME,
    "feature": "string",
    "n": "bigint",
    "drift": "double",
    "share_unseen": "double",
}


@dataclass
class FeatureDrift(StreamJob):
    """Writes the `drift` table: distance from the training data per arrival hour and feature.

    `drift` is the total variation distance between the hourly and training histograms.
    `share_unseen` is the fraction of values in bins with no training data, where the model
    extrapolates. The training histogram is persisted on the first run.
    """

    training_lines: DataFrame

    def prepare(self, messages: DataFrame) -> DataFrame:
        if not self._trained().is_filled():
            training_bins = _bin_features(
                filter_valid(parse_lines(self.training_lines, TRAINING_READING_FORMAT))
            )
            self._trained().overwrite(
                training_bins.groupBy(*_BIN_SCHEMA).agg(*aggregate_columns(F.sum, "n"))
            )
        hour_start = interval_start("arrived_at", HOUR).alias("hour_start")
        return _bin_features(
            filter_valid(parse_messages(messages, SCORED_READING_FORMAT))
        ).select(hour_start, *BIN_COUNTS_SCHEMA)

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        live_bins_table = self.table_by_time(
            "live_bins", {"hour_start": TIME, **BIN_COUNTS_SCHEMA}, "hour_start"
        )
        counts = live_bins_table.accumulate(
            batch, ["hour_start", *_BIN_SCHEMA], aggregate_columns(F.sum, "n"), epoch
        )
        training_shares = _with_shares(self._trained().read(), "trained").drop("n")
        overlap = F.sum(least("live", coalesce("trained", lit(0.0))))
        drift = (
            _with_shares(counts, "live", "hour_start")
            .join(training_shares, list(_BIN_SCHEMA), "left")
            .groupBy("hour_start", "feature")
            .agg(
                F.sum("n").alias("n"),
                (F.sum("live") - overlap).alias("drift"),
                F.sum(expr("if(trained IS NULL, live, 0)")).alias("share_unseen"),
            )
        )
        self._drift().replace_partitions(drift)
        return drift

    def result(self) -> DataFrame:
        return self._drift().read()

    def _trained(self) -> Table:
        return self.table("training_bins", BIN_COUNTS_SCHEMA)

    def _drift(self) -> Table:
        return self.table_by_time("drift", DRIFT_SCHEMA, "hour_start")


def _bin_features(df: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and feature, with its `bin` and a count `n` of 1."""
    bin_exprs = (
        f"'{name}', floor({BINS_PER_LOG_UNIT} * sign({name}) * ln(1 + abs({name})))"
        for name in FEATURES
    )
    stack_expr = f"stack({len(FEATURES)}, {', '.join(bin_exprs)}) AS (feature, bin)"
    return df.selectExpr("*", stack_expr, "1 AS n")


def _with_shares(
    counts: DataFrame, output_column: str, *group_columns: str
) -> DataFrame:
    histogram_window = Window.partitionBy(*group_columns, "feature")
    return counts.withColumn(
        output_column, col("n") / F.sum("n").over(histogram_window)
    )
