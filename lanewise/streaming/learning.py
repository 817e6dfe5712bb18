"""Streaming ML jobs: scoring with a fixed model and incremental refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import HOUR, epoch_seconds, interval_start
from lanewise.functions.fields import as_integer
from lanewise.jobs.learning import train
from lanewise.ml.count_regression import (
    MODEL_VERSIONS,
    vehicle_count_factors,
    model_versions,
)
from lanewise.ml.least_squares import FACTORS_SCHEMA, merge_factors
from lanewise.ml.reading_model import FEATURES, ReadingModel
from lanewise.operators.readings import filter_with_vehicles
from lanewise.schemas import TIME
from lanewise.scratch import cached
from lanewise.sinks.partitioning import single_partition, by_column
from lanewise.sinks.quarantine import MessageQuarantine
from lanewise.sinks.table import Table
from lanewise.sources.formats import (
    SCORED_READING_FORMAT,
    TRAINING_READING_FORMAT,
    null_unless_rejected,
    parse_messages,
    filter_valid,
)
from lanewise.streaming.job import StreamJob

SCORES_SCHEMA = {
    "topic_partition": "bigint",
    "msg_offset": "bigint",
    "arrived_at": TIME,
    **dict.fromkeys(FEATURES, "double"),
    "prediction": "double",
    "epoch": "bigint",
}


@dataclass
class TrainAndScore(StreamJob):
    """Writes `scores`: the reading model's prediction for every message with both features.

    Other messages go to the `quarantine` table. The model is trained on the first run, saved
    under `training` and reloaded on restart.
    """

    training_lines: DataFrame

    def model(self) -> ReadingModel:
        model_dir = f"{self.output}/training"
        if ReadingModel.is_saved(self.spark, model_dir):
            return ReadingModel.load(self.spark, model_dir)
        return train(self.training_lines, model_dir)

    def prepare(self, messages: DataFrame) -> DataFrame:
        metadata_cols = ("topic_partition", "msg_offset", "arrived_at")
        columns = (
            *metadata_cols,
            *FEATURES,
            "reason",
            *null_unless_rejected("payload"),
        )
        return self.model().score(
            parse_messages(messages, SCORED_READING_FORMAT).select(*columns)
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.scores().replace_partition(epoch, filter_valid(batch)),
                lambda: MessageQuarantine(self.spark, self.output).add(batch, epoch),
            )
        return self.scores().read([epoch])

    def result(self) -> DataFrame:
        return self.scores().read().drop("arrived_at", "epoch")

    def scores(self) -> Table:
        return Table(
            self.spark, f"{self.output}/scores", SCORES_SCHEMA, by_column("epoch")
        )


@dataclass
class RegressionRefit(StreamJob):
    """Writes `models`: one version of the vehicle-count regression per arrival hour.

    The state is one small matrix per hour, enough to compute every version and its error exactly.
    """

    def prepare(self, messages: DataFrame) -> DataFrame:
        parsed = parse_messages(
            messages, TRAINING_READING_FORMAT.requiring(vehicle_count=as_integer)
        )
        hour_start = interval_start("arrived_at", HOUR).alias("hour_start")
        return filter_with_vehicles(filter_valid(parsed)).select(
            hour_start, *FEATURES, "vehicle_count"
        )

    def write(self, batch: DataFrame, epoch: int) -> DataFrame:
        factors_table = Table(
            self.spark, f"{self.output}/hours", FACTORS_SCHEMA, single_partition()
        )
        new_factors = vehicle_count_factors(batch, epoch_seconds("hour_start"))

        def merge_new_factors(stored: DataFrame) -> DataFrame:
            return (
                stored.unionByName(new_factors).groupBy("label").agg(*merge_factors())
            )

        return self._models().overwrite(
            model_versions(factors_table.rewrite([0], merge_new_factors, epoch))
        )

    def result(self) -> DataFrame:
        return self._models().read()

    def _models(self) -> Table:
        return self.table("models", MODEL_VERSIONS)
