"""Queries that train models on the readings and apply them to the archive and the stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.learning import score_archive, train, training_preview
from lanewise.ml import clusters, count_regression, daily_traffic, forecast
from lanewise.scratch import scratch_folder
from lanewise.sources.tables import Tables
from lanewise.streaming.drift import FeatureDrift
from lanewise.streaming.incidents import IncidentDetection
from lanewise.streaming.learning import RegressionRefit, TrainAndScore

# Default train/test split: models train on readings before this time and are evaluated on the rest.
HOLD_OUT_FROM = datetime(2025, 5, 15)


def regression_input_preview(spark: SparkSession, data: str) -> DataFrame:
    """Return the first ten rows of the reading model's training data."""
    return training_preview(Tables(spark, data).reading_lines())


def fit_reading_regression(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train the reading model on the input files, save it and return its coefficients."""
    model = train(Tables(spark, data).reading_lines(), output or scratch_folder(spark))
    return model.coefficients(spark)


def score_archive_with_saved_model(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train and save the model, then reload it and score every archived reading."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    train(tables.reading_lines(), f"{output}/training")
    return score_archive(tables.readings(), f"{output}/training", output)


def train_and_score_stream(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train the model on the input files, then score every message in the stream."""
    tables = Tables(spark, data)
    job = TrainAndScore(spark, output or scratch_folder(spark), tables.reading_lines())
    return job.drain(tables.message_stream())


def stream_feature_drift(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Measure hourly drift of scored messages from the training data, as a retraining signal."""
    tables = Tables(spark, data)
    job = FeatureDrift(spark, output or scratch_folder(spark), tables.reading_lines())
    return job.drain(tables.message_stream())


def vehicle_count_regression(
    spark: SparkSession, data: str, test_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Regress vehicle count on travel time and speed, evaluating on training and held-out days."""
    return count_regression.vehicle_count_regression(
        Tables(spark, data).readings(), test_from
    )


def per_segment_regressions(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each segment's decrease in speed per additional vehicle."""
    return count_regression.per_segment_regressions(Tables(spark, data).readings())


def stream_regression_refit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Refit the vehicle-count regression hourly and evaluate each version on the next hour."""
    job = RegressionRefit(spark, output or scratch_folder(spark))
    return job.drain(Tables(spark, data).message_stream())


def speed_forecast(
    spark: SparkSession, data: str, forecast_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each segment's speed 15 minutes ahead and return it with the actual speed."""
    return forecast.speed_forecast(Tables(spark, data).readings(), forecast_from)


def segment_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster the segments into four road types."""
    return clusters.segment_clusters(Tables(spark, data).readings())


def incident_detection(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Detect slowdowns in the stream that are not explained by time of day or a faulty sensor."""
    tables = Tables(spark, data)
    output = output or scratch_folder(spark)
    job = IncidentDetection(spark, output, tables.readings(), tables.segments())
    return job.drain(tables.message_stream())


def average_daily_traffic(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each segment's average daily traffic, adjusting for which hours were observed."""
    return daily_traffic.average_daily_traffic(Tables(spark, data).readings())
