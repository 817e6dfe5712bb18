"""Regressions between vehicle count, speed and travel time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lanewise.functions.clock import from_epoch_seconds, time_literal
from lanewise.functions.numeric import is_finite, zero_if_negligible
from lanewise.ml.least_squares import Factor, compute_factors
from lanewise.operators.readings import having, filter_valid_speed, filter_with_vehicles
from lanewise.schemas import TIME, to_ddl

MODEL_VERSIONS = {
    "hour_start": TIME,
    "n_seen": "bigint",
    "intercept": "double",
    "coef_time": "double",
    "coef_speed": "double",
    "previous_rmse": "double",
}


def vehicle_count_factors(samples: DataFrame, label: Column | None = None) -> DataFrame:
    """Compute least-squares factors per `label` to regress vehicle count on travel time and speed."""
    return compute_factors(
        samples, "avg_measured_time", "avg_speed", "vehicle_count", label
    )


def vehicle_count_regression(readings: DataFrame, test_from: datetime) -> DataFrame:
    """Fit the vehicle count on readings before `test_from`, and report train and test errors.

    `baseline_rmse` is the error of always predicting the training mean.
    """
    samples = having(filter_with_vehicles(readings), "measured_at").filter(
        is_finite("avg_measured_time", "avg_speed")
    )
    is_training = col("measured_at") < time_literal(test_from)
    training_mean = Observation()
    train_df = samples.filter(is_training).observe(
        training_mean, avg("vehicle_count").alias("z")
    )
    factor = Factor.total(vehicle_count_factors(train_df).collect())
    estimates = (
        [*factor.plane(), training_mean.get["z"]] if factor.is_unique() else [None] * 4
    )
    intercept, coef_time, coef_speed, mean = (
        lit(value).cast("double") for value in estimates
    )

    actual = col("vehicle_count")
    predicted = (
        intercept + coef_time * col("avg_measured_time") + coef_speed * col("avg_speed")
    )
    return samples.groupBy(
        when(is_training, "train").otherwise("test").alias("split")
    ).agg(
        F.count("*").alias("n"),
        intercept.alias("intercept"),
        coef_time.alias("coef_time"),
        coef_speed.alias("coef_speed"),
        sqrt(avg((actual - predicted) ** 2)).alias("rmse"),
        avg(F.abs(actual - predicted)).alias("mae"),
        sqrt(avg((actual - mean) ** 2)).alias("baseline_rmse"),
    )


def model_versions(hourly_factors: DataFrame) -> DataFrame:
    """Fit a cumulative model per hour from `vehicle_count_factors` labelled by hour in Unix time.

    `previous_rmse` is the previous version's error on the current hour's samples. This takes only a
    few small matrices per hour (8,760 hours a year), regardless of the stream's volume.
    """
    cumulative = Factor()
    coefficients = None
    versions = []
    for row in sorted(hourly_factors.collect()):
        current = Factor.unpack(row.n, row.factor)
        previous_rmse = coefficients and current.rmse(coefficients)
        cumulative += current
        coefficients = cumulative.plane() if cumulative.is_unique() else None
        versions.append(
            (row.label, cumulative.n, *(coefficients or [None] * 3), previous_rmse)
        )
    schema = to_ddl(MODEL_VERSIONS | {"hour_start": "bigint"})
    versions_df = hourly_factors.sparkSession.createDataFrame(versions, schema)
    return versions_df.withColumn(
        "hour_start", from_epoch_seconds(col("hour_start"))
    ).repartition(1)


def per_segment_regressions(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Fit a linear regression of speed on vehicle count for each segment."""
    count, speed = "vehicle_count", "avg_speed"
    covariance = covar_pop(count, speed)
    slope = try_divide(covariance, var_pop(count))
    r2 = when(
        F.min(speed) < F.max(speed), try_divide(slope * covariance, var_pop(speed))
    )
    return (
        having(filter_valid_speed(readings), "report_id")
        .groupBy("report_id")
        .agg(
            F.count("*").alias("n"),
            zero_if_negligible(avg(speed) - slope * avg(count)).alias("intercept"),
            zero_if_negligible(slope).alias("slope"),
            zero_if_negligible(r2).alias("r2"),
            (F.min(count) < F.max(count)).alias("counts_vary"),
        )
        .filter(col("counts_vary") & (col("n") >= min_readings))
        .drop("counts_vary")
    )
