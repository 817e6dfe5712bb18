"""Invariant and holdout tests for models and estimates that can't be expressed in SQL."""

from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lanewise import schemas
from lanewise.functions.clock import time_literal
from lanewise.jobs.learning import train
from lanewise.ml.clusters import segment_clusters
from lanewise.ml.count_regression import vehicle_count_regression
from lanewise.ml.forecast import speed_forecast
from lanewise.ml.reading_model import ReadingModel
from lanewise.plans.models import HOLD_OUT_FROM
from lanewise.sources.tables import Tables
from lanewise.streaming.learning import RegressionRefit
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    make_reading_lines_df,
    make_reading_line,
)
from tests.comparing import assert_same_rows

SCATTERED_POINTS = [(time, 20 + time * 7 % 50) for time in range(30, 130)]
UNIQUE_FIT = [("avg_measured_time", 3.55), ("avg_speed", 6.22), ("intercept", 0.0)]
NO_FIT = [(term, None) for term, _ in UNIQUE_FIT]
TRAINING_SETS = {
    "three_points": ([(0, 0), (-1, 0), (0, 1)], UNIQUE_FIT),
    "wild_reading": ([*SCATTERED_POINTS, (1e8, 1e8)], UNIQUE_FIT),
    "wilder_reading": ([*SCATTERED_POINTS, (1e9, 1e9)], UNIQUE_FIT),
    "all_bits_set": ([*SCATTERED_POINTS, (4294967295, 4294967295)], UNIQUE_FIT),
    "beyond_all_digits": ([*SCATTERED_POINTS, (1e30, 1e30)], UNIQUE_FIT),
    "wild_time": ([*SCATTERED_POINTS, (1e10, 50)], UNIQUE_FIT),
    "mostly_copies": (SCATTERED_POINTS + [(60, 50)] * 5000, UNIQUE_FIT),
    "on_a_line": ([(0.1 * i, 0.3 * i + 5) for i in range(20)] + [(0, 5)] * 7, NO_FIT),
    "one_speed": ([(time, 50.1) for time in (1, 2, 2, 3)], NO_FIT),
    "one_point": ([(60, 50)] * 3, NO_FIT),
    "nothing": ([], NO_FIT),
}


@pytest.mark.parametrize("name", TRAINING_SETS)
def test_reading_model_coefficients_and_save_load_round_trip(
    spark, name, output, side_by_side
):
    def check(name: str) -> None:
        points, expected_coefficients = TRAINING_SETS[name]
        lines = [
            make_reading_line(avg_measured_time=t, avg_speed=s)
            for t, s in [*points, ("inf", 1)]
        ]
        model = train(
            make_reading_lines_df(spark, {"a.csv": lines}), f"{output}/{name}"
        )
        assert_same_rows(
            model.coefficients(spark),
            [(*row, len(points)) for row in expected_coefficients],
        )
        assert ReadingModel.load(spark, f"{output}/{name}") == model

    side_by_side(check)


def fit_exact_plane(points: list[tuple]) -> list[float]:
    """Solve the normal equations by Gauss-Jordan elimination in exact rational arithmetic."""
    rows = np.array([[Fraction(value) for value in (1, *point)] for point in points])
    augmented_matrix = rows[:, :3].T @ rows
    for pivot in range(3):
        pivot_row = augmented_matrix[pivot] / augmented_matrix[pivot, pivot]
        augmented_matrix -= np.outer(augmented_matrix[:, pivot], pivot_row)
        augmented_matrix[pivot] = pivot_row
    return list(map(float, augmented_matrix[:, 3]))


@pytest.mark.parametrize("wild", [10**9, 4294967295, None])
def test_count_regressions_are_exact_with_outliers_and_null_when_collinear(
    spark, output, deliver, wild
):
    features = (
        [*SCATTERED_POINTS, (wild, wild)]
        if wild
        else [(time, 3 * time + 1) for time in range(50)]
    )
    points = [(time, speed, 1 + time % 7 + speed % 5) for time, speed in features]
    expected = [fit_exact_plane(points) if wild else [None] * 3]
    rows = [
        make_reading(avg_measured_time=t, avg_speed=s, vehicle_count=n)
        for t, s, n in points
    ]
    terms = ["intercept", "coef_time", "coef_speed"]
    batch_fit_df = vehicle_count_regression(
        make_df(spark, schemas.READINGS_SCHEMA, rows).repartition(3), timestamp_at(1)
    )
    assert_same_rows(batch_fit_df.select(*terms), expected)
    job = RegressionRefit(spark, output)
    messages = [make_message(make_reading_line(**row)) for row in rows]
    deliver(job, *messages[::2])
    assert_same_rows(deliver(job, *messages[1::2]).select(*terms), expected)


def test_forecast_beats_naive_baseline_on_holdout_data(spark, data_root):
    forecast_df = speed_forecast(
        Tables(spark, f"{data_root}/sf0.1").readings(), HOLD_OUT_FROM
    )
    n_rows, model_rmse, baseline_rmse = forecast_df.selectExpr(
        "count(*)",
        *(
            f"sqrt(avg(pow({column} - speed_later, 2)))"
            for column in ("prediction", "speed_now")
        ),
    ).first()
    assert n_rows > 10_000
    assert model_rmse < 0.9 * baseline_rmse


def test_forecast_does_not_leak_future_readings(spark, awkward):
    readings_df = Tables(spark, awkward).readings()
    cutoff = time_literal(HOLD_OUT_FROM + timedelta(minutes=20))
    perturbed_speed = when(col("measured_at") >= cutoff, 3).otherwise(1) * col(
        "avg_speed"
    )
    original_forecast_df, perturbed_forecast_df = (
        speed_forecast(df, HOLD_OUT_FROM)
        .where(col("slot_start") < cutoff)
        .drop("speed_later")
        for df in (readings_df, readings_df.withColumn("avg_speed", perturbed_speed))
    )
    assert (
        np.isfinite([row.prediction for row in original_forecast_df.collect()]).sum()
        > 10
    )
    assert_same_rows(perturbed_forecast_df, original_forecast_df)


def test_clusters_are_compact_and_converged(spark, data_root):
    clusters_pdf = segment_clusters(
        Tables(spark, f"{data_root}/sf0.1").readings()
    ).toPandas()
    points = np.log(clusters_pdf[["time_avg", "speed_avg", "count_avg"]].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster].sum()
        <= 0.6 * (points**2).sum()
    )


def test_four_distinct_points_with_many_duplicates_form_four_clusters(spark):
    speeds = [50.0] * 300 + [20.0, 51.0, 90.0]
    rows = [make_reading(str(i), avg_speed=speed) for i, speed in enumerate(speeds)]
    clusters_df = segment_clusters(make_df(spark, schemas.READINGS_SCHEMA, rows))
    assert sorted(
        row[1] for row in clusters_df.groupBy("cluster").count().collect()
    ) == [1, 1, 1, 300]
