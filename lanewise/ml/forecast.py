"""Forecast each segment's speed 15 minutes ahead.

A single linear model covers all segments, including unseen ones, because its features are
differences between the current speed and baselines from the segment's own history. No feature
uses future data.
"""

from __future__ import annotations

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, when

from lanewise.functions.clock import DAY, SLOT, slot_number, slot_start, time_literal
from lanewise.functions.numeric import finite_or_null
from lanewise.operators.readings import having
from lanewise.operators.slots import segment_slot_window, slot_speeds
from lanewise.scratch import materialize

HORIZON_SLOTS = 3
WEEK_SLOTS = 7 * DAY // SLOT
# Ratios to the segment's usual speed: below the first is a jam, above the second is a spike.
JAM_SPEED_RATIO = 0.6
SPIKE_SPEED_RATIO = 1.6
# Examples with an absolute value above this (km/h) are downweighted to cap their influence.
FULL_WEIGHT_THRESHOLD = 200.0
RIDGE_PENALTY = 1e-3


def speed_forecast(readings: DataFrame, forecast_from: datetime) -> DataFrame:
    """Train on readings before `forecast_from` and forecast the slots from then on.

    Each row has the slot's current speed, the `prediction` and the actual speed at the horizon.
    """
    features = _build_features()
    examples = materialize(
        having(_build_speed_history(readings), "speed_later")
    ).withColumns(features)
    first_slot = slot_number(time_literal(forecast_from))
    training = examples.filter(col("slot") + HORIZON_SLOTS < first_slot)
    prediction = greatest(
        col("speed") + _fit_speed_change(training, list(features)), lit(0.0)
    )
    return examples.filter(col("slot") >= first_slot).select(
        "report_id",
        slot_start("slot").alias("slot_start"),
        col("speed").alias("speed_now"),
        "speed_later",
        coalesce(finite_or_null(prediction), "speed").alias("prediction"),
    )


def _build_speed_history(readings: DataFrame) -> DataFrame:
    """Return slot speeds with each segment's historical averages and the forecast target."""

    def mean_between(start: int, end: int) -> Column:
        return avg("speed").over(segment_slot_window().rangeBetween(start, end))

    last_week_offset = HORIZON_SLOTS - WEEK_SLOTS
    return slot_speeds(readings).withColumns(
        {
            "speed_later": mean_between(HORIZON_SLOTS, HORIZON_SLOTS),
            "usual": mean_between(Window.unboundedPreceding, 0),
            "just_before": mean_between(-2, -1),
            "earlier": mean_between(-9, -5),
            "last_week": mean_between(last_week_offset - 1, last_week_offset + 1),
        }
    )


def _build_features() -> dict[str, Column]:
    """Build baseline-minus-current speed features, separately for flowing and jammed traffic."""
    speed = col("speed")
    usual_speed = col("usual")
    capped_speed = least(speed, SPIKE_SPEED_RATIO * usual_speed)
    is_jammed = speed < JAM_SPEED_RATIO * usual_speed
    features = {"intercept": lit(1.0), "spike": speed - capped_speed}
    for baseline in ("usual", "just_before", "earlier", "last_week"):
        delta = (
            least(coalesce(baseline, usual_speed), SPIKE_SPEED_RATIO * usual_speed)
            - capped_speed
        )
        features[f"flowing_to_{baseline}"] = when(is_jammed, 0.0).otherwise(delta)
        features[f"jammed_to_{baseline}"] = when(is_jammed, delta).otherwise(0.0)
    return features


def _fit_speed_change(examples: DataFrame, features: list[str]) -> Column:
    """Fit a ridge regression on the speed change and return its prediction as a column expression.

    The normal equations are sums of products, so a single aggregation computes them.
    """
    columns = [*features, "change"]
    pairs = combinations_with_replacement(columns, 2)
    outlier_scale = greatest(
        lit(1.0), greatest(*map(F.abs, columns)) / FULL_WEIGHT_THRESHOLD
    )
    sums = (
        examples.withColumn("change", col("speed_later") - col("speed"))
        .withColumn("excess", outlier_scale)
        .select(*((col(name) / col("excess")).alias(name) for name in columns))
        .selectExpr(*(f"coalesce(sum({a} * {b}), 0)" for a, b in pairs))
        .first()
    )
    products = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    products[upper_indices] = products.T[upper_indices] = sums
    gram = products[:-1, :-1]
    target = products[:-1, -1]
    weights, *_ = np.linalg.lstsq(
        gram + RIDGE_PENALTY * np.diag(gram.diagonal()), target, rcond=None
    )
    return sum(weight * col(name) for weight, name in zip(weights.tolist(), features))
