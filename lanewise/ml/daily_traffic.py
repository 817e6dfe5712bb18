"""Average daily traffic estimated from partial counts, adjusted for hour-of-week seasonality.

A slot's count is modelled as its segment's base rate times an hour-of-week factor, such that fitted
totals match observed totals for every segment and every hour. Base rates follow from the factors,
so only those 168 parameters are optimised, using Newton's method on the Poisson likelihood. This
takes a few passes over one row per segment, where iterative proportional fitting would take hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from lanewise.functions.clock import DAY, SLOT
from lanewise.operators.slots import SLOTS_PER_HOUR, slots_by_hour
from lanewise.scratch import materialize

WEEK_HOURS = 7 * 24
# The fit has converged when the relative error of every hour's modelled total is within this value.
TOLERANCE = 1e-9


def average_daily_traffic(readings: DataFrame) -> DataFrame:
    """Return each segment's number of observed slots, mean count and average `daily_vehicles`."""
    profiles = materialize(_weekly_profiles(readings))
    factors = lit(_hour_factors(profiles).tolist())
    exposure = aggregate(
        "hours", lit(0.0), lambda acc, x: acc + x.n_slots * factors[x.hour]
    )
    base_rate = coalesce(try_divide("vehicles", exposure), lit(0.0))
    return profiles.select(
        "report_id",
        "n_slots",
        (col("vehicles") / col("n_slots")).alias("count_avg"),
        (base_rate * (DAY // SLOT)).alias("daily_vehicles"),
    )


def _weekly_profiles(readings: DataFrame) -> DataFrame:
    """Sum each segment's slots and vehicles, overall and by observed hour of the week (`hours`)."""
    totals = [F.sum(name).alias(name) for name in ("n_slots", "vehicles")]
    counts = array_compact("mean_count")
    return (
        slots_by_hour(readings.filter("vehicle_count >= 0"), "mean_count")
        .select(
            "report_id",
            expr(f"int(pmod(first_slot div {SLOTS_PER_HOUR}, {WEEK_HOURS})) AS hour"),
            size(counts).alias("n_slots"),
            aggregate(counts, lit(0.0), lambda acc, x: acc + x).alias("vehicles"),
        )
        .repartition("report_id")
        .groupBy("report_id", "hour")
        .agg(*totals)
        .groupBy("report_id")
        .agg(
            *totals, collect_list(struct("hour", "n_slots", "vehicles")).alias("hours")
        )
    )


def _hour_factors(profiles: DataFrame) -> np.ndarray:
    """Fit the hour-of-week factors, normalised to a mean of 1 over the observed hours."""
    totals = profiles.select(inline("hours")).groupBy("hour").sum("vehicles").collect()
    observed = np.zeros(WEEK_HOURS)
    for hour, vehicles in totals:
        observed[hour] = vehicles
    has_traffic = observed > 0
    factors = has_traffic.astype(float)
    scale = np.sqrt(observed[has_traffic])
    while has_traffic.any():
        modelled, hessian = _modelled_totals(profiles, factors)
        residuals = (observed - modelled)[has_traffic]
        if (np.abs(residuals) <= TOLERANCE * observed[has_traffic]).all():
            return factors * len(totals) / factors.sum()
        scaled_hessian = hessian[np.ix_(has_traffic, has_traffic)] / np.outer(
            scale, scale
        )
        step = (
            np.linalg.solve(
                scaled_hessian + 1e-12 * np.eye(len(scale)), residuals / scale
            )
            / scale
        )
        # Damp the Newton step to guarantee that the likelihood increases (Bach, EJS 2010).
        step_range = np.ptp(step)
        factors[has_traffic] *= np.exp(
            (step - step.mean()) * np.log1p(step_range) / step_range
        )
    return factors


def _modelled_totals(
    profiles: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return modelled vehicle totals per hour and their derivatives with respect to the log factors."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WEEK_HOURS, WEEK_HOURS))
        for batch in batches:
            hour, n_slots, _ = (
                field.to_numpy() for field in batch["hours"].flatten().flatten()
            )
            shares = np.zeros((len(batch), WEEK_HOURS))
            shares[batch["hours"].value_parent_indices(), hour] = (
                n_slots * factors[hour]
            )
            shares /= shares.sum(axis=1, keepdims=True)
            total += (shares.T * batch["vehicles"].to_numpy()) @ shares
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.flat[cells]})

    partial_sums = profiles.filter("vehicles > 0").mapInArrow(
        sum_outer_products, "cell bigint, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    gram_matrix = np.zeros((WEEK_HOURS, WEEK_HOURS))
    gram_matrix.flat[cells.to_numpy()] = values.to_numpy()
    modelled = gram_matrix.sum(axis=1)
    return modelled, np.diag(modelled) - gram_matrix
