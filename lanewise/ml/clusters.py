"""K-means clustering of road segments by their mean measures."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, stddev_pop

from lanewise.functions.numeric import EPSILON
from lanewise.operators.readings import (
    having,
    filter_valid_speed,
    filter_valid_travel_time,
)
from lanewise.operators.summaries import MEASURES
from lanewise.scratch import materialize_observing

log = logging.getLogger(__name__)

# Retry k-means with a new seed, for up to MAX_INITIALIZATIONS attempts, while any cluster is empty
# or the ratio of within-cluster variance to total variance exceeds this value.
ACCEPTABLE_COST_RATIO = 0.58
MAX_INITIALIZATIONS = 6
# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
_MAX_ITERATIONS = 2**31 - 1


def segment_clusters(readings: DataFrame, k: int = 4) -> DataFrame:
    """Return each segment's three mean measures and its `cluster`, from 0 to `k` - 1.

    Features are log-transformed and standardised, so that a given ratio has the same weight on
    short and long roads, and no single measure dominates the distance.
    """
    mean_columns = {f"{measure}_avg": source for measure, source in MEASURES.items()}
    profiles, stats = materialize_observing(
        having(filter_valid_speed(filter_valid_travel_time(readings)), "report_id")
        .groupBy("report_id")
        .agg(*(avg(source).alias(name) for name, source in mean_columns.items())),
        count("*").alias("n"),
        *(avg(F.log(name)).alias(f"{name}_centre") for name in mean_columns),
        *(stddev_pop(F.log(name)).alias(f"{name}_spread") for name in mean_columns),
    )
    features = [
        (F.log(name) - stats[f"{name}_centre"]) / stats[f"{name}_spread"]
        for name in mean_columns
        if stats["n"] and stats[f"{name}_spread"] > EPSILON
    ]
    if not features:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*features)))
    return (
        _fit(points, k, total_cost=stats["n"] * len(features))
        .transform(points)
        .drop("features")
    )


def _fit(points: DataFrame, k: int, total_cost: float) -> KMeansModel:
    attempts = []
    for seed in range(MAX_INITIALIZATIONS):
        k_means = KMeans(k=k, seed=seed, tol=TOLERANCE, maxIter=_MAX_ITERATIONS)
        model = k_means.setPredictionCol("cluster").fit(points)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((n_empty, model.summary.trainingCost, seed, model))
        if (
            not n_empty
            and model.summary.trainingCost <= ACCEPTABLE_COST_RATIO * total_cost
        ):
            return model
    # Fall back to the best attempt: the data may have too few distinct points or no cluster structure.
    n_empty, cost, _, model = min(attempts)
    log.warning(
        "%d clusters are empty and %.2f of the variance is left",
        n_empty,
        cost / total_cost,
    )
    return model
