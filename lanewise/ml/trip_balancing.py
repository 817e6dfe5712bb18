"""Iteratively scale route trips until the load on each counted crossing matches its count.

Among the trip matrices that match the counts, this finds the one that adds the least information
to a prior (Van Zuylen and Willumsen, "The most likely trip matrix estimated from traffic counts",
1980). That takes hundreds of iterations, too many for one shuffle each. Instead, each day's routes
are hash-partitioned into blocks of bounded size, each block is allocated its share of every count,
and a single task iterates each block to convergence.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from lanewise.scratch import materialize

LEGS_PER_BLOCK = 2_000_000
# Convergence threshold: the maximum relative error between a crossing's load and its count.
TOLERANCE = 1e-4

_COUNT_KEY = ["day", "report_id"]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def balance_trips(legs: DataFrame, legs_per_block: int = LEGS_PER_BLOCK) -> DataFrame:
    """Balance trips against the counts and return (`day`, `route`, `trips`, `residual`) rows.

    `residual` is the maximum relative error over the route's crossings.

    `legs` has a row (`day`, `report_id`, `vehicles`, `route`, `prior`, `is_direct`) per counted
    crossing of each route. Every crossing needs a direct route that uses no other crossing. That
    route is replicated to all blocks that use the crossing, so each block can match its counts.
    """
    block_counts = legs.groupBy("day").agg(
        ceil(count("*") / legs_per_block).alias("n_blocks")
    )
    block_legs = legs.join(block_counts, "day").withColumn(
        "block", pmod(xxhash64("route"), "n_blocks")
    )
    block_legs = materialize(block_legs)
    block_priors = block_legs.groupBy(*_COUNT_KEY, "block").agg(
        F.sum("prior").alias("pull")
    )
    totals = block_priors.groupBy(*_COUNT_KEY).agg(F.sum("pull").alias("total"))
    shares = block_priors.join(totals, _COUNT_KEY).selectExpr(
        *_COUNT_KEY, "block", "pull / total AS share"
    )
    indirect_legs = block_legs.where("NOT is_direct").join(
        shares, [*_COUNT_KEY, "block"]
    )
    direct_legs = block_legs.where("is_direct").drop("block").join(shares, _COUNT_KEY)
    return (
        indirect_legs.unionByName(
            direct_legs.withColumn("prior", col("prior") * col("share"))
        )
        .selectExpr(
            *_COUNT_KEY, "block", "route", "prior", "vehicles * share AS vehicles"
        )
        .groupBy("day", "block")
        .applyInPandas(
            _balance_block, "day date, route bigint, trips double, residual double"
        )
        .groupBy("day", "route")
        .agg(F.sum("trips").alias("trips"), F.max("residual").alias("residual"))
    )


def _balance_block(legs: pd.DataFrame) -> pd.DataFrame:
    """Iteratively scale each route by the geometric mean of count / load over its crossings."""
    route_idx, routes = pd.factorize(legs["route"])
    crossing_idx, _ = pd.factorize(legs["report_id"])
    counts = legs["vehicles"].groupby(crossing_idx).first().to_numpy()
    trips = legs["prior"].groupby(route_idx).first().to_numpy()
    n_legs = np.bincount(route_idx)
    while True:
        load_ratio = np.bincount(crossing_idx, trips[route_idx]) / counts
        if not np.abs(load_ratio - 1).max() > TOLERANCE:
            break
        trips = trips / np.exp(
            np.bincount(route_idx, np.log(load_ratio)[crossing_idx]) / n_legs
        )
    residual = (
        pd.Series(np.abs(load_ratio - 1)[crossing_idx])
        .groupby(route_idx)
        .max()
        .to_numpy()
    )
    day = legs["day"].iloc[0]
    return pd.DataFrame(
        {"day": day, "route": routes, "trips": trips, "residual": residual}
    )
