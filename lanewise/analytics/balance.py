"""Traffic flow balance: opposite directions of a road, and junction inflow versus outflow.

Segments cover different date ranges, so only hours with data for all sides are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    hour,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from lanewise.functions.clock import HOUR, interval_start
from lanewise.functions.geo import point_coordinates
from lanewise.operators.network import road_edges
from lanewise.schemas import COORDINATES


def tidal_flows(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return vehicle counts by direction and `share_forth` per two-way road and hour of day.

    `forth` runs from the southern endpoint (`lat1`, `lng1`) to the northern one, or west to east
    at equal latitude. A share that swings between morning and evening indicates a candidate for a
    reversible lane.
    """
    start, end = (
        struct(col(f"lat{i}").alias("lat"), col(f"lng{i}").alias("lng")) for i in (1, 2)
    )
    south = least(start, end)
    north = greatest(start, end)
    directed_edges = (
        road_edges(segments)
        .filter(start != end)
        .select("report_id", south.lat, south.lng, north.lat, north.lng, start < end)
        .toDF("report_id", *COORDINATES, "is_forth")
        .distinct()
    )
    forward_total = F.sum("forth")
    reverse_total = F.sum("back")
    return (
        _hourly_vehicles(readings)
        .join(directed_edges, "report_id")
        .groupBy(*COORDINATES, "hour_start")
        .agg(*_sum_vehicles_by_condition(col("is_forth"), "forth", "back"))
        .dropna()
        .groupBy(*COORDINATES, hour("hour_start").alias("hour"))
        .agg(
            count("*").alias("n_days"),
            forward_total.alias("vehicles_forth"),
            reverse_total.alias("vehicles_back"),
            try_divide(forward_total, forward_total + reverse_total).alias(
                "share_forth"
            ),
        )
    )


def junction_balance(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return inbound and outbound vehicle counts and their `imbalance` for each junction.

    `imbalance` ranges from -1 to 1. A value far from 0 indicates a miscounting sensor or a road
    missing from the register.
    """
    endpoints = [
        struct(col(point).alias("point"), lit(point == "dst").alias("is_inward"))
        for point in ("src", "dst")
    ]
    incident_edges = (
        road_edges(segments).select("report_id", inline(array(*endpoints))).distinct()
    )
    inflow = F.sum("inward")
    outflow = F.sum("outward")
    return (
        _hourly_vehicles(readings)
        .join(incident_edges, "report_id")
        .groupBy("point", "hour_start")
        .agg(
            count("*").alias("count"),
            *_sum_vehicles_by_condition(col("is_inward"), "inward", "outward"),
        )
        .dropna()
        .join(incident_edges.groupBy("point").count(), ["point", "count"])
        .groupBy("point")
        .agg(
            *point_coordinates("point"),
            count("*").alias("n_hours"),
            inflow.alias("vehicles_in"),
            outflow.alias("vehicles_out"),
            try_divide(inflow - outflow, inflow + outflow).alias("imbalance"),
        )
        .drop("point")
    )


def _hourly_vehicles(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(col("vehicle_count") >= 0)
        .groupBy("report_id", interval_start("measured_at", HOUR).alias("hour_start"))
        .agg(F.sum("vehicle_count").alias("vehicles"))
    )


def _sum_vehicles_by_condition(
    condition: Column, true_alias: str, false_alias: str
) -> list[Column]:
    """Return vehicle sums for rows where `condition` is true and false; null if no rows match."""
    predicates = {true_alias: condition, false_alias: ~condition}
    return [
        F.sum(when(predicate, col("vehicles"))).alias(name)
        for name, predicate in predicates.items()
    ]
