"""Daily origin-destination trip estimates from vehicle counts at city boundary crossings.

Every crossing carries *direct* trips between its two cities, and *through* trips on any fastest
route between city centres that uses it, regardless of length. Counts alone can't separate the two,
so the estimate is the solution closest to a gravity prior that reproduces the counts. A crossing
with no count on a given day adds no constraint for that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    trim,
    when,
)

from lanewise.functions.clock import MINUTE
from lanewise.functions.geo import has_valid_coordinates, haversine_metres
from lanewise.ml.trip_balancing import LEGS_PER_BLOCK, balance_trips
from lanewise.operators.graph_blocks import EDGES_PER_BLOCK
from lanewise.operators.network import road_edges, segment_points
from lanewise.operators.paths import shortest_paths
from lanewise.operators.readings import (
    KMH_PER_METRE_PER_SECOND,
    having,
    mean_travel_times,
    aggregate_by_segment_and_day,
    filter_with_vehicles,
)
from lanewise.scratch import materialize

# Travel time at which the gravity prior, the product of the two city sizes, decays to a quarter.
DETERRENCE_SECONDS = 30 * MINUTE
# Default speed in km/h for roads without readings.
UNMEASURED_SPEED = 40.0

_CITY_PAIR_COLUMNS = ["origin_city", "destination_city"]
# Keeps the prior positive even when an outlier reading produces an extreme travel time.
_MIN_ROUTE_WEIGHT = 1e-9


def origin_destination_estimate(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Estimate total and through trips per city pair and day, with goodness-of-fit metrics.

    `vehicles_explained` is the trips' contribution to the crossing counts, and `residual` is the
    estimate's maximum relative error on those counts.
    """
    trips = col("trips")
    return (
        route_trips(readings, segments)
        .groupBy(*_CITY_PAIR_COLUMNS, "day")
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(when(size("crossings") > 1, trips).otherwise(0.0)).alias(
                "through_trips"
            ),
            F.sum(trips * col("n_counted")).alias("vehicles_explained"),
            F.max("residual").alias("residual"),
        )
    )


def route_trips(
    readings: DataFrame,
    segments: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
    legs_per_block: int = LEGS_PER_BLOCK,
) -> DataFrame:
    """Estimate `trips` per route for each `day` on which any of its crossings has a count.

    `crossings` lists the `report_id`s where the route crosses a city boundary. For every key and
    day, the trips over all its roads sum to its vehicle count.
    """
    points = materialize(_point_cities(segments))
    network = materialize(_build_network(readings, segments, points))
    routes = materialize(_build_routes(network, points, edges_per_block))
    vehicles = F.sum(col("vehicle_count").cast("double")).alias("vehicles")
    legs = materialize(
        routes.selectExpr(
            "route",
            "prior",
            "size(crossings) = 1 AS is_direct",
            "explode(crossings) AS report_id",
        ).join(
            aggregate_by_segment_and_day(filter_with_vehicles(readings), vehicles),
            "report_id",
        )
    )
    leg_counts = legs.groupBy("day", "route").agg(count("*").alias("n_counted"))
    balanced = balance_trips(legs, legs_per_block).join(leg_counts, ["day", "route"])
    return balanced.join(routes, "route").drop("route", "prior")


def _point_cities(segments: DataFrame) -> DataFrame:
    """Assign each point a `city` by majority vote, so one typo doesn't create a false boundary."""
    points_with_city = segment_points(segments).filter(trim("city") != "")
    return (
        points_with_city.groupBy("point", "city")
        .count()
        .groupBy("point")
        .agg(
            F.max(struct("count", "city")).city.alias("city"),
            F.sum("count").alias("n_roads"),
        )
    )


def _build_network(
    readings: DataFrame, segments: DataFrame, points: DataFrame
) -> DataFrame:
    """Build distinct road edges with travel time as `cost` and, for crossings, key as `mark`."""
    fallback_seconds = haversine_metres() * KMH_PER_METRE_PER_SECOND / UNMEASURED_SPEED
    crosses = col("origin_city") != col("destination_city")
    return (
        road_edges(segments.filter(has_valid_coordinates()))
        .groupBy("report_id", "src", "dst")
        .agg(F.min(fallback_seconds).alias("estimate"))
        .join(mean_travel_times(readings), "report_id", "left")
        .join(points.select("point", "city").toDF("src", "origin_city"), "src", "left")
        .join(
            points.select("point", "city").toDF("dst", "destination_city"),
            "dst",
            "left",
        )
        .withColumns(
            {
                "cost": coalesce("seconds", "estimate"),
                "mark": when(crosses, col("report_id")),
            }
        )
    )


def _build_routes(
    network: DataFrame, points: DataFrame, edges_per_block: int
) -> DataFrame:
    """Build the direct and through routes, each with an id, its crossings and its `prior`."""
    centre = F.max(struct("n_roads", "point")).point.alias("centre")
    cities = materialize(points.groupBy("city").agg(centre, count("*").alias("size")))
    direct_routes = (
        having(network, "mark")
        .groupBy(*_CITY_PAIR_COLUMNS, array("mark").alias("crossings"))
        .agg(F.min("cost").alias("cost"))
    )
    decay = greatest(
        (1 + col("cost") / DETERRENCE_SECONDS) ** -2, lit(_MIN_ROUTE_WEIGHT)
    )
    city_sizes = cities.select("city", "size")
    return (
        direct_routes.unionByName(
            _find_through_routes(network, cities, edges_per_block)
        )
        .join(city_sizes.toDF("origin_city", "origin_size"), "origin_city")
        .join(
            city_sizes.toDF("destination_city", "destination_size"), "destination_city"
        )
        .select(
            monotonically_increasing_id().alias("route"),
            *_CITY_PAIR_COLUMNS,
            "crossings",
            (decay * col("origin_size") * col("destination_size")).alias("prior"),
        )
    )


def _find_through_routes(
    network: DataFrame, cities: DataFrame, edges_per_block: int
) -> DataFrame:
    """Find the fastest multi-crossing routes between city centres (highest-degree junctions).

    Each city's streets are searched once to build shortcuts between its centre and its crossings.
    The intercity search then runs on that contracted graph.
    """
    edges = network.select(
        "src", "dst", "cost", "mark", col("origin_city").alias("area")
    )
    crossings = having(edges, "mark")
    centres = cities.select("city", "centre")
    entry_nodes, exit_nodes = (
        centres.select("centre")
        .union(crossings.select(endpoint))
        .distinct()
        .toDF("node")
        for endpoint in ("dst", "src")
    )
    shortcuts = shortest_paths(
        edges.filter("mark IS NULL"),
        entry_nodes.withColumn("origin", col("node")),
        exit_nodes,
        edges_per_block=edges_per_block,
    ).selectExpr("origin AS src", "node AS dst", "cost")
    contracted = shortcuts.unionByName(crossings.drop("area"), allowMissingColumns=True)
    paths = shortest_paths(
        contracted.withColumn("area", col("src")),
        centres.toDF("origin", "node"),
        centres.toDF("destination_city", "node"),
        edges_per_block=edges_per_block,
    )
    return paths.filter(size("marks") > 1).selectExpr(
        "origin AS origin_city", "destination_city", "marks AS crossings", "cost"
    )
