"""Road network queries that traverse connected segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import balance, detours, journeys, network, speed_map, trips
from lanewise.sources.tables import Tables


def road_network_components(spark: SparkSession, data: str) -> DataFrame:
    """Find the road network's connected components; small ones indicate bad coordinates."""
    return network.road_network_components(Tables(spark, data).segments())


def fastest_times_from_city_limits(spark: SparkSession, data: str) -> DataFrame:
    """Compute the shortest travel time from the city limits to each junction."""
    tables = Tables(spark, data)
    return network.fastest_times_from_city_limits(tables.readings(), tables.segments())


def congestion_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster congested segments and time slots into individual traffic jams."""
    tables = Tables(spark, data)
    return network.congestion_clusters(tables.readings(), tables.segments())


def queue_bottlenecks(spark: SparkSession, data: str) -> DataFrame:
    """Find segments at the head of queues, where a fix would relieve upstream congestion."""
    tables = Tables(spark, data)
    return network.queue_bottlenecks(tables.readings(), tables.segments())


def neighbour_speed_correlation(spark: SparkSession, data: str) -> DataFrame:
    """Compute the speed correlation and lag between each segment and its downstream neighbour."""
    tables = Tables(spark, data)
    return network.neighbour_speed_correlation(tables.readings(), tables.segments())


def estimate_unmeasured_speeds(spark: SparkSession, data: str) -> DataFrame:
    """Build a speed map, imputing speeds for segments without readings from their neighbours."""
    tables = Tables(spark, data)
    return speed_map.estimate_unmeasured_speeds(tables.readings(), tables.segments())


def origin_destination_estimate(spark: SparkSession, data: str) -> DataFrame:
    """Estimate daily trips between cities from the vehicle counts at city limits."""
    tables = Tables(spark, data)
    return trips.origin_destination_estimate(tables.readings(), tables.segments())


def tidal_flows(spark: SparkSession, data: str) -> DataFrame:
    """Compute the directional traffic imbalance of each two-way road by hour of day."""
    tables = Tables(spark, data)
    return balance.tidal_flows(tables.readings(), tables.segments())


def junction_balance(spark: SparkSession, data: str) -> DataFrame:
    """Compare inbound and outbound vehicle counts at each junction."""
    tables = Tables(spark, data)
    return balance.junction_balance(tables.readings(), tables.segments())


def street_journey_times(spark: SparkSession, data: str) -> DataFrame:
    """Compute each street's end-to-end travel time by departure time."""
    tables = Tables(spark, data)
    return journeys.street_journey_times(tables.readings(), tables.segments())


def closure_detours(spark: SparkSession, data: str) -> DataFrame:
    """Find the fastest detour around each segment, if any, for planning road works."""
    tables = Tables(spark, data)
    return detours.closure_detours(tables.readings(), tables.segments())
