"""Graph-based traffic analyses of the road network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lanewise.functions.clock import MINUTE, SLOT, day_of, slot_start
from lanewise.functions.geo import point_coordinates
from lanewise.functions.numeric import zero_if_negligible
from lanewise.operators.components import connected_components
from lanewise.operators.graph_blocks import EDGES_PER_BLOCK
from lanewise.operators.network import join_downstream_roads, road_edges, segment_points
from lanewise.operators.paths import shortest_paths
from lanewise.operators.readings import having, mean_travel_times, filter_valid_speed
from lanewise.operators.skew import lookup_join
from lanewise.operators.slots import (
    SLOTS_PER_HOUR,
    segment_slot_window,
    slots_by_hour,
    slow_slots,
)
from lanewise.scratch import materialize

JAM_SPEED = 20.0


def road_network_components(
    segments: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the id (smallest `report_id`) and size of each segment's connected component.

    Segments are linked to their endpoints rather than to each other, so a junction needs only one
    edge per road.
    """
    node = concat(lit("segment "), "report_id")
    edges = segment_points(segments).select(
        col("point").alias("src"), node.alias("dst"), col("city").alias("area")
    )
    members = materialize(
        segments.select("report_id", node.alias("node"))
        .distinct()
        .join(connected_components(edges, edges_per_block), "node", "left")
        .select("report_id", coalesce("component", "node").alias("component"))
    )
    components = members.groupBy("component").agg(
        F.min("report_id").alias("component_id"), count("*").alias("n_segments")
    )
    return lookup_join(members, components, "component").drop("component")


def congestion_clusters(
    readings: DataFrame,
    segments: DataFrame,
    jam_speed: float = JAM_SPEED,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Cluster slots below `jam_speed` into traffic jams across time and adjacent segments.

    A segment's consecutive congested slots are first collapsed into a run. Runs are then connected
    if they share an endpoint and a slot.
    """
    runs = materialize(
        slow_slots(readings, jam_speed)
        .withColumn("run", col("slot") - row_number().over(segment_slot_window()))
        .groupBy("report_id", "run")
        .agg(
            concat_ws(" ", lit("run"), F.min("slot"), "report_id").alias("node"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            count("*").alias("n_cells"),
            F.min("speed").alias("speed_min"),
        )
    )
    edges = (
        runs.join(segment_points(segments), "report_id")
        .withColumn("slot", explode(sequence("first_slot", "last_slot")))
        .select(concat_ws(" ", "slot", "point"), "node", "city")
        .toDF("src", "dst", "area")
    )
    return (
        runs.join(connected_components(edges, edges_per_block), "node", "left")
        .groupBy(coalesce("component", "node").alias("jam"))
        .agg(
            slot_start(F.min("first_slot")).alias("started_at"),
            F.min(struct("first_slot", "report_id")).report_id.alias("first_report_id"),
            slot_start(F.max("last_slot") + 1).alias("ended_at"),
            F.sum("n_cells").alias("n_cells"),
            count_distinct("report_id").alias("n_segments"),
            F.min("speed_min").alias("speed_min"),
        )
        .drop("jam")
    )


def queue_bottlenecks(
    readings: DataFrame, segments: DataFrame, jam_speed: float = JAM_SPEED
) -> DataFrame:
    """Find the segments where queues originate, excluding those only affected by spillback.

    A congested slot is a *queue head* if an upstream road is also congested and no downstream road
    is, ignoring U-turns. `vehicles` and `n_days` are aggregated over queue-head slots only.

    Roads are not joined pairwise at a junction. The min and max of its congested neighbours are
    enough to tell whether any exists other than a given one.
    """
    edges = (
        road_edges(segments)
        .filter("src != dst")
        .select("report_id", "src", "dst")
        .distinct()
    )
    jams = materialize(
        slow_slots(readings, jam_speed, "vehicles").join(edges, "report_id")
    )

    def aggregate_congested_neighbours(
        junction_col: str, neighbour_col: str, output_col: str
    ) -> DataFrame:
        min_max = array(F.min(neighbour_col), F.max(neighbour_col)).alias(output_col)
        return (
            jams.groupBy("slot", junction_col)
            .agg(min_max)
            .withColumnRenamed(junction_col, neighbour_col)
        )

    is_queue_head = expr(
        "size(array_remove(behind, dst)) > 0 AND nvl(ahead = array(src, src), true)"
    )
    return (
        jams.join(
            aggregate_congested_neighbours("src", "dst", "ahead"),
            ["slot", "dst"],
            "left",
        )
        .join(
            aggregate_congested_neighbours("dst", "src", "behind"),
            ["slot", "src"],
            "left",
        )
        .groupBy("report_id", "slot", "vehicles")
        .agg(bool_or(is_queue_head).alias("heads"))
        .groupBy("report_id")
        .agg(
            count("*").alias("n_jammed"),
            count_if("heads").alias("n_heading"),
            count_distinct(when(col("heads"), day_of(slot_start("slot")))).alias(
                "n_days"
            ),
            F.sum(when(col("heads"), col("vehicles"))).alias("vehicles"),
        )
        .filter(col("n_heading") > 0)
    )


def fastest_times_from_city_limits(
    readings: DataFrame, segments: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the shortest measured travel time to each point from any city entry point."""
    entry_points = (
        road_edges(segments)
        .filter(col("city1") != col("city2"))
        .select(lit("city limits").alias("origin"), col("dst").alias("node"))
    )
    edges = (
        road_edges(segments)
        .join(mean_travel_times(readings), "report_id")
        .groupBy("src", "dst")
        .agg(F.min("seconds").alias("cost"), F.max("city1").alias("area"))
        .withColumn("mark", lit(None).cast("string"))
    )
    paths = shortest_paths(edges, entry_points, edges_per_block=edges_per_block)
    return paths.select(*point_coordinates("node"), col("cost").alias("seconds"))


def neighbour_speed_correlation(
    readings: DataFrame,
    segments: DataFrame,
    lag_slots: Sequence[int] = (0, 1, 2),
    min_matches: int = 12,
) -> DataFrame:
    """Compute the lagged speed correlation between each segment and its downstream neighbours.

    Neighbours are joined on hourly buckets; individual slots are matched only within the join task.
    """
    hourly_speeds = materialize(slots_by_hour(filter_valid_speed(readings), "speed"))
    n_slots = F.sum(size(array_compact("speed"))).alias("n_slots")
    eligible_segments = (
        hourly_speeds.groupBy("report_id")
        .agg(n_slots)
        .filter(col("n_slots") >= min_matches)
    )
    measured_roads = materialize(
        road_edges(segments)
        .select("report_id", "src", "dst")
        .distinct()
        .join(eligible_segments, "report_id", "left_semi")
    )
    # A lagged slot can fall into a later hourly bucket.
    shifts = list(range(0, max(lag_slots) + SLOTS_PER_HOUR, SLOTS_PER_HOUR))
    speed_pairs = (
        hourly_speeds.toDF("downstream_id", "first_slot", "hour_ahead")
        .join(
            join_downstream_roads(measured_roads, measured_roads).distinct(),
            "downstream_id",
        )
        .withColumn("shift", explode(lit(shifts)))
        .withColumn("first_slot", col("first_slot") + col("shift"))
        .join(
            hourly_speeds.toDF("upstream_id", "first_slot", "hour_behind"),
            ["upstream_id", "first_slot"],
        )
        .withColumn("lag", explode(lit(list(lag_slots))))
        .select("*", posexplode("hour_ahead").alias("place", "ahead"))
        .withColumn("behind", get("hour_behind", expr("place + lag - shift")))
        .transform(having, "ahead", "behind")
    )
    both_have_variance = (F.min("ahead") < F.max("ahead")) & (
        F.min("behind") < F.max("behind")
    )
    pearson = try_divide(
        covar_pop("ahead", "behind"), stddev_pop("ahead") * stddev_pop("behind")
    )
    lag_minutes = (col("lag") * (SLOT // MINUTE)).alias("lag_minutes")
    return (
        speed_pairs.groupBy("upstream_id", "downstream_id", lag_minutes)
        .agg(
            count("*").alias("n"),
            when(both_have_variance, zero_if_negligible(pearson)).alias("correlation"),
        )
        .filter(col("n") >= min_matches)
    )
