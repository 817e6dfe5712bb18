"""Impute missing segment speeds by breadth-first propagation from measured segments.

Each segment gets the mean speed of its distinct neighbours. Enumerating them would be quadratic
at a high-degree junction, so two optimisations replace the full adjacency list:

- Segments with the same endpoints have the same neighbours and are grouped into one *stretch*.
- A stretch receives a single aggregate from its highest-degree point. It only enumerates the
  neighbours at its other points that aren't already included in that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from lanewise.concurrency import run_concurrently
from lanewise.operators.graph_blocks import EDGES_PER_BLOCK
from lanewise.operators.network import segment_points
from lanewise.operators.paths import shortest_paths
from lanewise.operators.propagation import propagate_means
from lanewise.operators.readings import filter_valid_speed
from lanewise.scratch import materialize


def estimate_unmeasured_speeds(
    readings: DataFrame, segments: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (`report_id`, `speed`, `hops`) for every key in the segment register.

    `hops` is 0 for a measured speed, otherwise the distance to the nearest measured segment.
    `speed` and `hops` are null in a connected component with no measured segment.
    """
    speeds = (
        filter_valid_speed(readings)
        .groupBy("report_id")
        .agg(avg("avg_speed").alias("measured"))
    )
    points = segment_points(segments).drop("city")
    members = materialize(
        _group_by_endpoints(segments, points).join(speeds, "report_id", "left")
    )
    is_measured = col("measured").isNotNull()
    stretch_points = materialize(
        members.join(points, "report_id")
        .groupBy("stretch", "point")
        .agg(count_if(~is_measured).alias("waiting"))
    )
    measured = materialize(
        members.filter(is_measured)
        .groupBy("stretch")
        .agg(avg("measured").alias("value"), count("*").alias("n"))
    )
    reachable, channels = run_concurrently(
        segments.sparkSession,
        lambda: materialize(_compute_hops(stretch_points, measured, edges_per_block)),
        lambda: materialize(_build_neighbour_channels(stretch_points)),
    )
    estimates = _propagate_speeds(measured, reachable, channels, edges_per_block)
    return members.join(estimates, "stretch", "left").select(
        "report_id",
        coalesce("measured", "speed").alias("speed"),
        when(is_measured, 0).otherwise(col("hops")).alias("hops"),
    )


def _group_by_endpoints(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Map each `report_id` to a `stretch`. Keys with no endpoints or over two get their own."""
    shared_key = concat_ws(" ", F.min("point"), F.max("point"))
    own_key = concat(lit("segment "), "report_id")
    return (
        points.unionByName(segments.select("report_id"), allowMissingColumns=True)
        .groupBy("report_id")
        .agg(
            when(count("point").between(1, 2), shared_key)
            .otherwise(own_key)
            .alias("stretch")
        )
    )


def _build_neighbour_channels(stretch_points: DataFrame) -> DataFrame:
    """Build (`stretch`, `channel`, `waiting`) rows so a stretch receives from each neighbour once.

    Rows with a null `waiting` are senders. The rest are receivers, where `waiting` counts the
    unmeasured segments. A stretch receives on its highest-degree point and on a private channel.
    """
    senders = stretch_points.select("stretch", "point")
    unmeasured = stretch_points.filter(col("waiting") > 0)
    anchors = (
        unmeasured.join(senders.groupBy("point").count(), "point")
        .groupBy("stretch", "waiting")
        .agg(F.max(struct("count", "point")).point.alias("anchor"))
        .withColumn("own", concat("stretch", lit(" alone")))
    )
    non_anchor_senders = (
        unmeasured.join(anchors, "stretch")
        .filter(col("point") != col("anchor"))
        .select("own", "anchor", "point")
        .join(senders, "point")
        .join(senders.toDF("stretch", "anchor"), ["stretch", "anchor"], "left_anti")
        .select("stretch", "own")
        .distinct()
    )
    receiver_channels = anchors.select(
        "stretch", explode(array("anchor", "own")).alias("channel"), "waiting"
    )
    sender_channels = senders.union(non_anchor_senders).toDF("stretch", "channel")
    return receiver_channels.unionByName(sender_channels, allowMissingColumns=True)


def _compute_hops(
    stretch_points: DataFrame, measured: DataFrame, edges_per_block: int
) -> DataFrame:
    """Return (`stretch`, `hops`, `waiting`) rows with the hop distance of unmeasured segments."""
    unmeasured = stretch_points.filter(col("waiting") > 0)
    inbound = unmeasured.selectExpr(
        "point AS src", "stretch AS dst", "1D AS cost", "point AS area"
    )
    edges = inbound.union(unmeasured.selectExpr("stretch", "point", "0D", "point"))
    sources = stretch_points.join(measured, "stretch").selectExpr(
        "'' AS origin", "point AS node"
    )
    targets = unmeasured.selectExpr("stretch AS node", "waiting").distinct()
    unmarked_edges = edges.withColumn("mark", lit(None).cast("string"))
    paths = shortest_paths(
        unmarked_edges, sources, targets, edges_per_block=edges_per_block
    )
    return paths.selectExpr("node AS stretch", "int(cost) AS hops", "waiting")


def _propagate_speeds(
    measured: DataFrame, reachable: DataFrame, channels: DataFrame, edges_per_block: int
) -> DataFrame:
    """Return (`stretch`, `speed`, `hops`) rows. Edges follow hop order, so they form a DAG."""
    seeds = measured.selectExpr("*", "'measured ' || stretch AS node")
    nodes = seeds.selectExpr("stretch", "node", "1 AS hops", "n").union(
        reachable.selectExpr("stretch", "stretch", "hops + 1", "waiting")
    )
    senders = nodes.join(channels.filter("waiting IS NULL"), "stretch").drop(
        "stretch", "waiting"
    )
    receivers = reachable.drop("waiting").join(
        channels.filter("waiting IS NOT NULL"), "stretch"
    )
    join_keys = ["channel", "hops"]
    channel_node = "channel || ' in wave ' || hops"
    outbound = senders.join(receivers, join_keys, "left_semi").selectExpr(
        "node AS src", f"{channel_node} AS dst", "n AS weight", "channel AS area"
    )
    inbound = receivers.join(
        senders.groupBy(*join_keys).agg(F.sum("n").alias("n")), join_keys
    )
    edges = materialize(
        outbound.union(inbound.selectExpr(channel_node, "stretch", "n", "stretch"))
    )
    speeds = propagate_means(edges, seeds.select("node", "value"), edges_per_block)
    return reachable.join(speeds.toDF("stretch", "speed"), "stretch")
