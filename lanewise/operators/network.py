"""Graph view of the segment register, with points as nodes and segments as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from lanewise.functions.geo import point_key
from lanewise.operators.readings import having


def segment_points(segments: DataFrame) -> DataFrame:
    """Return one row per `report_id` and finite endpoint (`point`), with a `city` for it."""
    endpoints = [
        struct(point_key(end).alias("point"), col(f"city{end}").alias("city"))
        for end in (1, 2)
    ]
    points = having(segments.select("report_id", inline(array(*endpoints))), "point")
    return points.groupBy("report_id", "point").agg(F.max("city").alias("city"))


def road_edges(segments: DataFrame) -> DataFrame:
    """Return the rows with two finite endpoints as directed edges from `src` to `dst`."""
    return having(
        segments.withColumns({"src": point_key(1), "dst": point_key(2)}), "src", "dst"
    )


def join_downstream_roads(
    upstream: DataFrame, downstream: DataFrame, *join_keys: str
) -> DataFrame:
    """Join `road_edges` rows to the downstream edges of other segments, excluding U-turns.

    The result has `upstream_id`, `downstream_id` and the remaining columns of both sides, which
    must also match on `join_keys`. Filter both sides first to avoid generating unneeded pairs.

    Turns are computed on distinct points before joining the segments. Otherwise, all segments that
    share the same placeholder coordinates would be cross-joined, only to be dropped as U-turns.
    """
    upstream_keys = ["_before", "_junction", *join_keys]
    downstream_keys = ["_junction", "_after", *join_keys]
    upstream = upstream.withColumnsRenamed(
        {"report_id": "upstream_id", "src": "_before", "dst": "_junction"}
    )
    downstream = downstream.withColumnsRenamed(
        {"report_id": "downstream_id", "src": "_junction", "dst": "_after"}
    )
    turns = (
        upstream.select(*upstream_keys)
        .distinct()
        .join(downstream.select(*downstream_keys).distinct(), ["_junction", *join_keys])
        .filter(col("_before") != col("_after"))
    )
    return (
        turns.join(upstream, upstream_keys)
        .join(downstream, downstream_keys)
        .filter(col("upstream_id") != col("downstream_id"))
        .drop("_before", "_junction", "_after")
    )
