"""Find the fastest detour for each road closure using measured travel times.

Most detours span only a few streets, so each search begins in the graph blocks containing the
closed road's start node. Only paths that exit a block at a lower cost than the best known detour
are expanded, with one iteration per block crossing. There is no limit on detour length.

Every table here scales with the network, so all joins are shuffle joins. Otherwise Spark would
collect and broadcast the tables based on their compressed sizes, and repeat that every iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from lanewise.operators.detour_blocks import block_detours
from lanewise.operators.graph_blocks import EDGES_PER_BLOCK
from lanewise.operators.network import road_edges
from lanewise.operators.readings import having, mean_travel_times
from lanewise.schemas import COORDINATES
from lanewise.scratch import materialize, materialize_counting

_NO_BLOCK = -1


def closure_detours(
    readings: DataFrame, segments: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each distinct road's `direct_seconds` and its `detour_seconds` when closed.

    A closure excludes all edges with the road's `report_id`. Roads without a measured travel time
    are not traversable. `detour_seconds` is null if no alternative route exists.
    """
    closures, n_edges = materialize_counting(
        road_edges(segments)
        .groupBy("report_id", *COORDINATES, "src", "dst")
        .agg(F.max("city1").alias("area"))
        .join(mean_travel_times(readings).hint("merge"), "report_id", "left")
        .withColumn("closure", monotonically_increasing_id()),
        col("seconds").isNotNull(),
    )
    n_blocks = max(1, math.ceil(n_edges / edges_per_block))
    edges = materialize(_assign_edge_blocks(having(closures, "seconds"), n_blocks))
    node_blocks = edges.selectExpr("src AS node", "block").distinct()
    targets = closures.selectExpr("closure", "report_id AS closed", "dst AS goal")

    frontier = closures.selectExpr(
        "closure", "src AS node", "0D AS cost", f"{_NO_BLOCK} AS found_in"
    )
    all_paths = frontier
    active_paths = frontier
    active_targets = targets
    while True:
        bounds = active_targets.join(
            _best_cost_bounds(active_paths, active_targets), "closure", "left"
        )
        candidates, n_candidates = materialize_counting(
            frontier.join(bounds.fillna(math.inf, "bound").hint("merge"), "closure")
            .join(node_blocks.hint("merge"), "node")
            .where("cost < bound AND found_in != block")
        )
        if not n_candidates:
            return closures.join(
                _best_cost_bounds(all_paths, targets), "closure", "left"
            ).selectExpr(
                "report_id",
                *COORDINATES,
                "seconds AS direct_seconds",
                "bound AS detour_seconds",
            )
        # Closures with no candidates have converged, so avoid shuffling their paths again.
        active_targets = candidates.select(*targets.columns).distinct()
        active_paths = materialize(
            active_paths.join(candidates.hint("merge"), "closure", "left_semi")
        )
        frontier = materialize(
            _filter_improved_paths(_search_blocks(edges, candidates), active_paths)
        )
        all_paths = all_paths.unionByName(frontier)
        active_paths = active_paths.unionByName(frontier)


def _best_cost_bounds(paths: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum path cost as `bound` for each closure whose target has been reached."""
    complete_paths = paths.join(targets.hint("merge"), "closure").where("node = goal")
    return _min_cost_by_key(complete_paths, "bound", "closure").hint("merge")


def _assign_edge_blocks(measured_edges: DataFrame, n_blocks: int) -> DataFrame:
    """Range-partition edges into blocks and flag endpoints that are shared with another block."""
    edges = materialize(
        measured_edges.repartitionByRange(n_blocks, "area", "src", "dst").selectExpr(
            "report_id",
            "src",
            "dst",
            "seconds AS cost",
            "spark_partition_id() AS block",
        )
    )
    points = edges.select(explode(array("src", "dst")).alias("point"), "block")
    boundary_flags = points.groupBy("point").agg(F.min("block") < F.max("block"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            boundary_flags.toDF(endpoint, f"{endpoint}_shared").hint("merge"), endpoint
        )
    return edges


def _search_blocks(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    def search_block(key, block_edges, block_candidates):
        return block_detours(block_edges, block_candidates).assign(found_in=key[0])

    # Skip targets with no incoming edges, since they are unreachable.
    candidates = candidates.join(
        edges.selectExpr("dst AS goal").hint("merge"), "goal", "left_semi"
    )
    cogrouped = edges.groupBy("block").cogroup(candidates.groupBy("block"))
    schema = "closure bigint, node string, cost double, found_in int"
    return cogrouped.applyInPandas(search_block, schema)


def _filter_improved_paths(new_paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    min_cost_path = F.min(struct("cost", "found_in")).alias("new")
    best_new_paths = new_paths.groupBy("closure", "node").agg(min_cost_path)
    previous_costs = _min_cost_by_key(known_paths, "old", "closure", "node")
    joined = best_new_paths.join(
        previous_costs.hint("merge"), ["closure", "node"], "left"
    )
    return joined.where("old IS NULL OR new.cost < old").select(
        "closure", "node", "new.*"
    )


def _min_cost_by_key(paths: DataFrame, output_col: str, *key_cols: str) -> DataFrame:
    return paths.groupBy(*key_cols).agg(F.min("cost").alias(output_col))
