"""Multi-source shortest paths, computed by relaxing blocks of edges until convergence."""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lanewise.operators.graph_blocks import EDGES_PER_BLOCK, block_paths
from lanewise.scratch import (
    materialize,
    materialize_counting,
    materialize_observing,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Approximate number of origins per block replica. This bounds the output size of each search.
ORIGINS_PER_COPY = 50

_PATHS_SCHEMA = (
    "origin string, node string, cost double, marks array<string>, found_in int"
)
_NO_BLOCK = -1
_PASSES_PER_MERGE = 16


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame | None = None,
    max_cost: float = math.inf,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return (`origin`, `node`, `cost`, `marks`) for each node within `max_cost` of an origin.

    `edges` are directed: (`src`, `dst`, `cost`, `mark`, `area`), with non-negative costs. `marks`
    lists the non-null marks along the path. Edges in the same `area` share a block where they fit,
    and each block boundary along a path takes one iteration. `sources` has columns (`origin`,
    `node`); an origin may have any number of start nodes.

    If `targets` is given, the result is joined to it on `node`, and tasks emit paths to other
    nodes only if they continue into another block.
    """
    edges, n_edges = materialize_counting(edges)
    n_blocks = max(1, math.ceil(n_edges / edges_per_block))
    edges = materialize(
        edges.repartitionByRange(n_blocks, "area", "src", "dst").select(
            "src", "dst", "cost", "mark", spark_partition_id().alias("block")
        )
    )
    entry_nodes = edges.select(col("src").alias("node"), "block").distinct()
    edges = _flag_required_endpoints(edges, entry_nodes, targets)
    paths = sources.distinct().select(
        "origin",
        "node",
        lit(0.0).alias("cost"),
        array().cast("array<string>").alias("marks"),
        lit(_NO_BLOCK).alias("found_in"),
    )
    path_dfs, frontier = [paths], paths
    while True:
        # Discard each iteration's intermediate results and keep only the improved paths.
        with scratch_scope() as keep:
            frontier = keep(
                _relax_frontier(
                    edges, entry_nodes, frontier, path_dfs, max_cost, n_blocks
                )
            )
        path_dfs.append(frontier)
        if n_blocks == 1 or frontier.isEmpty():
            break
        if len(path_dfs) > _PASSES_PER_MERGE:
            path_dfs = [
                materialize(_min_cost_paths(reduce(DataFrame.unionByName, path_dfs)))
            ]
    paths = _min_cost_paths(reduce(DataFrame.unionByName, path_dfs)).drop("found_in")
    if targets is None:
        return paths
    return paths.join(targets, "node").select(
        *paths.columns, *targets.drop("node").columns
    )


def _relax_frontier(
    edges: DataFrame,
    entry_nodes: DataFrame,
    frontier: DataFrame,
    path_dfs: list[DataFrame],
    max_cost: float,
    n_blocks: int,
) -> DataFrame:
    """Extend the frontier into adjacent blocks and return the paths that improve on `path_dfs`."""
    seeds, metrics = materialize_observing(
        frontier.join(entry_nodes, "node").where(col("found_in") != col("block")),
        approx_count_distinct("origin").alias("n_origins"),
    )
    log.info(
        "extending the paths of %d origins in %d blocks", metrics["n_origins"], n_blocks
    )
    n_tasks = min(
        n_blocks * (1 + metrics["n_origins"] // ORIGINS_PER_COPY),
        max(n_blocks, edges.sparkSession.sparkContext.defaultParallelism),
    )
    extended = materialize(
        _min_cost_paths(_extend_paths(edges, seeds, max_cost, n_tasks))
    )
    # Semi-join first, so the known paths are scanned but not shuffled while the frontier is small.
    known = reduce(DataFrame.unionByName, path_dfs).join(
        extended, ["origin", "node"], "left_semi"
    )
    min_costs = known.groupBy("origin", "node").agg(F.min("cost").alias("least"))
    joined = extended.join(min_costs, ["origin", "node"], "left")
    return joined.where("least IS NULL OR cost < least").drop("least")


def _flag_required_endpoints(
    edges: DataFrame, entry_nodes: DataFrame, targets: DataFrame | None
) -> DataFrame:
    """Add a `wanted` flag: whether paths to an edge's `dst` are needed outside its block."""
    if targets is None:
        return edges.withColumn("wanted", lit(True))
    block_ranges = (
        entry_nodes.union(targets.select("node", lit(_NO_BLOCK)))
        .groupBy(col("node").alias("dst"))
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
    )
    is_required = expr("nvl(first != block OR last != block, false) AS wanted")
    return edges.join(block_ranges, "dst", "left").select(*edges.columns, is_required)


def _extend_paths(
    edges: DataFrame, seeds: DataFrame, max_cost: float, n_tasks: int
) -> DataFrame:
    """Extend the seed paths in each block, using one replica per `ORIGINS_PER_COPY` origins."""

    def extend_in_block(key, block_edges, block_seeds):
        return block_paths(block_edges, block_seeds, max_cost).assign(found_in=key[0])

    def group_by_replica(df: DataFrame, replica_id: Column):
        assigned = (
            df.join(replica_counts, "block")
            .withColumn("copy", replica_id)
            .drop("n_copies")
        )
        return assigned.repartition(n_tasks, "block", "copy").groupBy("block", "copy")

    n_replicas = ceil(count_distinct("origin") / ORIGINS_PER_COPY)
    replica_counts = seeds.groupBy("block").agg(n_replicas.alias("n_copies"))
    edge_groups = group_by_replica(
        edges, explode(sequence(lit(0), col("n_copies") - 1))
    )
    seed_groups = group_by_replica(seeds, pmod(xxhash64("origin"), "n_copies"))
    return edge_groups.cogroup(seed_groups).applyInPandas(
        extend_in_block, _PATHS_SCHEMA
    )


def _min_cost_paths(paths: DataFrame) -> DataFrame:
    best = F.min(struct("cost", "found_in", "marks")).alias("best")
    return paths.groupBy("origin", "node").agg(best).select("origin", "node", "best.*")
