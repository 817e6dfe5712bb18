"""Connected components by iterative graph contraction.

Each pass contracts every component within each block of edges to a single node. The remaining
links between blocks form a much smaller graph for the next pass. Representatives are chosen at
random, so the number of passes is logarithmic even when blocks have no locality (Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, row_number

from lanewise.operators.graph_blocks import EDGES_PER_BLOCK, block_roots
from lanewise.scratch import materialize, materialize_counting

log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (`node`, `component`) rows for the undirected edges (`src`, `dst`, `area`).

    Node IDs are strings, and each component is labelled with an arbitrary member. `area` is only a
    partitioning hint: edges with the same value are co-located in one block where they fit, which
    reduces the number of passes.
    """
    edges, n_edges = materialize_counting(edges)
    range_keys = ["area", "src", "dst"]
    levels = []
    while n_edges > edges_per_block:
        blocks = edges.repartitionByRange(
            math.ceil(n_edges / edges_per_block), *range_keys
        )
        is_link = col("root") != col("parent")
        roots, n_links = materialize_counting(
            _contract(blocks, seed=len(levels)), is_link
        )
        log.info("contracted %d edges to %d links between blocks", n_edges, n_links)
        levels.append(roots.where("is_first").select("node", "parent"))
        links = roots.where(is_link)
        # Add both directions and range-partition by source to co-locate each node's neighbours.
        edges = links.select("root", "parent").union(links.select("parent", "root"))
        edges = edges.toDF("src", "dst").distinct()
        n_edges = 2 * n_links
        range_keys = ["src", "dst"]

    # The remaining edges fit in one block, so no range bounds or cross-block links are needed.
    final_roots = _roots_by_block(edges.repartition(1), seed=len(levels))
    labels = materialize(final_roots.select("node", col("root").alias("component")))
    for level in reversed(levels):
        labels = level.join(
            labels.toDF("parent", "component"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    return labels


def _roots_by_block(blocks: DataFrame, seed: int) -> DataFrame:
    def find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = list(batches)
        if block:
            yield block_roots(pd.concat(block), seed)

    return blocks.select("src", "dst").mapInPandas(
        find_partition_roots, "node string, root string, rank bigint"
    )


def _contract(blocks: DataFrame, seed: int) -> DataFrame:
    """Return each node's `root` per block, with its lowest-ranked root as `parent`."""
    # Even a high-degree node has only one row per block, which limits skew in this window.
    node_window = Window.partitionBy("node").orderBy("rank", "root")
    return _roots_by_block(blocks, seed).select(
        "node",
        "root",
        first("root").over(node_window).alias("parent"),
        (row_number().over(node_window) == 1).alias("is_first"),
    )
