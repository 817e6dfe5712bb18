"""In-memory graph algorithms that each task runs on its own bounded block of edges.

Road graphs have a large diameter, so propagating one hop per shuffle would take hundreds of
shuffles. Processing each block in memory leaves only cross-block propagation to Spark.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

EDGES_PER_BLOCK = 100_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def block_roots(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Return the `root` of each node's connected component within the block.

    The root is the member with the lowest `rank`, a seeded hash that is consistent across blocks.
    """
    endpoint_idx, nodes = pd.factorize(
        pd.concat([edges["src"], edges["dst"]]).to_numpy()
    )
    ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").astype(np.int64)
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[endpoint_idx], 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def block_paths(
    edges: pd.DataFrame, frontier: pd.DataFrame, max_cost: float
) -> pd.DataFrame:
    """Extend the `frontier` paths along the block's edges to the destinations flagged `wanted`."""
    out_edges = defaultdict(list)
    for edge in edges.itertuples():
        out_edges[edge.src].append(
            (edge.dst, edge.cost, () if pd.isna(edge.mark) else (edge.mark,))
        )
    destinations = set(edges["dst"][edges["wanted"]])
    results = [
        (origin, node, cost, list(marks))
        for origin, paths in frontier.groupby("origin")
        for cost, node, marks in _dijkstra(out_edges, paths, max_cost)
        if node in destinations
    ]
    return pd.DataFrame(results, columns=["origin", "node", "cost", "marks"])


def block_means(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute weighted means for nodes whose `total` incoming weight resolves within the block."""
    out_edges = defaultdict(list)
    sums = defaultdict(float)
    weights = defaultdict(int)
    pending, means = [], []
    for edge in edges.itertuples():
        if pd.isna(edge.src):
            pending.append((edge, edge.sum))
        else:
            out_edges[edge.src].append(edge)
    while pending:
        edge, contribution = pending.pop()
        sums[edge.dst] += contribution
        weights[edge.dst] += edge.weight
        if weights[edge.dst] == edge.total:
            mean = sums[edge.dst] / edge.total
            means.append((edge.dst, mean))
            pending += [
                (out_edge, out_edge.weight * mean) for out_edge in out_edges[edge.dst]
            ]
    return pd.DataFrame(means, columns=["node", "value"])


def _dijkstra(
    out_edges: dict, frontier: pd.DataFrame, max_cost: float
) -> Iterator[tuple]:
    queue = [
        (path.cost, path.node, tuple(path.marks)) for path in frontier.itertuples()
    ]
    heapq.heapify(queue)
    min_costs = {node: cost for cost, node, _ in queue}
    while queue:
        cost, node, marks = heapq.heappop(queue)
        if cost > min_costs[node]:
            continue
        yield cost, node, marks
        for target, edge_cost, mark in out_edges[node]:
            new_cost = cost + edge_cost
            if new_cost <= max_cost and new_cost < min_costs.get(target, math.inf):
                min_costs[target] = new_cost
                heapq.heappush(queue, (new_cost, target, marks + mark))
