"""Search for detours around closed roads within one bounded block of the network."""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def block_detours(edges: pd.DataFrame, frontier: pd.DataFrame) -> pd.DataFrame:
    """Extend each `closure`'s paths to its `goal`, or to boundary nodes reached at a lower cost.

    Each `frontier` row is a path to `node` at `cost`. It must avoid the segment `closed` and cost
    less than `bound`.
    """
    block, searches = _Block(edges), defaultdict(list)
    for path in frontier.itertuples():
        searches[path.closure, path.closed, path.goal, path.bound].append(path)
    results = [
        (closure, node, cost)
        for (closure, closed_id, goal, bound), starts in searches.items()
        for node, cost in block.search(
            {s.node: s.cost for s in starts}, closed_id, goal, bound
        )
    ]
    return pd.DataFrame(results, columns=["closure", "node", "cost"])


class _Block:
    def __init__(self, edges: pd.DataFrame):
        self._leaving = defaultdict(list)
        self._entering = defaultdict(list)
        self._shared = set()
        for edge in edges.itertuples():
            self._leaving[edge.src].append((edge.dst, edge.cost, edge.report_id))
            self._entering[edge.dst].append((edge.src, edge.report_id))
            self._shared.update(
                [edge.src] * edge.src_shared + [edge.dst] * edge.dst_shared
            )

    def search(
        self, min_costs: dict, closed_id: str, goal: str, bound: float
    ) -> list[tuple[str, float]]:
        """Run Dijkstra's algorithm, stopping at the goal so that it usually visits few edges."""
        queue = sorted((cost, node) for node, cost in min_costs.items())
        unreachable_checks = self._cut_off(goal, closed_id, set(min_costs))
        exits = []
        while queue and queue[0][0] < bound:
            cost, node = heapq.heappop(queue)
            if cost > min_costs[node]:
                continue
            if node == goal:
                return [*exits, (node, cost)]
            if next(unreachable_checks, False):
                return []
            if node in self._shared:
                exits.append((node, cost))
            for target, edge_cost, report_id in self._leaving.get(node, ()):
                if report_id != closed_id and cost + edge_cost < min_costs.get(
                    target, math.inf
                ):
                    min_costs[target] = cost + edge_cost
                    heapq.heappush(queue, (cost + edge_cost, target))
        return exits

    def _cut_off(self, goal: str, closed_id: str, starts: set) -> Iterator[bool]:
        """Search backwards from the goal, one node per step, yielding True if it is unreachable.

        Without this check, closing a dead end would make the search traverse the whole network.
        """
        visited, stack = {goal}, [goal]
        while stack:
            node = stack.pop()
            if node in starts or node in self._shared:
                return
            if node not in self._entering and node not in self._leaving:
                return
            sources = {
                src
                for src, report_id in self._entering.get(node, ())
                if report_id != closed_id
            } - visited
            visited |= sources
            stack += sources
            yield not stack
