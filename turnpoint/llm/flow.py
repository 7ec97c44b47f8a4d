"""Minimum-cost flow for networks built from aggregates, such as one node per source or shard."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field
from itertools import count


@dataclass(eq=False)
class Arc:
    """A directed edge with a residual capacity (``room``) and a cost per unit of flow."""

    head: Hashable
    room: int
    cost: int
    back: Arc = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        """The current flow on this arc."""
        return self.back.room


class MinCostFlowNetwork:
    """A flow network with integer capacities and costs, solved by the primal-dual method.

    Each phase finds the minimum augmenting path cost and then saturates all paths of that cost, so
    the running time depends on the number of distinct costs rather than the size of the capacities.
    """

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[Arc]] = defaultdict(list)
        self._price: dict[Hashable, int] = defaultdict(int)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> Arc:
        """Add an arc. Use parallel arcs with increasing costs to model a convex cost."""
        if capacity < 0 or cost < 0:
            raise ValueError("capacities and costs must not be negative")
        arc = Arc(head, capacity, cost)
        reverse_arc = Arc(tail, 0, -cost)
        arc.back, reverse_arc.back = reverse_arc, arc
        self._leaving[tail].append(arc)
        self._leaving[head].append(reverse_arc)
        return arc

    def solve(self, source: Hashable, sink: Hashable) -> int:
        """Compute the minimum-cost maximum flow and return the flow value."""
        total_flow = 0
        while self._raise_prices(source, sink):
            while sink in (level_graph := self._shortest_tight_arcs(source)):
                total_flow += _push_blocking_flow(level_graph, source, sink)
        return total_flow

    def _slack(self, tail: Hashable, arc: Arc) -> int:
        return arc.cost + self._price[tail] - self._price[arc.head]

    def _raise_prices(self, source: Hashable, sink: Hashable) -> bool:
        """Update node potentials so that shortest paths have zero reduced cost.

        Return False if the sink is unreachable.
        """
        distances, tiebreaker = {source: 0}, count()
        heap = [(0, next(tiebreaker), source)]
        while heap:
            tail_distance, _, tail = heapq.heappop(heap)
            if tail_distance > distances[tail]:
                continue
            for arc in self._leaving[tail]:
                new_distance = tail_distance + self._slack(tail, arc)
                if arc.room and new_distance < distances.get(arc.head, math.inf):
                    distances[arc.head] = new_distance
                    heapq.heappush(heap, (new_distance, next(tiebreaker), arc.head))
        for node, distance in distances.items():
            self._price[node] += distance
        return sink in distances

    def _shortest_tight_arcs(self, source: Hashable) -> dict[Hashable, list[Arc]]:
        """Build the BFS level graph of residual arcs with zero reduced cost."""
        depth = {source: 0}
        level_graph = {}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            admissible = [
                arc
                for arc in self._leaving[tail]
                if arc.room and not self._slack(tail, arc)
            ]
            for arc in admissible:
                if arc.head not in depth:
                    depth[arc.head] = depth[tail] + 1
                    queue.append(arc.head)
            level_graph[tail] = [
                arc
                for arc in reversed(admissible)
                if depth[arc.head] == depth[tail] + 1
            ]
        return level_graph


def _push_blocking_flow(
    level_graph: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
) -> int:
    """Augment paths in the level graph until the sink is unreachable, and return the flow added."""
    total_flow, path = 0, []
    while path or level_graph[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.back.room += bottleneck
            total_flow, path = total_flow + bottleneck, []
        elif not level_graph[node]:
            level_graph[path.pop().back.head].pop()
        elif level_graph[node][-1].room:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
    return total_flow
