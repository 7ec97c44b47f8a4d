"""Plan transfers between shards that minimize the number of bytes moved."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from turnpoint.errors import DataError
from turnpoint.llm.flow import MinCostFlowNetwork


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from the tail of one shard to the tail of another."""

    donor: int
    receiver: int
    size: int


def even_capacities(total_bytes: int, num_shards: int) -> list[int]:
    """Return shard capacities that sum to ``total_bytes`` and differ by at most one byte."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return [
        total_bytes // num_shards + (shard < total_bytes % num_shards)
        for shard in range(num_shards)
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers that cap shard ``n`` at ``capacities[n]`` bytes and empty unlisted shards.

    Solves a min-cost flow problem where a byte costs 0 to keep in place, 1 to move within a zone
    and 2 to move across zones. This minimizes total bytes moved, then cross-zone traffic. Routing
    through one hub per zone plus a cross-zone hub keeps the network linear in the number of shards.
    """
    zones, network = zones or {}, MinCostFlowNetwork()
    inbound_arcs = defaultdict(list)
    outbound_arcs = defaultdict(list)
    for shard, size in sorted(sizes.items()):
        network.add("before", ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        for hub, cost in ((("zone", zones.get(shard)), 1), ("between zones", 2)):
            inbound_arcs[hub].append(
                (shard, network.add(("old", shard), hub, size, cost))
            )
    for shard, capacity in enumerate(capacities):
        network.add(("new", shard), "after", capacity)
        for hub in (("zone", zones.get(shard)), "between zones"):
            outbound_arcs[hub].append(
                (shard, network.add(hub, ("new", shard), capacity))
            )
    if network.solve("before", "after") < sum(sizes.values()):
        raise DataError(
            f"{sum(sizes.values())} bytes do not fit into {sum(capacities)}"
        )

    transfers = []
    for hub, arcs in inbound_arcs.items():
        demands = deque(
            [shard, arc.flow] for shard, arc in outbound_arcs[hub] if arc.flow
        )
        for source, arc in arcs:
            supply = arc.flow
            while supply:
                target, demand = demands.popleft()
                size = min(supply, demand)
                transfers.append(Transfer(source, target, size))
                supply -= size
                if size < demand:
                    demands.appendleft([target, demand - size])
    return transfers
