"""Compare two clusterings whose cluster IDs were assigned independently."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import project, summarize


@dataclass(frozen=True)
class ClusterAgreement:
    """A contingency table of ZIPs by old and new cluster, with the old-to-new cluster mapping."""

    table: list[list[int]]
    pairing: tuple[int, ...]

    @property
    def total(self) -> int:
        """The number of ZIPs present in both clusterings."""
        return sum(map(sum, self.table))

    @property
    def changed(self) -> int:
        """The number of ZIPs that changed cluster, after aligning cluster IDs."""
        return self.total - _count_matched_zips(self.table, self.pairing)

    @property
    def share(self) -> float | None:
        """The fraction of ZIPs that stayed in the same cluster, after aligning cluster IDs."""
        return (
            _count_matched_zips(self.table, self.pairing) / self.total
            if self.total
            else None
        )


def compare_clusterings(old: DataFrame, new: DataFrame, k: int) -> ClusterAgreement:
    """Cross-tabulate two DataFrames of ``zip`` and ``cluster_id`` for cluster IDs below ``k``.

    Selects the pairing that matches the most ZIPs, breaking ties in lexicographic order. The search
    is exhaustive, which is practical because a segmentation has only a few clusters.
    """
    joined = project(old, "zip", old="cluster_id").join(
        project(new, "zip", new="cluster_id"), "zip"
    )
    in_range = joined.filter(f"least(old, new) >= 0 AND greatest(old, new) < {k}")
    table = [[0] * k for _ in range(k)]
    for cell in summary_rows(summarize(in_range, ["old", "new"], n="count(*)")):
        table[cell["old"]][cell["new"]] = cell["n"]
    return ClusterAgreement(
        table,
        max(
            permutations(range(k)),
            key=lambda pairing: _count_matched_zips(table, pairing),
        ),
    )


def _count_matched_zips(table: list[list[int]], pairing: tuple[int, ...]) -> int:
    return sum(row[new_id] for row, new_id in zip(table, pairing))
