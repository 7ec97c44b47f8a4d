"""Mix possibly overlapping sources to target weights, repeating documents as little as possible.

Documents that belong to the same set of sources form a pattern. A minimum-cost flow allocates each
pattern's size to the quotas of its sources, at a cost that rises with every additional epoch. Each
pattern's documents are then ordered by a seeded hash (the draw), and each flow maps to intervals
in that order. The plan is therefore just a few draw ranges, and applying it needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from turnpoint.functions.literals import quoted
from turnpoint.llm.flow import MinCostFlowNetwork
from turnpoint.llm.rows import ROW_KEY, wrap_in_struct
from turnpoint.llm.words import WORD_COUNT
from turnpoint.operators.bounded import create_local_dataframe, summary_rows
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.storage import materialize

Source = str | None
Weights = Mapping[Source, float]

_DRAW_BITS = 62
_BUCKET_BITS = 12
_COST_STEPS = 4


@dataclass(frozen=True)
class MixPlan:
    """A solved mix. ``routed`` falls short of a target only where overlapping sources compete."""

    sizes: dict[Source, int]
    targets: dict[Source, float]
    routed: dict[Source, int]
    keys: dict[str, str]
    picks: DataFrame

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``charged_to``, which lists the source each sampled copy counts towards."""
        passthrough_columns = (
            quoted(name) for name in docs.columns if name.lower() != "charged_to"
        )
        return self._charged(docs).select(
            *(f"document.{name}" for name in passthrough_columns), "charged_to"
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        return (
            self._charged(docs)
            .select("document", explode("charged_to"))
            .select("document.*")
        )

    def _charged(self, docs: DataFrame) -> DataFrame:
        joined = wrap_in_struct(docs, **self.keys).join(
            broadcast(self.picks), "pattern", "left"
        )
        sources_expr = (
            "filter(picks, pick -> draw >= pick.low AND draw < pick.high).source"
        )
        return project(
            joined, "document", charged_to=f"coalesce({sources_expr}, array())"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    sources: str = "array(source)",
    size: str = WORD_COUNT,
    identity: str = ROW_KEY,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total size of all documents.

    ``sources``, ``size`` and ``identity`` are SQL expressions for a document's array of sources,
    token count (word count by default) and sampling key. ``weights`` maps sources to weights, or
    is a callable that builds that mapping from the sources sorted by code point, null last. No
    document is sampled more than ``max_epochs`` times, so each target is capped at that multiple of
    its source's size and the excess is redistributed to the other sources. Documents are never
    split, so each flow is accurate to half a document at either end. The same rows and seed always
    give the same mix.

    Null is a valid source. A document with no sources, or only unweighted ones, is never sampled.
    A null text or size counts as 0. Rows with the same identity are sampled together or not at
    all. Having more patterns than `summary_rows` allows raises an error.
    """
    key_exprs = {
        "pattern": f"to_json(array_sort(array_distinct(cast({sources} AS ARRAY<STRING>))))",
        "draw": f"shiftrightunsigned(xxhash64({seed}, {identity}), {64 - _DRAW_BITS})",
    }
    draws = materialize(project(docs, **key_exprs, size=f"greatest(bigint({size}), 0)"))
    pattern_totals = summary_rows(summarize(draws, ["pattern"], size="sum(size)"))
    capacities = dict(
        sorted(
            (row["pattern"], row["size"]) for row in pattern_totals if row["pattern"]
        )
    )
    source_sizes: dict[Source, int] = {}
    for pattern, capacity in capacities.items():
        for source in json.loads(pattern):
            source_sizes[source] = source_sizes.get(source, 0) + capacity

    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    budget = Fraction(budget_share) * sum(row["size"] for row in pattern_totals)
    limits = {
        source: max_epochs * source_size for source, source_size in source_sizes.items()
    }
    targets = allocate_capped_shares(budget, weights, limits)
    flows = route(
        capacities, {source: round(t) for source, t in targets.items()}, max_epochs
    )
    routed = dict.fromkeys(source_sizes, 0)
    for pattern_flows in flows.values():
        for source, amount in pattern_flows.items():
            routed[source] += amount
    sampling_ranges = _build_sampling_ranges(draws, capacities, flows)
    return MixPlan(
        source_sizes,
        {source: float(t) for source, t in targets.items()},
        routed,
        key_exprs,
        sampling_ranges,
    )


def allocate_capped_shares(
    budget: Fraction, weights: Weights, limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess until no share exceeds its limit."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    shares = dict.fromkeys(limits, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        shares[source] = min(
            Fraction(limits[source]),
            budget * positive_weights[source] / remaining_weight,
        )
        budget -= shares[source]
        remaining_weight -= positive_weights[source]
    return shares


def route(
    capacities: Mapping[str, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[str, dict[Source, int]]:
    """Compute how much each pattern (a JSON list of sources) contributes to each of its sources.

    Each quarter epoch over a pattern costs more than the previous one. Each quarter of a quota also
    costs more than the previous one, so sources competing for limited capacity share the shortfall.
    """
    network, arcs = MinCostFlowNetwork(), {}
    for pattern, capacity in capacities.items():
        for cost, amount in enumerate(
            _split_evenly(max_epochs * capacity, max_epochs * _COST_STEPS)
        ):
            network.add("corpus", pattern, amount, cost)
        arcs[pattern] = {
            source: network.add(pattern, ("quota", source), max_epochs * capacity)
            for source in json.loads(pattern)
        }
    for source, quota in quotas.items():
        for cost, amount in enumerate(_split_evenly(quota, _COST_STEPS)):
            network.add(("quota", source), "mix", amount, cost)
    network.solve("corpus", "mix")
    return {
        pattern: {source: arc.flow for source, arc in pattern_arcs.items() if arc.flow}
        for pattern, pattern_arcs in arcs.items()
    }


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [
        high - low
        for low, high in pairwise(total * i // n_parts for i in range(n_parts + 1))
    ]


def _stretches(
    capacity: int, flows: Mapping[Source, int]
) -> Iterator[tuple[Source, int, int]]:
    """Yield consecutive (source, start, end) intervals for the flows, wrapping at ``capacity``."""
    start = 0
    for source, amount in flows.items():
        while amount:
            end = min(start + amount, capacity)
            yield source, start, end
            amount = amount - (end - start)
            start = end % capacity


def _build_sampling_ranges(
    draws: DataFrame,
    capacities: Mapping[str, int],
    flows: Mapping[str, Mapping[Source, int]],
) -> DataFrame:
    """Return one row per pattern with the draw range for each of its flow intervals."""
    intervals = {
        pattern: list(_stretches(capacities[pattern], pattern_flows))
        for pattern, pattern_flows in flows.items()
    }
    cut_points = [
        (pattern, end)
        for pattern, pattern_intervals in intervals.items()
        for end in {end for _, _, end in pattern_intervals} - {capacities[pattern]}
    ]
    thresholds = _find_draw_thresholds(draws, cut_points)
    for pattern, capacity in capacities.items():
        thresholds |= {(pattern, 0): 0, (pattern, capacity): 1 << _DRAW_BITS}
    rows = [
        (
            pattern,
            [
                (source, thresholds[pattern, low], thresholds[pattern, high])
                for source, low, high in pattern_intervals
            ],
        )
        for pattern, pattern_intervals in intervals.items()
    ]
    schema = (
        "pattern STRING, picks ARRAY<STRUCT<source: STRING, low: BIGINT, high: BIGINT>>"
    )
    return create_local_dataframe(draws.sparkSession, rows, schema)


def _find_draw_thresholds(
    draws: DataFrame, cut_points: list[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each cut point to an exclusive draw bound for documents whose midpoint precedes it.

    Sizes are first aggregated by draw bucket. Only the bucket containing a cut point is then
    sorted, so no task sorts a whole pattern.
    """
    cut_points_df = broadcast(
        create_local_dataframe(
            draws.sparkSession, cut_points, "pattern STRING, cut BIGINT"
        )
    )
    draws = derive(draws, bucket=f"shiftright(draw, {_DRAW_BITS - _BUCKET_BITS})")
    buckets = derive(
        summarize(draws, ["pattern", "bucket"], size="sum(size)"),
        start="sum(size) OVER (PARTITION BY pattern ORDER BY bucket) - size",
    )
    boundary_buckets = buckets.join(cut_points_df, "pattern").filter(
        "cut >= start AND cut < start + size"
    )
    boundary_draws = draws.join(
        broadcast(boundary_buckets.drop("size")), ["pattern", "bucket"]
    )
    cumulative_sizes = derive(
        summarize(
            boundary_draws, ["pattern", "cut", "start", "draw"], size="sum(size)"
        ),
        end="start + sum(size) OVER (PARTITION BY pattern, cut ORDER BY draw)",
    )
    threshold_expr = (
        "coalesce(min(draw) FILTER (WHERE 2 * end - size >= 2 * cut), max(draw) + 1)"
    )
    threshold_rows = summary_rows(
        summarize(cumulative_sizes, ["pattern", "cut"], draw=threshold_expr),
        len(cut_points),
    )
    return {(row["pattern"], row["cut"]): row["draw"] for row in threshold_rows}
