"""Link near-duplicate texts through shared signatures and group them into connected components.

Nodes that share a `prefixes` signature fall into one bucket, and candidate pairs from each bucket
are verified against their texts. A bucket of near-duplicates would produce a quadratic number of
pairs, so for grouping its members are first compared with a single leader. Pairs that are already
connected cannot change a group and are never generated. All remaining cross-group pairs are then
verified too.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from turnpoint.llm.components import connected_components
from turnpoint.llm.prefixes import PrefixScheme
from turnpoint.llm.rows import join_lookup
from turnpoint.operators.bounded import create_local_dataframe, collect_aggregates
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.storage import materialize

NODE_SCHEMA = """node BIGINT, digest STRING, n_shingles BIGINT, text STRING, signatures ARRAY<BIGINT>,
    rooms ARRAY<BIGINT>"""

_PAIRS_PER_ENTRY = 8
_TILE_ENTRIES = 64


def find_group_roots(nodes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the ``root`` of every linked ``node``, excluding the roots themselves."""
    entries = _explode_signatures(nodes)
    previous_pair_count = math.inf
    roots = create_local_dataframe(nodes.sparkSession, [], "node BIGINT, root BIGINT")
    for iteration in count():
        links = _verified(_leader_pairs(entries, scheme, iteration), nodes, scheme)
        merges = connected_components(links)
        roots = _apply_merges(roots, merges).unionByName(merges)
        entries = _get_unresolved_entries(
            materialize(_apply_merges(entries, merges)), scheme
        )
        pair_count_expr = "coalesce(sum(IF(root = main_root, 0D, members)), 0)"
        remaining = collect_aggregates(
            entries, entries="count(*)", pairs=pair_count_expr
        )
        stalled = iteration > 1 and remaining["pairs"] > previous_pair_count / 2
        if stalled or remaining["pairs"] <= _PAIRS_PER_ENTRY * remaining["entries"]:
            break
        entries = entries.drop("main_root", "members")
        previous_pair_count = remaining["pairs"]
    if not remaining["pairs"]:
        return roots
    candidate_pairs = _bucket_pairs(
        entries.filter("root <> main_root"), entries, scheme
    )
    merges = connected_components(_verified(candidate_pairs, nodes, scheme))
    return _apply_merges(roots, merges).unionByName(merges)


def find_all_links(nodes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return every linked pair of nodes, ``first`` and ``second``, with its ``similarity``."""
    entries = _get_unresolved_entries(_explode_signatures(nodes), scheme)
    return _verified(_bucket_pairs(entries, entries, scheme), nodes, scheme).drop(
        "one", "other"
    )


def _explode_signatures(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "node",
        "node AS root",
        "n_shingles AS size",
        "inline(arrays_zip(signatures, rooms)) AS (signature, room)",
    )


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``root`` with the root it was merged into, if any."""
    joined = join_lookup(
        rows, project(merges, root="node", new_root="root"), "root", "left"
    )
    return derive(joined, root="coalesce(new_root, root)").drop("new_root")


def _leader_pairs(
    entries: DataFrame, scheme: PrefixScheme, iteration: int
) -> DataFrame:
    """Pair bucket members with a leader: initially the most representative, then one chosen by hash."""
    priority_expr = f"xxhash64({iteration}, node)" if iteration else "room / size"
    leader_expr = (
        f"max(struct({priority_expr}, struct(node, root, size, room) AS entry)).entry"
    )
    buckets = summarize(entries, ["signature"], partner=leader_expr, members="count(*)")
    leaders = materialize(buckets.filter("members > 1").drop("members"))
    return _filter_candidate_pairs(join_lookup(entries, leaders, "signature"), scheme)


def _get_unresolved_entries(entries: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return entries of buckets that span multiple groups, with the bucket's size and largest group."""
    groups = summarize(
        entries, ["signature", "root"], n="count(*)", smallest="min(size)"
    )
    buckets = summarize(
        groups,
        ["signature"],
        groups="count(*)",
        members="sum(n)",
        smallest="min(smallest)",
        main_root="max(struct(n, root)).root",
    )
    unresolved = join_lookup(
        entries, materialize(buckets.filter("groups > 1").drop("groups")), "signature"
    )
    return materialize(
        unresolved.filter(_meets_threshold("room", "size + smallest", scheme)).drop(
            "smallest"
        )
    )


def _bucket_pairs(
    probe_entries: DataFrame, entries: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Pair probe entries with the other members of their buckets, salting large buckets into tiles."""
    tile_count_expr = f"ceil(members / {_TILE_ENTRIES})"
    salted = derive(entries, tile=f"pmod(xxhash64(node), {tile_count_expr})")
    explode_tiles_expr = f"explode(sequence(0L, {tile_count_expr} - 1))"
    replicated = project(
        probe_entries,
        "signature",
        partner="struct(node, root, size, room)",
        tile=explode_tiles_expr,
    )
    return _filter_candidate_pairs(
        salted.join(replicated, ["signature", "tile"]), scheme
    )


def _filter_candidate_pairs(joined: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the distinct cross-group pairs whose sizes and overlap bounds can meet the threshold."""
    threshold_condition = _meets_threshold(
        "least(room, partner.room)", "size + partner.size", scheme
    )
    pairs = project(
        joined.filter(f"root <> partner.root AND {threshold_condition}"),
        first="least(node, partner.node)",
        second="greatest(node, partner.node)",
        one="least(root, partner.root)",
        other="greatest(root, partner.root)",
    )
    return pairs.distinct()


def _meets_threshold(overlap: str, total_size: str, scheme: PrefixScheme) -> str:
    numerator, denominator = scheme.threshold.as_integer_ratio()
    return f"{overlap} * {numerator + denominator} >= ({total_size}) * {numerator}"


def _verified(pairs: DataFrame, nodes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Compute each pair's exact ``similarity`` from its texts and keep those that meet the threshold.

    The texts are attached with sort-merge joins, so Spark can split skewed partitions where one
    leader has many pairs.
    """

    @arrow_udf("double")
    def compute_similarity(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=8)(scheme.shingles)
        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(first_texts, second_texts)
        )
        return pa.array(
            [scheme.link_strength(*pair) for pair in set_pairs], pa.float64()
        )

    joined = pairs
    texts = nodes.filter("text IS NOT NULL")
    for side in ("first", "second"):
        side_texts = project(texts, **{side: "node", f"{side}_text": "binary(text)"})
        joined = joined.join(side_texts.hint("merge"), side)
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for the filter.
    similarity = compute_similarity.asNondeterministic()("first_text", "second_text")
    return joined.select(*pairs.columns, similarity.alias("similarity")).dropna()
