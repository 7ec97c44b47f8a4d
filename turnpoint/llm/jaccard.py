"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

Identical texts are deduplicated into one node. `tallies` counts all shingles, `prefixes` builds
signatures from each node's rarest shingles, and `linking` verifies nodes that share a signature.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnpoint.llm.linking import NODE_SCHEMA, find_all_links, find_group_roots
from turnpoint.llm.prefixes import PrefixScheme
from turnpoint.llm.rows import TEXT_DIGEST, wrap_in_struct, join_lookup, select_texts
from turnpoint.llm.tallies import PART_BYTES, TextPartitions, HashCounts
from turnpoint.llm.words import lengths_to_offsets
from turnpoint.operators.frames import derive, latest_per_key, project, summarize
from turnpoint.storage import materialize


def find_similar_pairs(
    docs: DataFrame, **options: object
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from each row to its text.

    Each text is represented by the smallest id among its exact duplicates. The links have
    ``first_id``, ``second_id`` and ``similarity``; the mapping has ``doc_id`` and
    ``representative_id``. Every pair of near duplicates produces a link, so prefer
    `find_similarity_groups` if groups are sufficient. See that function for the options.
    """
    doc_digests, nodes, scheme = _build_text_signatures(docs, **options)
    representatives = materialize(
        summarize(doc_digests, ["digest"], representative_id="min(doc_id)")
    )
    nodes_with_ids = nodes.join(representatives, "digest")
    links = find_all_links(nodes, scheme)
    for node_col, id_col in (("first", "one"), ("second", "other")):
        links = links.join(
            project(nodes_with_ids, **{node_col: "node", id_col: "representative_id"}),
            node_col,
        )
    id_exprs = {
        "first_id": "least(one, other)",
        "second_id": "array_sort(array(one, other))[1]",
    }
    members = join_lookup(doc_digests, representatives, "digest").drop("digest")
    return project(links, **id_exprs, similarity="similarity"), members


def find_similarity_groups(docs: DataFrame, **options: object) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_rows`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold`` (default 0.8). A shingle has ``shingle_words`` words (default 5), and a shorter
    text forms a single shingle. Words are split on ASCII whitespace and A to Z are lowercased. A
    text that is null or has no words has an empty set and is never linked.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is
    null only if all of those ids are null. Rows with the same id are evaluated independently, and
    duplicate rows each produce an output row.

    ``class_limits`` and ``part_bytes`` only tune performance and never affect the result.
    """
    doc_digests, text_groups = _group_texts(docs, **options)
    return project(
        join_lookup(doc_digests, text_groups, "digest"),
        "doc_id",
        "n_shingles",
        component_id="IF(n_shingles = 0, doc_id, component_id)",
        component_rows="IF(n_shingles = 0, 1, component_rows)",
    )


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_similarity_groups`.

    Ties are broken deterministically. Rows with no words are always kept.
    """
    _, text_groups = _group_texts(docs, **options)
    duplicates = text_groups.filter("component_rows > 1 AND n_shingles > 0")
    group_lookup = project(duplicates, "digest", "component_id", "leads")
    joined = join_lookup(
        wrap_in_struct(docs, digest=TEXT_DIGEST), group_lookup, "digest", "left"
    )
    is_singleton = "leads IS NULL"
    is_representative = "leads AND document.doc_id <=> component_id"
    if duplicates.filter("leads AND first_rows > 1").isEmpty():
        return joined.filter(f"{is_singleton} OR {is_representative}").select(
            "document.*"
        )
    representatives = latest_per_key(
        joined.filter(is_representative), ["digest"], ["to_json(document)"]
    )
    return joined.filter(is_singleton).unionByName(representatives).select("document.*")


def _build_text_signatures(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (32, 4096),
    part_bytes: int = PART_BYTES,
) -> tuple[DataFrame, DataFrame, PrefixScheme]:
    """Return each row's id and ``digest``, a `NODE_SCHEMA` row per digest, and the prefix scheme."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    scheme = PrefixScheme(shingle_words, exact_threshold, tuple(sorted(class_limits)))
    docs = derive(select_texts(docs), text="coalesce(text, '')", digest=TEXT_DIGEST)
    nodes = TextPartitions.deal(docs.select("digest", "text"), part_bytes).with_tally(
        lambda texts: scheme.tokens(texts)[0],
        partial(_compute_partition_signatures, scheme),
        NODE_SCHEMA,
    )
    return materialize(docs.select("doc_id", "digest")), materialize(nodes), scheme


def _group_texts(docs: DataFrame, **options: object) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and ``digest``, and the group assignment for each digest.

    ``leads`` flags the digest that represents its group.
    """
    doc_digests, nodes, scheme = _build_text_signatures(docs, **options)
    roots = find_group_roots(nodes, scheme)
    id_counts = summarize(doc_digests, ["digest", "doc_id"], n="count(*)")
    digest_stats = summarize(
        id_counts,
        ["digest"],
        n_rows="sum(n)",
        first="min(struct(doc_id IS NULL, doc_id, n))",
    )
    node_roots = nodes.select("node", "digest", "n_shingles").join(
        roots, "node", "left"
    )
    texts = materialize(
        derive(node_roots, root="coalesce(root, node)").join(digest_stats, "digest")
    )
    groups = summarize(
        texts,
        ["root"],
        component_rows="sum(n_rows)",
        leader="min(struct(first.doc_id IS NULL, first.doc_id, digest))",
    )
    text_groups = project(
        join_lookup(texts, materialize(groups), "root"),
        "digest",
        "n_shingles",
        "component_rows",
        component_id="leader.doc_id",
        leads="digest = leader.digest",
        first_rows="first.n",
    )
    return doc_digests, materialize(text_groups)


def _compute_partition_signatures(
    scheme: PrefixScheme, part: pa.RecordBatch, tally: HashCounts
) -> pa.Table:
    """Build a partition's nodes. Text is null for nodes with too many unique tokens to match.

    Node ids combine the partition id and the row index, so they are stable across task retries.
    """
    tokens, offsets = scheme.tokens(part["text"])
    counts, sizes = tally.of(tokens), np.diff(offsets)
    n_unique = np.diff(lengths_to_offsets(counts == 1)[offsets])
    is_candidate = (sizes > 0) & (n_unique <= scheme.spare(sizes))
    signatures = [None] * len(sizes)
    rooms = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        row_signatures = scheme.signatures(tokens[row_slice], counts[row_slice])
        signatures[row], rooms[row] = (
            np.fromiter(v, np.int64) for v in (row_signatures, row_signatures.values())
        )
    columns = {
        "node": (part["part"][0].as_py() << 32) + np.arange(len(sizes)),
        "digest": part["digest"],
        "n_shingles": sizes,
        "text": pc.if_else(is_candidate, part["text"], None),
        "signatures": pa.array(signatures, pa.list_(pa.int64())),
        "rooms": pa.array(rooms, pa.list_(pa.int64())),
    }
    return pa.table(columns)
