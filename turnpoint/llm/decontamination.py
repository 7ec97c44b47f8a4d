"""Detect short benchmark items inside long documents using only built-in Spark functions.

The Jaccard similarity of an item and a long document is near zero even when the document contains
the item, so fixed-length MinHash signatures miss it. This module uses bottom-k MinHash sketches:

1. Items are bucketed by shingle set size. A bucket's upper bound determines ``k``, and an item's
   sketch is its ``k`` smallest hashes. The largest sketch hash in a bucket is that bucket's ceiling.
2. A document's sketch is its hashes up to the highest ceiling among the buckets whose items it is
   long enough to contain. The sketch grows with the document, so length does not reduce recall.
3. An equi-join counts the hashes shared by two sketches. ``k`` exceeds the number of shingles that
   a contaminated document may be missing, so the count prunes pairs with no false negatives.
4. The remaining candidate pairs are verified against the actual shingles.

Hashes and texts go through a Bloom filter before their joins. This avoids shuffling the entire
corpus even when the sketches or the candidates are too large to broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from turnpoint.llm.rows import (
    TEXT_DIGEST,
    join_lookup,
    bloom_prefilter,
    select_texts,
    exclude_keys,
)
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import (
    derive,
    derive_once,
    explode_variants,
    project,
    summarize,
)
from turnpoint.storage import materialize

# Tokenize into lowercase alphanumeric runs so that matching ignores punctuation and case.
_WORDS_EXPR = (
    r"array_remove(split(lower(coalesce(text, '')), '[^\\p{L}\\p{M}\\p{N}]+'), '')"
)
_CONFIRMING_HASHES = 3
_COMMON_PHRASE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = 1,
) -> DataFrame:
    """Return the document-item pairs whose word shingle containment is at least ``threshold``.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``n_shared``,
    ``n_item_shingles``, their ratio ``containment``, and the ``text_digest`` of the document.

    An item shorter than one shingle must appear in full. Items with fewer than ``min_item_words``
    words never match, nor do null or empty texts on either side. Items are deduplicated, duplicate
    documents each produce their own rows, and null ids are preserved.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    items = materialize(
        _build_item_shingle_sets(
            items, shingle_words, exact_threshold, max(min_item_words, 1)
        )
    )
    index = materialize(_build_item_sketches(items, exact_threshold))
    docs = derive(select_texts(docs), text_hash="xxhash64(text)")

    item_sketches = index.select("hash", "item", "width", "least_hits")
    doc_sketches = bloom_prefilter(
        _build_document_sketches(docs, index, shingle_words), item_sketches, "hash"
    )
    hits = join_lookup(doc_sketches, item_sketches, "hash")
    pair_keys = ["text_hash", "item", "width", "least_hits"]
    hit_counts = summarize(hits, pair_keys, n_hits="count(DISTINCT hash)").filter(
        "n_hits >= least_hits"
    )
    candidates = summarize(
        hit_counts, ["text_hash", "width"], suspected="collect_list(item)"
    )
    candidates = materialize(candidates)

    candidate_docs = join_lookup(
        bloom_prefilter(docs, candidates, "text_hash"), candidates, "text_hash"
    )
    tokenized = derive_once(candidate_docs, words=_WORDS_EXPR)
    shingled = derive_once(tokenized, found=_shingles("width"), text_digest=TEXT_DIGEST)
    pairs = project(
        shingled, "doc_id", "text_digest", "found", item="explode(suspected)"
    )
    shingle_sets = items.select("item", "item_id", "shingles", "size", "needed")
    overlap_expr = "bigint(size(array_intersect(found, shingles)))"
    return project(
        derive_once(
            join_lookup(pairs, shingle_sets, "item"), n_shared=overlap_expr
        ).filter("n_shared >= needed"),
        "doc_id",
        "item_id",
        "n_shared",
        n_item_shingles="size",
        containment="n_shared / size",
        text_digest="text_digest",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(docs, items, **options)
    return exclude_keys(
        docs, TEXT_DIGEST, materialize(matches.select("text_digest").distinct())
    )


def _shingles(width_expr: str) -> str:
    starts_expr = f"sequence(1, size(words) - {width_expr} + 1)"
    shingles_expr = f"transform({starts_expr}, start -> array_join(slice(words, start, {width_expr}), ' '))"
    return f"IF(size(words) >= {width_expr}, {shingles_expr}, array())"


def _min_overlap(size_expr: str, threshold: Fraction) -> str:
    """Return SQL for the minimum number of a set's shingles needed to reach ``threshold``."""
    return f"(({size_expr}) * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"


def _build_item_shingle_sets(
    items: DataFrame, shingle_words: int, threshold: Fraction, min_words: int
) -> DataFrame:
    distinct_items = project(items, "item_id", text="string(text)").distinct()
    tokenized = derive_once(
        distinct_items,
        words=_WORDS_EXPR,
        item="concat_ws(':', item_id, xxhash64(text))",
    )
    eligible = tokenized.filter(f"size(words) >= {min_words}")
    with_width = derive(eligible, width=f"least(size(words), {shingle_words})")
    shingle_sets = derive_once(
        with_width, shingles=f"array_distinct({_shingles('width')})"
    )
    size_expr = "bigint(size(shingles))"
    columns = ("item", "item_id", "width", "shingles")
    return project(
        shingle_sets,
        *columns,
        size=size_expr,
        needed=_min_overlap(size_expr, threshold),
    )


def _build_item_sketches(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per item sketch hash, with the minimum hits a document needs on that sketch.

    Phrases common to many items are ranked last because they would match too many documents.
    """
    bucketed = derive(items, upper="shiftleft(1L, int(ceil(log2(size))))")
    exploded = derive(bucketed, shingle="explode(shingles)").drop("shingles")
    hashed = derive(exploded, hash="xxhash64(split(shingle, ' '))").drop("shingle")
    common_hashes = summarize(hashed, ["hash"], uses="count(*)").filter(
        f"uses > {_COMMON_PHRASE_ITEM_THRESHOLD}"
    )
    ranked = derive(
        hashed.join(common_hashes, "hash", "left"),
        rank="row_number() OVER (PARTITION BY item ORDER BY uses NULLS FIRST, hash)",
        k=f"least(size, upper - {_min_overlap('upper', threshold)} + {_CONFIRMING_HASHES})",
    )
    columns = ("hash", "item", "width", "upper", "needed")
    return project(
        ranked.filter("rank <= k"), *columns, least_hits="k - (size - needed)"
    )


def _build_document_sketches(
    docs: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per document sketch hash, without building shingle strings."""
    bucket_stats = summarize(
        index, ["width", "upper"], ceiling="max(hash)", needed="min(needed)"
    )
    ceilings_by_width: dict[int, list[str]] = {shingle_words: []}
    for bucket in summary_rows(bucket_stats):
        min_words = bucket["needed"] + bucket["width"] - 1
        ceiling_expr = f"IF(size(words) >= {min_words}, {bucket['ceiling']}L, NULL)"
        ceilings_by_width.setdefault(bucket["width"], []).append(ceiling_expr)
    variants = [
        {
            "width": str(width),
            "ceiling": f"array_max(array({', '.join(['bigint(NULL)', *exprs])}))",
        }
        for width, exprs in ceilings_by_width.items()
    ]
    tokenized = derive_once(docs, words=_WORDS_EXPR)
    eligible = explode_variants(tokenized, ["text_hash", "words"], variants).filter(
        "ceiling IS NOT NULL"
    )
    starts = derive(eligible, start="explode(sequence(0, size(words) - width))")
    # xxhash64 returns the same hash for separate arguments as for an array of them, and skips nulls.
    word_exprs = (
        f"IF({offset} < width, words[start + {offset}], NULL)"
        for offset in range(shingle_words)
    )
    hashes = derive(starts, hash=f"xxhash64({', '.join(word_exprs)})")
    return hashes.filter("hash <= ceiling").select("text_hash", "hash")
