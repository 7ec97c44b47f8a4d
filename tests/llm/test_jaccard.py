"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    apply_random_edits,
    random_text,
    runs,
    reference_component_roots,
    split_words,
)
from tests.support import to_sorted_tuples
from turnpoint.llm import linking
from turnpoint.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from turnpoint.llm.prefixes import PrefixScheme


def reference_similarity_groups(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            set(runs(words, min(width, len(words)))) if words else set()
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left & right
        and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    roots = reference_component_roots(len(texts), edges)
    return [
        (n, len(shingles), root)
        for n, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
@pytest.mark.parametrize("class_limits", [(), (2,), (3, 5), (2, 2, 2)])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    threshold, class_limits
):
    scheme = PrefixScheme(4, Fraction(threshold), class_limits)
    rng = np.random.default_rng(7)
    for n_shared in [*range(1, 60), *rng.integers(60, 400, 30).tolist()]:
        n_unshared = int(n_shared / scheme.threshold) - n_shared
        n_left_only = int(rng.choice([0, n_unshared // 2, n_unshared]))
        tokens = rng.integers(0, 1 << 64, n_shared + n_unshared, np.uint64)
        counts = np.append(
            rng.integers(2, 8, n_shared),
            rng.integers(1, rng.integers(2, 8), n_unshared),
        )
        left_idx = np.arange(n_shared + n_left_only)
        right_idx = np.r_[:n_shared, len(left_idx) : len(tokens)]
        left_sigs, right_sigs = (
            scheme.signatures(tokens[idx], counts[idx]) for idx in (left_idx, right_idx)
        )
        assert any(
            min(left_sigs[key], right_sigs[key]) >= n_shared
            for key in left_sigs.keys() & right_sigs.keys()
        )


def test_frequent_tokens_produce_linear_number_of_composite_signatures():
    scheme = PrefixScheme(4, Fraction("0.85"), (32, 4096))
    tokens = np.random.default_rng(8).integers(0, 1 << 63, 20_000, np.uint64)
    rare_sigs, frequent_sigs = (
        scheme.signatures(tokens, np.full(len(tokens), n)) for n in (2, 100)
    )
    assert len(rare_sigs) == 3001 and rare_sigs.keys() <= set(tokens.tolist())
    assert len(frequent_sigs) < 30_000 and frequent_sigs.keys().isdisjoint(
        tokens.tolist()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "class_limits", "part_bytes"),
    [
        (4, 0.85, (32, 4096), 30_000),
        (5, 0.8, (3, 9), 30_000),
        (1, 0.5, (2,), 30_000),
        (4, 0.85, (32, 4096), 1500),
    ],
)
@pytest.mark.usefixtures("many_partitions")
def test_similarity_groups_match_brute_force(
    documents, width, threshold, class_limits, part_bytes
):
    rng = random.Random(9)
    texts = [*BLANK_TEXTS, "", "One two", "oNE\ttwo ", "one two three", "É", "é"]
    texts += ["x " * 30, "x x x x"]
    passage = random_text(rng, 60)
    for length in (8, 30, 90, 200, 1500):
        base_text = random_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 2 + length // 25))
            for _ in range(14)
        ]
    edited_text = random_text(rng, 150)
    for _ in range(25):
        edited_text = apply_random_edits(rng, edited_text, 2)
        texts += [edited_text, f"{random_text(rng, rng.randint(1, 14))} {passage}"]
    rng.shuffle(texts)
    options = {
        "shingle_words": width,
        "threshold": threshold,
        "class_limits": class_limits,
    }
    groups_df = find_similarity_groups(
        documents(texts), part_bytes=part_bytes, **options
    )
    expected = reference_similarity_groups(texts, width, threshold)
    assert (
        to_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id") == expected
    )
    assert 5 < len({root for _, _, root in expected}) < len(texts) - 30


def test_similar_pairs_match_brute_force_on_distinct_texts(documents):
    rng = random.Random(25)
    base_texts = [random_text(rng, 120) for _ in range(2)]
    texts = [
        apply_random_edits(rng, base_texts[n % 7 == 0], rng.randint(0, 3))
        for n in range(150)
    ]
    edges_df, members_df = find_similar_pairs(documents(texts), class_limits=(3, 9))
    shingles_by_id = {
        texts.index(text): set(runs(split_words(text.lower()), 5)) for text in texts
    }
    pairs = combinations(sorted(shingles_by_id.items()), 2)
    scored_pairs = [
        (a, b, len(left & right) / len(left | right)) for (a, left), (b, right) in pairs
    ]
    assert to_sorted_tuples(edges_df) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]
    assert to_sorted_tuples(members_df) == [
        (n, texts.index(text)) for n, text in enumerate(texts)
    ]


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(
    documents, monkeypatch
):
    rng = random.Random(10)
    base_text = random_text(rng, 150)
    texts = [
        *(apply_random_edits(rng, base_text, 2) for _ in range(1500)),
        *[base_text] * 1500,
        random_text(rng, 150),
    ]
    pair_counts = []
    original_verify = linking._verified

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", spy_verify)
    groups_df = find_similarity_groups(documents(texts)).select(
        "component_id", "component_rows"
    )
    assert Counter(to_sorted_tuples(groups_df)) == {(0, 3000): 3000, (3000, 1): 1}
    assert sum(pair_counts) < 10 * 1500


@pytest.mark.parametrize("shuffled", [False, True])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    request, documents, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(11)
    a, b, c, d = (random_text(rng, 200) for _ in range(4))
    expected = [
        (1, a),
        (1, b),
        (None, c),
        (7, d),
        (8, None),
        (9, None),
        (10, ""),
        (10, ""),
    ]
    docs = documents(
        [
            *expected,
            (1, a),
            (2, apply_random_edits(rng, a, 1)),
            (None, b),
            (None, c),
            (20, d.lower()),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(to_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )


def test_handles_empty_input(documents):
    assert find_similarity_groups(documents([])).count() == 0
