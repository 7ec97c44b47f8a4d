"""Tests for containment search against a brute-force reference. Benchmark items are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import BLANK_TEXTS, apply_random_edits, random_text, runs
from tests.support import to_sorted_tuples
from turnpoint.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(texts, items, threshold):
    def extract_shingles(text, width):
        return set(runs(re.findall(r"[^\W_]+", (text or "").lower()), width))

    widths = [min(5, len(re.findall(r"[^\W_]+", item or ""))) for item in items]
    shingled_items = [
        (n, width, extract_shingles(items[n], width))
        for n, width in enumerate(widths)
        if width
    ]
    for doc_id, text in enumerate(texts):
        doc_shingles = {width: extract_shingles(text, width) for width in set(widths)}
        for item_id, width, item_shingles in shingled_items:
            if len(item_shingles & doc_shingles[width]) >= Fraction(
                str(threshold)
            ) * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles[width]), len(
                    item_shingles
                )


@pytest.mark.parametrize(
    ("threshold", "shuffled"), [(0.8, False), (0.5, True), (1, False)]
)
def test_contamination_matches_brute_force(
    request, frame, documents, threshold, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(16)
    boilerplate = "Which of the following is true of"
    items = [
        random_text(rng, length) for length in (5, 6, 9, 14, 20, 21, 36, 59, 130, 700)
    ]
    items += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 20))}" for _ in range(20)
    ]
    items += ["Qq, rr?", "k " * 40]
    texts = [
        *BLANK_TEXTS,
        "qq",
        "QQ-RR",
        "k k k k k",
        boilerplate,
        random_text(rng, 20_000) + " " + items[3],
    ]
    for item in items:
        variants = (
            apply_random_edits(rng, item, n_edits)
            for n_edits in (0, 1, 1, 2, 4)
            if n_edits < item.count(" ")
        )
        texts += [
            f"{random_text(rng, rng.choice([0, 9, 400]))} {variant.upper()}"
            for variant in variants
        ]
    items += [*BLANK_TEXTS, "?!"]
    benchmark_df = frame(ITEM_SCHEMA, enumerate(items))
    matches_df = find_contamination(documents(texts), benchmark_df, threshold=threshold)
    expected = list(reference_contamination(texts, items, threshold))
    assert (
        to_sorted_tuples(matches_df, "doc_id", "item_id", "n_shared", "n_item_shingles")
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas", matches_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_drops_contaminated_rows_with_null_or_duplicate_ids(frame, documents):
    rng = random.Random(17)
    item = random_text(rng, 20)
    clean_text = random_text(rng, 50)
    expected = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, "yes"),
    ]
    docs = documents(
        [*expected, (1, f"{clean_text} {item}"), (None, item), (None, item)]
    )
    benchmark_df = frame(ITEM_SCHEMA, [(None, item), (None, item), (1, "yes")])
    decontaminated_df = drop_contaminated(docs, benchmark_df, min_item_words=2)
    assert decontaminated_df.columns == docs.columns
    assert Counter(to_sorted_tuples(decontaminated_df, "doc_id", "text")) == Counter(
        expected
    )
    pairs = to_sorted_tuples(
        find_contamination(docs, benchmark_df), "doc_id", "item_id"
    )
    assert pairs == [(None, None), (None, None), (1, None), (3, 1)]


def test_handles_empty_benchmark_or_documents(frame, documents):
    assert (
        drop_contaminated(documents(["a b c d e f"]), frame(ITEM_SCHEMA, [])).count()
        == 1
    )
    assert (
        find_contamination(
            documents([]), frame(ITEM_SCHEMA, [(1, "a b c d e f")])
        ).count()
        == 0
    )
