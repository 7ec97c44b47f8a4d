"""Tests for repeated passage removal against a sequential sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    apply_random_edits,
    random_text,
    runs,
    split_words,
)
from tests.support import to_sorted_tuples
from turnpoint.llm import automata
from turnpoint.llm.substrings import remove_repeated_passages
from turnpoint.llm.words import TokenizedTexts


def reference_passage_removal(texts, width):
    seen, results = set(), []
    for text in texts:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(runs(words, width)):
            if ngram in seen:
                removed_indices.update(range(start, start + width))
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append(
            (len(words), len(removed_indices), sorted(removed_indices), remaining_words)
        )
    return results


@pytest.mark.parametrize(
    ("width", "hot_count", "part_bytes"),
    [
        (20, 8192, 90_000),
        (20, 5, 90_000),
        (7, 30, 90_000),
        (2, 8192, 90_000),
        (20, 8192, 1500),
    ],
)
def test_passage_removal_matches_reference(
    documents, many_partitions, width, hot_count, part_bytes
):
    rng = random.Random(15)
    passage = random_text(rng, 70)
    line = random_text(rng, 13)
    long_text = random_text(rng, 20_000)
    texts = [
        *BLANK_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "z " * width,
        "y " * (width + 1),
    ]
    texts += [
        "p q " * 300,
        "p q r " * 40,
        f"{passage}\n\n{passage}",
        *[random_text(rng, 45)] * 40,
    ]
    for _ in range(80):
        excerpt = " ".join(
            split_words(passage)[rng.randint(0, 30) : rng.randint(40, 70)]
        )
        texts.append(
            f"{random_text(rng, rng.randint(0, 30))} {excerpt}\t{line} {random_text(rng, 9)}"
        )
        texts.append(" ".join(rng.choices(["a", "aa"], [12, 1], k=rng.randint(0, 90))))
    rng.shuffle(texts)
    options = {"hot_count": hot_count, "part_bytes": part_bytes}
    deduplicated_df = remove_repeated_passages(documents(texts), width, **options)
    actual = [
        (
            r.n_words,
            r.n_removed,
            [n for span in r.removed for n in range(*span)],
            split_words(r.text),
        )
        for r in sorted(deduplicated_df.collect())
    ]
    assert actual == reference_passage_removal(texts, width)


def test_windows_that_always_co_occur_merge_into_one_passage(monkeypatch):
    monkeypatch.setattr(automata, "AUTOMATON_BYTES", 4)
    phrases = pa.array(["a b c d é f", "xa b c d é g", "b c d h", "m n o"])
    passages, lengths = automata.find_repeated_passages(
        TokenizedTexts.split(phrases), np.array([1, 1, 1, 2]), 2
    )
    assert (passages.to_pylist(), lengths.tolist()) == (
        ["b c d", "d é", "m n o"],
        [3, 2, 3],
    )
    occurrences = zip(*automata.find_occurrences(passages, phrases))
    assert sorted(occurrences) == [(0, 4), (0, 10), (0, 15), (1, 5), (1, 11), (2, 19)]


def test_handles_edge_case_ids_and_whitespace(documents):
    rows = [
        (None, "a b c"),
        (5, " x\n\na b\tc\ny "),
        (-1, "a b c"),
        (-1, "a b c"),
        (6, None),
    ]
    rows += [(9, "k l m one"), (9, "k l m two")]
    actual = to_sorted_tuples(
        remove_repeated_passages(documents(rows), 3), "doc_id", "n_removed", "text"
    )
    assert actual[:4] == [
        (None, 3, ""),
        (-1, 0, "a b c"),
        (5, 3, " x\n\ny "),
        (6, 0, None),
    ]
    assert [row[:2] for row in actual[4:]] == [(9, 0), (9, 3)]


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_removes_nothing_without_a_full_window(documents, texts):
    assert to_sorted_tuples(
        remove_repeated_passages(documents(texts)), "n_removed"
    ) == [(0,)] * len(texts)
