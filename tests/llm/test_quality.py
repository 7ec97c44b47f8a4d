"""Tests for the quality rules. All low-quality samples are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import BLANK_TEXTS, random_text, runs, split_words
from tests.support import to_sorted_tuples
from turnpoint.llm.isolation import IsolationForest
from turnpoint.llm.quality import (
    drop_low_quality,
    score_quality,
    compute_rule_statistics,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(word for word in words for _ in range(5)),
]


def reference_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(runs(words, 8))
    repeat_starts = [
        start for start, ngram in enumerate(runs(words, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rule_statistics_match_reference(documents):
    rng = random.Random(3)
    eight_gram = "a b c d e f g h"
    texts = [
        *BLANK_TEXTS,
        eight_gram,
        eight_gram,
        "x " * 9,
        f"{eight_gram} 😀<é>#\n \n \nq\r\nq\nq\n{eight_gram}\xa0",
        f"{eight_gram} {random_text(rng, 37)} {eight_gram}",
        f"{eight_gram} {random_text(rng, 38)} {eight_gram}",
        " ".join(rng.choices("ab", k=60)),
        random_text(rng, 60_000),
    ]
    expected = [(n, *reference_base_statistics(text)) for n, text in enumerate(texts)]
    assert (
        to_sorted_tuples(compute_rule_statistics(documents(texts)), *BASE_COLUMNS)
        == expected
    )


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.random.default_rng(0).normal(size=(2000, 3)) * [1, 100, 0]
    forest = IsolationForest.fit(points, 50, 128, 0.1, 0)
    scores = forest.anomaly(np.array([[x, 0, 0] for x in (0, 2, 4, 10, 100)], float))
    assert np.all(np.diff(scores) > 0) and scores[0] < 0.5 < scores[2] < 1
    assert forest.anomaly(np.array([[0.0, 0, 1]]))[0] > scores[2]


@pytest.mark.parametrize("shuffled", [False, True])
def test_drops_unlabelled_low_quality_rows_and_keeps_clean_rows(
    request, frame, documents, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(4)
    clean_texts = [random_text(rng, rng.randint(60, 600)) for _ in range(400)] + [
        random_text(rng, 30_000)
    ]
    corrupted_texts = [
        TEXT_CORRUPTIONS[n // 2 % 4](split_words(random_text(rng, 120)))
        for n in range(80)
    ]
    texts = [*clean_texts, *corrupted_texts, *corrupted_texts[:1] * 250, *BLANK_TEXTS]
    edge_case_rows = [
        (None, clean_texts[1]),
        (None, corrupted_texts[1]),
        (1, corrupted_texts[2]),
        (3, clean_texts[3]),
    ]
    docs = documents([*texts, *edge_case_rows])
    labels_df = frame(
        LABEL_SCHEMA,
        [(n, int(n < len(clean_texts))) for n in range(4, 480, 2)] + [(5, None)],
    )

    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    expected = Counter(
        [*enumerate(clean_texts), (None, clean_texts[1]), (3, clean_texts[3])]
    )
    assert Counter(to_sorted_tuples(filtered_df, "doc_id", "text")) == expected


def test_only_base_rules_apply_without_labels(frame, documents):
    rng = random.Random(5)
    docs = documents(
        [
            random_text(rng, 50),
            TEXT_CORRUPTIONS[1](split_words(random_text(rng, 50))),
            "short",
            None,
        ]
    )
    scored_df = score_quality(docs, frame(LABEL_SCHEMA, []))
    assert to_sorted_tuples(scored_df, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_handles_empty_input(frame, documents):
    assert drop_low_quality(documents([]), frame(LABEL_SCHEMA, [(1, 0)])).count() == 0
