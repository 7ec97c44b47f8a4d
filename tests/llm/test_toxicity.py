"""Tests for toxicity scoring. All insults and surrounding texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import BLANK_TEXTS, random_words
from tests.support import to_sorted_tuples
from turnpoint.llm import kneser_ney, toxicity
from turnpoint.llm.toxicity import score_toxicity

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
EXAMPLE_SCHEMA = "text STRING, label BOOLEAN"


def next_word_probabilities(model, context, words):
    texts = pa.array([f"{context} {word}" for word in words])
    return kneser_ney.word_probabilities(model, texts)[1][1::2]


def make_corpus(rng, count):
    """Generate texts where every fifth has a toxic unigram or a toxic bigram of benign words."""
    texts = []
    for n in range(count):
        words = random_words(rng, rng.randint(20, 200))
        benign_words = ["get", "lost"] * 2
        insertions = (
            benign_words
            if n % 5
            else rng.choice([["Dolt!", "dolt", "DOLT,"], ["get lost"] * 2])
        )
        for word in insertions:
            words.insert(rng.randrange(len(words)), f"{random_words(rng, 1)[0]} {word}")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("min_evidence", [-1, 3, 1000])
def test_both_class_models_give_valid_distributions_for_any_context(
    frame, min_evidence
):
    rng = random.Random(21)
    vocabulary = "walk walks talk talks talked sing singer".split()
    texts = [
        " ".join(rng.choices(vocabulary[: 7 - n % 2 * 2], k=12)) for n in range(30)
    ]
    examples = [(text, n % 2 == 0) for n, text in enumerate(texts)]
    model = kneser_ney.fit(
        frame(EXAMPLE_SCHEMA, examples), 0.75, min_evidence, min_odds=1
    )
    words = [*vocabulary, "walker", "talker", "sings", "unseen"]
    for context in words:
        probabilities = next_word_probabilities(model, context, words)
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_unpruned_model_matches_interpolated_kneser_ney(frame):
    examples = [("a b c", False), ("a b a c", False), ("a c", False), ("b a b d", True)]
    model = kneser_ney.fit(
        frame(EXAMPLE_SCHEMA, examples), 0.5, min_evidence=-1, min_odds=0
    )
    # Continuation counts: each distinct context counts once, split by per-class bigram frequency.
    benign_counts = Counter(a=1 + 1 / 2, b=1 / 2, c=2)
    toxic_counts = Counter(a=1 / 2, b=1 + 1 / 2, d=1)
    backoff_mass = {
        word: min(benign_counts[word], 0.5) + min(toxic_counts[word], 0.5)
        for word in "abcd"
    }
    shared_prob_b = (backoff_mass["b"] - 0.25) / (sum(backoff_mass.values()) + 1)
    unigram_prob_b = (
        benign_counts["b"] - 0.5 + 3 * 0.5 * shared_prob_b
    ) / benign_counts.total()
    # In benign texts, "a b" occurs only at the start, while "a c" occurs at the start and after "b".
    prob_b_given_a = (1 - 0.5 + 2 * 0.5 * unigram_prob_b) / 3
    assert next_word_probabilities(model, "a", "b")[0, 0] == pytest.approx(
        prob_b_given_a
    )


def test_out_of_vocabulary_word_is_scored_by_prefix(frame):
    rng = random.Random(24)
    texts = [" ".join(random_words(rng, 30)) for _ in range(100)]
    examples = [
        (f"{text} dolt{n}" if n < 20 else text, n < 20) for n, text in enumerate(texts)
    ]
    model = kneser_ney.fit(
        frame(EXAMPLE_SCHEMA, examples), 0.75, min_evidence=20, min_odds=10
    )
    (benign, toxic), (control_benign, control_toxic) = next_word_probabilities(
        model, "a", ["dolts", "colts"]
    )
    assert toxic > 10 * benign and control_toxic < control_benign


@pytest.mark.parametrize("shuffled", [False, True])
def test_classifies_unlabelled_texts_correctly(request, frame, documents, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(22)
    texts = make_corpus(rng, 900)
    edge_cases = [
        *BLANK_TEXTS,
        "wholly unseen wording",
        " ".join(random_words(rng, 60_000)),
    ]
    docs_df = documents([*texts, *edge_cases, (None, texts[895]), (895, texts[895])])
    labels_df = frame(
        LABEL_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(600)] + [(None, 1), (601, None)],
    )
    scores = to_sorted_tuples(score_toxicity(docs_df, labels_df), "doc_id", "score")
    by_id = dict(scores)
    assert len(scores) == 907 and all(0 <= score <= 1 for _, score in scores)
    assert sum((by_id[n] >= 0.5) == (n % 5 == 0) for n in range(600, 900)) >= 297
    assert [by_id[n] for n in (900, 901, 902)] == [0, 0, 0] and max(
        by_id[903], by_id[904]
    ) < 0.5
    assert by_id[None] == by_id[895]


def test_training_sample_respects_per_class_byte_limit(frame, documents):
    texts = make_corpus(random.Random(23), 300)
    labels_df = frame(
        "doc_id BIGINT, label BOOLEAN", [(n, n % 5 == 0) for n in range(600)]
    )
    sample_df = toxicity._sample_training_examples(
        documents(texts * 2).select("doc_id", "text"), labels_df, 20_000, 0
    )
    sizes = to_sorted_tuples(
        sample_df.selectExpr("label", "octet_length(text) n").groupBy("label").sum("n")
    )
    assert len(sizes) == 2 and all(17_000 < size <= 20_000 for _, size in sizes)


def test_training_sample_fills_per_class_limit_smaller_than_one_bucket(spark):
    # Each class has about twelve 10-byte texts per bucket, but the byte limit allows only three.
    ids_df = spark.range(400_000)
    docs_df = ids_df.selectExpr("id AS doc_id", "lpad(string(id), 10, '0') AS text")
    labels_df = ids_df.selectExpr("id AS doc_id", "id % 2 = 0 AS label")
    sample = to_sorted_tuples(
        toxicity._sample_training_examples(docs_df, labels_df, 35, 0), "label", "text"
    )
    assert Counter(label for label, _ in sample) == {False: 3, True: 3}
    assert (
        to_sorted_tuples(
            toxicity._sample_training_examples(
                docs_df.repartition(5), labels_df, 35, 0
            ),
            "label",
            "text",
        )
        == sample
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_scores_are_zero_with_fewer_than_two_classes(frame, documents, labels):
    scored_df = score_toxicity(
        documents(["some words", "others"]), frame(LABEL_SCHEMA, labels)
    )
    assert to_sorted_tuples(scored_df, "score") == [(0,), (0,)]


def test_empty_input_returns_no_rows(frame, documents):
    assert score_toxicity(documents([]), frame(LABEL_SCHEMA, [(0, 1)])).count() == 0
