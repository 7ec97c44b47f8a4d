"""Tests for tokenization, corpus counts, min-cost flow, connected components and calibration."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    random_text,
    runs,
    reference_component_roots,
    split_words,
)
from tests.support import to_sorted_tuples
from turnpoint.llm import rows as rows_module
from turnpoint.llm import words as words_module
from turnpoint.llm.calibration import ScoreHistogram, majority_vote_labels
from turnpoint.llm.components import connected_components
from turnpoint.llm.flow import MinCostFlowNetwork
from turnpoint.llm.rows import bloom_prefilter
from turnpoint.llm.tallies import TextPartitions
from turnpoint.llm.words import (
    WORD_COUNT,
    TokenizedTexts,
    reduce_sliding_windows,
    iter_text_chunks,
)

CHARACTERS = "aB \t\n\x0b\x0c\r\x1c\x85\xa0é😀\x00"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_tokens_and_ngrams_match_regex_reference(texts, width):
    tokenized = TokenizedTexts.split(pa.array(texts, pa.string()))
    expected = [ngram for text in texts for ngram in runs(split_words(text), width)]
    starts = tokenized.window_starts(width)
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    phrases = tokenized.phrases(starts, np.full(len(starts), width)).to_pylist()
    assert phrases == [" ".join(ngram) for ngram in expected]
    hashes = reduce_sliding_windows(tokenized.hashes(), width)[starts].tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_spark_word_count_splits_on_ascii_whitespace_only(documents):
    texts = [None, "", " a\x0bb\x1cc\xa0d\x85e\u2003f\r\ng "]
    assert to_sorted_tuples(documents(texts), "doc_id", WORD_COUNT) == [
        (0, 0),
        (1, 0),
        (2, 3),
    ]


def test_chunking_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(words_module, "CHUNK_BYTES", 10)
    batch = pa.record_batch({"text": ["x" * 25, None, "abc", "d" * 9, "e"]})
    chunks = list(iter_text_chunks([batch[:0], batch]))
    assert [len(chunk) for chunk in chunks] == [1, 3, 1]
    assert pa.Table.from_batches(chunks) == pa.table(batch)


@pytest.mark.parametrize(
    ("part_bytes", "pooled"), [(2000, False), (500, True), (100, True)]
)
def test_partitions_receive_global_counts_and_reuse_exchange(
    documents, part_bytes, pooled
):
    rng = random.Random(1)
    texts = [random_text(rng, 40) for _ in range(60)]
    partitions = TextPartitions.deal(
        documents([*texts, *texts[:9], *BLANK_TEXTS]).select("text"), part_bytes
    )

    def lookup_word_counts(partition, corpus_counts):
        tokenized = TokenizedTexts.split(partition["text"])
        totals = corpus_counts.of(tokenized.hashes()).astype(np.int64)
        return pa.table({"word": tokenized.vocabulary.take(tokenized.ids), "n": totals})

    counts_df = partitions.with_tally(
        lambda t: TokenizedTexts.split(t).hashes(),
        lookup_word_counts,
        "word STRING, n BIGINT",
    )
    assert partitions.count > 5 and partitions.pooled == pooled
    assert set(map(tuple, counts_df.collect())) == set(
        Counter(split_words(" ".join(texts))).items()
    )
    assert "ReusedExchange" in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("cells", "most_passing"), [(1 << 20, 510), (100, 3000), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, cells, most_passing
):
    monkeypatch.setattr(rows_module, "SIEVE_CELLS", cells)
    facts_df = spark.range(20_001).selectExpr(
        "id", "IF(id = 1, NULL, xxhash64(id)) AS key"
    )
    lookup_df = spark.range(0, 20_000, 40).selectExpr("xxhash64(id) AS key")
    candidate_ids = [
        row.id
        for row in bloom_prefilter(
            facts_df, lookup_df.union(lookup_df), "key"
        ).collect()
    ]
    assert set(range(0, 20_000, 40)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most_passing


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    endpoints = [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        *(rng.sample(range(4), 2) for _ in range(3)),
    ]
    arc_specs = [
        (tail, head, rng.randint(0, 3), rng.randint(0, 5)) for tail, head in endpoints
    ]

    def evaluate_flows(flows):
        net_inflow = Counter()
        for (tail, head, _, _), flow in zip(arc_specs, flows):
            net_inflow[tail] -= flow
            net_inflow[head] += flow
        cost = sum(flow * spec[3] for spec, flow in zip(arc_specs, flows))
        return (
            (net_inflow[0], cost)
            if net_inflow[1] == net_inflow[2] == 0
            else (math.inf, 0)
        )

    network = MinCostFlowNetwork()
    arcs = [network.add(*spec) for spec in arc_specs]
    total_flow = network.solve(0, 3)
    optimum = min(
        map(evaluate_flows, product(*(range(spec[2] + 1) for spec in arc_specs)))
    )
    assert (
        evaluate_flows([arc.flow for arc in arcs]) == optimum
        and total_flow == -optimum[0]
    )


def test_connected_components_handles_chains_stars_and_self_loops(frame):
    rng = random.Random(2)
    chain = rng.sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(110, 190)),
        (195, 195),
        (199, 198),
    ]
    components_df = connected_components(frame("one BIGINT, other BIGINT", edges * 2))
    expected = enumerate(reference_component_roots(200, edges))
    assert to_sorted_tuples(components_df) == [
        (node, root) for node, root in expected if node != root
    ]


def test_threshold_is_midpoint_that_minimizes_misclassification_cost(frame):
    rows = [(0.1, False), (0.3, True), (0.3, True), (0.5, False), (0.9, True)]
    scores_df = frame("score DOUBLE, bad BOOLEAN", rows)
    histogram = ScoreHistogram.count(scores_df, "score", "bad", 0.001)
    assert histogram.threshold() == pytest.approx(0.2, abs=0.002)
    assert histogram.threshold(false_alarm_cost=3) == pytest.approx(0.7, abs=0.002)
    assert (
        ScoreHistogram.count(scores_df, "score", "false", 0.001).threshold() == math.inf
    )
    assert (
        ScoreHistogram.count(scores_df.limit(0), "score", "bad", 0.001).threshold()
        == math.inf
    )


def test_labels_are_resolved_by_majority_vote(frame):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    ]
    labels_df = majority_vote_labels(frame("doc_id BIGINT, toxic INT", votes), "toxic")
    assert to_sorted_tuples(labels_df) == [(1, True), (2, False)]
