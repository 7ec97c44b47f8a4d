"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import to_sorted_tuples
from turnpoint.llm.mixing import allocate_capped_shares, plan_mix, route
from turnpoint.operators.frames import derive

MULTI_SOURCE_SCHEMA = "doc_id BIGINT, tags ARRAY<STRING>, tokens BIGINT"
COLUMNS = {"sources": "tags", "size": "tokens", "identity": "doc_id"}


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = {"a": 5, "b": 2, None: 1, "gone": 9}
    caps = {"a": 12, "b": 51, None: 237, "c": 6}
    assert allocate_capped_shares(Fraction(100), weights, caps) == {
        "a": 12,
        "b": 51,
        None: 37,
        "c": 0,
    }
    assert allocate_capped_shares(Fraction(999), weights, caps) == caps | {"c": 0}


def test_routing_multi_source_documents_minimizes_oversampling():
    capacities = {'["a"]': 100, '["a","b"]': 100, '["b"]': 400}
    flows = route(capacities, {"a": 200, "b": 400}, 3)
    assert flows == {'["a"]': {"a": 100}, '["a","b"]': {"a": 100}, '["b"]': {"b": 400}}


def test_shortfall_is_split_between_competing_sources():
    flows = route({'["a","b"]': 100}, {"a": 200, "b": 200}, 2)
    assert flows == {'["a","b"]': {"a": 100, "b": 100}}


def test_overlapping_sources_reach_targets_deterministically(frame, many_partitions):
    rng = random.Random(6)
    tag_choices = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "code"],
        [None, "web"],
        ["book"],
    ]
    rows = [(n, rng.choice(tag_choices), rng.randint(0, 50)) for n in range(3000)]
    rows += [
        (3000, None, 9),
        (3001, [], 9),
        (3002, ["web"], None),
        (3003, ["other"], 9),
    ]
    docs = frame(MULTI_SOURCE_SCHEMA, rows)
    weights = {"web": 2, "code": 3, "book": 9, None: 1}
    plan = plan_mix(docs, weights, **COLUMNS)
    annotated_by_id = {row.doc_id: row for row in plan.annotate(docs).collect()}

    sampled_tokens = Counter()
    for row in annotated_by_id.values():
        assert len(row.charged_to) <= 3 and set(row.charged_to) <= set(row.tags or ())
        for source in row.charged_to:
            sampled_tokens[source] += row.tokens or 0
    assert plan.targets["book"] == 3 * plan.sizes["book"] == sampled_tokens["book"]
    assert sum(plan.targets.values()) == pytest.approx(sum(row[2] or 0 for row in rows))
    for source, target in plan.targets.items():
        assert (
            plan.routed[source] == round(target)
            and abs(sampled_tokens[source] - target) <= 75
        )

    repartitioned_df = docs.repartition(5)
    rerun_df = plan_mix(repartitioned_df, weights, **COLUMNS).annotate(repartitioned_df)
    assert {row.doc_id: row for row in rerun_df.collect()} == annotated_by_id
    reseeded_df = plan_mix(docs, weights, seed=1, **COLUMNS).annotate(docs)
    assert {row.doc_id: row for row in reseeded_df.collect()} != annotated_by_id


def test_select_preserves_columns_without_shuffle(documents):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "w " * 50_000)]
    docs = derive(documents(rows), source="string(NULL)").cache()
    sampled_df = plan_mix(docs, {None: 1}, budget_share=2).select(docs)
    assert sampled_df.columns == docs.columns
    assert Counter(to_sorted_tuples(sampled_df, "doc_id", "text")) == Counter(rows * 2)
    assert (
        "hashpartitioning"
        not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_input_selects_no_rows(documents, texts):
    docs = derive(documents(texts), source="'web'")
    assert plan_mix(docs, {"web": 1}).select(docs).count() == 0
