"""Integration tests for the corpus jobs and pipeline on full test datasets."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import BLANK_TEXTS, split_words
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_jaccard import reference_similarity_groups
from tests.llm.test_quality import BASE_COLUMNS, reference_base_statistics
from tests.support import assert_same_rows, data_dir, pairwise_auc, to_sorted_tuples
from turnpoint import catalog
from turnpoint.llm import jobs
from turnpoint.llm.__main__ import main
from turnpoint.operators.frames import derive
from turnpoint.storage import Store

JOBS_WITH_SQL = [
    jobs.near_duplicate_groups,
    jobs.url_verdicts,
    jobs.repeated_passage_removal,
    jobs.benchmark_contamination,
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    if not Path(data_dir(request.param)).exists():
        pytest.skip(f"there are no '{request.param}' tables")
    return data_dir(request.param)


def table(dataset_dir, name):
    return pd.read_parquet(f"{dataset_dir}/{name}.parquet")


def join_documents(result_df, dataset_dir):
    docs = table(dataset_dir, "documents")[["doc_id", "text"]]
    joined = docs.merge(result_df.toPandas(), validate="1:1")
    assert len(joined) == len(docs)
    return joined


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folder, job):
    conn = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = conn.sql(catalog.build_standalone_sql(job.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(job(spark, folder), expected)


def test_cli_writes_job_output(spark, out, store):
    dataset_dir = data_dir("sf0.001")
    main(["formatted_conversations", "--data-dir", dataset_dir, "--output-dir", out])
    turn_counts = to_sorted_tuples(
        store.read("formatted_conversations"), "conv_id", "n_turns"
    )
    assert dict(turn_counts) == Counter(table(dataset_dir, "conversations").conv_id)


def test_document_quality(spark, folder):
    result = join_documents(jobs.document_quality(spark, folder), folder)
    assert result[BASE_COLUMNS[1:]].values.tolist() == [
        list(reference_base_statistics(t)) for t in result.text
    ]
    assert not result.kept[result.base_failed].any()
    labelled = result[~result.base_failed].merge(table(folder, "labels").dropna())
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.98


def test_source_mix(spark, folder):
    result = join_documents(jobs.source_mix(spark, folder), folder)
    assert result["size"].tolist() == [len(split_words(text)) for text in result.text]
    assert (result.taken <= 3 * result["size"]).all()
    by_source = result.groupby("source", dropna=False)
    sizes = by_source["size"].sum()
    weights = pd.Series([(5, 2, 1)[n % 3] for n in range(len(sizes))], sizes.index)
    is_capped = sizes < 0
    for _ in sizes:
        uncapped_shares = (
            (sizes.sum() - 3 * sizes[is_capped].sum())
            * weights
            / weights[~is_capped].sum()
        )
        is_capped |= uncapped_shares > 3 * sizes
    targets = uncapped_shares.where(~is_capped, 3 * sizes)
    assert by_source.source_size.max().tolist() == sizes.tolist()
    assert by_source.target.max().tolist() == pytest.approx(targets.tolist())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2 + 1
    ).all()


def test_shard_placement(spark, folder):
    result = join_documents(jobs.shard_placement(spark, folder), folder)
    encoded = [(text or "").encode() for text in result.text]
    assert result["size"].tolist() == [len(text) + 16 for text in encoded]
    assert result.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    by_shard = result.groupby("shard")
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in by_shard)
    assert list(by_shard.groups) == list(range(40))
    assert (by_shard["size"].sum() - result["size"].sum() / 40).abs().max() <= result[
        "size"
    ].max()


def test_document_licenses(spark, folder):
    result = join_documents(
        jobs.document_licenses(spark, folder).drop("matches"), folder
    )
    for name, notice in {
        "MIT": "the MIT License.",
        "Apache-2.0": "License, Version 2.0.",
    }.items():
        assert (
            (result.license == name) == result.text.fillna("").str.contains(notice)
        ).all()


def test_document_toxicity_on_held_out_rows(spark):
    dataset_dir = data_dir("sf0.1")
    result = join_documents(jobs.document_toxicity(spark, dataset_dir), dataset_dir)
    assert result.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in result.doc_id
    ]
    holdout = result[result.held_out].merge(table(dataset_dir, "labels"))
    assert pairwise_auc(holdout.toxic, holdout.score) > 0.97
    assert (holdout.predicted == holdout.toxic).mean() > 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, inputs):
    dataset_dir = data_dir("sf0.001")
    labels = table(dataset_dir, "labels")
    is_held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in labels.doc_id]
    labels.loc[is_held_out, "toxic"] ^= 1
    labels.to_parquet(inputs / "labels.parquet")
    table(dataset_dir, "documents").to_parquet(inputs / "documents.parquet")
    assert_same_rows(
        *(jobs.document_toxicity(spark, str(path)) for path in (inputs, dataset_dir))
    )


@pytest.mark.parametrize("name", jobs.__all__)
def test_jobs_handle_invalid_utf8(spark, inputs, name):
    # Append invalid UTF-8 bytes to simulate corrupt input.
    for table_name in ("documents", "labels", "benchmark", "pages", "conversations"):
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{table_name}.parquet")
        corrupted_cols = {
            c: f"{c} || string(X'FF20E2')" for c in ("text", "url") if c in df.columns
        }
        derive(df, **corrupted_cols).write.parquet(
            str(inputs / f"{table_name}.parquet")
        )
    assert getattr(jobs, name)(spark, str(inputs)).collect()


def test_each_pipeline_stage_consumes_previous_stage_output(spark, folder, out):
    result = corpus_pipeline.run(spark, folder, out).toPandas()
    store = Store(spark, out)
    docs = table(folder, "documents")
    filtered, deduplicated, decontaminated, mixed = (
        store.read(name).toPandas().sort_values("doc_id")
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(df.columns) == list(docs.columns)
        for df in (filtered, deduplicated, decontaminated, mixed)
    )
    accepted_ids = to_sorted_tuples(
        jobs.document_quality(spark, folder).where("kept"), "doc_id"
    )
    assert [(n,) for n in filtered.doc_id] == accepted_ids
    root_indices = sorted(
        {
            root
            for _, _, root in reference_similarity_groups(
                filtered.text.tolist(), 5, 0.8
            )
        }
    )
    assert deduplicated.doc_id.tolist() == filtered.doc_id.iloc[root_indices].tolist()
    items = table(folder, "benchmark").text.tolist()
    contaminated_ids = {
        deduplicated.doc_id.iloc[n]
        for n, *_ in reference_contamination(deduplicated.text, items, 0.8)
    }
    assert (
        contaminated_ids
        and set(decontaminated.doc_id) == set(deduplicated.doc_id) - contaminated_ids
    )
    assert (
        set(mixed.doc_id) < set(decontaminated.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert Counter(zip(result.doc_id, result.text)) == Counter(
        zip(mixed.doc_id, mixed.text)
    )
    assert (
        result.shard.nunique() == 40 and not result.duplicated(["shard", "slot"]).any()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize(
    "texts", [[], [*BLANK_TEXTS, (None, "a b"), (7, "c"), (7, "c")]]
)
def test_stages_handle_empty_and_edge_case_input(spark, documents, name, stage, texts):
    docs = derive(documents(texts), source="string(NULL)")
    result_df = stage(spark, docs, data_dir("sf0.001"))
    expected_count = (
        {"quality_rules": 0, "near_duplicates": 5}.get(name, 6) if texts else 0
    )
    assert (
        sorted(result_df.columns) == sorted(docs.columns)
        and len(result_df.collect()) == expected_count
    )
