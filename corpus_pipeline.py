"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it
may read ``labels`` or ``benchmark``. Stages preserve extra input columns regardless of their names,
and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnpoint.functions.literals import quoted
from turnpoint.llm.decontamination import drop_contaminated
from turnpoint.llm.jaccard import drop_near_duplicates
from turnpoint.llm.jobs import read_input, source_weights, training_shards
from turnpoint.llm.mixing import plan_mix
from turnpoint.llm.quality import drop_low_quality
from turnpoint.storage import Store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the base rules or isolation forest, including null and empty texts."""
    return drop_low_quality(docs, read_input(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null) to their target weights, with up to 3 copies per row."""
    return plan_mix(docs, source_weights).select(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, replacing any existing columns with those names."""
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    )
    return training_shards(docs).select(
        *(f"document.{quoted(c)}" for c in passthrough_cols), "shard", "slot"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet as the next stage's input.

    Without ``output_dir``, results stay in the shared checkpoint directory until the session ends.
    """
    store = Store(spark, output_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
