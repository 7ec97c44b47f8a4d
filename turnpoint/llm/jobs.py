"""Jobs that run each operator on a full table from a data directory, using production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``,
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from turnpoint.llm.chat import format_conversations
from turnpoint.llm.decontamination import find_contamination
from turnpoint.llm.jaccard import find_similarity_groups
from turnpoint.llm.licenses import scan_licenses
from turnpoint.llm.mixing import Source, plan_mix
from turnpoint.llm.quality import score_quality
from turnpoint.llm.rows import ROW_KEY
from turnpoint.llm.sharding import ShardSet, content_shard
from turnpoint.llm.substrings import remove_repeated_passages
from turnpoint.llm.toxicity import score_toxicity
from turnpoint.llm.urls import RULES_SCHEMA, classify_urls
from turnpoint.llm.words import WORD_COUNT
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import project
from turnpoint.storage import materialize

__all__ = [
    "formatted_conversations",
    "document_quality",
    "source_mix",
    "near_duplicate_groups",
    "url_verdicts",
    "shard_placement",
    "repeated_passage_removal",
    "benchmark_contamination",
    "document_licenses",
    "document_toxicity",
]

SOURCE_WEIGHTS = (5, 2, 1)
LANDING_SHARDS = 32
TRAINING_SHARDS = 40
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign `SOURCE_WEIGHTS` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def training_shards(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write documents to content-based shards, rebalance them for training, and read them back."""
    shards = ShardSet(docs.sparkSession, output_dir)
    shards.write(docs, content_shard(LANDING_SHARDS))
    shards.rebalance(TRAINING_SHARDS)
    return shards.read()


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with its attachments, token count and loss mask."""
    return format_conversations(read_input(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(docs, labels)
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to three epochs."""
    docs = read_input(spark, data_dir, "documents")
    doc_sizes = materialize(
        project(
            docs, "doc_id", source="string(source)", size=WORD_COUNT, row_key=ROW_KEY
        )
    )
    mix = plan_mix(doc_sizes, source_weights, size="size", identity="row_key")
    source_stats = [
        (source, size, mix.targets[source]) for source, size in mix.sizes.items()
    ]
    sources = create_local_dataframe(
        spark, source_stats, "name STRING, source_size BIGINT, target DOUBLE"
    )
    return project(
        mix.annotate(doc_sizes).join(broadcast(sources), expr("source <=> name")),
        "doc_id",
        "size",
        "source_size",
        "target",
        taken="size * size(charged_to)",
        copies="size(charged_to)",
        source="source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_input(spark, data_dir, "documents")
    return find_similarity_groups(docs, shingle_words=4, threshold=0.85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`; unmatched pages are allowed."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, RULES_SCHEMA)
    ).drop("url")


def shard_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training shards balanced by byte size and read back each document's shard and slot."""
    return project(
        training_shards(read_input(spark, data_dir, "documents"), output_dir),
        "document.doc_id",
        "size",
        text_crc32="crc32(coalesce(string(document.text), ''))",
        law="'bytes'",
        shard="shard",
        slot="slot",
        grown_shard="int(NULL)",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages.

    Return each document's total and removed word counts, and a digest of its remaining text.
    """
    deduplicated = remove_repeated_passages(
        read_input(spark, data_dir, "documents"), window_words=20
    )
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), '[\\t-\\r]\\s*| \\s+', ' '))"
    )
    return project(
        deduplicated,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2({normalized_text}, 256)",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document-item pair in which the document contains the benchmark item."""
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license texts and notices."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% of ids in ``held_out`` are never used."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return project(
        score_toxicity(docs, labels.filter(f"NOT {_IS_HOLDOUT}")),
        "doc_id",
        held_out=_IS_HOLDOUT,
        score="score",
        predicted="int(score >= 0.5)",
        log_ratio="toxic_loglik - ordinary_loglik",
    )
