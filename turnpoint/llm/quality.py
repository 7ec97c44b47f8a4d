"""Filter low-quality documents using two fixed rules and an isolation forest on rule statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from turnpoint.functions.literals import literal
from turnpoint.llm.calibration import ScoreHistogram, majority_vote_labels
from turnpoint.llm.isolation import IsolationForest
from turnpoint.llm.rows import ROW_KEY, join_lookup, select_texts, exclude_keys
from turnpoint.llm.words import (
    TokenizedTexts,
    spans_to_mask,
    find_sorted_indices,
    pair_hashes,
    reduce_sliding_windows,
    iter_text_chunks,
)
from turnpoint.operators.arrays import to_matrix
from turnpoint.operators.frames import derive, project
from turnpoint.storage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_marks": r"[\pP\pS]",
    "n_capitals": r"\p{Lu}",
}
_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marks",
    "n_capitals",
    "n_stutters",
)
_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
# Use ratios only: neither a document's length nor its alphabet should make it an outlier.
_FEATURE_VECTOR_EXPR = """array(word_chars / n_words, n_symbols / word_chars, n_marks / word_chars,
    n_capitals / word_chars, n_stutters / n_words, n_dup_lines / n_lines)"""
_MIN_FEATURE_RANGE = 0.02


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``base_failed`` and counts (all 0 without a text).

    ``n_words`` counts words and ``word_chars`` their code points, of which ``n_symbols`` are
    symbols, ``n_marks`` punctuation and ``n_capitals`` uppercase. ``n_lines`` counts non-blank lines
    and ``n_dup_lines`` those that duplicate an earlier one. ``n_stutters`` counts words equal to the
    next word, and ``n_repeat_words`` the words in any 8-gram that occurs more than once in the text.
    """
    schema = "doc_id BIGINT, row_key STRING, " + ", ".join(
        f"{name} BIGINT" for name in _STATISTICS
    )
    statistics = derive(select_texts(docs), row_key=ROW_KEY).mapInArrow(
        _compute_batch_statistics, schema
    )
    return derive(statistics, base_failed=_BASE_FAILED)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    trees: int = 100,
    tree_rows: int = 256,
    false_reject_cost: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return `compute_rule_statistics` for each row, plus an ``anomaly`` score and a ``kept`` flag.

    A document fails the base rules if it has fewer than 20 words (including a null or empty text)
    or over 30% repeated words, and gets a null score. Other documents are kept if their score is
    below a threshold.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The forest is fitted on at
    most ``trees * tree_rows`` distinct feature vectors of good rows, so low-quality text cannot look
    normal just by being frequent. The threshold minimises the cost over all labelled rows, where
    rejecting a good document costs ``false_reject_cost`` times as much as keeping a bad one. Unless
    both classes are present, only the base rules apply. Duplicate rows and rows with null ids are
    preserved.
    """
    statistics = materialize(compute_rule_statistics(docs))
    features = derive(statistics.filter("NOT base_failed"), point=_FEATURE_VECTOR_EXPR)
    labels = materialize(majority_vote_labels(labels, "quality"))
    good_vectors = (
        join_lookup(features, labels.filter("label"), "doc_id")
        .select("point")
        .distinct()
    )
    draws = derive(good_vectors, draw=f"xxhash64({seed}, point)")
    sample = draws.orderBy("draw").limit(trees * tree_rows).toArrow()["point"]
    training_matrix = to_matrix(sample) if len(sample) else np.empty((0, 1))
    forest = IsolationForest.fit(
        training_matrix, trees, tree_rows, _MIN_FEATURE_RANGE, seed
    )

    @arrow_udf("double")
    def score_anomaly(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(to_matrix(vectors)))

    scored = materialize(
        features.withColumn("anomaly", score_anomaly("point")).drop("point")
    )
    labelled = join_lookup(scored, labels, "doc_id")
    histogram = ScoreHistogram.count(labelled, "anomaly", "NOT label", width=1e-4)
    threshold = literal(
        histogram.threshold(false_reject_cost) if forest.trees else math.inf
    )
    all_rows = scored.unionByName(
        statistics.filter("base_failed"), allowMissingColumns=True
    )
    return derive(all_rows, kept=f"NOT base_failed AND anomaly < {threshold}")


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns."""
    rejected = score_quality(docs, labels, **options).filter("NOT kept")
    return exclude_keys(docs, ROW_KEY, project(rejected, "row_key").distinct())


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.split(chunk["text"])
        lengths = pc.utf8_length(words.vocabulary).to_numpy()
        counts = {
            "n_words": words.counts,
            "word_chars": words.totals(lengths[words.ids]),
            "n_repeat_words": words.totals(_in_repeated_window(words)),
            "n_stutters": words.totals(_equals_next(words)),
        }
        for name, pattern in _CHAR_COUNT_PATTERNS.items():
            stripped = pc.replace_substring_regex(words.vocabulary, f"{pattern}+", "")
            counts[name] = words.totals(
                (lengths - pc.utf8_length(stripped).to_numpy())[words.ids]
            )
        texts = chunk["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        counts["n_lines"], counts["n_dup_lines"] = np.array(
            [_count_lines(text) for text in texts]
        ).T
        key_columns = {name: chunk[name] for name in ("doc_id", "row_key")}
        yield pa.record_batch(
            key_columns | {name: counts[name] for name in _STATISTICS}
        )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _equals_next(words: TokenizedTexts) -> np.ndarray:
    mask = np.zeros(len(words.ids), bool)
    starts = words.window_starts(2)
    mask[starts] = words.ids[starts] == words.ids[starts + 1]
    return mask


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    doc_indices = words.owners()[starts].astype(np.uint64)
    window_hashes = pair_hashes(
        reduce_sliding_windows(words.hashes(), REPEAT_WINDOW)[starts], doc_indices
    )
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    starts = starts[
        find_sorted_indices(duplicate_hashes, window_hashes) < len(duplicate_hashes)
    ]
    return spans_to_mask(starts, starts + REPEAT_WINDOW, len(words.ids))
