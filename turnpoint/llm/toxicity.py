"""Score toxicity using the log-likelihood ratio of toxic and non-toxic language models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from turnpoint.functions.literals import literal
from turnpoint.llm import kneser_ney
from turnpoint.llm.calibration import ScoreHistogram, majority_vote_labels
from turnpoint.llm.rows import join_lookup, select_utf8_texts
from turnpoint.llm.words import iter_text_chunks
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.storage import materialize

_LIKELIHOOD_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, ordinary_loglik DOUBLE, toxic_loglik DOUBLE"
)
_MAX_RATIO = 20.0
_RATIO_STEP = 0.0005
_MIN_MARGIN = 0.005
_BUCKETS = 1 << 14


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_class_bytes: int = 24 << 20,
    discount: float = 0.75,
    min_evidence: float = 20.0,
    min_odds: float = 10.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, both per-word log-likelihoods and a ``score`` in [0, 1].

    The two `kneser_ney` models are trained on the texts covered by ``labels`` (``doc_id``,
    ``toxic`` 0 or 1), using a seeded sample of whole, distinct texts capped at ``max_class_bytes``
    per class. The cap also bounds the size of the broadcast model. The score is a logistic function
    of the log-likelihood ratio, calibrated on all labelled rows. It equals 0.5 at the threshold
    that minimizes misclassifications, constrained to lie above the ratio of a text with no evidence
    for either class. A document's text is the only feature used to score it.

    Null texts and texts without words score 0, as do all texts if the labels cannot distinguish the
    classes. Null labels are ignored. Duplicate rows and rows with null IDs are preserved.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must lie between 0 and 1")
    docs = select_utf8_texts(docs)
    labels = materialize(majority_vote_labels(labels, "toxic"))
    training_df = _sample_training_examples(docs, labels, max_class_bytes, seed)
    model = kneser_ney.fit(training_df, discount, min_evidence, min_odds)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_log_likelihoods(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            n_words, totals = kneser_ney.log_likelihoods(
                broadcast_model.value, chunk["text"]
            )
            ordinary_loglik, toxic_loglik = totals.T / np.maximum(n_words, 1)
            columns = {
                "n_words": n_words,
                "ordinary_loglik": ordinary_loglik,
                "toxic_loglik": toxic_loglik,
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    likelihoods_df = materialize(
        docs.mapInArrow(compute_log_likelihoods, _LIKELIHOOD_SCHEMA)
    )
    ratio_expr = f"greatest(least(toxic_loglik - ordinary_loglik, {_MAX_RATIO}D), -{_MAX_RATIO}D)"
    labelled_df = join_lookup(likelihoods_df.filter("n_words > 0"), labels, "doc_id")
    histogram = ScoreHistogram.count(labelled_df, ratio_expr, "label", _RATIO_STEP)
    threshold = max(
        histogram.threshold(), kneser_ney.neutral_log_ratio(model) + _MIN_MARGIN
    )
    if math.isinf(threshold) or not histogram.negatives.any():
        return derive(likelihoods_df, score="0D")
    sigmoid_expr = f"1 / (1 + exp({literal(histogram.slope(threshold))} * ({literal(threshold)} - {ratio_expr})))"
    return derive(likelihoods_df, score=f"IF(n_words = 0, 0D, {sigmoid_expr})")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_class_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct labelled texts in seeded hash order, up to ``max_class_bytes`` per class.

    Texts are ordered by bucket, then by the full seeded hash. Sizes are summed per bucket and only
    the bucket that crosses the limit is sorted, so no task has to sort an entire class.
    """
    hashed_df = derive(docs, text_hash="xxhash64(text)", size="octet_length(text)")
    labelled_df = join_lookup(hashed_df.drop("text"), labels, "doc_id").filter(
        f"size <= {max_class_bytes}"
    )
    texts_df = summarize(
        labelled_df, ["text_hash", "size"], label="avg(int(label)) > 0.5"
    )
    texts_df = materialize(derive(texts_df, draw=f"xxhash64({seed}, text_hash)"))
    texts_df = derive(texts_df, bucket=f"pmod(draw, {_BUCKETS})")
    buckets_df = derive(
        summarize(texts_df, ["label", "bucket"], total="sum(size)"),
        room=f"{max_class_bytes} + total - sum(total) OVER (PARTITION BY label ORDER BY bucket)",
    )
    candidates_df = texts_df.join(
        broadcast(buckets_df.filter("room >= 0")), ["label", "bucket"]
    )
    boundary_bucket_df = derive(
        candidates_df.filter("total > room"),
        total="sum(size) OVER (PARTITION BY label ORDER BY draw)",
    )
    sampled_keys_df = (
        candidates_df.unionByName(boundary_bucket_df)
        .filter("total <= room")
        .select("text_hash", "label")
    )
    sampled_df = join_lookup(hashed_df, materialize(sampled_keys_df), "text_hash")
    return project(sampled_df, "text", "label").distinct()
