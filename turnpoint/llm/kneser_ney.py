"""Kneser-Ney bigram models with shared backoff for two classes: ordinary and marked (positive).

Each class predicts a word from its own discounted bigram counts and backs off to its own
continuation counts: the number of contexts that precede the word, or else any word with the same
stem (leading letters). It then backs off to continuation counts shared by both classes.

Most n-grams are too rare to be informative, and their sampling noise would overwhelm the few that
are. So, as in a pruned Kneser-Ney model, an n-gram keeps its per-class counts only if it is several
times more frequent in the marked class and has a significant G statistic. All other counts move to
the next backoff level, so common boilerplate cannot offset an insult. Non-discriminative unigrams
retain 5% of their discounted counts, which is enough to rank texts with no discriminative n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnpoint.functions.literals import literal
from turnpoint.llm.words import (
    TokenizedTexts,
    find_sorted_indices,
    hash_strings,
    pair_hashes,
    iter_text_chunks,
)
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive, summarize
from turnpoint.storage import materialize

# Model arrays by name. Key arrays are sorted. Value arrays have one column per class (ordinary
# first) and one extra row for keys not seen in training.
Model = dict[str, np.ndarray]

STEM_LETTERS = 4

_UNINFORMATIVE_WORD_SHARE = 0.05
_CLASSES = ("ordinary", "marked")
_TRIGRAM_SCHEMA = (
    "earlier BIGINT, context BIGINT, word BIGINT, stem BIGINT, ordinary INT, marked INT"
)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Normalized words for a batch of texts, with hashes of each vocabulary word and its stem."""

    words: TokenizedTexts
    spellings: np.ndarray
    stems: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> _TokenizedTexts:
        words = TokenizedTexts.split(texts).normalised()
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS)
        return cls(words, hash_strings(words.vocabulary), hash_strings(stems))

    def before(self, hashes: np.ndarray) -> np.ndarray:
        """Lag ``hashes`` by one word, filling with 0 at the start of each text."""
        shifted = np.roll(hashes, 1)
        shifted[self.words.bounds[:-1][self.words.counts > 0]] = 0
        return shifted


def fit(
    examples: DataFrame, discount: float, min_evidence: float, min_odds: float
) -> Model:
    """Fit the model on rows with ``text`` and a boolean ``label``.

    A bigram is counted once per distinct preceding word, so duplicate passages add no evidence.
    ``min_evidence`` and ``min_odds`` are the minimum G statistic and frequency ratio for an n-gram
    to keep its per-class counts. The model has an entry for every distinct word, so the training
    set must be bounded in size.
    """
    partial_counts = examples.mapInArrow(_count_trigrams, _TRIGRAM_SCHEMA)
    key_cols = ["context", "word", "stem"]
    sum_aggs = {name: f"sum({name})" for name in _CLASSES}
    trigrams = summarize(
        partial_counts.repartition(*key_cols), [*key_cols, "earlier"], **sum_aggs
    )
    # An n-gram seen in both classes splits its single continuation count proportionally.
    continuation_aggs = {
        name: f"sum({name} / (ordinary + marked))" for name in _CLASSES
    }
    bigrams = materialize(summarize(trigrams, key_cols, **continuation_aggs))
    prior = collect_aggregates(
        bigrams, share="try_divide(sum(marked), sum(ordinary + marked))"
    )["share"]
    is_discriminative = _is_discriminative(prior or 0.0, min_evidence, min_odds)

    def build_kept_count_exprs(uninformative_share: float = 0.0) -> dict[str, str]:
        share_expr = f"IF({is_discriminative}, 1, {literal(uninformative_share)})"
        return {
            f"kept_{c}": f"{share_expr} * greatest({c} - {literal(discount)}, 0)"
            for c in _CLASSES
        }

    words = summarize(bigrams, ["word", "stem"], **continuation_aggs)
    words = materialize(
        derive(words, **build_kept_count_exprs(_UNINFORMATIVE_WORD_SHARE))
    )
    backoff_aggs = {name: f"sum({name} - kept_{name})" for name in _CLASSES}
    stems = derive(
        summarize(words, ["stem"], **backoff_aggs), **build_kept_count_exprs()
    )
    context_totals = summarize(
        bigrams, ["context"], **{f"all_{name}": sum_aggs[name] for name in _CLASSES}
    )
    kept_bigrams = derive(
        bigrams.filter(is_discriminative), **build_kept_count_exprs()
    ).join(context_totals, "context")
    unigram_model = _fit_unigrams(words.toArrow(), stems.toArrow(), discount)
    return unigram_model | _fit_bigrams(kept_bigrams.toArrow())


def word_probabilities(
    model: Model, texts: pa.Array
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and each word's probability, with one column per class."""
    tokenized = _TokenizedTexts.read(texts)
    word_indices = find_sorted_indices(model["words"], tokenized.spellings)
    oov_probs = model["new_word"][find_sorted_indices(model["stems"], tokenized.stems)]
    unigram_probs = np.where(
        (word_indices < len(model["words"]))[:, None],
        model["word"][word_indices],
        oov_probs,
    )

    ids = tokenized.words.ids
    contexts = tokenized.before(tokenized.spellings[ids])
    bigram_probs = model["phrase"][
        find_sorted_indices(
            model["phrases"], pair_hashes(contexts, tokenized.spellings[ids])
        )
    ]
    return (
        tokenized.words,
        bigram_probs
        + model["backoff"][find_sorted_indices(model["contexts"], contexts)]
        * unigram_probs[ids],
    )


def log_likelihoods(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its log-likelihood under each class."""
    words, probabilities = word_probabilities(model, texts)
    text_indices = words.owners()
    log_probs = np.log(probabilities).T
    return words.counts, np.stack(
        [np.bincount(text_indices, weights, len(texts)) for weights in log_probs],
        axis=1,
    )


def neutral_log_ratio(model: Model) -> float:
    """Return the marked-to-ordinary log probability ratio for an uninformative word."""
    ordinary, marked = model["word"][-1]
    return float(np.log(marked / ordinary))


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokenized = _TokenizedTexts.read(chunk["text"])
        words, stems = (
            tokenized.spellings[tokenized.words.ids],
            tokenized.stems[tokenized.words.ids],
        )
        contexts = tokenized.before(words)
        prev_contexts = tokenized.before(contexts)
        trigrams = pair_hashes(pair_hashes(prev_contexts, contexts), words)
        _, first_indices, inverse_indices, total_counts = np.unique_all(trigrams)
        is_marked = chunk["label"].to_numpy(zero_copy_only=False)[
            tokenized.words.owners()
        ]
        marked_counts = np.bincount(
            inverse_indices[is_marked], minlength=len(first_indices)
        )
        keys = (
            key[first_indices].view(np.int64)
            for key in (prev_contexts, contexts, words, stems)
        )
        counts = (
            count.astype(np.int32)
            for count in (total_counts - marked_counts, marked_counts)
        )
        yield pa.record_batch(
            [*keys, *counts], ["earlier", "context", "word", "stem", *_CLASSES]
        )


def _is_discriminative(
    marked_prior: float, min_evidence: float, min_odds: float
) -> str:
    priors = {"ordinary": 1 - marked_prior, "marked": marked_prior}
    g_terms = (
        f"IF({name} > 0, {name} * ln({name} / (ordinary + marked) / {literal(prior)}), 0)"
        for name, prior in priors.items()
        if prior
    )
    meets_min_odds = f"marked * {literal(1 - marked_prior)} >= ordinary * {literal(min_odds * marked_prior)}"
    return (
        f"{meets_min_odds} AND 2 * ({' + '.join(g_terms)}) >= {literal(min_evidence)}"
    )


def _to_uint64_keys(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().view(np.uint64)


def _stack_class_columns(table: pa.Table, prefix: str = "") -> np.ndarray:
    return np.stack(
        [table[prefix + name].to_numpy() for name in _CLASSES], axis=1
    ).astype(float)


def _fit_unigrams(words: pa.Table, stems: pa.Table, discount: float) -> Model:
    """Compute unigram probabilities for known words and, per stem, for out-of-vocabulary words."""
    words = words.take(np.argsort(_to_uint64_keys(words, "word")))
    stems = stems.take(np.argsort(_to_uint64_keys(stems, "stem")))
    counts = _stack_class_columns(words)
    kept_counts = _stack_class_columns(words, "kept_")
    totals = np.maximum(counts.sum(axis=0), 1)
    class_word_probs = kept_counts / totals
    class_stem_probs = np.vstack(
        [_stack_class_columns(stems, "kept_") / totals, [0, 0]]
    )
    shared_counts = np.append(
        (_stack_class_columns(stems) - _stack_class_columns(stems, "kept_")).sum(
            axis=1
        ),
        1,
    )
    backoff = 1 - class_word_probs.sum(axis=0) - class_stem_probs.sum(axis=0)
    stem_probs = class_stem_probs + np.outer(
        shared_counts / shared_counts.sum(), backoff
    )

    # Split each stem's probability among its words in proportion to their shared counts.
    # The discounted mass is reserved for out-of-vocabulary words.
    stem_indices = np.searchsorted(
        _to_uint64_keys(stems, "stem"), _to_uint64_keys(words, "stem")
    )
    word_shares = (
        (counts - kept_counts).sum(axis=1) - discount / 2
    ) / _stack_class_columns(stems).sum(axis=1)[stem_indices]
    return {
        "words": _to_uint64_keys(words, "word"),
        "word": np.vstack(
            [
                class_word_probs + stem_probs[stem_indices] * word_shares[:, None],
                stem_probs[-1],
            ]
        ),
        "stems": _to_uint64_keys(stems, "stem"),
        "new_word": stem_probs
        * (1 - np.bincount(stem_indices, word_shares, len(stem_probs)))[:, None],
    }


def _fit_bigrams(bigrams: pa.Table) -> Model:
    bigram_probs = _stack_class_columns(bigrams, "kept_") / np.maximum(
        _stack_class_columns(bigrams, "all_"), 1
    )
    contexts, context_indices = np.unique(
        _to_uint64_keys(bigrams, "context"), return_inverse=True
    )
    backoff = np.ones((len(contexts) + 1, 2))
    np.subtract.at(backoff, context_indices, bigram_probs)
    keys = pair_hashes(
        _to_uint64_keys(bigrams, "context"), _to_uint64_keys(bigrams, "word")
    )
    order = np.argsort(keys)
    sorted_probs = np.vstack([bigram_probs[order], [0, 0]])
    return {
        "contexts": contexts,
        "backoff": backoff,
        "phrases": keys[order],
        "phrase": sorted_probs,
    }
