"""Verify repeated passages in phrases and locate them with Aho-Corasick automata."""

from __future__ import annotations

from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from turnpoint.llm.words import TokenizedTexts, lengths_to_offsets, run_bounds

# An automaton uses about 80 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20


def find_repeated_passages(
    words: TokenizedTexts, copies: np.ndarray, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the passages that occur at least twice and their lengths in words.

    Phrase ``i`` counts as ``copies[i]`` occurrences. N-grams of ``width`` words are compared
    exactly, and those that only ever occur consecutively are merged into one passage. Each
    occurrence of a repeated n-gram therefore falls within an occurrence of exactly one passage.
    """
    starts = words.window_starts(width)
    ngram_buffer = pa.py_buffer(sliding_window_view(words.ids, width)[starts])
    ngram_type = pa.binary(width * words.ids.itemsize)
    # IDs are assigned in order of first occurrence, so the n-grams of a chain get consecutive IDs.
    encoded = pa.Array.from_buffers(
        ngram_type, len(starts), [None, ngram_buffer]
    ).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    weights = copies[words.owners()[starts]]
    counts = np.bincount(ngram_ids, weights)

    is_adjacent = (np.diff(starts) == 1) & (np.diff(ngram_ids) == 1)
    pair_counts = np.bincount(
        ngram_ids[:-1][is_adjacent], weights[:-1][is_adjacent], len(counts)
    )[:-1]
    is_chained = (pair_counts == counts[:-1]) & (pair_counts == counts[1:])
    chain_bounds = run_bounds(lengths_to_offsets(~is_chained))
    head_ids = chain_bounds[:-1]
    lengths = np.diff(chain_bounds) + width - 1
    is_repeated = counts[head_ids] > 1
    first_seen = np.searchsorted(
        np.maximum.accumulate(ngram_ids), head_ids[is_repeated]
    )
    return words.phrases(starts[first_seen], lengths[is_repeated]), lengths[is_repeated]


def find_occurrences(
    passages: pa.Array, phrases: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and exclusive end word offset of every match in the phrases.

    Both inputs contain words joined by single spaces. Word offsets are global across all phrases.
    """
    text = "\n".join(_pad_phrases(phrases))
    matches = [np.empty(0, np.int64)]
    sizes = pc.binary_length(passages).to_numpy()
    for start, end in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // AUTOMATON_BYTES).tolist()
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, passage in enumerate(_pad_phrases(passages[start:end]), start):
            automaton.add_word(passage, passage_id)
        automaton.make_automaton()
        matches.append(np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64))
    last_byte_offsets, passage_ids = np.concatenate(matches).reshape(-1, 2).T

    text_bytes = np.frombuffer(text.encode("latin-1"), np.uint8)
    word_starts = (
        np.flatnonzero((text_bytes[:-1] == ord(" ")) & (text_bytes[1:] != ord("\n")))
        + 1
    )
    return passage_ids, np.searchsorted(word_starts, last_byte_offsets)


def _pad_phrases(phrases: pa.Array) -> list[str]:
    """Decode phrases to one character per byte and pad with spaces so only whole words match."""
    encoded = phrases.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [f" {phrase.decode('latin-1')} " for phrase in encoded]
