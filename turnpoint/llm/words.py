"""Vectorized tokenization and word n-gram hashing for use inside a task.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# The equivalent word count in Spark SQL, where \S excludes exactly those six characters.
WORD_COUNT = r"bigint(coalesce(regexp_count(text, '\\S+'), 0))"

# Two odd multipliers with good bit mixing, from the SplitMix64 generator.
_HASH_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_HASH_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts; text ``i`` starts at offset ``bounds[i]``.

    Words are dictionary-encoded against ``vocabulary``, so string operations run once per entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalizing. Null texts yield no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace the vocabulary and drop words that map to an empty string."""
        is_nonempty = pc.binary_length(vocabulary).to_numpy() > 0
        empty_indices = np.flatnonzero(~is_nonempty[self.ids])
        bounds = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return TokenizedTexts(vocabulary, np.delete(self.ids, empty_indices), bounds)

    def normalised(self) -> TokenizedTexts:
        """Lowercase the words, keeping only letters, combining marks and digits."""
        alphanumeric = pc.replace_substring_regex(self.vocabulary, r"[^\pL\pM\pN]+", "")
        return self.respelled(pc.utf8_lower(alphanumeric))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offset of every ``width``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each span with single spaces."""
        words = self.vocabulary.cast(pa.string()).take(
            self.ids[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words), " "
        )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `CHUNK_BYTES` of ``text`` each to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted keys, or ``len(keys)`` if not found."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys[np.minimum(indices, len(keys) - 1)] != queries] = len(keys)
    return indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _HASH_MULTIPLIER_1 + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = pair_hashes,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to a hash, in log(width) passes.

    Each window combines two shorter ones that may overlap, which is safe for hashes and minima.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
