"""Prefix filtering of shingle sets using token combinations (after Wang et al., SIGMOD 2016).

All sets sort their tokens in one global order, rarest first. Two similar sets must share a token
early in that order, but frequent tokens are also shared by chance. A token of class ``k`` therefore
counts only in combination with ``k - 1`` others of its class, which far fewer sets share, and the
prefix is extended by the ``k - 1`` tokens that another set can then match without sharing a
signature. Tokens combine only within a hash partition (lane), and larger sets have more partitions,
which keeps the number of signatures linear.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnpoint.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    reduce_sliding_windows,
)

_MISSES_PER_LANE = 3


@dataclass(frozen=True)
class PrefixScheme:
    """A scheme for linking ``width``-word shingle sets with Jaccard similarity >= ``threshold``.

    A token is in class 1 if its corpus count is below the first of the ``class_limits``, in class 2
    if it is below the second, and so on.
    """

    width: int
    threshold: Fraction
    class_limits: tuple[int, ...]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased shingle set. Fewer than ``width`` words form one shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def link_strength(self, left: set, right: set) -> float | None:
        """Return the Jaccard similarity, or None if it is below the threshold or a set is empty."""
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap / union_size
            if overlap and overlap >= self.threshold * union_size
            else None
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated hashes of each text's `shingles`, and the per-text offsets."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        lengths = np.where(words.counts > 0, np.maximum(words.counts, self.width), 0)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        n_windows = np.maximum(lengths - self.width + 1, 0)
        hashes = reduce_sliding_windows(padded, self.width)[
            concat_ranges(starts[:-1], n_windows)
        ]
        offsets = lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]

    def spare(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of a set's tokens that a matching set can be missing."""
        max_distance = 1 - self.threshold
        return size * max_distance.numerator // max_distance.denominator

    def signatures(self, tokens: np.ndarray, counts: np.ndarray) -> dict[int, int]:
        """Map each of a set's signatures to its maximum overlap with a set first matched on it.

        Any two linked sets share a signature whose bounds are both at least their actual overlap.
        """
        size = len(tokens)
        order = np.lexsort((tokens, counts))[np.count_nonzero(counts == 1) :]
        candidate_tokens = tokens[order].view(np.int64).tolist()
        classes = (
            np.searchsorted(self.class_limits, counts[order], "right") + 1
        ).tolist()

        # A pair matches under its smaller set's partitioning, so cover every feasible smaller size.
        min_overlap = math.ceil(self.threshold * size)
        min_bits = self._lane_bits(min_overlap)
        max_bits = self._lane_bits(size)
        partitionings = [(classes, 1 << bits) for bits in range(min_bits, max_bits + 1)]
        # Add single-token signatures when the overlap is too small to guarantee a full combination.
        if min_overlap <= sum(range(len(self.class_limits) + 1)) << max_bits:
            partitionings.append(([1] * len(candidate_tokens), 1))

        overlap_bounds: dict[int, int] = {}
        for token_classes, n_partitions in partitionings:
            for signature, max_overlap in self._prefix(
                size, candidate_tokens, token_classes, n_partitions
            ):
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
        return overlap_bounds

    def _lane_bits(self, size: int) -> int:
        return max(1, (self.spare(size) + 1) // _MISSES_PER_LANE).bit_length() - 1

    def _prefix(
        self, size: int, tokens: list[int], classes: list[int], n_partitions: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (signature, overlap bound) pairs until an unmatched set cannot reach the threshold."""
        max_overlap = len(tokens)
        min_overlap = size - self.spare(size)
        partitions = defaultdict(list)
        for token, k in zip(tokens, classes):
            if max_overlap < min_overlap:
                return
            partition = partitions[k, token % n_partitions]
            for combination in combinations(partition, k - 1):
                yield reduce(xor, combination, token), max_overlap
            partition.append(token)
            max_overlap -= len(partition) >= k
