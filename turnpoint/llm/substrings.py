"""Deduplicate repeated passages across a corpus, keeping only the first occurrence.

A single automaton for all passages would not fit in one task, and streaming every document through
every shard of it would be quadratic. Automata are therefore sharded by anchor (a minimizer): the
smallest hash among a window's n-grams, where n is half the window length. Identical windows have
the same anchor and adjacent windows usually do, so a document splits into spans that each map to a
single shard.

1. Count all anchors. A span whose anchor occurs only once contains no duplicate windows.
2. Shuffle the remaining spans to their shards. Each shard verifies its repeated passages word by
   word, compiles them into automata and matches its spans against them.
3. Send every occurrence except the first back to its document and remove it from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnpoint.llm.automata import find_occurrences, find_repeated_passages
from turnpoint.llm.rows import select_texts
from turnpoint.llm.tallies import (
    PACKET_SCHEMA,
    PART_BYTES,
    TextPartitions,
    HashCounts,
    from_binaries,
    encode_packets,
    to_binaries,
    decode_packets,
)
from turnpoint.llm.words import (
    TokenizedTexts,
    spans_to_mask,
    lengths_to_offsets,
    pair_hashes,
    concat_ranges,
    run_bounds,
    reduce_sliding_windows,
)
from turnpoint.operators.frames import derive

_SPAN_SCHEMA = "shard INT, phrase STRING, places BINARY"
_SPAN_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "phrase": pa.string(), "places": pa.binary()}
)
_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, n_removed BIGINT,
    removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"""
# The location of a span. Field order defines the sort order used to find the first occurrence.
_LOCATION_DTYPE = np.dtype(
    [("id", "i8"), ("tie", "i4"), ("part", "u4"), ("row", "u4"), ("start", "u4")]
)
# Spans overlap, so a fully duplicated corpus shuffles about four times its text size.
_SHARDS_PER_PARTITION = 4
_SPANS_PER_SLICE = 50_000
_MAX_INITIAL_SHARDS = 8
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    *,
    hot_count: int = 8192,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every word covered by a ``window_words``-word window that also occurs earlier.

    Earlier means in a document with a smaller ID or at a lower position in the same document,
    always relative to the original input. Returns one row per document with ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans as half-open word ranges, and the remaining
    ``text`` with its whitespace otherwise preserved.

    Null texts stay null. Rows are deduplicated by ID and text. Null IDs sort last, and different
    texts with the same ID are ordered by hash. Anchors that occur more than ``hot_count`` times are
    spread across shards to limit skew. Neither ``hot_count`` nor ``part_bytes`` affects the result.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    partitions = TextPartitions.deal(
        derive(select_texts(docs), tie="hash(text)"), part_bytes
    )
    router = _ShardRouter(
        window_words, hot_count, partitions.count * _SHARDS_PER_PARTITION
    )
    spans_df = partitions.with_tally(router.anchors, router.route, _SPAN_SCHEMA)
    duplicates_df = spans_df.groupBy("shard").applyInArrow(
        lambda shard: _find_duplicate_occurrences(shard, window_words), PACKET_SCHEMA
    )
    return partitions.with_packets(
        duplicates_df, _remove_duplicate_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _ShardRouter:
    """Splits documents into spans and assigns each span to a shard."""

    width: int
    hot_count: int
    shards: int

    def anchors(self, texts: pa.Array) -> np.ndarray:
        """Return the anchor hash of each span."""
        tokens = TokenizedTexts.split(texts)
        return self._stretches(tokens, tokens.hashes())[2]

    def route(self, part: pa.RecordBatch, hash_counts: HashCounts) -> pa.Table:
        """Return spans that may contain a duplicate window, grouping identical spans in one row."""
        tokens = TokenizedTexts.split(part["text"])
        hashes = tokens.hashes()
        starts, window_counts, anchors = self._stretches(tokens, hashes)
        counts = hash_counts.of(anchors)
        is_regular = (counts > 1) & (counts <= self.hot_count)
        is_hot = counts > self.hot_count
        # Route each window of a hot anchor by its own hash to avoid skew.
        hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
        keys = np.concatenate(
            [
                anchors[is_regular],
                reduce_sliding_windows(hashes, self.width)[hot_starts],
            ]
        )
        starts = np.concatenate([starts[is_regular], hot_starts])
        lengths = (
            np.concatenate([window_counts[is_regular], np.ones_like(hot_starts)])
            + self.width
            - 1
        )

        locations = _occurrence_positions(part, tokens, starts)
        order = np.argsort(keys, kind="stable")
        slices = np.split(order, range(_SPANS_PER_SLICE, len(order), _SPANS_PER_SLICE))
        batches = []
        for indices in filter(len, slices):
            phrases = tokens.phrases(starts[indices], lengths[indices])
            batches += self._rows(phrases, keys[indices], locations[indices])
        return pa.Table.from_batches(batches, _SPAN_ARROW_SCHEMA)

    def _stretches(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the starting word index, window count and anchor of each span.

        A span also ends when its anchor slides out of the window and is replaced by an equal one,
        so two identical windows never share a span.
        """
        ngram_size = self.width // 2
        ngram_hashes = reduce_sliding_windows(hashes, ngram_size)
        starts = tokens.window_starts(self.width)
        anchors = reduce_sliding_windows(
            ngram_hashes, self.width - ngram_size + 1, np.minimum
        )[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > 1) | (anchors[1:] != anchors[:-1])
        is_boundary[1:] |= ngram_hashes[starts] == anchors
        bounds = np.flatnonzero(is_boundary)
        return starts[bounds[:-1]], np.diff(bounds), anchors[bounds[:-1]]

    def _rows(
        self, phrases: pa.Array, keys: np.ndarray, locations: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per distinct phrase and its locations.

        A frequent phrase is already known to be a duplicate. Only its earliest location goes to
        its primary shard; the full list is routed by a key salted with the source partition.
        """
        encoded = phrases.dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        order = np.lexsort(
            [*(locations[name] for name in reversed(_LOCATION_DTYPE.names)), phrase_ids]
        )
        bounds = run_bounds(phrase_ids[order])
        group_starts = bounds[:-1]
        counts = np.diff(bounds)
        locations, base_keys = locations[order], keys[order[group_starts]]
        salted_keys = pair_hashes(
            base_keys, locations["part"][group_starts].astype(np.uint64)
        )
        is_frequent = counts > _MAX_INITIAL_SHARDS
        routes = [
            (np.ones_like(is_frequent), base_keys, np.where(is_frequent, 1, counts)),
            (is_frequent, salted_keys, counts),
        ]
        for mask, shard_keys, location_counts in routes:
            columns = [
                (shard_keys[mask].astype(np.uint32) % self.shards).astype(np.int32),
                encoded.dictionary.filter(mask),
                to_binaries(
                    locations[concat_ranges(group_starts[mask], location_counts[mask])],
                    lengths_to_offsets(location_counts[mask]),
                ),
            ]
            yield pa.record_batch(columns, schema=_SPAN_ARROW_SCHEMA)


def _occurrence_positions(
    part: pa.RecordBatch, tokens: TokenizedTexts, starts: np.ndarray
) -> np.ndarray:
    row_indices = tokens.owners()[starts]
    locations = np.empty(len(starts), _LOCATION_DTYPE)
    locations["id"] = part["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[row_indices]
    locations["tie"] = part["tie"].to_numpy()[row_indices]
    locations["part"] = part["part"][0].as_py()
    locations["row"] = row_indices
    locations["start"] = starts - tokens.bounds[row_indices]
    return locations


def _find_duplicate_occurrences(spans: pa.Table, window_words: int) -> pa.Table:
    """Find all but the first occurrence of each passage, as packets for their source partitions."""
    encoded = spans["phrase"].combine_chunks().dictionary_encode()
    locations, location_counts = from_binaries(spans["places"], _LOCATION_DTYPE)
    location_phrase_ids = np.repeat(encoded.indices, location_counts)
    locations = locations[np.argsort(location_phrase_ids)]
    counts = np.bincount(location_phrase_ids)

    tokens = TokenizedTexts.split(encoded.dictionary)
    passages, lengths = find_repeated_passages(tokens, counts, window_words)
    passage_ids, ends = find_occurrences(passages, encoded.dictionary)
    phrase_ids = tokens.owners()[ends - 1]
    match_offsets = ends - lengths[passage_ids] - tokens.bounds[phrase_ids]

    matches = locations[
        concat_ranges(lengths_to_offsets(counts)[phrase_ids], counts[phrase_ids])
    ]
    matches["start"] += np.repeat(match_offsets, counts[phrase_ids]).astype(np.uint32)
    passage_ids = np.repeat(passage_ids, counts[phrase_ids])
    order = np.lexsort(
        [*(matches[name] for name in reversed(_LOCATION_DTYPE.names)), passage_ids]
    )
    first_matches = matches[order[run_bounds(passage_ids[order])[:-1]]]
    duplicate_indices = np.flatnonzero(matches != first_matches[passage_ids])
    duplicate_indices = duplicate_indices[
        np.argsort(matches["part"][duplicate_indices])
    ]

    matches = matches[duplicate_indices]
    span_bounds = (
        matches["start"],
        matches["start"] + lengths[passage_ids[duplicate_indices]],
    )
    return encode_packets(
        spans["shard"][0].as_py(), matches["part"], matches["row"], *span_bounds
    )


def _remove_duplicate_spans(part: pa.RecordBatch, repeats: pa.Table) -> pa.Table:
    tokens = TokenizedTexts.split(part["text"])
    _, row_indices, starts, ends = decode_packets(repeats, 3)
    is_removed = spans_to_mask(
        tokens.bounds[row_indices] + starts,
        tokens.bounds[row_indices] + ends,
        len(tokens.ids),
    )
    n_removed = tokens.totals(is_removed)
    texts = part["text"].cast(pa.binary()).to_pylist()
    spans = [np.empty((0, 2), np.int64)] * len(texts)
    for row in np.flatnonzero(n_removed):
        spans[row] = _flags_to_spans(
            is_removed[tokens.bounds[row] : tokens.bounds[row + 1]]
        )
        texts[row] = _remove_word_spans(texts[row], spans[row])
    span_structs = pa.StructArray.from_arrays(
        list(np.vstack(spans).T), ["start", "end"]
    )
    columns = {
        "doc_id": part["doc_id"],
        "n_words": tokens.counts,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(
            lengths_to_offsets([len(row_spans) for row_spans in spans]), span_structs
        ),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }
    return pa.table(columns)


def _flags_to_spans(flags: np.ndarray) -> np.ndarray:
    """Return the half-open (start, end) range of each run of true flags."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    byte_offsets = np.append(_flags_to_spans(in_word)[:, 0], len(text))[spans.ravel()]
    retained_bounds = [0, *byte_offsets.tolist(), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
    )
