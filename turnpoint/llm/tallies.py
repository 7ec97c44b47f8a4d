"""Compute corpus-wide occurrence counts for the hashes in each partition.

Joining one row per shingle to a count table would shuffle many times the text size. Instead,
documents are partitioned once. Each partition sends its distinct hashes, four bytes each, to the
counters (reducers) that own them, and receives totals only for those that occur more than once. A
hash present in every document therefore reaches its counter once per partition. When there are so
many partitions that packets become tiny, groups of partitions pre-aggregate their counts first,
which does not change the totals.

Counters identify hashes by 32-bit fingerprints, and there is one counter per partition, so about
one hash in 3,000 collides with another. Counts are therefore upper bounds, consistent across
partitions, and a count of one is exact. Operators use them to order and prune work, never as
results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnpoint.llm.words import (
    find_sorted_indices,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive

PART_BYTES = 6 << 20
PACKET_SCHEMA = "receiver INT, sender INT, payload BINARY"

_MIN_PART_BYTES = 256 << 10
# Below this much text per packet, packet overhead costs more than an extra pre-aggregation shuffle.
_MIN_TEXT_BYTES_PER_PACKET = 64
_HALF_KEY_BITS = np.uint64(32)
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class HashCounts:
    """Corpus-wide counts for the hashes in one partition."""

    counters: int
    keys: np.ndarray
    totals: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the occurrence count of each hash."""
        return self.of_keys(_build_counter_keys(hashes, self.counters))

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Like `of`, but for hashes already encoded as counter keys."""
        return np.append(self.totals, 1)[find_sorted_indices(self.keys, keys)]


@dataclass(frozen=True)
class TextPartitions:
    """Deduplicated rows with a ``text`` column, hashed into ``count`` task-sized partitions.

    All operations on these partitions within a query reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int
    pooled: bool

    @classmethod
    def deal(cls, df: DataFrame, part_bytes: int = PART_BYTES) -> TextPartitions:
        """Deduplicate and hash-partition rows. A task needs about 30x ``part_bytes`` of memory."""
        total_bytes = collect_aggregates(
            df, size="coalesce(sum(octet_length(text) + 16), 0)"
        )["size"]
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            1,
            math.ceil(total_bytes / part_bytes),
            min(2 * parallelism, total_bytes // _MIN_PART_BYTES),
        )
        deduplicated_df = df.mapInArrow(_deduplicate_batches, df.schema)
        assigned_df = derive(
            deduplicated_df,
            part=f"int(pmod(xxhash64({', '.join(df.columns)}), {num_partitions}))",
        )
        pooled = part_bytes < num_partitions * _MIN_TEXT_BYTES_PER_PACKET
        return cls(assigned_df.repartition("part").distinct(), num_partitions, pooled)

    def with_packets(
        self,
        packets_df: DataFrame,
        process_fn: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_fn`` to each deterministically sorted partition and its packets."""
        cogrouped = self.rows.groupBy("part").cogroup(packets_df.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda partition, packets: process_fn(_sort_partition(partition), packets),
            schema,
        )

    def with_tally(
        self,
        hash_fn: Callable[[pa.Array], np.ndarray],
        process_fn: Callable[[pa.RecordBatch, HashCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count hashes from ``hash_fn`` globally, then apply ``process_fn`` to each partition."""
        direct_exchange = _DirectExchange(self.count)
        exchange = (
            _PooledExchange(direct_exchange, math.ceil(math.sqrt(self.count)))
            if self.pooled
            else direct_exchange
        )

        def count_partition_hashes(partition: pa.Table) -> pa.Table:
            keys = _build_counter_keys(
                hash_fn(partition["text"].combine_chunks()), direct_exchange.count
            )
            keys.sort()
            bounds = run_bounds(keys)
            return exchange.report(
                partition["part"][0].as_py(), keys[bounds[:-1]], np.diff(bounds)
            )

        responses_df = exchange.answer(
            self.rows.groupBy("part").applyInArrow(
                count_partition_hashes, PACKET_SCHEMA
            )
        )
        return self.with_packets(
            responses_df,
            lambda partition, packets: process_fn(partition, exchange.tally(packets)),
            schema,
        )


@dataclass(frozen=True)
class _DirectExchange:
    """An all-to-all exchange where every sender sends a packet to each of ``count`` counters."""

    count: int

    def report(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Encode partial counts as packets. ``keys`` must be distinct and sorted."""
        return encode_packets(
            sender, keys >> _HALF_KEY_BITS, keys.astype(np.uint32), counts
        )

    def answer(self, reports: DataFrame) -> DataFrame:
        """Return packets with the totals of each sender's keys that occur more than once."""
        return reports.groupBy("receiver").applyInArrow(
            _build_count_responses, PACKET_SCHEMA
        )

    def tally(self, responses: pa.Table) -> HashCounts:
        """Decode the responses to one sender into `HashCounts`."""
        counter_ids, fingerprints, totals = decode_packets(
            responses.sort_by("sender"), 2
        )
        return HashCounts(self.count, _pack_keys(counter_ids, fingerprints), totals)


@dataclass(frozen=True)
class _PooledExchange:
    """An exchange that pre-aggregates in pools, each serving ``team`` partitions and counters.

    With ``team`` set to the square root of the partition count, a packet still holds hundreds of
    hashes at 100 TB, and a hash present in every document reaches its counter only once per group.
    """

    counters: _DirectExchange
    team: int

    def report(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        counter_ids = keys >> _HALF_KEY_BITS
        pool_ids = sender // self.team * self.team + counter_ids // self.team
        return encode_packets(
            sender, pool_ids, counter_ids, keys.astype(np.uint32), counts
        )

    def answer(self, reports: DataFrame) -> DataFrame:
        pools = reports.groupBy("receiver")
        totals_df = self.counters.answer(
            pools.applyInArrow(
                lambda pool_reports: self._pass_on(pool_reports), PACKET_SCHEMA
            )
        )
        cogrouped = pools.cogroup(totals_df.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda pool_reports, responses: self._pass_back(pool_reports, responses),
            PACKET_SCHEMA,
        )

    def tally(self, responses: pa.Table) -> HashCounts:
        _, counter_ids, fingerprints, totals = decode_packets(
            responses.sort_by("sender"), 3
        )
        return HashCounts(
            self.counters.count, _pack_keys(counter_ids, fingerprints), totals
        )

    def _pass_on(self, reports: pa.Table) -> pa.Table:
        _, counter_ids, fingerprints, counts = decode_packets(reports, 3)
        keys, inverse_indices = np.unique_inverse(_pack_keys(counter_ids, fingerprints))
        partial_sums = np.minimum(np.bincount(inverse_indices, counts), _MAX_COUNT)
        return self.counters.report(reports["receiver"][0].as_py(), keys, partial_sums)

    def _pass_back(self, reports: pa.Table, responses: pa.Table) -> pa.Table:
        partition_ids, counter_ids, fingerprints, _ = decode_packets(reports, 3)
        totals = self.counters.tally(responses).of_keys(
            _pack_keys(counter_ids, fingerprints)
        )
        response_columns = (
            column[totals > 1]
            for column in (partition_ids, counter_ids, fingerprints, totals)
        )
        return encode_packets(reports["receiver"][0].as_py(), *response_columns)


def encode_packets(
    sender: int, receivers: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Encode 32-bit columns as `PACKET_SCHEMA` rows, one per run of equal receivers."""
    bounds = run_bounds(receivers)
    values = np.empty(len(columns) * len(receivers), np.uint32)
    for indices, column in zip(_column_indices(np.diff(bounds), len(columns)), columns):
        values[indices] = column
    packet_columns = {
        "receiver": receivers[bounds[:-1]].astype(np.int32),
        "sender": np.full(len(bounds) - 1, sender, np.int32),
        "payload": to_binaries(values, bounds * len(columns)),
    }
    return pa.table(packet_columns)


def decode_packets(packets: pa.Table, num_columns: int) -> tuple[np.ndarray, ...]:
    """Decode `encode_packets` output into each entry's sender, followed by the payload columns."""
    values, lengths = from_binaries(packets["payload"], np.dtype(np.uint32))
    entry_counts = lengths // num_columns
    senders = np.repeat(packets["sender"].to_numpy(), entry_counts)
    return senders, *(
        values[indices] for indices in _column_indices(entry_counts, num_columns)
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the values between each pair of consecutive bounds as one binary element."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binaries(
    binaries: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `to_binaries` output into a flat array and the number of values per row."""
    lengths = pc.binary_length(binaries).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(binaries.to_numpy()), dtype), lengths


def _column_indices(entry_counts: np.ndarray, num_columns: int) -> Iterator[np.ndarray]:
    """Yield each column's payload indices. Packets are column-major for better compression."""
    starts = lengths_to_offsets(entry_counts)[:-1] * num_columns
    return (
        concat_ranges(starts + i * entry_counts, entry_counts)
        for i in range(num_columns)
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle so heavily duplicated texts do not cause skew."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _sort_partition(partition: pa.Table) -> pa.RecordBatch:
    sorted_table = partition.sort_by(
        [(name, "ascending") for name in partition.column_names]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sorted_table], partition.column_names
    )


def _build_counter_keys(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Build keys with the counter ID in the high 32 bits and the fingerprint in the low 32 bits."""
    return _pack_keys(
        (hashes >> _HALF_KEY_BITS) % np.uint64(num_counters), hashes.astype(np.uint32)
    )


def _pack_keys(counter_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return counter_ids.astype(np.uint64, copy=False) << _HALF_KEY_BITS | fingerprints


def _build_count_responses(reports: pa.Table) -> pa.Table:
    senders, fingerprints, counts = decode_packets(reports, 2)
    inverse_indices = np.unique(fingerprints, return_inverse=True)[1]
    totals = np.minimum(np.bincount(inverse_indices, counts), _MAX_COUNT)[
        inverse_indices
    ]
    is_repeated = totals > 1
    return encode_packets(
        reports["receiver"][0].as_py(),
        senders[is_repeated],
        fingerprints[is_repeated],
        totals[is_repeated],
    )
