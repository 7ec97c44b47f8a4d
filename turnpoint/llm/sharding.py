"""Store a corpus as shards of block files and reshard it with minimal rewriting.

A shard is a sequence of blocks listed in a manifest. Resharding only moves rows from the tail of
one shard to the tail of another. It rewrites the blocks that lose rows, without a shuffle, and
preserves all other files and the slots of all unmoved rows. The new manifest is committed last, so
a failed run leaves the previous layout active. Files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from turnpoint.llm.rows import wrap_in_struct
from turnpoint.llm.transfers import Transfer, even_capacities, plan_transfers
from turnpoint.operators.bounded import create_local_dataframe, summary_rows
from turnpoint.operators.frames import derive, project, summarize, union_all
from turnpoint.storage import Store

MAX_BLOCKS = 2_000_000
ROW_OVERHEAD_BYTES = 16

_MANIFEST = "manifest"
_TEXT_HASH = "xxhash64(coalesce(string(text), ''))"
_MAX_UNSPLIT_GROUP_SHARE = 0.005
_CHOICES_PER_UNIT = 32


class Block(NamedTuple):
    """A directory of files holding the consecutive positions ``first`` to ``first + rows - 1``."""

    shard: int
    number: int
    generation: str
    first: int
    rows: int
    size: int
    largest_row: int


class _SlotRange(NamedTuple):
    """Slots ``start`` to ``end - 1`` of a shard, along with their target shard."""

    shard: int
    start: int
    end: int
    receiver: int


def content_shard(num_shards: int) -> str:
    """Return a SQL expression that assigns shards by text hash, co-locating identical texts."""
    return f"pmod({_TEXT_HASH}, {num_shards})"


class ShardSet:
    """A sharded corpus stored under ``root``, or for the application's lifetime if there is none.

    A row's size is the UTF-8 byte length of its text (0 if null) plus `ROW_OVERHEAD_BYTES`. All
    rows and columns are preserved, including duplicate rows and rows with a null ID.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._store = Store(spark, root)
        self._schema, self.blocks = StructType(), []
        if self._store.has(_MANIFEST):
            manifest = self._store.read_report(_MANIFEST)
            self._schema = StructType.fromJson(manifest["schema"])
            self.blocks = [Block(*block) for block in manifest["blocks"]]

    def write(self, docs: DataFrame, shard_expr: str) -> None:
        """Overwrite the corpus, assigning shards by ``shard_expr``. Null maps to shard -1.

        Rows are sorted by text hash and ID. Each shuffle partition writes its own blocks, so a
        large shard or a heavily duplicated row is spread across many tasks.
        """
        wrapped_df = wrap_in_struct(
            docs,
            size=f"bigint(coalesce(octet_length(string(text)), 0) + {ROW_OVERHEAD_BYTES})",
            text_hash=_TEXT_HASH,
            shard=f"coalesce(int({shard_expr}), -1)",
            salt="spark_partition_id()",
        )
        sort_keys = ["shard", "text_hash", "document.doc_id", "salt"]
        sorted_df = wrapped_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        columns = {"position": "monotonically_increasing_id()", "shard": "shard"}
        columns["block"] = "spark_partition_id()"
        positioned_df = project(sorted_df, "document", "size", "text_hash", **columns)
        self._schema = positioned_df.schema.toNullable()
        self._publish(self._write_blocks(positioned_df))

    def read(self) -> DataFrame:
        """Return ``shard``, ``slot`` (contiguous from 0 per shard), ``size`` and ``document``."""
        shifts = [
            (b.shard, b.number, slot - b.first)
            for b, slot, _ in _iter_block_offsets(self.blocks)
        ]
        df = self._scan(self.blocks, shifts, "shift BIGINT")
        return project(
            df, "shard", slot="position + shift", size="size", document="document"
        )

    def sizes(self) -> Counter[int]:
        """Return the size in bytes of each non-empty shard."""
        sizes = Counter()
        for block in self.blocks:
            sizes[block.shard] += block.size
        return sizes

    def rebalance(self, num_shards: int) -> list[Transfer]:
        """Call `reshard` with equal capacities for shards 0 to ``num_shards - 1``."""
        return self.reshard(even_capacities(self.sizes().total(), num_shards))

    def reshard(
        self, capacities: Sequence[int], zones: Mapping[int, Hashable] | None = None
    ) -> list[Transfer]:
        """Execute the plan from `plan_transfers` and return the actual transfers.

        Rows are never split, nor are groups of identical texts within the size tolerance: the
        greater of the largest row and 0.5% of the largest capacity. A shard deviates from its
        planned size by at most roughly that tolerance. Shards without a capacity are emptied.
        """
        planned_transfers = plan_transfers(self.sizes(), capacities, zones)
        if not planned_transfers:
            return []
        max_row_bytes = max(block.largest_row for block in self.blocks)
        tolerance = max(max_row_bytes, int(max(capacities) * _MAX_UNSPLIT_GROUP_SHARE))
        transfers, slot_ranges = self._round_to_rows(planned_transfers, tolerance)
        self._move(slot_ranges)
        return transfers

    def _round_to_rows(
        self, planned_transfers: Sequence[Transfer], tolerance: int
    ) -> tuple[list[Transfer], list[_SlotRange]]:
        """Align each transfer to a row boundary, compensating for accumulated rounding error."""
        remaining, split_points = self.sizes(), []
        for source, _, size in planned_transfers:
            remaining[source] -= size
            split_points.append((source, remaining[source]))
        candidates = self._boundaries_near(split_points, tolerance)

        ends = {
            b.shard: (offset + b.size, slot + b.rows)
            for b, slot, offset in _iter_block_offsets(self.blocks)
        }
        excess = Counter()
        transfers = []
        moved_ranges = []
        for (source, target, size), (_, split_offset), boundaries in zip(
            planned_transfers, split_points, candidates
        ):
            end = ends[source]
            ideal_offset = (
                end[0] - size + (excess[target] - excess[source]) / 2
                if split_offset
                else 0
            )
            valid_boundaries = [
                (0, 0),
                *(boundary for boundary in boundaries if boundary < end),
                end,
            ]
            start = ends[source] = min(
                valid_boundaries, key=lambda boundary: abs(boundary[0] - ideal_offset)
            )
            moved_bytes = end[0] - start[0]
            excess[target] += moved_bytes - size
            excess[source] -= moved_bytes - size
            if moved_bytes:
                transfers.append(Transfer(source, target, moved_bytes))
                moved_ranges.append(_SlotRange(source, start[1], end[1], target))
        sources = sorted({transfer.donor for transfer in transfers})
        return transfers, [
            *(_SlotRange(source, 0, ends[source][1], source) for source in sources),
            *moved_ranges,
        ]

    def _boundaries_near(
        self, split_points: Sequence[tuple[int, int]], tolerance: int
    ) -> list[list[tuple[int, int]]]:
        """Return a bounded list of (offset, slot) candidates per (shard, offset) split point."""
        layout, radius = self._layout(), 2 * tolerance
        nearby_blocks = [
            (block, slot, offset, split_index, split_offset)
            for split_index, (shard, split_offset) in enumerate(split_points)
            for block, slot, offset in layout[shard]
            if offset - radius <= split_offset <= offset + block.size + radius
        ]
        df = self._scan(
            [block for block, *_ in nearby_blocks],
            [
                (b.shard, b.number, slot - b.first, *rest)
                for b, slot, *rest in nearby_blocks
            ],
            "shift BIGINT, block_start BIGINT, cut_number INT, cut BIGINT",
        )
        block_window = "PARTITION BY cut_number, shard, block"
        offsets_df = project(
            df,
            "cut_number",
            "cut",
            slot="position + shift",
            start=f"block_start + sum(size) OVER ({block_window} ORDER BY position) - size",
            in_group=f"text_hash <=> lag(text_hash) OVER ({block_window} ORDER BY position)",
            group_size=f"sum(size) OVER ({block_window}, text_hash)",
        )
        boundaries_df = offsets_df.filter(f"NOT in_group OR group_size > {tolerance}")
        bucketed_df = derive(
            boundaries_df.filter(f"abs(start - cut) <= {radius}"),
            cell=f"floor((start - cut) * {_CHOICES_PER_UNIT} / {tolerance})",
        )
        candidates_df = summarize(
            bucketed_df, ["cut_number", "cell"], start="min(start)", slot="min(slot)"
        )
        candidates = [[] for _ in split_points]
        for row in summary_rows(
            candidates_df, len(split_points) * (4 * _CHOICES_PER_UNIT + 1)
        ):
            candidates[row["cut_number"]].append((row["start"], row["slot"]))
        return [sorted(boundaries) for boundaries in candidates]

    def _move(self, slot_ranges: Sequence[_SlotRange]) -> None:
        """Rewrite each block that loses rows as one new block per overlapping slot range."""
        layout = self._layout()
        block_numbers = count(max(block.number for block in self.blocks) + 1)
        affected_blocks, segments = set(), []
        for shard, start, end, target in slot_ranges:
            for block, slot, _ in layout[shard]:
                low = max(start - slot, 0)
                high = min(end - slot, block.rows)
                if low < high and (target != shard or high - low < block.rows):
                    affected_blocks.add(block)
                    positions = (block.first + low, block.first + high)
                    segments.append(
                        (shard, block.number, *positions, target, next(block_numbers))
                    )
        schema = "low BIGINT, high BIGINT, receiver INT, new_block INT"
        df = self._scan(affected_blocks, segments, schema).filter(
            "position >= low AND position < high"
        )
        columns = ("document", "size", "text_hash", "position")
        new_blocks = self._write_blocks(
            project(df, *columns, shard="receiver", block="new_block")
        )
        self._publish([*(set(self.blocks) - affected_blocks), *new_blocks])

    def _layout(self) -> dict[int, list[tuple[Block, int, int]]]:
        layout = defaultdict(list)
        for entry in _iter_block_offsets(self.blocks):
            layout[entry[0].shard].append(entry)
        return layout

    def _scan(
        self, blocks: Iterable[Block], metadata: Sequence[tuple], schema: str
    ) -> DataFrame:
        """Read blocks and join them to metadata tuples that start with (shard, block number)."""
        paths_by_base = defaultdict(set)
        for block in blocks:
            base_path = self._store.folder.path(block.generation)
            paths_by_base[base_path].add(
                f"{base_path}/shard={block.shard}/block={block.number}"
            )
        scans = [
            self.spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*sorted(paths))
            for base_path, paths in paths_by_base.items()
        ]
        df = union_all(scans) if scans else self.spark.createDataFrame([], self._schema)
        metadata_df = create_local_dataframe(
            self.spark, metadata, f"shard INT, block INT, {schema}"
        )
        return df.join(broadcast(metadata_df), ["shard", "block"])

    def _write_blocks(self, df: DataFrame) -> list[Block]:
        generation = f"blocks-{uuid.uuid4().hex}"
        path = self._store.folder.path(generation)
        df.write.partitionBy("shard", "block").parquet(path, compression="zstd")
        written_df = self.spark.read.schema(self._schema).parquet(path)
        stats_df = summarize(
            written_df.withColumnRenamed("block", "number"),
            ["shard", "number"],
            first="min(position)",
            rows="count(*)",
            size="sum(size)",
            largest_row="max(size)",
        )
        return [
            Block(generation=generation, **row)
            for row in summary_rows(stats_df, MAX_BLOCKS)
        ]

    def _publish(self, blocks: Iterable[Block]) -> None:
        sorted_blocks = sorted(blocks)
        manifest = {"schema": self._schema.jsonValue(), "blocks": sorted_blocks}
        self._store.write_text(_MANIFEST, json.dumps(manifest), "json")
        self.blocks = sorted_blocks


def _iter_block_offsets(blocks: Sequence[Block]) -> Iterator[tuple[Block, int, int]]:
    """Yield each block with its starting slot and byte offset within its shard."""
    slots, byte_offsets = Counter(), Counter()
    for block in blocks:
        yield block, slots[block.shard], byte_offsets[block.shard]
        slots[block.shard] += block.rows
        byte_offsets[block.shard] += block.size
