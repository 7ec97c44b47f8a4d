"""Tests that resharding preserves all rows and minimizes data movement and rewrites."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.support import BLANK_TEXTS, random_text
from tests.support import to_sorted_tuples
from turnpoint.errors import DataError
from turnpoint.llm.sharding import ShardSet, content_shard
from turnpoint.llm.transfers import plan_transfers


def get_shard_assignments(shards):
    """Return (shard, slot, size) by document ID, asserting that slots are contiguous."""
    rows = to_sorted_tuples(shards.read(), "shard", "slot", "size", "document.doc_id")
    slots_by_shard = defaultdict(list)
    for shard, slot, _, _ in rows:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {doc_id: (shard, slot, size) for shard, slot, size, doc_id in rows}


@pytest.mark.parametrize("seed", range(20))
def test_plan_moves_only_surplus_and_minimizes_cross_zone_transfers(seed):
    rng = random.Random(seed)
    sizes = Counter({shard: rng.randint(0, 100) for shard in range(-1, 9)})
    capacities = [rng.randint(0, 80) for _ in range(7)]
    capacities[0] += max(0, sizes.total() - sum(capacities))
    zones = {shard: rng.choice("xyz") for shard in sizes}
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    transfers = plan_transfers(sizes, capacities, zones)

    zone_surplus = Counter()
    for shard in sizes:
        zone_surplus[zones[shard]] += sizes[shard] - capacity_by_shard[shard]
    cross_zone_size = sum(
        t.size for t in transfers if zones[t.donor] != zones[t.receiver]
    )
    assert sum(t.size for t in transfers) == (sizes - capacity_by_shard).total()
    assert cross_zone_size == (+zone_surplus).total()
    for donor, receiver, size in transfers:
        sizes.update({donor: -size, receiver: size})
    assert not sizes - capacity_by_shard


def test_insufficient_capacity_raises():
    with pytest.raises(DataError, match="do not fit"):
        plan_transfers({0: 10}, [4, 5])


def test_rebalance_to_more_and_fewer_shards(spark, documents, out, many_partitions):
    rng = random.Random(13)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(1500)]
    texts += texts[:300]
    shards = ShardSet(spark, out)
    shards.write(documents(texts), content_shard(3))
    before = get_shard_assignments(shards)
    old_blocks = set(shards.blocks)
    mtimes = {path: path.stat().st_mtime_ns for path in Path(out).rglob("*.parquet")}
    total = shards.sizes().total()
    old_sizes = shards.sizes()
    tolerance = max(*(size for _, _, size in before.values()), total / 4 * 0.005)

    transfers = shards.rebalance(4)
    after = get_shard_assignments(ShardSet(spark, out))
    moved_size = sum(
        size for n, (shard, _, size) in after.items() if shard != before[n][0]
    )
    assert after.keys() == before.keys()
    assert all(after[n] == before[n] for n in after if after[n][0] == before[n][0])
    assert all(
        abs(shards.sizes()[shard] - total / 4) <= tolerance for shard in range(4)
    )
    assert moved_size == sum(transfer.size for transfer in transfers)
    assert (
        abs(moved_size - sum(max(0, size - total / 4) for size in old_sizes.values()))
        <= tolerance
    )
    assert all(
        after[n][0] == after[1500 + n][0]
        for n in range(300)
        if 2 * after[n][2] <= tolerance
    )
    assert old_blocks & set(shards.blocks) and old_blocks - set(shards.blocks)
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}

    assert shards.reshard([total] * 4) == []
    shards.rebalance(2)
    assert {shard for shard, _, _ in get_shard_assignments(shards).values()} == {0, 1}
    assert to_sorted_tuples(shards.read(), "document.doc_id", "document.text") == list(
        enumerate(texts)
    )


def test_rebalance_preserves_edge_case_rows_and_splits_hot_key(
    spark, documents, many_partitions
):
    rng = random.Random(14)
    rows = [
        *enumerate([*BLANK_TEXTS, *(random_text(rng, 9) for _ in range(200))]),
        (None, "é😀"),
    ]
    docs_df = documents([*rows, *[(7, random_text(rng, 9))] * 400])
    shards = ShardSet(spark)
    shards.write(docs_df, "doc_id % 2")
    shards.rebalance(8)
    assert get_shard_assignments(shards)[None][2] == 22
    assert to_sorted_tuples(shards.read().select("document.*")) == to_sorted_tuples(
        docs_df
    )
    sizes = shards.sizes()
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) < 200
    )


@pytest.mark.parametrize("texts", [[], [None], ["long " * 200_000, "a", "b"]])
def test_fewer_rows_than_shards(spark, documents, texts):
    shards = ShardSet(spark)
    shards.write(documents(texts), "50")
    shards.rebalance(40)
    assignments = get_shard_assignments(shards)
    assert len(assignments) == len(texts) and all(
        shard < 40 for shard, _, _ in assignments.values()
    )
