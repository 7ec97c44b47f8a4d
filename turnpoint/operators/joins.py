"""Join potentially skewed fact tables to lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from turnpoint.operators.bounded import collect_aggregates

MAX_BROADCAST_BYTES = 64 << 20
HOT_KEY_SHARE = 0.001
STREAM_SALTS = 32

RowFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending a hot key to a single task.

    The lookup is broadcast if its estimated size is small enough. Otherwise, keys that account for
    more than 0.1% of the fact rows (at most 1,000 keys) are salted. For streaming input, key
    frequencies cannot be computed up front, so every key is salted.
    """
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return facts.join(broadcast(lookup), key, how)
    return _salted_join(facts, lookup, key, how)


def build_semi_join_filter(
    keys: DataFrame, key: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> RowFilter:
    """Build a reusable semi `lookup_join` filter, estimating the size of ``keys`` only once."""
    keys = keys.select(key)
    if _estimate_size_bytes(keys) <= max_broadcast_bytes:
        return lambda facts: facts.join(broadcast(keys), key, "left_semi")
    return lambda facts: _salted_join(facts, keys, key, "left_semi")


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (a no-op row filter)."""
    return rows


def _estimate_size_bytes(lookup: DataFrame) -> int:
    return collect_aggregates(
        lookup, size="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )["size"]


def _salted_join(facts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    if facts.isStreaming:
        is_hot, num_salts = lit(True), STREAM_SALTS
    else:
        (hot_keys,) = facts.select(key).freqItems([key], HOT_KEY_SHARE).first()
        is_hot = col(key).isNull() | col(key).isin(hot_keys)
        num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by input partition ID: it also spreads exact duplicates and is stable across retries.
    salted = facts.withColumn(
        "salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn("salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated_lookup.hint("merge"), [key, "salt"], how).drop("salt")
