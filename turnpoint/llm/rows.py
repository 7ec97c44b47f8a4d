"""Helpers for evaluating documents on a few columns and joining the results back to the full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from turnpoint.operators.frames import project, summarize
from turnpoint.operators.joins import lookup_join

MAX_BROADCAST_BYTES = 16 << 20
SIEVE_CELLS = 1 << 20

# Distinguishes rows even when ids are duplicated or null. The key itself is never null.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(string(text)))"
# Content hash of the text; a null text is treated as empty.
TEXT_DIGEST = "sha2(coalesce(string(text), ''), 256)"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, avoiding name collisions with intermediate columns."""
    return project(docs, doc_id="bigint(doc_id)", text="string(text)")


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but replace invalid UTF-8 bytes for character-level processing."""
    return project(select_texts(docs), "doc_id", text="make_valid_utf8(text)")


def wrap_in_struct(docs: DataFrame, /, **columns: str) -> DataFrame:
    """Pack each row into a ``document`` struct, alongside the given derived columns."""
    return project(docs, document="struct(*)", **columns)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup, broadcasting it if its measured size is small and salting hot keys otherwise."""
    return lookup_join(facts, lookup, key, how, MAX_BROADCAST_BYTES)


def bloom_prefilter(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep facts whose ``key`` (a 64-bit hash) may be in the lookup, without shuffling them.

    Each lookup key sets a bit in one of `SIEVE_CELLS` cells, which bounds the broadcast size. With
    a million keys the false positive rate is 1.5%, so a subsequent join has little to shuffle.
    """
    cell_expr = f"pmod(shiftright({key}, 6), {SIEVE_CELLS})"
    bit_expr = f"shiftleft(1L, int({key} & 63))"
    key_bits = project(lookup, sieve_cell=cell_expr, bit=bit_expr)
    bloom_filter = summarize(key_bits, ["sieve_cell"], sieve_bits="bit_or(bit)")
    join_condition = expr(
        f"sieve_cell = {cell_expr} AND (sieve_bits & {bit_expr}) <> 0"
    )
    return facts.join(broadcast(bloom_filter), join_condition, "left_semi")


def exclude_keys(docs: DataFrame, key: str, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` expression is not in the single column of ``excluded_keys``."""
    filtered = join_lookup(
        wrap_in_struct(docs, key=key), excluded_keys.toDF("key"), "key", "left_anti"
    )
    return filtered.select("document.*")
