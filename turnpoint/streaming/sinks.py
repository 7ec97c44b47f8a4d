"""Idempotent streaming sinks for stored tables.

The streaming queries are stateless. State is kept in partitioned tables, and each micro-batch reads
and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import latest_per_key, project
from turnpoint.storage import Store, materialize


def upsert(
    store: Store,
    name: str,
    changes: DataFrame,
    key: Sequence[str],
    partition: str,
    version: Sequence[str] = (),
) -> None:
    """Upsert rows into a table by key, rewriting only the affected partitions.

    If ``version`` columns are given, an existing row is replaced only by one with a higher version.
    Otherwise, matching rows are always replaced. A key must always map to the same partition.
    Existing rows are passed through without sorting.
    """
    changes = latest_per_key(changes, key, version or key)
    if store.has(name):
        changes = materialize(changes)
        if version:
            version_expr = f"struct({', '.join(version)})"
            versions_df = project(
                read_matching_partitions(store, name, changes, partition),
                *key,
                held=version_expr,
            )
            newer_df = changes.join(versions_df, list(key), "left").filter(
                f"held IS NULL OR {version_expr} > held"
            )
            changes = materialize(newer_df.select(changes.columns))
        if changes.isEmpty():
            return
        existing_df = read_matching_partitions(store, name, changes, partition)
        changes = changes.unionByName(existing_df.join(changes, list(key), "left_anti"))
    store.write_partitions(name, changes.hint("rebalance", partition), partition)


def get_partition_values(df: DataFrame, partition: str) -> list[Any]:
    """Return the distinct values of the partition column in ``df``."""
    return [row[partition] for row in summary_rows(df.select(partition).distinct())]


def read_matching_partitions(
    store: Store, name: str, df: DataFrame, partition: str
) -> DataFrame:
    """Read the table partitions whose partition values appear in ``df``."""
    return store.read(name).filter(
        col(partition).isin(get_partition_values(df, partition))
    )


def run_available_now(
    store: Store, name: str, stream_df: DataFrame, sink: Callable[[DataFrame], object]
) -> DataFrame:
    """Process all available files with ``sink`` and return its output table, ``name``."""
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", store.folder.path(f"_progress/{name}")
        )
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, _: sink(batch_df))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.has(name):
        sink(store.spark.createDataFrame([], stream_df.schema))
    return store.read(name)
