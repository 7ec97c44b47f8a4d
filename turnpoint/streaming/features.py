"""Incrementally refresh the stored production features without reprocessing the full feed.

Three state tables accompany the features: the source market records, a hash of each ZIP's home
values, and a manifest of processed feed files. The hashes and manifest are written last, so a rerun
after a failure at any point detects the same changes and completes the merge.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnpoint.columns import KEY
from turnpoint.functions.literals import literal
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.operators.joins import lookup_join
from turnpoint.plans.production import (
    PRODUCTION_FEATURES,
    PRODUCTION_MEASURES,
    production_features,
)
from turnpoint.plans.study import Source, Study
from turnpoint.sources import tracker
from turnpoint.sources.indexes import PackedIndex
from turnpoint.sources.tables import MARKET_TRACKER
from turnpoint.storage import Store, materialize
from turnpoint.streaming.sinks import get_partition_values, upsert

__all__ = ["incremental_feature_refresh"]

FEATURE_TABLE = "model_features"
LINE_TABLE = "model_feature_lines"
HOME_VALUE_TABLE = "model_feature_home_values"
FILE_TABLE = "model_feature_files"
DELIVERY_START = datetime(2025, 7, 1, tzinfo=UTC)

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def incremental_feature_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Merge new or modified feed files and revised home values into the stored features.

    All records in those files are processed, regardless of date. ``since`` applies only to the
    first run: records published before it form the initial load, and the rest form the first
    incremental batch. ``status`` describes the last change to each row's source market record:
    'inserted', 'restated', or 'carried' (unchanged since the initial load).
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    feed_df = study.table(MARKET_TRACKER)
    digests_df = materialize(_compute_digests(study.home_values))
    files_df = materialize(feed_df.select(*_FILE_METADATA_COLUMNS).distinct())

    def get_current_lines(rows: DataFrame) -> DataFrame:
        current_df = tracker.current_lines(
            tracker.monthly_lines(rows, study.property_type)
        )
        return project(current_df, *KEY, *tracker.VERSION_COLUMNS, *PRODUCTION_MEASURES)

    if not store.has(FEATURE_TABLE):
        is_new = f"coalesce(last_updated >= {literal(since)}, false)"
        _write_by_month(
            store, LINE_TABLE, get_current_lines(feed_df.filter(f"NOT {is_new}"))
        )
        store.write(HOME_VALUE_TABLE, digests_df)
        initial_df = production_features(
            study.home_values, store.read(LINE_TABLE), "line_id"
        )
        _write_by_month(store, FEATURE_TABLE, derive(initial_df, status="'carried'"))
        feed_df = feed_df.filter(is_new)
    elif store.has(FILE_TABLE):
        pending_files = summary_rows(files_df.subtract(store.read(FILE_TABLE)))
        feed_df = feed_df.filter(
            col(_FILE_METADATA_COLUMNS[0]).isin(
                [file["file_path"] for file in pending_files]
            )
        )

    old_digests_df = (
        store.read(HOME_VALUE_TABLE)
        if store.has(HOME_VALUE_TABLE)
        else digests_df.limit(0)
    )
    revised_zips_df = (
        digests_df.subtract(old_digests_df)
        .unionByName(old_digests_df.subtract(digests_df))
        .select("zip")
    )
    apply_delivery(
        store,
        study.home_values,
        materialize(get_current_lines(feed_df)),
        revised_zips_df,
    )
    store.write_all({HOME_VALUE_TABLE: digests_df, FILE_TABLE: files_df})
    return project(store.read(FEATURE_TABLE), *KEY, *PRODUCTION_FEATURES, "status")


def apply_delivery(
    store: Store,
    home_values: PackedIndex,
    batch_df: DataFrame,
    revised_zips_df: DataFrame,
) -> None:
    """Upsert market records and recompute each ZIP's features from its earliest month in the batch.

    ZIPs in ``revised_zips_df`` are recomputed in full. The operation is idempotent because
    ``status`` changes only when a row's source ``line_id`` changes.
    """
    upsert(store, LINE_TABLE, batch_df, KEY, "month", tracker.VERSION_COLUMNS)
    start_months_df = batch_df.select(*KEY).unionByName(
        derive(revised_zips_df, month="DATE '1900-01-01'")
    )
    affected_zips_df = materialize(
        summarize(start_months_df, ["zip"], first_month="min(month)")
    )
    existing_df = lookup_join(store.read(FEATURE_TABLE), affected_zips_df, "zip")
    stale_df = project(
        existing_df.filter("month >= first_month"), *KEY, "status", old_line="line_id"
    )

    history_df = store.read(LINE_TABLE).join(affected_zips_df, "zip")
    recomputed_df = production_features(
        home_values, history_df, "line_id", "first_month"
    )
    status_expr = """CASE
        WHEN old_line IS NULL THEN 'inserted'
        WHEN old_line != line_id THEN 'restated'
        ELSE status END"""
    joined_df = recomputed_df.filter("month >= first_month").join(
        stale_df, list(KEY), "left"
    )
    changes_df = materialize(derive(joined_df, status=status_expr).drop("old_line"))

    months = get_partition_values(
        changes_df.select("month").union(stale_df.select("month")), "month"
    )
    if months:
        unchanged_df = existing_df.filter("first_month IS NULL OR month < first_month")
        # Unchanged rows are already partitioned by month on read, so shuffle only the changes.
        rebalanced_df = changes_df.hint("rebalance", "month")
        merged_df = rebalanced_df.unionByName(
            unchanged_df.filter(col("month").isin(months))
        )
        store.write_partitions(
            FEATURE_TABLE, merged_df.drop("first_month"), "month", months
        )


def _write_by_month(store: Store, name: str, rows: DataFrame) -> None:
    store.write_partitions(name, rows.hint("rebalance", "month"), "month", None)


def _compute_digests(home_values: PackedIndex) -> DataFrame:
    hash_expr = (
        f"xxhash64({literal(home_values.months)}, to_json({home_values.column}))"
    )
    return project(home_values.rows, "zip", digest=hash_expr)
