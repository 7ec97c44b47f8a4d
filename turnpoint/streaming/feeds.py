"""Ingest the market feed and published scores as file streams.

No watermark is used: a restatement can apply to any month, so late data must never be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY, MARKET_MEASURES
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal
from turnpoint.functions.scores import HIGH_SCORE
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.plans.study import Source, Study
from turnpoint.sources import tracker
from turnpoint.sources.tables import ISSUED_SCORES, MARKET_TRACKER, read_table_stream
from turnpoint.storage import Store, materialize
from turnpoint.streaming.sinks import (
    run_available_now,
    read_matching_partitions,
    upsert,
)

__all__ = ["stream_market_upsert", "stream_feed_monitor", "stream_latest_scores"]

LATE_AFTER_DAYS = 60
ZIP_BUCKETS = 32
KEY_MEASURES = ("homes_sold", "inventory", "sold_above_list")


def stream_market_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new and restated market records, keeping the latest for each ZIP and month.

    Each row's version is stored, so an out-of-order record cannot overwrite a newer one.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    name = "market_current"
    feed_df = read_table_stream(spark, study.data_dir, MARKET_TRACKER, files_per_batch)
    lines_df = tracker.monthly_lines(feed_df, study.property_type)
    upsert_batch = partial(
        upsert, store, name, key=KEY, partition="month", version=tracker.VERSION_COLUMNS
    )
    return project(
        run_available_now(store, name, lines_df, upsert_batch),
        *KEY,
        "line_id",
        *MARKET_MEASURES,
    )


def stream_feed_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the study's feed for volume, late records and missing values by reporting month.

    Records are deduplicated by ``line_id`` in a state table partitioned by month. Each micro-batch
    recomputes metrics only for the months it contains.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    name = "feed_monitor"
    feed_df = read_table_stream(spark, study.data_dir, MARKET_TRACKER, files_per_batch)
    updated_epoch_day = "floor(unix_seconds(last_updated) / 86400)"
    lines_df = project(
        tracker.get_study_lines(feed_df, study.universe).filter(
            "period_begin IS NOT NULL"
        ),
        "line_id",
        month="last_day(period_begin)",
        lag_days=f"int({updated_epoch_day} - unix_date(last_day(period_begin)))",
        incomplete=f"NOT {all_not_null(KEY_MEASURES)}",
    )

    def update_monthly_metrics(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        upsert(store, f"{name}_lines", batch_df, ["line_id"], "month", ["line_id"])
        metrics_df = summarize(
            read_matching_partitions(store, f"{name}_lines", batch_df, "month"),
            ["month"],
            n_lines="count(*)",
            n_late=f"count_if(lag_days > {LATE_AFTER_DAYS})",
            n_incomplete="count_if(incomplete)",
            max_lag_days="max(lag_days)",
        )
        upsert(store, name, derive(metrics_df, year="year(month)"), ["month"], "year")

    return run_available_now(store, name, lines_df, update_monthly_metrics).drop("year")


def stream_latest_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest score and running aggregates for each model and ZIP as scores arrive.

    Scores are deduplicated in a history table partitioned by month. Each micro-batch recomputes
    aggregates only for the (model, ZIP) pairs it contains.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    name = "latest_scores"
    key = ("model_name", "zip")
    issued_df = read_table_stream(spark, study.data_dir, ISSUED_SCORES, files_per_batch)
    scores_df = project(
        issued_df, *key, "score_month", "cluster_name", "prob_transition"
    )

    def update_score_summaries(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        history_table = f"{name}_months"
        upsert(
            store,
            history_table,
            batch_df,
            [*key, "score_month"],
            "score_month",
            ["score_month"],
        )
        summaries_df = summarize(
            store.read(history_table).join(batch_df, list(key), "left_semi"),
            key,
            month="max(score_month)",
            cluster_name="max_by(cluster_name, score_month)",
            prob_transition="max_by(prob_transition, score_month)",
            n_months="count(*)",
            high_months=f"count_if(prob_transition >= {literal(HIGH_SCORE)})",
            avg_score="avg(prob_transition)",
            peak_score="max(prob_transition)",
            bucket=f"pmod(hash(zip), {ZIP_BUCKETS})",
        )
        upsert(store, name, summaries_df, key, "bucket")

    return run_available_now(store, name, scores_df, update_score_summaries).drop(
        "bucket"
    )
