"""Ingest the monthly and weekly feeds: sales, home values, rents and mortgage rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.profiling import column_profile
from turnpoint.plans.study import Source, Study
from turnpoint.session import run_concurrently
from turnpoint.sources import tracker
from turnpoint.sources.tables import MARKET_TRACKER
from turnpoint.storage import Store

__all__ = ["tracker_prepare", "market_monthly", "price_index_long", "mortgage_monthly"]

MAX_UNMATCHED_EXAMPLES = 200


def tracker_prepare(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Filter the nationwide market feed to the study ZIPs, cast its columns and write it.

    Also writes a column profile and the row counts after each filter. If no row matches the study
    area, which suggests the label format has changed, a sample is written for debugging.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    feed = study.table(MARKET_TRACKER)
    universe = study.universe
    matched_df, counts = run_concurrently(
        spark,
        lambda: store.write("tracker_lines", tracker.get_study_lines(feed, universe)),
        lambda: _count_rows_after_filters(tracker.count_line_outcomes(feed, universe)),
    )
    store.report("tracker_filter_counts", counts)
    store.write("tracker_column_profile", column_profile(matched_df))
    if not counts["in_study_area"]:
        unmatched_df = tracker.parse_tracker_lines(feed) if counts["with_zip"] else feed
        store.write(
            "tracker_unmatched_lines", unmatched_df.limit(MAX_UNMATCHED_EXAMPLES)
        )
    return matched_df


def market_monthly(
    spark: SparkSession, source: Source, *, property_type: str = tracker.ALL_RESIDENTIAL
) -> DataFrame:
    """Return the latest market feed record per ZIP and month for one property type."""
    return tracker.current_figures(
        Study.of(spark, source).table(MARKET_TRACKER), property_type
    )


def price_index_long(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the wide home value and rent tables into one time series keyed by ZIP and month."""
    return Study.of(spark, source).prices


def mortgage_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Average the weekly national mortgage rates by month."""
    return Study.of(spark, source).rates


def _count_rows_after_filters(outcomes: DataFrame) -> dict[str, int]:
    filters = {
        "delivered": "true",
        "zip_level": "outcome != 'not_zip_type'",
        "with_zip": "outcome IN ('outside_universe', 'kept')",
        "in_study_area": "outcome = 'kept'",
    }
    aggs = {
        step: f"coalesce(sum(IF({cond}, n_rows, 0)), 0)"
        for step, cond in filters.items()
    }
    return collect_aggregates(outcomes, **aggs)
