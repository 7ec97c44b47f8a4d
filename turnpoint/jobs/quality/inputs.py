"""Audit the raw inputs before they are loaded into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY
from turnpoint.functions.literals import literal
from turnpoint.functions.parsing import finite_or_null
from turnpoint.operators.checks import duplicate_key_stats, require_unique
from turnpoint.operators.frames import derive, project, summarize, union_all
from turnpoint.operators.profiling import column_profile, sketch_profile
from turnpoint.plans.study import Source, Study
from turnpoint.sources import tables, tracker
from turnpoint.sources.zips import with_clean_zip

__all__ = [
    "duplicate_key_audit",
    "tracker_column_profile",
    "tracker_reject_report",
    "tracker_profile_approx",
]

_NULL_PLACEHOLDER = "'(null)'"


def duplicate_key_audit(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Count duplicate keys in each raw source; with ``strict``, fail if there are any."""
    study = Study.of(spark, source)
    zip_columns = (
        (tables.ZIP_UNIVERSE, "region_name"),
        (tables.HOME_VALUES, "region_name"),
        (tables.RENT_INDEX, "region_name"),
        (tables.ZIP_PLACES, "zip"),
    )
    inputs = {
        table.name: (with_clean_zip(study.table(table), col), ["zip"])
        for table, col in zip_columns
    }
    tracker_df = tracker.monthly_lines(
        study.table(tables.MARKET_TRACKER), study.property_type
    )
    inputs[tables.MARKET_TRACKER.name] = (tracker_df, KEY)
    if strict:
        for name, (df, key) in inputs.items():
            require_unique(df, key, name)
    return union_all(
        duplicate_key_stats(df, key).selectExpr(f"{literal(name)} AS source", "*")
        for name, (df, key) in inputs.items()
    )


def tracker_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each column's type, fill rate and distinct values for the study's market feed rows."""
    study = Study.of(spark, source)
    return column_profile(
        tracker.get_study_lines(study.table(tables.MARKET_TRACKER), study.universe)
    )


def tracker_reject_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count all feed rows by region type and outcome (accepted, or the rejection reason)."""
    study = Study.of(spark, source)
    feed = study.table(tables.MARKET_TRACKER)
    outcomes = tracker.count_line_outcomes(feed, study.universe)
    return summarize(
        derive(outcomes, region_type=f"coalesce(region_type, {_NULL_PLACEHOLDER})"),
        ["region_type", "outcome"],
        n_rows="sum(n_rows)",
        share=f"sum(n_rows) / {feed.count()}L",
        n_zips="count(DISTINCT zip)",
    )


def tracker_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the full raw feed in one pass, using sketches per property type and measure."""
    values = project(
        Study.of(spark, source).table(tables.MARKET_TRACKER),
        property_type=f"coalesce(property_type, {_NULL_PLACEHOLDER})",
        **{measure: finite_or_null(measure) for measure in tables.TRACKER_MEASURES},
    )
    return sketch_profile(values, ["property_type"], tables.TRACKER_MEASURES)
