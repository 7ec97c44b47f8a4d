"""Market tracker feed: a row per region, month and property type, with any number of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.columns import KEY, MARKET_MEASURES
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal
from turnpoint.functions.parsing import finite_or_null, parse_iso_date, extract_zip
from turnpoint.operators.frames import (
    derive,
    derive_once,
    latest_per_key,
    project,
    summarize,
)
from turnpoint.operators.joins import RowFilter, keep_all, lookup_join
from turnpoint.sources.tables import TRACKER_MEASURES

ALL_RESIDENTIAL = "All Residential"
# Deduplication order: for each ZIP and month, keep the row that sorts highest on these columns.
VERSION_COLUMNS = ("last_updated", "line_id")

_SOURCE_COLUMN_BY_MEASURE = dict(zip(MARKET_MEASURES, TRACKER_MEASURES, strict=True))
# Avoid lower(): its first call blocks all tasks on an executor while Unicode case tables are built.
_IS_ZIP_LEVEL = "regexp_like(region_type, '[Zz][Ii][Pp]')"
_ZIP_EXPR = extract_zip("region_label")


def parse_tracker_lines(tracker: DataFrame) -> DataFrame:
    """Return ZIP-level rows with ``zip`` extracted, dates parsed and non-finite measures nulled."""
    cleaning_exprs = {
        column: parse_iso_date(column) for column in ("period_begin", "period_end")
    }
    cleaning_exprs |= {measure: finite_or_null(measure) for measure in TRACKER_MEASURES}
    column_exprs = {
        column: cleaning_exprs.get(column, column) for column in tracker.columns
    }
    zip_level_df = derive_once(tracker.filter(_IS_ZIP_LEVEL), zip=_ZIP_EXPR)
    return project(zip_level_df.filter("zip IS NOT NULL"), "zip", **column_exprs)


def get_study_lines(tracker: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Filter `parse_tracker_lines` output to the study ZIPs, keeping revisions and duplicates."""
    return lookup_join(
        parse_tracker_lines(tracker), universe_df.select("zip"), "zip", "left_semi"
    )


def count_line_outcomes(tracker: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Count rows per ``region_type`` and ``zip``, with their ``outcome`` in `get_study_lines`."""
    counts_df = summarize(
        project(tracker, "region_type", zip=_ZIP_EXPR),
        ["region_type", "zip"],
        n_rows="count(*)",
    )
    outcome_expr = f"""CASE
        WHEN {_IS_ZIP_LEVEL} IS NOT TRUE THEN 'not_zip_type'
        WHEN zip IS NULL THEN 'no_zip'
        WHEN studied IS NULL THEN 'outside_universe'
        ELSE 'kept' END"""
    flagged_df = counts_df.join(
        project(universe_df, "zip", studied="true"), "zip", "left"
    )
    return derive(flagged_df, outcome=outcome_expr).drop("studied")


def monthly_lines(
    tracker: DataFrame, property_type: str = ALL_RESIDENTIAL
) -> DataFrame:
    """Return all versions of a property type's ZIP-month rows, with descriptive measure names."""
    filtered_df = tracker.filter(
        f"property_type = {literal(property_type)} AND {_IS_ZIP_LEVEL}"
    )
    keyed_df = derive_once(
        filtered_df, zip=_ZIP_EXPR, month=f"last_day({parse_iso_date('period_begin')})"
    )
    measure_exprs = {
        measure: finite_or_null(column)
        for measure, column in _SOURCE_COLUMN_BY_MEASURE.items()
    }
    return project(
        keyed_df.filter(all_not_null(KEY)), *KEY, *VERSION_COLUMNS, **measure_exprs
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate `monthly_lines` output to the latest version per ZIP and month."""
    return latest_per_key(lines, KEY, VERSION_COLUMNS)


def current_figures(
    tracker: DataFrame, property_type: str = ALL_RESIDENTIAL, zips: RowFilter = keep_all
) -> DataFrame:
    """Return the latest measures per ZIP and month for the ZIPs that pass the ``zips`` filter."""
    return current_lines(zips(monthly_lines(tracker, property_type))).drop(
        *VERSION_COLUMNS
    )
