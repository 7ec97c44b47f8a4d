"""Build the panel, filter it to the ZIPs eligible for modelling, and impute missing values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY
from turnpoint.functions.periods import ALL_MONTHS, Period
from turnpoint.operators import histories
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.checks import data_errors, require_unique
from turnpoint.operators.profiling import missing_counts
from turnpoint.plans import screening
from turnpoint.plans.audit import MOSTLY_EMPTY, panel_size
from turnpoint.plans.panel import (
    PANEL_MEASURES,
    panel_histories,
    panel_rows,
    read_panel,
)
from turnpoint.plans.study import Source, Study
from turnpoint.session import run_concurrently
from turnpoint.storage import Store, checkpoint

__all__ = ["panel_build", "gap_streak_report", "panel_zip_filter", "panel_impute"]


def panel_build(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    property_type: str | None = None,
    months: Period = ALL_MONTHS,
    publication_lag_years: int = 0,
) -> DataFrame:
    """Combine all sources on a dense ZIP-by-month grid, add growth rates and write the panel.

    ``months`` sets the first or last month. ``publication_lag_years`` attaches annual figures only
    to the months in which they would have been available. A duplicate key in a cleaned source or in
    the panel fails the job before the existing panel is overwritten.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    if property_type not in (None, study.property_type):
        study = Study(spark, study.data_dir, property_type=property_type)
    panel = panel_rows(study.consolidate(PANEL_MEASURES, months, publication_lag_years))
    check_unique = partial(require_unique, key=KEY, subject="the panel")
    with data_errors():
        stored_df = store.write("panel_build", panel, check=check_unique)
    store.report("panel_size", panel_size(stored_df))
    return stored_df


def gap_streak_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each ZIP's market coverage, longest gaps and eligibility for modelling."""
    return screening.zip_verdicts(Study.of(spark, source).screened_zips())


def panel_zip_filter(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    panel_path: str | None = None,
) -> DataFrame:
    """Filter the panel to the study years and to ZIPs with enough market coverage and no long gaps.

    Writes the panel after the coverage filter and after the gap filter, the low-coverage ZIPs, the
    per-ZIP gap report, and the mostly null columns. Pass ``panel_path`` to filter an external
    Parquet or CSV panel instead of the study panel.
    """
    if panel_path:
        panel = read_panel(spark, panel_path)
        require_unique(panel, KEY, "the panel")
        screened_df = screening.screen_zips(panel_histories(panel))
    else:
        screened_df = Study.of(spark, source).screened_zips(PANEL_MEASURES)
    screened_df = checkpoint(screened_df)
    coverage = screened_df.select("zip", "history", "market_coverage", "verdict")
    null_counts = missing_counts(
        panel_rows(coverage), [], histories.measures(screened_df)
    )
    outputs = {
        "panel_zip_filter": screening.modelled_rows(screening.kept_zips(screened_df)),
        "panel_covered": panel_rows(
            coverage.filter("verdict != 'low_coverage'").drop("verdict")
        ),
        "low_coverage_zips": coverage.filter("verdict = 'low_coverage'").drop(
            "history", "verdict"
        ),
        "gap_streak_report": screening.zip_verdicts(screened_df),
        "mostly_empty_columns": null_counts.filter(MOSTLY_EMPTY),
    }
    return Store(spark, output_dir).write_all(outputs)["panel_zip_filter"]


def panel_impute(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Impute and write the filtered panel, and report null counts per column before and after."""
    store = Store(spark, output_dir)
    eligible_zips = checkpoint(Study.of(spark, source).kept_zips())
    nulls_before, imputed_df = run_concurrently(
        spark,
        lambda: _count_nulls(panel_rows(eligible_zips)),
        lambda: store.write("panel_impute", screening.impute_panel(eligible_zips)),
    )
    store.report(
        "imputation_nulls", {"before": nulls_before, "after": _count_nulls(imputed_df)}
    )
    return imputed_df


def _count_nulls(panel: DataFrame) -> dict[str, int]:
    counts = summary_rows(missing_counts(panel, [], screening.MODELLED_MEASURES))
    return {row["column_name"]: row["n_missing"] for row in counts}
