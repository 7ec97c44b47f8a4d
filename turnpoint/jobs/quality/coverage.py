"""Audit the panel for missing values and source coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY
from turnpoint.functions.periods import Period
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.checks import duplicate_key_stats
from turnpoint.plans import audit
from turnpoint.plans.panel import PANEL_MEASURES, read_panel
from turnpoint.plans.screening import STUDY_PERIOD
from turnpoint.plans.study import Source, Study
from turnpoint.session import run_concurrently
from turnpoint.storage import Store, materialize

__all__ = [
    "panel_health_audit",
    "coverage_by_zip",
    "coverage_by_month",
    "missing_by_year",
    "sparse_zip_cohorts",
]

MAX_SUMMARY_COLUMNS = 15


def panel_health_audit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    panel_path: str | None = None,
    min_filled: float = audit.MIN_FILL_RATE,
    core: Period = audit.CORE_WINDOW,
) -> DataFrame:
    """Audit column completeness, overall and in the core window, and write all audit reports.

    Pass ``panel_path`` to audit an external Parquet or CSV panel instead of the study panel.
    """
    store = Store(spark, output_dir)
    if panel_path:
        panel = read_panel(spark, panel_path)
    else:
        panel = materialize(Study.of(spark, source).panel)
    completeness, flags = store.write_all(
        {
            "missingness_by_column": audit.column_completeness(panel, core, min_filled),
            "source_flags": audit.source_flags(panel),
        }
    ).values()
    by_zip = audit.zip_coverage(flags, core)
    reports = {
        "sparse_columns": completeness.filter("sparse"),
        "coverage_by_zip": by_zip,
        "coverage_by_month": audit.month_coverage(flags, core),
        "zips_without_market_data": by_zip.filter(
            "scope = 'all' AND no_market_data"
        ).select("zip"),
    }
    run_concurrently(
        spark,
        lambda: store.write_all(reports),
        lambda: store.write_text(
            "health_summary", _format_summary(flags, completeness, core)
        ),
    )
    return completeness


def coverage_by_zip(
    spark: SparkSession, source: Source, *, core: Period = audit.CORE_WINDOW
) -> DataFrame:
    """Report each source's coverage per ZIP, and flag ZIPs with no market data."""
    return audit.zip_coverage(audit.source_flags(Study.of(spark, source).panel), core)


def coverage_by_month(
    spark: SparkSession, source: Source, *, core: Period = audit.CORE_WINDOW
) -> DataFrame:
    """Report the share of ZIPs each source covers per month, to show when it starts or has gaps."""
    return audit.month_coverage(audit.source_flags(Study.of(spark, source).panel), core)


def missing_by_year(
    spark: SparkSession, source: Source, *, months: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the null rate and the share of entirely null ZIPs, per year and measure."""
    return audit.yearly_missingness(
        Study.of(spark, source).panel.filter(months.holds()), PANEL_MEASURES
    )


def sparse_zip_cohorts(
    spark: SparkSession, source: Source, *, months: Period = STUDY_PERIOD
) -> DataFrame:
    """Find columns too sparse to use, and check if nulls in the rest concentrate in sparse ZIPs."""
    return audit.cohort_missingness(
        Study.of(spark, source).panel.filter(months.holds()), PANEL_MEASURES
    )


def _format_summary(keys_df: DataFrame, completeness: DataFrame, core: Period) -> str:
    size, dup_stats, columns = run_concurrently(
        keys_df.sparkSession,
        lambda: audit.panel_size(keys_df),
        lambda: duplicate_key_stats(keys_df, KEY).first(),
        lambda: summary_rows(completeness),
    )
    lines = [
        f"{size['n_rows']:,} rows, {size['n_zips']:,} ZIPs, {size['n_months']:,} months",
        f"{dup_stats.repeated_keys:,} repeated keys with {dup_stats.duplicate_rows:,} surplus rows",
    ]
    columns.sort(key=lambda column: (-column["missing_rate"], column["column_name"]))
    for scope, title in (("all", "all months"), ("core", f"the core window {core}")):
        sparsest = [column for column in columns if column["scope"] == scope][
            :MAX_SUMMARY_COLUMNS
        ]
        lines += ["", f"Emptiest columns in {title}"]
        lines += [
            f"{column['missing_rate']:7.1%}  {column['column_name']}"
            for column in sparsest
        ]
    return "\n".join(lines) + "\n"
