"""Audit missing values in the panel by column, source, ZIP, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint import columns
from turnpoint.columns import KEY, SPARSE_MEASURES, exclude_columns
from turnpoint.functions.aggregates import share
from turnpoint.functions.arithmetic import any_not_null, count_missing, percent
from turnpoint.functions.literals import literal, quoted
from turnpoint.functions.periods import Period
from turnpoint.operators.bounded import collect_aggregates, summary_rows
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.operators.profiling import missing_counts
from turnpoint.storage import materialize

# The years covered by every source, including the annual ones.
CORE_WINDOW = Period.parse("2018-01:2022-12")
MIN_FILL_RATE = 0.60
MOSTLY_EMPTY = "n_missing / nullif(n_rows, 0) >= 0.60D"
# A ZIP is sparse if its null rate exceeds this threshold.
SPARSE_ZIP_SHARE = 0.35

# A source covers a row if any of the source's columns listed here is non-null.
SOURCE_COLUMNS = {
    "has_index": columns.INDEX_MEASURES,
    "has_market": exclude_columns(
        columns.MARKET_MEASURES,
        (
            "median_list_price",
            "median_price_per_sqft",
            "median_list_price_per_sqft",
            "homes_sold",
        ),
    ),
    "has_households": columns.HOUSEHOLD_MEASURES,
    "has_business": columns.BUSINESS_MEASURES,
    "has_tax": columns.TAX_MEASURES,
    "has_mortgage": columns.MORTGAGE_MEASURES,
}


def panel_size(panel: DataFrame) -> dict[str, int]:
    """Count the rows, distinct ZIPs and distinct months in the panel."""
    return collect_aggregates(
        panel,
        n_rows="count(*)",
        n_zips="count(DISTINCT zip)",
        n_months="count(DISTINCT month)",
    )


def column_completeness(
    panel: DataFrame, core_window: Period, min_fill_rate: float = MIN_FILL_RATE
) -> DataFrame:
    """Compute the null rate per scope and column, flagging fill rates below ``min_fill_rate``."""
    counts = missing_counts(
        _explode_scopes(panel, core_window),
        ["scope"],
        exclude_columns(panel.columns, KEY),
    )
    fill_rate = "(n_rows - n_missing) / n_rows"
    return derive(
        counts,
        missing_rate="n_missing / n_rows",
        sparse=f"{fill_rate} < {literal(min_fill_rate)}",
    )


def source_flags(panel: DataFrame) -> DataFrame:
    """Compute each row's source coverage flags and its null rate across non-key columns."""
    value_cols = [quoted(column) for column in exclude_columns(panel.columns, KEY)]
    flags = {
        flag: any_not_null(column for column in source_cols if column in panel.columns)
        for flag, source_cols in SOURCE_COLUMNS.items()
    }
    return project(
        panel,
        *KEY,
        missing_rate=f"{count_missing(value_cols)} / {len(value_cols)}",
        **flags,
    )


def zip_coverage(flags: DataFrame, core_window: Period) -> DataFrame:
    """Compute the fraction of months covered by each source, per scope and ZIP."""
    coverage = _coverage(
        _explode_scopes(flags, core_window), ["scope", "zip"], "n_months"
    )
    return derive(coverage, no_market_data="has_market = 0")


def month_coverage(flags: DataFrame, core_window: Period) -> DataFrame:
    """Compute the fraction of ZIPs covered by each source, per month."""
    return derive(
        _coverage(flags, ["month"], "n_zips"), in_core_window=core_window.holds()
    )


def yearly_missingness(panel: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Compute the percentages of null rows and all-null ZIPs per year and measure."""
    missingness = summarize(
        missing_counts(panel, ["zip", "year"], measures),
        ["year", "column_name"],
        row_missing_pct=percent("sum(n_missing)", "sum(n_rows)"),
        zip_missing_pct=percent("count_if(n_missing = n_rows)", "count(*)"),
    )
    rank_window = "PARTITION BY year ORDER BY zip_missing_pct DESC, column_name"
    return derive(missingness, year_rank=f"row_number() OVER ({rank_window})")


def cohort_missingness(panel: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Flag measures too sparse to use. For the rest, compare null rates in sparse vs other ZIPs."""
    counts = materialize(missing_counts(panel, ["zip"], measures))
    totals = summarize(
        counts, ["column_name"], n_rows="sum(n_rows)", n_missing="sum(n_missing)"
    )
    dropped_measures = {
        row["column_name"] for row in summary_rows(totals.filter(MOSTLY_EMPTY))
    }
    dropped_measures |= {
        measure for measure in measures if measure.startswith(SPARSE_MEASURES)
    }

    def sum_retained(count_col: str) -> str:
        return f"sum(IF(dropped, NULL, {count_col})) OVER (PARTITION BY zip)"

    def missing_pct(cohort: str) -> str:
        return percent(
            f"sum(IF({cohort}, n_missing, NULL))", f"sum(IF({cohort}, n_rows, NULL))"
        )

    threshold = literal(SPARSE_ZIP_SHARE)
    flagged = counts.withColumn("dropped", counts["column_name"].isin(dropped_measures))
    flagged = derive(
        flagged,
        sparse=f"{sum_retained('n_missing')} / {sum_retained('n_rows')} > {threshold}",
    )
    bad_zip_count = f"count_if(n_missing / n_rows > {threshold})"
    cohort_metrics = {
        "bad_zips": bad_zip_count,
        "bad_zip_pct": percent(bad_zip_count, "count(*)"),
        "missing_sparse_pct": missing_pct("sparse"),
        "missing_other_pct": missing_pct("NOT sparse"),
        "diff_pct": f"{missing_pct('sparse')} - {missing_pct('NOT sparse')}",
    }
    return summarize(
        flagged,
        ["column_name"],
        missing_pct=missing_pct("true"),
        dropped="any(dropped)",
        **{
            name: f"IF(any(dropped), NULL, {sql})"
            for name, sql in cohort_metrics.items()
        },
    )


def _explode_scopes(rows: DataFrame, core_window: Period) -> DataFrame:
    """Emit every row with scope 'all', and rows in the core window again with scope 'core'."""
    return derive(
        rows,
        scope=f"explode(IF({core_window.holds()}, array('all', 'core'), array('all')))",
    )


def _coverage(flags: DataFrame, by: list[str], count_col: str) -> DataFrame:
    coverage_rates = {flag: share(flag) for flag in SOURCE_COLUMNS}
    return summarize(
        flags,
        by,
        **{count_col: "count(*)"},
        avg_missing_rate="avg(missing_rate)",
        **coverage_rates,
    )
