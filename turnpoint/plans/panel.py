"""Build the panel: all sources joined on a dense ZIP-by-month grid."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import (
    ANNUAL_MEASURES,
    INDEX_MEASURES,
    KEY,
    MARKET_MEASURES,
    MORTGAGE_MEASURES,
    exclude_columns,
)
from turnpoint.functions import gaps
from turnpoint.functions.arithmetic import growth, ratio
from turnpoint.functions.literals import let, quoted, named_struct
from turnpoint.functions.parsing import finite_or_null, normalize_zip
from turnpoint.functions.periods import ALL_MONTHS, Period
from turnpoint.operators import histories
from turnpoint.operators.checks import (
    match_columns,
    require_columns,
    require_empty,
    require_unique_key_expr,
)
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.sources.tables import read_raw_file

# Maps each growth column prefix to the measure its growth rates are computed from.
GROWTH_LEVELS = {
    "home_value": "home_value_index",
    "rent": "rent_value_index",
    "sale_price": "median_sale_price",
    "inventory": "inventory",
    "months_of_supply": "months_of_supply",
}
GROWTH_SPANS = {"mom": 1, "yoy": 12}
GROWTH_RATES = tuple(
    f"{prefix}_{span}_pct" for prefix in GROWTH_LEVELS for span in GROWTH_SPANS
)

PANEL_MEASURES = (
    *INDEX_MEASURES,
    *MARKET_MEASURES,
    *MORTGAGE_MEASURES,
    *ANNUAL_MEASURES,
    "rent_to_value_ratio",
    *GROWTH_RATES,
)


def build_panel(
    universe_df: DataFrame,
    monthly_sources: Sequence[DataFrame],
    national_df: DataFrame,
    annual_sources: Mapping[str, DataFrame],
    period: Period = ALL_MONTHS,
    publication_lag_years: int = 0,
    measures: Collection[str] = PANEL_MEASURES,
) -> DataFrame:
    """Build each study ZIP's history over the months that ``monthly_sources`` span in ``period``.

    ``national_df`` has one row per month, and each annual source one row per ZIP and year. Annual
    values apply to the months of the same year unless shifted by ``publication_lag_years``.
    Requesting fewer ``measures`` skips computing the others. A duplicate key in any of these
    sources fails the query.

    All joins have one row per ZIP and share the same partitioning. The dense grid and the repeated
    annual and national values are generated after the joins, so they are never shuffled.
    """
    zips_df = universe_df.select("zip")
    source_measures = {}
    for source_id, source_df in enumerate(monthly_sources):
        name = f"monthly_{source_id}"
        zips_df = _attach(zips_df, source_df.withColumnRenamed("history", name))
        source_measures[name] = histories.measures(source_df)
    calendar_df = _build_calendar(zips_df, list(source_measures), period)

    rates_df = histories.pack_histories(
        project(national_df, "month", *MORTGAGE_MEASURES),
        [],
        source_display_name("rates"),
    )
    source_measures["national"] = MORTGAGE_MEASURES
    zips_df = _attach(zips_df, _annual_measures_by_year(annual_sources))
    zips_df = zips_df.withColumns(
        {"calendar": calendar_df.scalar(), "national": rates_df.scalar()}
    )
    annual_lookup_expr = f"try_element_at(years, year(day) - {publication_lag_years})"
    aligned_df = project(
        zips_df,
        "zip",
        "calendar",
        annual=f"transform(calendar, day -> {annual_lookup_expr})",
        **{
            name: histories.align_to_calendar(name, source_measures[name], "calendar")
            for name in source_measures
        },
    )
    series_exprs = {
        measure: f"{name}.{measure}"
        for name in source_measures
        for measure in source_measures[name]
    }
    series_exprs |= {measure: f"annual.{measure}" for measure in ANNUAL_MEASURES}
    return _select_measure_histories(
        aligned_df, series_exprs, [m for m in PANEL_MEASURES if m in measures]
    )


def source_display_name(name: str) -> str:
    """Return the name used for a panel source in error messages."""
    return f"the cleaned source '{name}'"


def panel_rows(panel: DataFrame) -> DataFrame:
    """Explode histories into one row per ZIP and month, adding a ``year`` column."""
    df = histories.explode_histories(panel)
    return project(
        df, *KEY, "year(month) AS year", *exclude_columns(df.columns, (*KEY, "year"))
    )


def panel_histories(df: DataFrame) -> DataFrame:
    """Pack a stored panel's measures into histories, ignoring case and padding in column names."""
    column_map = match_columns(df.columns, PANEL_MEASURES)
    cast_exprs = {
        name: finite_or_null(f"try_cast({quoted(column_map[name])} AS DOUBLE)")
        for name in column_map
    }
    return histories.pack_histories(project(df, *KEY, **cast_exprs))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read an external panel, normalizing column names and keys. Fail on unparseable months."""
    df = read_raw_file(spark, path)
    column_map = match_columns(df.columns, (*KEY, "year", *PANEL_MEASURES))
    df = df.withColumnsRenamed(
        {raw_name: name for name, raw_name in column_map.items() if raw_name != name}
    )
    require_columns(df.columns, KEY, "the panel")
    month_expr = "last_day(try_cast(string(month) AS DATE))"
    require_empty(
        df.filter(f"{month_expr} IS NULL").select(*KEY),
        "the panel has unreadable months",
    )
    return derive(
        df,
        zip=f"coalesce({normalize_zip('string(zip)')}, string(zip))",
        month=month_expr,
    )


def _attach(zips_df: DataFrame, source_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates an array's size as one element, and would otherwise
    # broadcast a table a hundred times too large.
    return zips_df.join(source_df.hint("merge"), "zip", "left")


def _build_calendar(
    zips_df: DataFrame, history_cols: Sequence[str], period: Period
) -> DataFrame:
    """Build one array of the months in ``period`` between the earliest and latest history entry."""
    first = ", ".join(f"min(get({column}, 0).month)" for column in history_cols)
    last = ", ".join(
        f"max(try_element_at({column}, -1).month)" for column in history_cols
    )
    bounds_df = summarize(
        zips_df,
        [],
        first=f"array_min(array({first}))",
        last=f"array_max(array({last}))",
    )
    months = "transform(sequence(trunc(first, 'MM'), last, INTERVAL 1 MONTH), day -> last_day(day))"
    return project(bounds_df, f"filter({months}, day -> {period.holds('day')})")


def _annual_measures_by_year(annual_sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build a ``years`` column per ZIP, mapping each year to the measures of all annual sources."""
    tagged_dfs = (
        derive(df, source=str(source_id))
        for source_id, df in enumerate(annual_sources.values())
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    measures_expr = named_struct(
        **{measure: f"max({measure})" for measure in ANNUAL_MEASURES}
    )
    for source_id, name in enumerate(annual_sources):
        duplicate_count = f"count_if(source = {source_id}) - 1"
        measures_expr = require_unique_key_expr(
            measures_expr, duplicate_count, ["zip", "year"], source_display_name(name)
        )
    yearly_df = summarize(
        unioned_df.repartition("zip"), ["zip", "year"], figures=measures_expr
    )
    return summarize(
        yearly_df,
        ["zip"],
        years="map_from_entries(collect_list(struct(year, figures)))",
    )


def _select_measure_histories(
    aligned_df: DataFrame, series_exprs: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Build histories of ``measures``: source series, the rent-to-value ratio or growth rates."""
    rent = series_exprs["rent_value_index"]
    home_value = series_exprs["home_value_index"]
    derived_exprs = {
        "rent_to_value_ratio": f"zip_with({rent}, {home_value}, (r, v) -> {ratio('r', 'v')})"
    }
    growth_exprs = {}
    for prefix, value_col in GROWTH_LEVELS.items():
        growth_exprs[f"{prefix}_growth"] = _growth_rates(series_exprs[value_col])
        derived_exprs |= {
            f"{prefix}_{span}_pct": f"{prefix}_growth.{span}" for span in GROWTH_SPANS
        }
    selected_exprs = {
        measure: derived_exprs.get(measure) or series_exprs[measure]
        for measure in measures
    }
    return histories.histories_from_arrays(
        derive(aligned_df, **growth_exprs), {"month": "calendar", **selected_exprs}
    )


def _growth_rates(series_expr: str) -> str:
    """Return SQL for each month's fractional growth over each span, forward-filling gaps first."""
    growth_exprs = {
        span: growth("level", f"get(levels, n - {lag})")
        for span, lag in GROWTH_SPANS.items()
    }
    transform_expr = f"transform(levels, (level, n) -> {named_struct(**growth_exprs)})"
    return let(transform_expr, levels=gaps.carried_forward(series_expr))
