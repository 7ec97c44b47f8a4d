"""Build the production model's features directly from the two monthly feeds.

They need neither annual data nor imputation, so they are available up to the latest feed month.
Lags count a ZIP's rows, not calendar months, and growth is in percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.columns import KEY
from turnpoint.functions import series
from turnpoint.functions.arithmetic import growth
from turnpoint.operators.frames import derive, project
from turnpoint.plans.features import with_derived_features
from turnpoint.plans.panel import GROWTH_SPANS
from turnpoint.sources.indexes import PackedIndex

# The inputs of the production model.
PRODUCTION_FEATURES = (
    "homes_sold",
    "new_listings",
    "inventory",
    "median_days_on_market",
    "pct_off_market_in_2wks",
    "home_value_mom_pct",
    "home_value_yoy_pct",
    "inventory_yoy_pct",
    "home_value_mom_3m_avg",
    "home_value_mom_12m_avg",
    "inventory_mom_12m_avg",
    "home_value_accel",
    "home_value_vs_baseline",
    "dom_vs_baseline",
    "home_value_mom_pct_lag6",
    "pct_sold_above_list_lag6",
    "avg_sale_to_list_ratio_lag6",
    "home_value_vs_baseline_lag6",
)
# The market measures that the production features are derived from.
PRODUCTION_MEASURES = (
    "homes_sold",
    "new_listings",
    "inventory",
    "median_days_on_market",
    "avg_sale_to_list_ratio",
    "pct_sold_above_list",
    "pct_off_market_in_2wks",
)


def production_features(
    home_values: PackedIndex, market_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build features for each ZIP-month in both feeds, keeping ``extra_cols`` from the market feed.

    Home values are looked up in the ZIP's packed series, so everything after the feed's own
    deduplication shares a single partitioning by ZIP.
    """
    df = derive(
        market_df.join(home_values.rows, "zip"), place=home_values.place_of("month")
    )
    home_value = home_values.value_at("place")
    home_value_growth = {
        f"home_value_{span}_pct": growth(
            home_value, home_values.value_at(f"place - {lag}"), True
        )
        for span, lag in GROWTH_SPANS.items()
    }
    df = project(
        df,
        *market_df.columns,
        "place",
        home_value_index=home_value,
        **home_value_growth,
    )
    # Compute inventory growth before filtering, so lags include months the index does not cover.
    inventory_growth = {
        f"inventory_{span}_pct": growth("inventory", series.lag("inventory", lag), True)
        for span, lag in GROWTH_SPANS.items()
    }
    matched_df = derive(df, **inventory_growth).filter("place >= 0")
    features_df = with_derived_features(matched_df, PRODUCTION_FEATURES)
    return project(features_df, *KEY, *PRODUCTION_FEATURES, *extra_cols)


def compare_growth_methods(monthly_df: DataFrame, value_col: str) -> DataFrame:
    """Compute percent growth using row lags, forward-filled row lags and calendar lags."""
    growth_exprs = {}
    for span, lag in GROWTH_SPANS.items():
        growth_exprs[f"{span}_rows"] = growth(
            value_col, series.lag(value_col, lag), True
        )
        growth_exprs[f"{span}_padded"] = growth(
            "padded", series.lag("padded", lag), True
        )
        growth_exprs[f"{span}_calendar"] = growth(
            value_col, series.calendar_lag(value_col, lag), True
        )
    return project(
        derive(monthly_df, padded=series.forward_fill(value_col)),
        *KEY,
        value_col,
        **growth_exprs,
    )
