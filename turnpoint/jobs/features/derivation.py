"""Derive the research features and the production features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from turnpoint.columns import KEY
from turnpoint.functions import series
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal, quoted
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.operators.ordering import top_rows
from turnpoint.plans.features import DERIVED_FEATURES, warmup_months
from turnpoint.plans.production import compare_growth_methods
from turnpoint.plans.study import Source, Study

__all__ = [
    "feature_build",
    "feature_null_audit",
    "model_features",
    "growth_rate_variants",
    "momentum_leaders",
]

_MOMENTUM_COLUMNS = (
    "home_value_vs_baseline",
    "home_value_yoy_pct",
    "home_value_accel",
    "inventory_yoy_pct",
)


def feature_build(spark: SparkSession, source: Source) -> DataFrame:
    """Derive momentum, volatility, affordability, baselines and lags from the imputed panel."""
    return Study.of(spark, source).features


def feature_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls per derived feature, separating window warm-up nulls from unexpected ones.

    The 'all' row counts a record as complete only if every derived feature is non-null.
    """
    warmups = {feature: warmup_months(feature) for feature in DERIVED_FEATURES}
    warmups["all"] = max(warmups.values())
    features_df = project(
        Study.of(spark, source).features,
        "month",
        *DERIVED_FEATURES,
        all=f"IF({all_not_null(DERIVED_FEATURES)}, 0D, NULL)",
        step=series.row_index(),
    )
    unpivoted_df = features_df.selectExpr(
        "month",
        "step",
        f"posexplode(array({', '.join(map(quoted, warmups))})) AS (place, value)",
    )
    is_past_warmup = f"step >= {literal(list(warmups.values()))}[place]"
    counts_df = summarize(
        unpivoted_df,
        ["place"],
        n_missing="count_if(value IS NULL)",
        n_complete="count(value)",
        first_month="min(IF(value IS NULL, NULL, month))",
        unexpected_missing=f"count_if(value IS NULL AND {is_past_warmup})",
    )
    warmups_df = create_local_dataframe(
        spark,
        [(index, *warmup) for index, warmup in enumerate(warmups.items())],
        "place INT, feature STRING, warmup_months INT",
    )
    return project(
        warmups_df.join(counts_df, "place", "left").fillna(0),
        "feature",
        "n_missing",
        "n_complete",
        "first_month",
        "warmup_months",
        "unexpected_missing",
    )


def model_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 18 production features from the raw feeds, with no date spine or imputation."""
    return Study.of(spark, source).production_features


def growth_rate_variants(
    spark: SparkSession, source: Source, *, measure: str = "inventory"
) -> DataFrame:
    """Compare a market measure's growth rate across gap-handling methods."""
    return compare_growth_methods(Study.of(spark, source).market, measure)


def momentum_leaders(
    spark: SparkSession, source: Source, *, count: int = 15
) -> DataFrame:
    """Return the study ZIPs with home values furthest above their baseline in the latest month."""
    study = Study.of(spark, source)
    features_df = study.production_features.join(study.universe, "zip", "left_semi")
    # Sort by month first to find the latest month and its top ZIPs in a single pass.
    order = [desc("month"), desc_nulls_last("home_value_vs_baseline"), "zip"]
    top_df = top_rows(project(features_df, *KEY, *_MOMENTUM_COLUMNS), order, count)
    latest_df = derive(top_df, latest="max(month) OVER ()").filter(
        "month = latest AND home_value_vs_baseline IS NOT NULL"
    )
    return project(latest_df, *KEY, "position", *_MOMENTUM_COLUMNS)
