"""Tests for features, labels and their reports against an independent pandas implementation.

The jobs run from the raw tables with no materialized stages. The pandas reference starts from the
panel and the cleaned feeds, which are tested separately, and uses neither the library's plans nor
its SQL.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import data_dir
from turnpoint import catalog, columns
from turnpoint.plans.study import Study

KEY = ["zip", "month"]
SIGNALS = {
    "price": "home_value_yoy_pct",
    "inventory": "inventory_mom_pct",
    "competitiveness": "pct_sold_above_list",
}
DIRECTIONS = {-1: "down", 0: "stable", 1: "up"}
EXCLUDED_MEASURES = "median_list_price homes_sold median_price_per_sqft median_list_price_per_sqft".split()
SOURCES = {
    "index": columns.INDEX_MEASURES,
    "market": columns.exclude_columns(columns.MARKET_MEASURES, EXCLUDED_MEASURES),
    "households": columns.HOUSEHOLD_MEASURES,
    "business": columns.BUSINESS_MEASURES,
    "tax": columns.TAX_MEASURES,
    "mortgage": columns.MORTGAGE_MEASURES,
}


@pytest.fixture(scope="module")
def run(spark):
    """Provide a job runner that returns a key-indexed pandas DataFrame with timestamp months."""
    study = Study(spark, data_dir("sf0.01"))

    def run_job(name, key=KEY):
        df = catalog.get_jobs()[name](spark, study).toPandas()
        for column in {"month", "first_month"} & set(df.columns):
            df[column] = pd.to_datetime(df[column])
        return df.set_index(key).sort_index()

    return run_job


@pytest.fixture(scope="module")
def agrees(run):
    """Provide an assertion that a job has exactly the expected keys and matches the given columns."""

    def assert_job_matches(name, expected):
        actual = run(name, list(expected.index.names))[expected.columns]
        disabled_checks = dict.fromkeys(
            ("check_dtype", "check_index_type", "check_names"), False
        )
        pd.testing.assert_frame_equal(
            actual, expected.sort_index(), rtol=1e-7, atol=1e-7, **disabled_checks
        )

    return assert_job_matches


def safe_divide(numerator, denominator):
    return numerator / denominator.where(denominator != 0)


def transform_by_zip(values, func):
    return values.groupby("zip").transform(func)


def window_mean(values, months, shift=0, min_periods=None):
    def rolling_mean(group):
        padded = group.reset_index(drop=True).reindex(range(len(group) + months))
        return (
            padded.rolling(months, min_periods=min_periods)
            .mean()
            .shift(shift)
            .to_numpy()[: len(group)]
        )

    return transform_by_zip(values, rolling_mean)


def relative_change(values, months):
    return safe_divide(values, values.groupby("zip").shift(months)) - 1


def get_years(df):
    return df.index.get_level_values("month").year.rename("year")


def direction_counts(df, by):
    counts = df.groupby(by).transition_direction.value_counts().unstack(fill_value=0)
    return counts.rename(columns=lambda direction: f"n_{DIRECTIONS[direction]}")


def matrix_to_pairs(matrix):
    pairs = list(combinations(sorted(matrix.columns), 2))
    index = pd.MultiIndex.from_tuples(pairs, names=["feature_1", "feature_2"])
    return pd.Series([matrix.loc[pair] for pair in pairs], index)


@pytest.fixture(scope="module")
def panel(run):
    return run("panel_build")


@pytest.fixture(scope="module")
def imputed(run):
    return run("panel_impute")


@pytest.fixture(scope="module")
def segments():
    return pd.read_parquet(f"{data_dir('sf0.01')}/zip_segments.parquet").set_index(
        "zip"
    )


@pytest.fixture(scope="module")
def derived(imputed):
    home_value = imputed.home_value_index
    income = imputed.median_household_income
    yearly_rent = 12 * imputed.median_gross_rent
    feature_cols = {
        "pct_above_list_3m_avg": window_mean(imputed.pct_sold_above_list, 3),
        "sale_to_list_3m_avg": window_mean(imputed.avg_sale_to_list_ratio, 3),
        "off_market_2wk_3m_avg": window_mean(imputed.pct_off_market_in_2wks, 3),
        "price_to_income_ratio": safe_divide(home_value, income),
        "rent_to_income_ratio": safe_divide(yearly_rent, income),
        "price_to_rent_ratio": safe_divide(home_value, yearly_rent),
    }
    levels = {
        "home_value": home_value,
        "sale_price": imputed.median_sale_price,
        "inventory": imputed.inventory,
        "dom": imputed.median_days_on_market,
    }
    lag_inputs = {
        name: imputed[name]
        for name in ("pct_sold_above_list", "avg_sale_to_list_ratio")
    }
    for name, level in levels.items():
        feature_cols[f"{name}_vs_baseline"] = (
            safe_divide(level, window_mean(level, 12)) - 1
        )
    for name in ("home_value", "sale_price", "inventory"):
        mom_change = lag_inputs[f"{name}_mom_pct"] = imputed[f"{name}_mom_pct"]
        lag_inputs[f"{name}_vs_baseline"] = feature_cols[f"{name}_vs_baseline"]
        avg_3m = feature_cols[f"{name}_mom_3m_avg"] = window_mean(mom_change, 3)
        avg_12m = feature_cols[f"{name}_mom_12m_avg"] = window_mean(mom_change, 12)
        feature_cols[f"{name}_accel"] = avg_3m - avg_12m
        if name != "inventory":
            feature_cols[f"{name}_mom_3m_std"] = transform_by_zip(
                mom_change, lambda group: group.rolling(3).std()
            )
    for name, values in lag_inputs.items():
        feature_cols |= {
            f"{name}_lag{n}": values.groupby("zip").shift(n) for n in (3, 6)
        }
    return pd.DataFrame(feature_cols)


@pytest.fixture(scope="module")
def features(imputed, derived):
    redundant_cols = """year median_list_price_per_sqft pending_sales mortgage_rate_15yr annual_payroll
        mortgage_rate_5_1_arm q1_payroll wages_and_salaries ordinary_dividends""".split()
    return imputed.drop(columns=redundant_cols).join(derived)


@pytest.fixture(scope="module")
def complete(features):
    growth_cols = "business_establishments total_employment median_household_income median_gross_rent"
    rates = {
        f"{name}_yoy_pct": relative_change(features[name], 12)
        for name in growth_cols.split()
    }
    return features.assign(**rates).dropna()


@pytest.fixture(scope="module")
def scored(imputed, complete):
    signals = {name: imputed[column] for name, column in SIGNALS.items()}
    forward_means = pd.DataFrame(
        {name: window_mean(values, 12, -12) for name, values in signals.items()}
    )
    trailing_means = pd.DataFrame(
        {name: window_mean(values, 12, 1) for name, values in signals.items()}
    )
    deltas = (forward_means - trailing_means).dropna()
    score = ((deltas - deltas.mean()) / deltas.std() * [1, -1, 1]).mean(axis=1)
    lower, upper = score.reindex(complete.index).quantile([0.25, 0.75])
    return (
        deltas.add_prefix("delta_")
        .join(forward_means.add_prefix("fwd_"))
        .assign(
            transition_score=score,
            transition_next_12m=(score >= upper) * 1,
            transition_direction=(score >= upper) * 1 - (score <= lower) * 1,
        )
    )


@pytest.fixture(scope="module")
def modelled(complete, scored):
    return complete.join(scored[list(columns.LABELS)], how="inner")


@pytest.fixture(scope="module")
def matrix(modelled):
    trend_cols = (
        """home_value_yoy_pct home_value_accel pct_sold_above_list inventory_mom_pct
        home_value_vs_baseline sale_price_vs_baseline""".split()
    )
    level_cols = (
        """home_value_index home_value_mom_12m_avg avg_sale_to_list_ratio inventory
        pct_off_market_in_2wks median_days_on_market inventory_accel price_to_income_ratio
        median_household_income owner_occupancy_rate""".split()
    )
    by_zip = modelled.groupby("zip")
    slopes = by_zip[trend_cols].agg(
        lambda values: np.polyfit(range(len(values)), values, 1)[0]
    )
    return (
        by_zip[level_cols + trend_cols]
        .mean()
        .add_suffix("_mean")
        .join(slopes.add_suffix("_slope"))
    )


def test_coverage(agrees, panel):
    source_flags = {
        f"has_{name}": panel[list(cols)].notna().any(axis=1)
        for name, cols in SOURCES.items()
    }
    flags = pd.DataFrame(source_flags).assign(
        avg_missing_rate=panel.isna().mean(axis=1)
    )

    def aggregate_coverage(df, by, count_col):
        return df.groupby(by).mean().assign(**{count_col: df.groupby(by).size()})

    scopes = {"all": flags, "core": flags[panel.year.between(2018, 2022)]}
    by_zip = pd.concat(
        {name: aggregate_coverage(df, "zip", "n_months") for name, df in scopes.items()}
    )
    by_zip = by_zip.rename_axis(["scope", "zip"])
    agrees("coverage_by_zip", by_zip.assign(no_market_data=by_zip.has_market == 0))
    by_month = aggregate_coverage(flags, "month", "n_zips")
    in_core_window = get_years(by_month).isin(range(2018, 2023))
    agrees("coverage_by_month", by_month.assign(in_core_window=in_core_window))


def test_missing_values(agrees, panel):
    is_null = panel[panel.year.between(2018, 2024)].drop(columns="year").isna()
    is_null = is_null.rename_axis(columns="column_name")
    null_rates = {
        "row_missing_pct": is_null.groupby(get_years(is_null)).mean(),
        "zip_missing_pct": is_null.groupby([get_years(is_null), "zip"])
        .all()
        .groupby("year")
        .mean(),
    }
    yearly = (
        100
        * pd.DataFrame(
            {name: rates.stack() for name, rates in null_rates.items()}
        ).sort_index()
    )
    ranks = yearly.zip_missing_pct.groupby("year").rank(method="first", ascending=False)
    agrees("missing_by_year", yearly.assign(year_rank=ranks))

    is_dropped = (is_null.mean() >= 0.6) | is_null.columns.str.match(
        "price_drops|months_of_supply"
    )
    by_zip = is_null.loc[:, ~is_dropped].groupby("zip").mean()
    is_sparse = by_zip.mean(axis=1) > 0.35
    cohorts = {
        "missing_pct": 100 * is_null.mean(),
        "dropped": is_dropped,
        "bad_zips": (by_zip > 0.35).sum(),
        "bad_zip_pct": 100 * (by_zip > 0.35).mean(),
        "missing_sparse_pct": 100 * by_zip[is_sparse].mean(),
        "missing_other_pct": 100 * by_zip[~is_sparse].mean(),
        "diff_pct": 100 * (by_zip[is_sparse].mean() - by_zip[~is_sparse].mean()),
    }
    agrees("sparse_zip_cohorts", pd.DataFrame(cohorts))


def test_features(agrees, features):
    assert features.shape[1] == 66
    agrees("feature_build", features)


def test_feature_null_audit(agrees, derived):
    is_null = (
        derived.isna()
        .assign(all=derived.isna().any(axis=1))
        .rename_axis(columns="feature")
    )
    warmup_months = is_null.groupby("month").all().sum()
    after_warmup = (
        is_null.groupby("zip").cumcount().to_numpy()[:, None]
        >= warmup_months.to_numpy()
    )
    audit = {
        "n_missing": is_null.sum(),
        "n_complete": (~is_null).sum(),
        "first_month": is_null.groupby("month").all().idxmin(),
        "warmup_months": warmup_months,
        "unexpected_missing": (is_null & after_warmup).sum(),
    }
    agrees("feature_null_audit", pd.DataFrame(audit))


def test_correlations(agrees, panel, imputed):
    market_cols = columns.exclude_columns(
        columns.MARKET_MEASURES, columns.SPARSE_MEASURES
    )
    levels = imputed[["home_value_index", *market_cols, *columns.MORTGAGE_MEASURES]]
    r_level = matrix_to_pairs(levels.corr())
    r_diff = matrix_to_pairs(levels.groupby("zip").diff().corr())
    correlations = pd.DataFrame(
        {"r_level": r_level, "r_diff": r_diff, "r_drop": r_level.abs() - r_diff.abs()}
    )
    agrees("differenced_correlations", correlations[r_level.abs() >= 0.7])

    yearly = (
        panel.loc[imputed.index]
        .groupby(["zip", "year"])[list(columns.ANNUAL_MEASURES)]
        .first()
    )
    not_null = yearly.notna() * 1
    r_level = matrix_to_pairs(yearly.corr())
    annual_stats = {
        "n_rows": matrix_to_pairs(not_null.T @ not_null),
        "r_level": r_level,
        "high": r_level.abs() >= 0.85,
    }
    agrees("annual_correlations", pd.DataFrame(annual_stats))


def test_monthly_medians(run, features):
    actual = run("monthly_medians", "month")
    by_month = features[actual.columns.drop("n_zips")].groupby("month")
    expected = by_month.median().assign(n_zips=by_month.size())[actual.columns]
    assert actual.shape[1] == 13
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7)


def test_modeling_set(agrees, modelled):
    assert modelled.shape[1] == 72
    agrees("modeling_set", modelled)


def test_label_reports(agrees, scored):
    score = scored.transition_score
    thresholds = np.linspace(*score.quantile([0.5, 0.95]), 50)
    n_up = np.array([(score >= threshold).sum() for threshold in thresholds])
    sweep = pd.DataFrame(
        {"threshold": thresholds, "n_up": n_up, "up_pct": 100 * n_up / len(score)}
    )
    agrees("label_threshold_sweep", sweep.rename_axis("step"))

    by_month = scored.groupby("month").transition_next_12m
    monthly_stats = {
        "n_zips": by_month.size(),
        "pct_transitioning": 100 * by_month.mean(),
    }
    agrees(
        "label_share_by_month",
        direction_counts(scored, "month").assign(**monthly_stats),
    )

    by_class = scored.filter(regex="^fwd_|^delta_|direction").groupby(
        "transition_direction"
    )
    sizes = {"n_rows": by_class.size(), "share": by_class.size() / len(scored)}
    agrees("label_signal_means", by_class.mean().assign(**sizes))


def test_label_balance(agrees, modelled):
    years, splits = get_years(modelled), {}
    for year in range(2020, 2024):
        splits |= {
            (year, "train"): modelled[years < year],
            (year, "test"): modelled[years == year],
        }
    group_cols = ["test_year", "role"]
    df = pd.concat(splits, names=group_cols).reset_index()
    split_stats = df.groupby(group_cols).agg(
        n_rows=("zip", "size"),
        n_zips=("zip", "nunique"),
        positive_rate=("transition_next_12m", "mean"),
    )
    agrees("label_balance", split_stats.join(direction_counts(df, group_cols)))


def test_outcome_deltas(agrees, run):
    home_values = run("price_index_long").home_value_index
    market = run("market_monthly")
    price_growth = (
        100 * relative_change(home_values.groupby("zip").ffill(), 12).dropna()
    )
    market_signals = {
        "inventory": 100 * relative_change(market.inventory.groupby("zip").ffill(), 1),
        "competitiveness": market.pct_sold_above_list,
    }
    market_signals_df = pd.DataFrame(market_signals).dropna(subset="competitiveness")
    signals = market_signals_df.join(
        price_growth.rename("price"), how="outer"
    ).sort_index()
    deltas = signals.apply(
        lambda col: window_mean(col, 12, -12, 11) - window_mean(col, 12, 0, 11)
    )
    agrees("outcome_deltas", deltas.add_prefix("delta_"))


def test_zip_feature_matrix(agrees, matrix, modelled):
    agrees("zip_feature_matrix", matrix.assign(n_months=modelled.groupby("zip").size()))


def test_segment_profiles(agrees, matrix, segments):
    def compute_boxplot_stats(values):
        p25, p50, p75 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[
            values.between(p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25))
        ]
        stats = {
            "n_zips": len(values),
            "centroid": values.mean(),
            "p25": p25,
            "p50": p50,
        }
        whiskers = {
            "p75": p75,
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
        }
        return pd.Series(
            {**stats, **whiskers, "n_outliers": len(values) - len(inliers)}
        )

    long_df = matrix.join(segments.cluster_id, how="inner").melt(
        "cluster_id", var_name="feature"
    )
    profiles = (
        long_df.groupby(["cluster_id", "feature"])
        .value.apply(compute_boxplot_stats)
        .unstack()
    )
    z = profiles.centroid.groupby("feature").transform(
        lambda c: (c - c.mean()) / (c.std() + 1e-9)
    )
    agrees("segment_profiles", profiles.assign(centroid_z=z))


def test_segment_label_mix(agrees, modelled, segments):
    df = modelled.join(segments.cluster_name).fillna({"cluster_name": "unknown"})
    counts = direction_counts(
        pd.concat([df, df.assign(cluster_name="All")]), "cluster_name"
    )
    total = counts.sum(axis=1)
    percentages = {
        f"pct_{direction}": 100 * counts[f"n_{direction}"] / total
        for direction in DIRECTIONS.values()
    }
    agrees("segment_label_mix", counts.assign(n_total=total, **percentages))


def test_top_movers(agrees, run):
    df = run("zip_snapshot", "zip").dropna(subset="net_direction").reset_index()
    net_direction = df.net_direction.round(9)
    movers_by_side = {}
    for side, top in {
        "heating": net_direction.nlargest(15),
        "cooling": net_direction.nsmallest(15),
    }.items():
        movers_by_side[side] = df.loc[top.index].set_axis(range(1, 16))
    output_cols = [
        "zip",
        "state",
        "cluster_name",
        "net_direction",
        "prob_up",
        "prob_down",
    ]
    agrees(
        "top_movers", pd.concat(movers_by_side, names=["side", "position"])[output_cols]
    )


def test_zip_vs_segment_history(agrees, run, segments):
    df = run("model_features").dropna().join(segments.cluster_name, how="inner")
    df = df[df.index.get_level_values("month") >= "2019-06"]
    chart_cols = """home_value_mom_pct home_value_accel home_value_vs_baseline home_value_mom_3m_avg
        home_value_mom_12m_avg inventory_mom_12m_avg avg_sale_to_list_ratio_lag6
        pct_sold_above_list_lag6 inventory_yoy_pct dom_vs_baseline""".split()
    segment_means = df.groupby(["cluster_name", "month"])[chart_cols].transform("mean")
    scores = pd.read_parquet(f"{data_dir('sf0.01')}/issued_scores.parquet")
    scores = scores[scores.model_name == "monthly"].assign(
        month=pd.to_datetime(scores.score_month)
    )
    expected = df[["cluster_name", *chart_cols]].join(
        segment_means.add_suffix("_segment_avg")
    )
    agrees(
        "zip_vs_segment_history",
        expected.join(scores.groupby(KEY).prob_transition.max()),
    )
