"""Tests for backward-looking features, forward-looking labels and label thresholds."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column,
    make_feed_row,
    get_oversized_codegen_method_sizes,
    months,
    to_sorted_tuples,
    write_table,
)
from turnpoint.jobs.features import derivation
from turnpoint.jobs.labels import checks, definition
from turnpoint.operators.frames import derive
from turnpoint.plans import features, labels
from turnpoint.plans.outcomes import merge_labels
from turnpoint.plans.screening import MODELLED_MEASURES
from turnpoint.plans.study import Study


def test_feature_groups_have_their_documented_sizes():
    groups = (
        features.BASE_FEATURES,
        features.DERIVED_FEATURES,
        features.MODELING_FEATURES,
        features.ANNUAL_FEATURES,
        features.MONTHLY_FEATURES,
    )
    assert [len(set(group)) for group in groups] == [29, 37, 70, 17, 51]


def test_features_do_not_leak_future_data(study):
    before_cutoff = "month < '2021-01-01'"
    perturbed_df = derive(
        study.imputed_panel,
        **{c: f"IF({before_cutoff}, {c}, 3 * {c} + 1)" for c in MODELLED_MEASURES},
    )
    expected_df, actual_df = (
        features.with_annual_growth(features.build_features(panel_df)).where(
            before_cutoff
        )
        for panel_df in (study.imputed_panel, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_production_growth_uses_row_based_lags_within_each_feed(spark, inputs):
    (inputs / "home_values.csv").write_text(
        "region_name,m2020_01_31,m2020_03_31,m2020_04_30\n28000,100,200,300\n28001,1,1,1\n"
    )
    inventory_by_month = {"2020-01": 10.0, "2020-02": 20.0, "2020-04": 25.0}
    feed_rows = [
        make_feed_row(n, "28000", month, inventory=x)
        for n, (month, x) in enumerate(inventory_by_month.items())
    ]
    write_table(
        inputs, "market_tracker", [*feed_rows, make_feed_row(9, "28002", "2020-01")]
    )
    january, _, _, april = months("2020-01", 4)
    features_df = derivation.model_features(spark, inputs)
    assert to_sorted_tuples(features_df, "zip", "month", "home_value_mom_pct") == [
        ("28000", january, None),
        ("28000", april, 50.0),
    ]
    variants_df = derivation.growth_rate_variants(spark, inputs)
    assert to_sorted_tuples(variants_df, "month", "mom_rows", "mom_calendar")[-1] == (
        april,
        25.0,
        None,
    )


def test_momentum_leaders_use_only_the_latest_month(spark, frame):
    previous_month, latest_month = months("2020-01", 2)
    study = Study(spark, "unused")
    study.universe = frame("zip STRING", zip("abcd"))
    deviations = [
        ("a", previous_month, 9.0),
        ("a", latest_month, None),
        ("c", latest_month, 1.0),
        ("b", latest_month, 1.0),
    ]
    study.production_features = derive(
        frame("zip STRING, month DATE, home_value_vs_baseline DOUBLE", deviations),
        **dict.fromkeys(
            ("home_value_yoy_pct", "home_value_accel", "inventory_yoy_pct"), "0D"
        ),
    )
    leaders_df = derivation.momentum_leaders(spark, study)
    assert to_sorted_tuples(leaders_df, "position", "zip") == [(1, "b"), (2, "c")]


def test_trailing_and_forward_windows_exclude_current_month(frame):
    signal = [1.0] * 12 + [1000.0] + [4.0] * 12
    calendar = months("2020-01", 25)
    panel_df = frame(
        "zip STRING, month DATE, x DOUBLE",
        [("a", *observation) for observation in zip(calendar, signal)],
    )
    deltas_df = labels.with_signal_deltas(
        derive(panel_df, **dict.fromkeys(labels.SIGNALS.values(), "x"))
    )
    assert to_sorted_tuples(deltas_df, "month", "fwd_price", "delta_price") == [
        (calendar[12], 4.0, 3.0)
    ]


def test_transition_score_falls_with_rising_inventory_and_ignores_constant_signals(
    frame,
):
    schema = "delta_price DOUBLE, delta_inventory DOUBLE, delta_competitiveness DOUBLE"
    deltas_df = frame(
        schema, [(0.1, 1.0, 0.1), (0.1, 2.0, 0.1), (0.1, 3.0, 0.1), (None, 50.0, 7.0)]
    )
    scores = column(
        labels.with_transition_score(deltas_df), "transition_score", "delta_inventory"
    )
    assert scores == pytest.approx([1 / 3, 0, -1 / 3, None])


def test_thresholds_are_inclusive_and_cooling_takes_precedence_when_equal(frame):
    scores_df = frame("transition_score DOUBLE", zip([None, 1.0, 2.0, 3.0]))
    assert to_sorted_tuples(labels.Thresholds(1.0, 3.0).label(scores_df)) == [
        (None, None, None),
        (1.0, 0, -1),
        (2.0, 0, 0),
        (3.0, 1, 1),
    ]
    assert (2.0, 1, -1) in to_sorted_tuples(
        labels.Thresholds(2.0, 2.0).label(scores_df)
    )


def test_approximate_thresholds_are_within_rank_tolerance_of_quartiles(
    spark, study, sql
):
    labelled_pdf = definition.transition_labels_approx(spark, study).toPandas()
    assert len(labelled_pdf) == sql["modeling_set"].num_rows
    scores = labelled_pdf.transition_score
    rank_tolerance = 0.001 * len(labelled_pdf) + 2
    (lower,), (upper,) = (
        labelled_pdf.lower_threshold.unique(),
        labelled_pdf.upper_threshold.unique(),
    )
    for q, estimate in ((0.25, lower), (0.75, upper)):
        assert (scores < estimate).sum() - rank_tolerance <= q * len(scores)
        assert (scores <= estimate).sum() + rank_tolerance >= q * len(scores)
    assert (
        labelled_pdf.transition_direction
        == np.where(scores <= lower, -1, scores >= upper)
    ).all()


def test_merge_labels_prefers_original_over_validated(frame):
    first, second, third = months("2024-01", 3)
    original_df = frame(
        "zip STRING, month DATE, transition_next_12m INT, transition_direction INT",
        [("a", first, 0, 0)],
    )
    outcomes_df = frame(
        "zip STRING, month DATE, actual_transition INT, actual_direction INT",
        [("a", first, 1, 1), ("a", second, 0, -1), ("a", third, None, None)] * 2,
    )
    assert to_sorted_tuples(merge_labels(original_df, outcomes_df)) == [
        ("a", first, 0, 0, "original"),
        ("a", second, 0, -1, "validated"),
    ]


def test_transition_rate_report_lists_the_extremes(spark, study, out, store):
    rates_pdf = checks.zip_transition_rates(spark, study, out).toPandas()
    for direction, report in store.read_report("transition_rate_extremes").items():
        top_zips = rates_pdf.sort_values(f"{direction}_position").zip[:15]
        assert [leader["zip"] for leader in report["leaders"]] == top_zips.tolist()
        assert report["never"] == (rates_pdf[f"{direction}_rate"] == 0).sum()


def test_label_candidates_stay_within_codegen_method_size_limit(study):
    candidates_df = labels.label_candidates(
        features.build_features(study.imputed_panel)
    )
    assert get_oversized_codegen_method_sizes(candidates_df) == []
