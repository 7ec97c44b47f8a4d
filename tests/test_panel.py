"""Tests for building, screening, auditing and refreshing the panel."""

from datetime import date

import numpy as np
import pytest

from tests.support import (
    SqlResults,
    assert_same_rows,
    column,
    data_dir,
    make_feed_row,
    months,
    to_sorted_tuples,
    write_table,
)
from turnpoint.errors import DataError
from turnpoint.functions.periods import Period
from turnpoint.jobs.panel import stages
from turnpoint.jobs.panel.refresh import STAGES, full_refresh
from turnpoint.jobs.quality import coverage
from turnpoint.jobs.quality.inputs import duplicate_key_audit, tracker_profile_approx
from turnpoint.operators.frames import derive
from turnpoint.plans import screening
from turnpoint.plans.panel import panel_histories
from turnpoint.plans.study import Study
from turnpoint.sources import census, tracker


@pytest.fixture
def small(inputs):
    """Write minimal inputs: two study ZIPs, one with data spanning five months, and no tax files."""
    write_table(
        inputs, "zip_universe", [{"region_name": "28000"}, {"region_name": "28001"}]
    )
    (inputs / "home_values.csv").write_text("region_name,m2020_01_31\n28000,200\n")
    (inputs / "rent_index.csv").write_text("region_name,m2015_01_31\n99999,1\n")
    inventory = {"2019-11": 1.0, "2020-01": 4.0, "2020-02": 0.0, "2020-03": 2.0}
    feed_rows = [
        make_feed_row(i, "28000", month, inventory=x)
        for i, (month, x) in enumerate(inventory.items())
    ]
    feed_rows += [
        make_feed_row(8, "28000", "2020-02", inventory=7.0, property_type="Flat"),
        make_feed_row(9, "99999", "2024-01"),
    ]
    write_table(inputs, "market_tracker", feed_rows)
    write_table(inputs, "mortgage_rates", [{"week_date": "2020-01-02", "pmms30": "3"}])
    payload = '[["zcta", "B19013_001E"], ["28000", "50"]]'
    page = {
        "response_id": 1,
        "dataset": "households",
        "survey_year": 2019,
        "http_status": 200,
    }
    write_table(inputs, "census_pages", [{**page, "payload": payload}])
    return inputs


def test_panel_is_dense_and_growth_rates_forward_fill_gaps(spark, small, out, store):
    panel_df = stages.panel_build(spark, small, out)
    assert store.read_report("panel_size") == {"n_rows": 10, "n_zips": 2, "n_months": 5}
    zip_df = panel_df.where("zip = '28000'")
    assert column(zip_df, "month", "month") == months("2019-11", 5)
    assert column(zip_df, "inventory", "month") == [1, None, 4, 0, 2]
    assert column(zip_df, "inventory_mom_pct", "month") == [None, 0, 3, -1, None]
    assert column(zip_df, "median_household_income", "month") == [
        50,
        50,
        None,
        None,
        None,
    ]
    assert panel_df.where("mortgage_rate_30yr = 3").count() == 2


def test_panel_build_applies_filters_and_publication_lag(spark, small):
    panel_df = stages.panel_build(
        spark,
        small,
        property_type="Flat",
        months=Period.parse("2020-02:"),
        publication_lag_years=1,
    )
    assert to_sorted_tuples(
        panel_df, "zip", "month", "inventory", "median_household_income"
    ) == [
        ("28000", date(2020, 2, 29), 7.0, 50.0),
        ("28001", date(2020, 2, 29), None, None),
    ]


def test_panel_build_fails_on_duplicate_source_key(spark, small, out, store):
    study = Study(spark, small)
    study.rates = study.rates.union(study.rates)
    with pytest.raises(DataError, match="'rates' has 1 duplicate rows"):
        stages.panel_build(spark, study, out)
    assert not store.has("panel_build")


@pytest.mark.parametrize(
    ("module", "cleaner", "name"),
    [(tracker, "current_figures", "market"), (census, "annual_measures", "households")],
)
def test_panel_build_fails_on_duplicate_zip_key(
    spark, small, monkeypatch, module, cleaner, name
):
    clean = getattr(module, cleaner)
    monkeypatch.setattr(module, cleaner, lambda *args: clean(*args).union(clean(*args)))
    with pytest.raises(
        DataError, match=rf"'{name}' has \d duplicate rows for key \(zip, "
    ):
        stages.panel_build(spark, small)


def test_feed_is_read_once_and_filtered_to_study_zips_before_deduplication(
    spark, small, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    dedup_inputs = []
    monthly_lines = tracker.monthly_lines
    current_lines = tracker.current_lines

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_monthly_lines(feed, property_type):
        return monthly_lines(feed.mapInArrow(count_rows, feed.schema), property_type)

    def spy_current_lines(lines):
        dedup_inputs.append(lines)
        return current_lines(lines)

    monkeypatch.setattr(tracker, "monthly_lines", spy_monthly_lines)
    monkeypatch.setattr(tracker, "current_lines", spy_current_lines)
    stages.panel_build(spark, small)
    assert rows_read.value == 6
    assert [set(to_sorted_tuples(df, "zip")) for df in dedup_inputs] == [{("28000",)}]


def test_screening_at_coverage_and_gap_thresholds(frame):
    gaps = {
        "whole": [],
        "two": [0, 1],
        "three": [12, 13, 14],
        "thin": [0, 2, 4, 6],
        "edge": [1, 3, 5],
    }
    rows = [
        (name, month, None if i in missing else 1.0, 1.0, 1.0, None if i == 2 else 1.0)
        for name, missing in gaps.items()
        for i, month in enumerate(months("2020-01", 15))
    ]
    columns = [
        "` HOMES_SOLD `",
        "home_value_index",
        "inventory_mom_pct",
        "inventory_yoy_pct",
    ]
    panel_df = frame(
        f"zip STRING, month DATE, {' DOUBLE, '.join(columns)} DOUBLE", rows
    )
    assert to_sorted_tuples(
        screening.zip_verdicts(screening.screen_zips(panel_histories(panel_df)))
    ) == [
        ("edge", 0.8, 1, "homes_sold", 3, "kept"),
        ("thin", 11 / 15, 1, "homes_sold", 1, "low_coverage"),
        ("three", 0.8, 3, "homes_sold", 3, "long_gap"),
        ("two", 13 / 15, 2, "homes_sold", 3, "kept"),
        ("whole", 1.0, 1, "inventory_yoy_pct", 1, "kept"),
    ]
    with pytest.raises(DataError, match="none of the market columns"):
        screening.screen_zips(panel_histories(panel_df.drop(" HOMES_SOLD ")))


def test_gap_length_counts_missing_rows_and_ignores_out_of_range_years(frame):
    calendar = months("2017-07", 12)
    rows = [("holed", calendar[i], 1.0) for i in (0, 6, 11)] + [
        ("holed", calendar[10], None)
    ]
    rows += [("ended", calendar[0], 1.0)]
    panel_df = frame("zip STRING, month DATE, x DOUBLE", rows)
    histories = panel_histories(
        derive(panel_df, **dict.fromkeys(screening.GAP_COLUMNS, "x"))
    )
    assert to_sorted_tuples(
        screening.screen_zips(histories), "zip", "worst_streak"
    ) == [("holed", 4)]


def test_out_of_range_period_returns_empty_panel(spark, small):
    assert stages.panel_build(spark, small, months=Period.of_year(2030)).isEmpty()


def test_zip_filter_writes_exclusions_for_each_step(spark, study, sql, out, store):
    filtered_df = stages.panel_zip_filter(spark, study, out)
    verdict_counts = sql["gap_streak_report"].to_pandas().verdict.value_counts()
    assert store.read("low_coverage_zips").count() == verdict_counts["low_coverage"]
    assert (
        store.read("panel_covered").count() - filtered_df.count()
        == 84 * verdict_counts["long_gap"]
    )
    assert_same_rows(store.read("gap_streak_report"), sql["gap_streak_report"])
    assert ("price_drops",) in to_sorted_tuples(
        store.read("mostly_empty_columns"), "column_name"
    )


def test_zip_filter_accepts_external_panel(spark, inputs):
    path = inputs / "panel.csv"

    def run_filter(*lines):
        header = "ZIP,Month, HOMES_SOLD ,home_value_index,inventory_mom_pct,inventory_yoy_pct"
        path.write_text("\n".join([header, *lines]))
        return stages.panel_zip_filter(spark, inputs, panel_path=str(path))

    filtered_df = run_filter("501,2020-01-01,7,1,1,1", "502,2020-01-01,NaN,1,1,1")
    assert to_sorted_tuples(filtered_df, "zip", "month", "homes_sold") == [
        ("00501", date(2020, 1, 31), 7.0)
    ]
    with pytest.raises(DataError, match="the panel has 1 duplicate rows"):
        run_filter("501,2020-01-01,7,1,1,1", "00501,2020-01-31,8,1,1,1")


def test_imputation_reports_null_counts_and_preserves_national_rates(
    spark, study, sql, out, store
):
    imputed_df = stages.panel_impute(spark, study, out)
    report = store.read_report("imputation_nulls")
    for phase, stage in (("before", "panel_zip_filter"), ("after", "panel_impute")):
        assert report[phase] == {
            c: sql[stage][c].null_count for c in screening.MODELLED_MEASURES
        }
    rates_df = imputed_df.select("month", "mortgage_rate_30yr", "mortgage_arm_spread")
    assert rates_df.distinct().count() == 84


def test_health_audit_writes_all_reports(spark, study, sql, out, store):
    health_df = coverage.panel_health_audit(spark, study, out)
    for name in ("coverage_by_zip", "coverage_by_month"):
        assert_same_rows(store.read(name), sql[name])
    assert_same_rows(store.read("sparse_columns"), health_df.where("sparse"))
    uncovered_pdf = (
        sql["coverage_by_zip"].to_pandas().query("scope == 'all' and no_market_data")
    )
    assert column(store.read("zips_without_market_data"), "zip", "zip") == sorted(
        uncovered_pdf.zip
    )
    n_rows = store.read("source_flags").count()
    summary = store.read_text("health_summary")
    assert n_rows == sql["panel_build"].num_rows
    assert summary.startswith(f"{n_rows:,} rows") and summary.count("%") == 30


def test_health_audit_accepts_external_panel(spark, inputs, out, store):
    path = inputs / "panel.csv"

    def run_audit(csv_text):
        path.write_text(csv_text)
        return coverage.panel_health_audit(spark, inputs, out, panel_path=str(path))

    health_df = run_audit(
        "zip,month,inventory\n" + "501,2024-01-31,1\n" * 3 + "501,2024-02-29,\n" * 2
    )
    assert to_sorted_tuples(health_df) == [("all", "inventory", 5, 2, 0.4, False)]
    assert "2 repeated keys with 3 surplus rows" in store.read_text("health_summary")
    with pytest.raises(DataError, match="unreadable months, for example .*soon"):
        run_audit("zip,month,inventory\n501,soon,1\n")
    with pytest.raises(DataError, match="lacks required columns: month"):
        run_audit("zip,inventory\n501,1\n")


def test_strict_key_audit_error_includes_source_key_and_count(spark, study):
    with pytest.raises(
        DataError, match=r"zip_universe has \d+ duplicate rows for key \(zip\)"
    ):
        duplicate_key_audit(spark, study, strict=True)


def test_approximate_profile_is_within_error_bounds(spark, study, sql):
    feed_pdf = (
        sql.run("FROM market_tracker").to_pandas().fillna({"property_type": "(null)"})
    )
    profile = tracker_profile_approx(spark, study).collect()
    assert len(profile) == 14 * feed_pdf.property_type.nunique()
    for row in profile:
        values = feed_pdf.loc[
            feed_pdf.property_type == row.property_type, row.measure
        ].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        assert row.n == len(values)
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.05, abs=2)
        for q, estimate in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            if row.n:
                ranks = np.array(
                    [np.floor((q - 0.01) * row.n) - 1, np.ceil((q + 0.01) * row.n)]
                )
                low, high = values[ranks.clip(0, row.n - 1).astype(int)]
                assert low <= estimate <= high
            else:
                assert estimate is None


def test_refresh_resumes_from_first_incomplete_stage(spark, out, store, monkeypatch):
    inputs = data_dir("sf0.001")
    impute = screening.impute_panel
    with monkeypatch.context() as patch:
        patch.setattr(
            screening, "impute_panel", lambda panel: impute(panel).union(impute(panel))
        )
        with pytest.raises(DataError, match="stage panel_impute has .* duplicate rows"):
            full_refresh(spark, inputs, out)
    assert [stage for stage in STAGES if store.has(stage)] == list(STAGES)[:4]

    resumed_df = full_refresh(spark, inputs, out)
    versions = [store.version(stage)[-1] for stage in STAGES]
    assert versions == ["1", "1", "1", "1", "2", "1", "1"]
    assert_same_rows(resumed_df, SqlResults(inputs)["full_refresh"])
    full_refresh(spark, inputs, out)
    assert [store.version(stage)[-1] for stage in STAGES] == versions


def test_refresh_detects_new_input_and_handles_empty_stages(spark, small, out):
    full_refresh(spark, small, out)
    write_table(
        small, "market_tracker", [make_feed_row(20, "28001", "2020-04")], "part-1"
    )
    summary = {
        row.stage: tuple(row)[1:] for row in full_refresh(spark, small, out).collect()
    }
    assert summary["panel_build"][:2] == (12, 2)
    assert summary["modeling_set"] == (0, 0, 0, None, None)


def test_stored_stages_are_processed_by_zip_without_shuffle(
    spark, small, out, store, capsys
):
    full_refresh(spark, small, out)
    for stage in ("panel_zip_filter", "panel_impute", "feature_build"):
        getattr(Study(spark, small, store, outdated=[stage]), STAGES[stage]).explain()
    Study(spark, small, store).label_candidates.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 4 and "Exchange" not in plans
    assert not spark.catalog.listTables(pattern="turnpoint*")
