"""Tests for the dashboard tables and the reports on published scores."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    months,
    make_score_row,
    to_sorted_tuples,
    write_table,
)
from turnpoint.errors import DataError
from turnpoint.jobs.dashboard import details, overview

EARLIER, LATEST = months("2025-10", 2)


def make_drivers(**phi):
    return [{"feature": feature, "phi": value} for feature, value in phi.items()]


@pytest.fixture
def published(inputs):
    """Write scores for four current ZIPs and one stale ZIP, including a duplicate row."""
    scores = [
        make_score_row(
            "27000",
            LATEST,
            0.9,
            prob_up=0.7,
            prob_down=0.1,
            drivers=make_drivers(a=0.1, b=-0.5),
        ),
        make_score_row("27000", EARLIER, 0.2, drivers=make_drivers(c=9.0)),
        make_score_row(
            "2899900",
            LATEST,
            0.6,
            prob_up=0.1,
            prob_down=0.7,
            drivers=make_drivers(a=0.3, c=0.2),
        ),
        make_score_row("29000", LATEST, 0.6, cluster_name="second", drivers=[]),
        make_score_row("29000", EARLIER, 0.6, drivers=make_drivers(b=-0.2, a=0.2)),
        make_score_row("00501", LATEST, 0.0625),
        make_score_row("26999", EARLIER, 0.99),
        make_score_row("26999", EARLIER, 0.5, model_name="v3"),
    ]
    write_table(inputs, "issued_scores", [*scores, scores[0]])
    model_card = {"card_id": 1, "saved_at": datetime(2026, 1, 1, tzinfo=UTC)}
    write_table(
        inputs, "model_cards", [{**model_card, "payload": '{"winner": "monthly"}'}]
    )
    places = [
        (" 501", "Old Town"),
        ("501", "O'Dell, Upper"),
        ("27000", "Gone"),
        ("27000", None),
    ]
    place_rows = [
        {"line_id": i, "zip": z, "city": c, "state_code": "SC"}
        for i, (z, c) in enumerate(places)
    ]
    write_table(inputs, "zip_places", place_rows)
    return inputs


def test_snapshot_uses_latest_month_of_champion_model(spark, published):
    snapshot_df = overview.zip_snapshot(spark, published)
    assert to_sorted_tuples(
        snapshot_df, "zip", "state", "place", "score_pct", "direction"
    ) == [
        ("00501", "SC", "O'Dell, Upper, SC", 6.2, None),
        ("27000", "NC", "", 90.0, "Heating"),
        ("2899900", "NC", "", 60.0, "Cooling"),
        ("29000", "SC", "", 60.0, None),
    ]
    write_table(published, "model_cards", [])
    assert to_sorted_tuples(
        overview.zip_snapshot(spark, published), "zip", "score_pct"
    ) == [("26999", 50.0)]


def test_kpis_respect_market_filters(spark, published):
    kpis_df = overview.snapshot_kpis(
        spark, published, threshold=0.7, states=["NC"], clusters=["first"]
    )
    assert to_sorted_tuples(
        kpis_df, "state", "cluster_name", "n_zips", "n_high", "median_score"
    ) == [
        (state, cluster, 2, 1, 0.75)
        for state in ("All", "NC")
        for cluster in ("All", "first")
    ]
    assert overview.snapshot_kpis(spark, published, states=[]).isEmpty()


def test_opportunities_use_inclusive_threshold_and_can_be_empty(spark, published):
    def get_opportunities(**kwargs):
        return to_sorted_tuples(
            overview.top_opportunities(spark, published, **kwargs), "position", "zip"
        )

    assert get_opportunities() == [(1, "27000"), (2, "2899900"), (3, "29000")]
    assert get_opportunities(clusters=["second"]) == [(1, "29000")]
    assert get_opportunities(threshold=0.95) == []


def test_explanations_fall_back_to_latest_explained_month_per_zip(spark, published):
    explanations_df = details.local_explanations(spark, published).filter(
        "zip = '29000'"
    )
    assert to_sorted_tuples(
        explanations_df, "month", "position", "feature", "raises_score"
    ) == [
        (EARLIER, 1, "a", True),
        (EARLIER, 2, "b", False),
    ]


def test_feature_ranking_deduplicates_scores(spark, published):
    ranking = to_sorted_tuples(
        details.global_driver_ranking(spark, published, count=2),
        "position",
        "feature",
        "n_rows",
    )
    assert ranking == [(1, "c", 2), (2, "b", 2)]


def test_selected_zips_are_compared_on_shared_features(spark, published, out, store):
    comparison_df = details.zip_head_to_head(
        spark, published, out, zips=["29000", "27000", "2899900"]
    )
    assert to_sorted_tuples(
        comparison_df, "position", "explained", "top_features", "top_phi"
    ) == [
        (1, True, ["b", "a", "c"], [-0.5, 0.1, None]),
        (2, True, ["b", "a", "c"], [None, 0.3, 0.2]),
        (3, False, ["b", "a", "c"], None),
    ]
    assert store.read("compared_score_histories").count() == 5
    unexplained_df = details.zip_head_to_head(spark, published, zips=["29000", "00501"])
    assert to_sorted_tuples(unexplained_df, "top_features") == [(None,), (None,)]


def test_comparison_requires_two_to_four_scored_zips(spark, published):
    with pytest.raises(ValueError, match="2 to 4"):
        details.zip_head_to_head(spark, published, zips=["27000", "27000"])
    with pytest.raises(DataError, match="no current score for 26999"):
        details.zip_head_to_head(spark, published, zips=["27000", "26999"])


def test_map_layer_writes_geojson_and_reports_missing_geometries(
    spark, study, sql, out, store
):
    layer_df = overview.map_layer(spark, study, out)
    part_files = Path(store.location("map_features")).glob("part-*")
    features = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    geometries = {
        row["zip"]: json.loads(row["geometry"])
        for row in sql["boundary_load"].to_pylist()
    }
    expected = {
        zip_code: geometries[zip_code]
        for (zip_code,) in to_sorted_tuples(layer_df.filter("has_shape"), "zip")
    }
    actual = {
        feature["properties"]["ZCTA5CE20"]: feature["geometry"] for feature in features
    }
    assert actual == expected
    assert to_sorted_tuples(
        store.read("zips_without_shape"), "zip"
    ) == to_sorted_tuples(layer_df.filter("NOT has_shape"), "zip")


def test_movers_are_ranked_within_selected_markets(spark, published):
    def get_movers(**kwargs):
        return to_sorted_tuples(
            overview.top_movers(spark, published, **kwargs), "side", "position", "zip"
        )

    assert get_movers(count=1) == [("cooling", 1, "2899900"), ("heating", 1, "27000")]
    tied_rows = [
        make_score_row(zip_code, LATEST, 0.5, prob_up=0.3, prob_down=0.1)
        for zip_code in ("29002", "29001")
    ]
    write_table(published, "issued_scores", tied_rows, "part-1")
    assert get_movers(count=1, states=["SC"]) == [
        ("cooling", 1, "29001"),
        ("heating", 1, "29001"),
    ]
    assert get_movers(clusters=["second"]) == []


def test_signal_page_ranks_each_filter_combination_independently(
    spark, published, out, store
):
    geometry = {"type": "Polygon", "coordinates": [[[0, 0], [1, 1]]]}
    features = [
        {"properties": {"ZCTA5CE20": zip_code}, "geometry": geometry}
        for zip_code in ("27000", "29000")
    ]
    boundary_row = {"file_id": 1, "payload": json.dumps({"features": features})}
    write_table(published, "boundary_files", [boundary_row])
    columns = (
        "state_choice",
        "cluster_choice",
        "opportunity_position",
        "heating_position",
    )

    page_df = overview.signal_page_publish(spark, published, out)
    assert page_df.count() == 16 and to_sorted_tuples(
        page_df.filter("zip = '29000'"), *columns
    ) == [
        ("All", "All", 3, None),
        ("All", "second", 1, None),
        ("SC", "All", 1, None),
        ("SC", "second", 1, None),
    ]
    page_df = overview.signal_page_publish(
        spark, published, out, threshold=0.7, states=["NC", "VA"]
    )
    assert to_sorted_tuples(
        page_df, "zip", "has_shape", *columns, "cooling_position"
    ) == [
        ("27000", True, "NC, VA", "All", 1, 1, 2),
        ("2899900", False, "NC, VA", "All", None, 2, 1),
    ]
    (line,) = spark.read.text(store.location("map_features")).collect()
    assert json.loads(line.value)["properties"]["zip"] == "27000"


def test_explanations_support_any_zip_and_month(spark, published, out, store, caplog):
    (published / "home_values.csv").write_text("region_name,m2020_01_31\n27000,200\n")
    write_table(published, "market_tracker", [])
    write_table(published, "zip_segments", [])
    columns = (
        "zip",
        "month",
        "cluster_name",
        "features",
        "phi",
        "phi_total",
        "is_default",
    )

    pages_df = details.zip_deep_dive(
        spark, published, out, zips=["29000", "00501", "26999"]
    )
    assert to_sorted_tuples(pages_df, *columns) == [
        ("00501", LATEST, "first", None, None, None, False),
        ("29000", EARLIER, "second", ["a", "b"], [0.2, -0.2], 0, True),
        ("29000", LATEST, "second", None, None, None, False),
    ]
    assert to_sorted_tuples(store.read("zips_without_explanation")) == [
        ("00501",),
        ("26999",),
    ]
    assert "2 of the chosen ZIPs have no explanation" in caplog.text
    pages_df = details.zip_deep_dive(spark, published, month=EARLIER, states=["NC"])
    assert to_sorted_tuples(pages_df, *columns) == [
        ("27000", EARLIER, "first", ["c"], [9], 9, False)
    ]
    explanations_df = details.local_explanations(
        spark, published, zips=["27000"], month=EARLIER
    )
    assert to_sorted_tuples(explanations_df, "feature", "phi") == [("c", 9)]


def test_selected_zip_is_compared_with_unfiltered_segment(spark, study, out, store):
    zip_code = study.snapshot.join(study.segments, "zip").first().zip
    details.zip_deep_dive(spark, study, out, zips=[zip_code])
    expected_df = details.zip_vs_segment_history(spark, study).filter(
        f"zip = '{zip_code}'"
    )
    assert not expected_df.isEmpty()
    assert_same_rows(store.read("chosen_zip_histories"), expected_df)
    assert_same_rows(
        details.zip_vs_segment_history(spark, study, zips=[zip_code]), expected_df
    )
