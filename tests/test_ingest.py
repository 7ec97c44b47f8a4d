"""Tests for raw input ingestion and cleaning, using synthetic malformed payloads and values."""

import json
import math
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tests.support import data_dir, make_feed_row, to_sorted_tuples, write_table
from turnpoint.errors import DataError
from turnpoint.jobs.ingest import annual, feeds, lookups
from turnpoint.jobs.quality.inputs import tracker_reject_report
from turnpoint.sources.tracker import count_line_outcomes

JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)
MARCH = date(2020, 3, 31)
EARLY = datetime(2020, 3, 1, tzinfo=UTC)
LATE = datetime(2020, 9, 1, tzinfo=UTC)


@pytest.fixture
def area(inputs):
    write_table(
        inputs, "zip_universe", [{"region_name": "28000"}, {"region_name": " 501"}]
    )
    return inputs


def make_api_response(
    response_id, payload, dataset="households", year=2020, status=200
):
    return {
        "response_id": response_id,
        "dataset": dataset,
        "survey_year": year,
        "http_status": status,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
    }


def make_feature_collection(*features):
    geojson_features = [
        {"type": "Feature", "properties": p, "geometry": g} for p, g in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, indent=1
    )


def test_zip_universe_accepts_either_zip_column_name(spark, inputs):
    (inputs / "zip_universe.csv").write_text("ZIP\n501\n00501\n28000.0\n1234567\n")
    assert to_sorted_tuples(lookups.zip_universe_load(spark, inputs)) == [
        ("00501", 2),
        ("1234567", 1),
    ]
    (inputs / "zip_universe.csv").write_text("postcode\n501\n")
    with pytest.raises(
        DataError, match="zip_universe lacks required columns: region_name"
    ):
        lookups.zip_universe_load(spark, inputs)


def test_tracker_reads_tsv_input(spark, area, out, store):
    (area / "market_tracker.tsv").write_text(
        "PERIOD_BEGIN\tREGION_TYPE\t REGION \tINVENTORY\n"
        '2020-01-01\tZip Code\t"Zip Code: 28000"\t12\n'
        "2020-13-01\tZIP\t00501\tNA\n"
        "2020-01-01\tzip code\t99999\t1\n"
        "2020-01-01\tzip code\tpending\t1\n"
        "2020-01-01\tcounty\t28000\t1\n"
    )
    valid_df = feeds.tracker_prepare(spark, area, out)
    assert to_sorted_tuples(
        valid_df, "zip", "period_begin", "inventory", "homes_sold"
    ) == [
        ("00501", None, None, None),
        ("28000", date(2020, 1, 1), 12.0, None),
    ]
    assert list(store.read_report("tracker_filter_counts").values()) == [5, 4, 3, 2]
    assert store.read("tracker_column_profile").count() == len(valid_df.columns)
    assert not store.has("tracker_unmatched_lines")


def test_tracker_without_matches_writes_empty_table_and_unmatched_sample(
    spark, area, out, store
):
    write_table(
        area,
        "market_tracker",
        [make_feed_row(n, "99999", "2020-01") for n in range(250)],
    )
    assert feeds.tracker_prepare(spark, area, out).isEmpty()
    assert store.read("tracker_lines").isEmpty()
    assert store.read("tracker_unmatched_lines").count() == 200


def test_tracker_raises_on_missing_input_or_key_columns(spark, area):
    with pytest.raises(DataError, match="input market_tracker is missing"):
        feeds.tracker_prepare(spark, area)
    spark.sql("SELECT 'zip' AS region_type").write.parquet(
        str(area / "market_tracker.parquet")
    )
    with pytest.raises(DataError, match="region_label"):
        feeds.tracker_prepare(spark, area)


def test_market_deduplication_keeps_entire_latest_record(spark, inputs):
    feed_rows = [
        make_feed_row(9, "28000", "2020-01", inventory=1.0, homes_sold=1.0),
        make_feed_row(
            8, "28000", "2020-01", inventory=2.0, homes_sold=2.0, last_updated=EARLY
        ),
        make_feed_row(
            1, "28000", "2020-01", inventory=3.0, homes_sold=3.0, last_updated=LATE
        ),
        make_feed_row(
            2, "28000", "2020-01", inventory=4.0, homes_sold=math.inf, last_updated=LATE
        ),
        make_feed_row(
            3, "28000", "2020-02", inventory=5.0, property_type="All Residential "
        ),
        make_feed_row(
            4, "28000", "2020-02", inventory=6.0, property_type="Builder's Flat"
        ),
    ]
    write_table(inputs, "market_tracker", feed_rows * 2)
    columns = ("month", "inventory", "homes_sold")
    assert to_sorted_tuples(feeds.market_monthly(spark, inputs), *columns) == [
        (JANUARY, 4.0, None)
    ]
    flats_df = feeds.market_monthly(spark, inputs, property_type="Builder's Flat")
    assert to_sorted_tuples(flats_df, *columns) == [(FEBRUARY, 6.0, None)]


def test_price_index_detects_month_columns_by_name(spark, inputs):
    (inputs / "home_values.csv").write_text(
        "RegionID,RegionName,2020-02-29,m2020_01_15\n1,501,7,7\n2,00501,,0\n3,junk,1,1\n"
    )
    (inputs / "rent_index.csv").write_text(
        "region_id,region_name,m2020_02_29,m2020_03_31\n2,501,NaN,9\n4,28000,8,Infinity\n"
    )
    assert to_sorted_tuples(feeds.price_index_long(spark, inputs)) == [
        ("00501", JANUARY, 0.0, None),
        ("00501", FEBRUARY, None, None),
        ("00501", MARCH, None, 9.0),
        ("28000", FEBRUARY, None, 8.0),
        ("28000", MARCH, None, None),
    ]
    (inputs / "rent_index.csv").write_text("region_id,region_name\n2,501\n")
    with pytest.raises(DataError, match="rent_index has no month columns"):
        feeds.price_index_long(spark, inputs)


def test_mortgage_rates_require_date_and_allow_missing_rates(spark, inputs):
    rates_path = inputs / "mortgage_rates.csv"
    rates_path.write_text(
        "DATE,pmms30\n2020-01-02,3\n2020-01-02, 4 \n2020-01-09,.\nsee note,9\n"
    )
    assert to_sorted_tuples(feeds.mortgage_monthly(spark, inputs)) == [
        (JANUARY, 3, 3.5, None, None, None)
    ]
    rates_path.write_text("pmms30\n3\n")
    with pytest.raises(DataError, match="week_date"):
        feeds.mortgage_monthly(spark, inputs)


def test_failed_census_pages_are_reported_without_failing_the_job(
    spark, inputs, out, store
):
    valid_payload = [
        ["zcta", "B19013_001E"],
        ["501", "10"],
        ["00501", "11"],
        ["junk", "12"],
    ]
    pages = [
        make_api_response(1, valid_payload),
        make_api_response(2, [["zcta"]], year=2019),
        make_api_response(3, valid_payload, status=500),
        make_api_response(4, None),
        make_api_response(5, json.dumps(valid_payload)[:-1]),
        make_api_response(6, json.dumps(valid_payload) + " and more"),
        make_api_response(7, '[["zcta"], 5]'),
        make_api_response(8, valid_payload, dataset="business"),
        make_api_response(9, []),
    ]
    write_table(inputs, "census_pages", pages)
    assert to_sorted_tuples(annual.census_landing(spark, inputs, out)) == [
        ("business", 2020, 1, 1, 0, 0, False),
        ("households", 2019, 1, 0, 0, 0, True),
        ("households", 2020, 7, 6, 3, 1, True),
    ]
    assert dict(
        to_sorted_tuples(store.read("census_failed_pages"), "response_id", "failure")
    ) == {
        3: "http_error",
        4: "no_payload",
        **dict.fromkeys([5, 6, 7], "unreadable"),
        **dict.fromkeys([8, 9], "no_zip_column"),
    }


def test_census_reload_overwrites_only_loaded_years(spark, inputs, out, store):
    def make_income_payload(amount):
        return [["zcta", "B19013_001E"], ["28000", amount]]

    write_table(
        inputs,
        "census_pages",
        [
            make_api_response(1, make_income_payload("1"), year=2019),
            make_api_response(2, make_income_payload("2")),
        ],
    )
    annual.census_landing(spark, inputs, out)
    write_table(
        inputs,
        "census_pages",
        [
            make_api_response(3, make_income_payload("3")),
            make_api_response(4, None, year=2019),
        ],
    )
    report_df = annual.census_landing(spark, inputs, out)
    records_df = store.read("census_households_records")
    assert to_sorted_tuples(records_df, "survey_year", "B19013_001E") == [
        (2019, 1.0),
        (2020, 3.0),
    ]
    assert to_sorted_tuples(report_df, "survey_year", "n_zips") == [
        (2019, 0),
        (2020, 1),
    ]


def test_census_reload_without_records_clears_the_year(spark, inputs, out, store):
    header = ["zcta", "B19013_001E"]
    write_table(
        inputs, "census_pages", [make_api_response(1, [header, ["28000", "1"]])]
    )
    annual.census_landing(spark, inputs, out)
    write_table(inputs, "census_pages", [make_api_response(2, [header])])
    assert to_sorted_tuples(
        annual.census_landing(spark, inputs, out), "n_records", "loaded"
    ) == [(0, True)]
    assert store.read("census_households_records").isEmpty()


def test_households_reload_drops_years_with_no_zips_in_universe(
    spark, area, out, store
):
    pages = [
        make_api_response(1, [["zcta"], ["28000"]]),
        make_api_response(2, [["zcta"], ["501"]], year=2021),
    ]
    write_table(area, "census_pages", pages)
    annual.census_households_load(spark, area, out)
    write_table(area, "zip_universe", [{"region_name": "28000"}])
    annual.census_households_load(spark, area, out)
    assert to_sorted_tuples(store.read("census_households_by_year"), "zip", "year") == [
        ("28000", 2020)
    ]


def test_business_metrics_match_hand_computed_values(spark, area):
    header = ["PAYANN", "zip code", "EMP", "ESTAB"]
    pages = [
        make_api_response(
            1, [["zip", "PAYQTR1"], ["28000", "9"], ["99999", "1"]], "business"
        ),
        make_api_response(
            2, [header, ["1", "28000", "1", "1"], ["90", "28000", "4", "D"]], "business"
        ),
        make_api_response(3, [header, ["5", "501", "0", "2"]], "business"),
        make_api_response(4, [header, ["5", "501", "1", "2"]], "business", year=2017),
        make_api_response(5, [["zip", "PAYQTR1"], ["501", "7"]], "business", year=2022),
    ]
    write_table(area, "census_pages", pages)
    assert to_sorted_tuples(annual.census_business_load(spark, area)) == [
        ("00501", 2020, 2.0, 0.0, 5.0, None, None),
        ("00501", 2022, None, None, None, 7.0, None),
        ("28000", 2020, None, 4.0, 90.0, None, 22.5),
    ]


def test_reject_report_assigns_first_matching_outcome_to_each_row(spark, area):
    feed_rows = [
        *[make_feed_row(1, "28000", "2020-01")] * 2,
        make_feed_row(2, "00501", "2020-01"),
        make_feed_row(3, "99999 or 28000", "2020-01"),
        make_feed_row(4, "501", "2020-01"),
        make_feed_row(5, "none", "2020-01", region_type="county"),
        make_feed_row(6, "28000", "2020-01", region_type=None),
        make_feed_row(7, "28000", "2020-01", region_type=" ZIP"),
    ]
    write_table(area, "market_tracker", feed_rows)
    assert to_sorted_tuples(tracker_reject_report(spark, area)) == [
        (" ZIP", "kept", 1, 0.125, 1),
        ("(null)", "not_zip_type", 1, 0.125, 1),
        ("county", "not_zip_type", 1, 0.125, 0),
        ("zip code", "kept", 3, 0.375, 2),
        ("zip code", "no_zip", 1, 0.125, 0),
        ("zip code", "outside_universe", 1, 0.125, 1),
    ]


def test_households_deduplication_keeps_last_record_of_latest_response(
    spark, area, out, store
):
    header = ["B25003_003E", "zip code tabulation area", "B19013_001E", "B25003_002E"]
    pages = [
        make_api_response(
            1, [["zcta", "B25064_001E"], ["28000", "900"], ["99999", "1"]]
        ),
        make_api_response(
            2, [header, ["1", "28000", "5", "1"], ["1", "28000", "-666666666", "3"]]
        ),
        make_api_response(3, [header, ["0", "501", "7", "0"]]),
        make_api_response(4, [header, ["1", "501"]], year=2021),
        make_api_response(5, [header, ["1", "501", "1", "1"]], year=2012),
        make_api_response(6, [["NAME"], ["nowhere"]]),
    ]
    write_table(area, "census_pages", pages)
    assert to_sorted_tuples(annual.census_households_load(spark, area, out)) == [
        ("00501", 2020, 7.0, None, None, None),
        ("00501", 2021, None, None, None, None),
        ("28000", 2020, None, None, None, 0.75),
    ]
    assert store.read("census_households_by_year").filter("year = 2021").count() == 1
    assert to_sorted_tuples(
        store.read("census_households_pages_without_zip"), "response_id"
    ) == [(6,)]
    missing_by_year = dict(
        to_sorted_tuples(store.read("census_missing_zips"), "year", "missing_zips")
    )
    assert missing_by_year == {**dict.fromkeys(range(2013, 2023), 2), 2020: 0, 2021: 1}


def test_tax_totals_aggregate_each_file_according_to_its_layout(spark, inputs):
    empty_df = annual.tax_totals(spark, inputs)
    assert empty_df.isEmpty()
    tax_dir = inputs / "tax_returns"
    tax_dir.mkdir()
    (tax_dir / "soi_2017.csv").write_text("N1,zipcode\n4,501\n4,501\n1,Total\n")
    (tax_dir / "soi_2018.csv").write_text(
        "zipcode,agi_stub,N1\n501,1,2\n501,2,3\n0,,1\n"
    )
    (tax_dir / "soi_2019.csv").write_text(
        "zipcode,agi_stub,N1\n501,0,9\n501,1,2\n28000,1,2\n"
    )
    (tax_dir / "soi_2019_draft.csv").write_text("zipcode,agi_stub,N1\n501,0,100\n")
    totals_df = annual.tax_totals(spark, inputs)
    assert totals_df.dtypes == empty_df.dtypes
    assert to_sorted_tuples(
        totals_df, "zip", "year", "tax_returns_filed", "adjusted_gross_income"
    ) == [
        ("00000", 2018, 1.0, 0.0),
        ("00501", 2017, 8.0, None),
        ("00501", 2018, 5.0, 0.0),
        ("00501", 2019, 9.0, None),
    ]


def test_boundary_load_keeps_latest_boundary_and_preserves_geometry(
    spark, inputs, out, store
):
    ring = [[0, 0], [-1.5, 0], [1e-7, 1], [0, 0]]
    polygon = {"type": "Polygon", "coordinates": [ring]}
    multipolygon = {
        "bbox": [-1.5, 0, 0, 1],
        "type": "MultiPolygon",
        "coordinates": [[ring, ring], [ring]],
    }
    point = {"type": "Point", "coordinates": [0, 0]}
    zip_props = {"ZCTA5CE20": "501"}
    payloads = [
        make_feature_collection(
            (zip_props, polygon), ({"STATEFP": "91", "NAME": "North"}, polygon)
        ),
        make_feature_collection(
            (zip_props, polygon),
            (zip_props, multipolygon),
            (zip_props, None),
            (zip_props, point),
        ),
        make_feature_collection((zip_props, polygon))[:-3],
        None,
    ]
    write_table(
        inputs,
        "boundary_files",
        [{"file_id": n, "payload": p} for n, p in enumerate(payloads)],
    )
    ((*metadata, geometry),) = to_sorted_tuples(
        lookups.boundary_load(spark, inputs, out)
    )
    assert metadata == ["00501", 1, "MultiPolygon", 12]
    assert json.loads(geometry) == multipolygon
    assert to_sorted_tuples(store.read("unreadable_boundary_files")) == [(2,), (3,)]
    assert to_sorted_tuples(
        lookups.state_outlines(spark, inputs), "state_name", "n_points"
    ) == [("North", 4)]


def test_latest_parseable_model_card_is_marked_current(spark, inputs):
    payloads = [
        '{"winner": "monthly", "monthly": {"auc": 0.5}}',
        "{}",
        '{"winner": "v3"',
        "[{}]",
        '{"winner":"v3"},"x":1',
        '{"winner":"v3"},"seal":0} and more',
        None,
    ]
    cards = [
        {"card_id": n, "saved_at": LATE, "payload": p} for n, p in enumerate(payloads)
    ]
    write_table(
        inputs,
        "model_cards",
        [*cards, {"card_id": 9, "saved_at": EARLY, "payload": "{}"}],
    )
    summary_df = lookups.model_card_summary(spark, inputs)
    assert to_sorted_tuples(
        summary_df, "card_id", "winner", "delta_auc", "is_current"
    ) == [
        (0, "monthly", None, False),
        (1, "v3", None, True),
        (9, "v3", None, False),
    ]


def test_table_samples_preserve_source_rows_and_are_overwritten_on_rerun(
    spark, out, store
):
    input_dir = data_dir("sf0.001")
    for name, n_rows, n_columns in lookups.table_samples(
        spark, input_dir, out
    ).collect():
        source_df = spark.read.parquet(f"{input_dir}/{name}.parquet")
        sample_df = store.read(name)
        assert (n_rows, n_columns) == (
            min(50, source_df.count()),
            len(source_df.columns),
        )
        assert Counter(map(repr, sample_df.collect())) <= Counter(
            map(repr, source_df.collect())
        )
    lookups.table_samples(spark, input_dir, out, rows=3)
    assert store.read("issued_scores").count() == 3


def test_zip_region_type_matches_case_insensitively_without_lowercasing(frame, capsys):
    zip_types = ["zip code", "ZIP Code", "by\nzIp"]
    other_types = ["county", "z ip", "ZİP", "zıp", "", None]
    feed_rows = [
        (region_type, "Zip Code: 28000") for region_type in zip_types + other_types
    ]
    feed_df = frame("region_type STRING, region_label STRING", feed_rows)
    outcomes_df = count_line_outcomes(feed_df, frame("zip STRING", [("28000",)]))
    actual = {row.region_type: row.outcome for row in outcomes_df.collect()}
    assert actual == dict.fromkeys(zip_types, "kept") | dict.fromkeys(
        other_types, "not_zip_type"
    )
    outcomes_df.explain(extended=True)
    assert "lower(" not in capsys.readouterr().out
