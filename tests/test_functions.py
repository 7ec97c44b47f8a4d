"""Tests for the SQL expression builders against hand-computed values."""

import math
from datetime import date
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import column, months
from turnpoint.functions import aggregates, gaps, parsing, series
from turnpoint.functions.arithmetic import clip, growth
from turnpoint.functions.literals import literal
from turnpoint.functions.periods import Period
from turnpoint.functions.scores import MOST_LIKELY_DIRECTION, direction_name
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive


@pytest.fixture
def evaluate(frame):
    """Provide a function that evaluates an expression for each input value of ``x``."""

    def evaluate_expression(expression, data_type, values):
        return column(
            frame(f"n INT, x {data_type}", enumerate(values)), expression, "n"
        )

    return evaluate_expression


@pytest.fixture
def along(frame):
    """Provide a function that evaluates a window expression of ``x`` over one ZIP's months.

    The input includes a second ZIP to catch leakage across window partitions.
    """

    def evaluate_window(expression, values, dates=None):
        dates = dates or months("2020-01", len(values))
        rows = [("00001", month, value) for month, value in zip(dates, values)]
        rows += [("00002", month, 99.0) for month in dates]
        result_df = derive(
            frame("zip STRING, month DATE, x DOUBLE", rows[::-1]), y=expression
        )
        return column(result_df.where("zip = '00001'"), "y", "month")

    return evaluate_window


def test_normalize_zip_pads_without_truncating_and_nulls_invalid_values(evaluate):
    valid = {" 501 ": "00501", "28000": "28000", "1234567": "1234567", "0": "00000"}
    invalid = [
        None,
        "",
        " ",
        "28000.0",
        "28000-0417",
        "２８０００",
        "\t28000",
        "28000\n",
        "28 000",
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    normalized = parsing.normalize_zip("x")
    assert evaluate(normalized, "STRING", [*valid, *invalid]) == expected
    assert (
        evaluate(parsing.normalize_zip(normalized), "STRING", [*valid, *invalid])
        == expected
    )


def test_extract_zip_returns_first_run_of_five_or_more_digits_at_any_offset(evaluate):
    labels = [
        "Route 12, ZIP 28000-0417",
        "1234567 or 28000",
        "1234",
        None,
        "x" * 50_000 + "27001",
    ]
    actual = evaluate(parsing.extract_zip("x"), "STRING", labels)
    assert actual == ["28000", "1234567", None, None, "27001"]


def test_parse_iso_date_accepts_only_valid_dates(evaluate):
    invalid = [
        "2021-02-29",
        "2021-2-1",
        "2021",
        "2021-01-01T00",
        "0000-01-01",
        "",
        None,
    ]
    actual = evaluate(parsing.parse_iso_date("x"), "STRING", [" 2020-02-29 ", *invalid])
    assert actual == [date(2020, 2, 29), *[None] * len(invalid)]


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    valid = {" 3.5 ": 3.5, "-.5": -0.5, "7.": 7.0, "1e3": 1000.0}
    invalid = [".", "", "NaN", "Infinity", "12d", "0x1p3", "1e999", "n/a", "1,5", None]
    actual = evaluate(parsing.parse_decimal("x"), "STRING", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_non_finite_values_become_null_and_clip_preserves_nulls(evaluate):
    values = [-3.0, 0.5, 3.0, None, math.nan, -math.inf]
    actual = evaluate(clip(parsing.finite_or_null("x"), "0D", "1D"), "DOUBLE", values)
    assert actual == [0.0, 0.5, 1.0, None, None, None]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("a'\"\\${}%_ \né:"), min_size=1),
    st.lists(st.floats(allow_nan=False), min_size=1),
)
def test_literals_round_trip(spark, texts, numbers):
    texts = [*texts, "${env:HOME}"]
    actual = spark.range(1).selectExpr(literal(texts), literal(numbers)).first()
    assert tuple(actual) == (texts, numbers)


def test_growth_is_null_after_null_or_zero(along):
    actual = along(growth("x", series.lag("x", 1)), [1.0, None, 4.0, 0.0, 2.0])
    assert actual == [None, None, None, -1.0, None]


def test_calendar_lag_is_null_when_lagged_month_is_missing(along):
    january, february, _, april = months("2020-01", 4)
    dates = [january, february, april]
    values = [1.0, 2.0, 4.0]
    assert along(series.lag("x", 1), values, dates) == [None, 1.0, 2.0]
    assert along(series.calendar_lag("x", 1), values, dates) == [None, 1.0, None]


def test_window_means_require_minimum_non_null_count(along):
    values = [1.0, None, 3.0, 4.0, 8.0]
    assert along(series.rolling_mean("x", 3), values) == [None, None, None, None, 5.0]
    assert along(series.frame_mean("x", -2, 0, 2), values) == [
        None,
        None,
        2.0,
        3.5,
        5.0,
    ]
    assert along(series.frame_mean("x", 1, 2), values) == [None, 3.5, 6.0, None, None]
    assert along(series.rolling_std("x", 3), values)[-1] == pytest.approx(math.sqrt(7))


def test_longest_gap_covers_leading_trailing_and_interior_gaps(evaluate):
    dates = months("2020-10", 6)
    gap_expr = gaps.longest_gap("x", literal(dates[0]), literal(dates[-1]))
    observed_months = [dates, dates[2:5], dates[1:3], [dates[0], dates[-1]], []]
    assert evaluate(gap_expr, "ARRAY<DATE>", observed_months) == [0, 2, 3, 4, 6]


def test_forward_fill_preserves_leading_nulls(evaluate):
    actual = evaluate(
        gaps.carried_forward("x"),
        "ARRAY<DOUBLE>",
        [[None, 1, None, 4, None], [None], []],
    )
    assert actual == [[None, 1, 1, 4, 4], [None], []]


def test_gap_filling_matches_pandas_for_every_null_pattern(evaluate):
    patterns = [
        list(pattern)
        for pattern in product(*((None, x) for x in (1.0, 7.0, 2.0, -4.0, 9.0, 3.0)))
    ]
    pandas_df = pd.DataFrame(patterns, dtype=float).T
    expected = {
        gaps.carried_forward: pandas_df.ffill(),
        gaps.held: pandas_df.ffill().bfill(),
        gaps.interpolated: pandas_df.interpolate(limit_direction="both"),
    }
    for fill, expected_df in expected.items():
        *actual, empty_result, null_result = evaluate(
            fill("x"), "ARRAY<DOUBLE>", [*patterns, [], None]
        )
        pd.testing.assert_frame_equal(pd.DataFrame(actual, dtype=float).T, expected_df)
        assert (empty_result, null_result) == ([], None)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 4.0, 8.0, None], 1.1376243669576889),
        ([0.1] * 7, 0.0),
        ([1.0, 2.0], None),
    ],
)
def test_skewness_is_bias_corrected(frame, values, expected):
    actual = collect_aggregates(
        frame("x DOUBLE", zip(values)), skew=aggregates.sample_skewness("x")
    )
    assert actual["skew"] == pytest.approx(expected)


def test_classification_metrics_ignore_null_predictions(frame):
    df = frame("y INT, guess INT", [(1, 1), (1, 0), (1, 0), (0, 1), (0, 0), (1, None)])
    metrics = collect_aggregates(
        df,
        accuracy=aggregates.accuracy("y", "guess"),
        precision=aggregates.precision("y", "guess", 1),
        recall=aggregates.recall("y", "guess", 1),
        unseen=aggregates.f1("y", "guess", -1),
        macro=aggregates.macro_f1("y", "guess", (-1, 0, 1)),
    )
    assert list(metrics.values()) == pytest.approx(
        [2 / 5, 1 / 2, 1 / 3, 0, (0 + 0.4 + 0.4) / 3]
    )


def test_most_likely_direction_breaks_ties_by_lowest_class(frame):
    probabilities = [
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0.4, 0.2, 0.4),
        (0.1, 0.2, 0.7),
        (0.1, None, 0.7),
    ]
    df = frame(
        "n INT, prob_down DOUBLE, prob_stable DOUBLE, prob_up DOUBLE",
        [(n, *row) for n, row in enumerate(probabilities)],
    )
    assert column(df, MOST_LIKELY_DIRECTION, "n") == [-1, 0, -1, 1, None]


def test_stable_band_bounds_are_inclusive(evaluate):
    actual = evaluate(direction_name("x"), "DOUBLE", [0.151, 0.15, -0.15, -0.151, None])
    assert actual == ["Heating", "Stable", "Stable", "Cooling", None]


def test_period_bounds_are_inclusive_and_optional(evaluate):
    dates = months("2020-01", 3)
    assert evaluate(Period.parse("2020-02-01:").holds("x"), "DATE", dates) == [
        False,
        True,
        True,
    ]
    assert evaluate(Period.parse(":2020-02").holds("x"), "DATE", dates) == [
        True,
        True,
        False,
    ]
    assert str(Period.of_year(2021)) == "2021-01:2021-12"
