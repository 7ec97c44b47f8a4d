"""Tests that jobs return the same rows as their equivalent SQL queries."""

import pytest

from tests.support import SqlResults, assert_same_rows, data_dir
from turnpoint import catalog
from turnpoint.jobs.labels.definition import modeling_set


@pytest.mark.parametrize(
    "name", ["gap_streak_report", "panel_impute", "walk_forward_folds"]
)
def test_job_matches_sql_when_run_from_raw_tables(spark, refreshed, name):
    study, expected = refreshed("odd")
    assert_same_rows(catalog.get_jobs()[name](spark, study.data_dir), expected[name])


def test_pipeline_without_stored_stages_matches_standalone_sql(spark):
    input_dir = data_dir("sf0.001")
    expected = SqlResults(input_dir).run(catalog.build_standalone_sql("modeling_set"))
    assert expected.num_rows > 0
    assert_same_rows(modeling_set(spark, input_dir), expected)
