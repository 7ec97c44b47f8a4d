"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.support import data_dir
from turnpoint import catalog
from turnpoint.cli import build_parser, main
from turnpoint.functions.periods import Period
from turnpoint.ml.families import Boosting, Forest
from turnpoint.ml.folds import Fold


def parse(command):
    return build_parser().parse_args([*command.split(), "--data-dir", "anywhere"])


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and parse(name).job == name for name in catalog.get_jobs()
    )


def test_job_guide_lists_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(
        catalog.get_jobs()
    )


def test_options_are_parsed_into_job_parameter_types():
    assert parse("panel_build --months 2020-01:").months == Period.parse("2020-01:")
    assert parse("binary_model_comparison --families forest").families == [Forest()]
    options = parse(
        "baseline_comparison --folds 2022 2023 --boosting trees=50,subsample=0.5"
    )
    assert options.folds == [Fold.before(2022), Fold.before(2023)]
    assert options.boosting == Boosting(trees=50, subsample=0.5)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_writes_result_in_requested_format(spark, out, store, file_format):
    input_dir = data_dir("sf0.001")
    options = ["--data-dir", input_dir, "--output-dir", out, "--format", file_format]
    assert main(["model_card_summary", *options]) == 0
    output_df = spark.read.load(
        store.location("model_card_summary_result"), file_format, header=True
    )
    assert (
        output_df.count()
        == catalog.get_jobs()["model_card_summary"](spark, input_dir).count()
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_logs_error_and_returns_nonzero_exit_code(inputs, caplog):
    assert main(["zip_universe_load", "--data-dir", str(inputs)]) == 1
    assert "input zip_universe is missing" in caplog.text
