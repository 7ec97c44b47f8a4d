"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from turnpoint import catalog
from turnpoint.errors import DataError
from turnpoint.functions.periods import Period, parse_month
from turnpoint.ml.folds import Fold
from turnpoint.operators.frames import derive
from turnpoint.plans.study import Study
from turnpoint.session import build_session
from turnpoint.storage import Store

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def _parse_fold(test_year: str) -> Fold:
    return Fold.before(int(test_year))


def _apply_overrides(defaults: Any, text: str) -> Any:
    overrides = dict(pair.split("=") for pair in text.split(","))
    return replace(
        defaults, **{name: json.loads(value) for name, value in overrides.items()}
    )


def _get_model_family(families: Sequence[Any], name: str) -> Any:
    return families[[family.name for family in families].index(name)]


# argparse settings for each job parameter type annotation.
_OPTIONS: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[str]": {"nargs": "+"},
    "date": {"type": parse_month, "metavar": "YYYY-MM"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDThh:mmZ"},
    "Period": {"type": Period.parse, "metavar": "YYYY-MM:YYYY-MM"},
    "Fold": {"type": _parse_fold, "metavar": "TEST_YEAR"},
    "Sequence[Fold]": {"type": _parse_fold, "metavar": "TEST_YEAR", "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    common_parser.add_argument(
        "--output-dir", help="where to store the result, tables and reports"
    )
    common_parser.add_argument(
        "--stages", help="the output folder of earlier jobs, to build on"
    )
    common_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    common_parser.add_argument(
        "--master", help="a Spark master, if spark-submit does not set one"
    )

    parser = argparse.ArgumentParser(
        prog="turnpoint", description="Run one job of the study."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.get_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )
        for param in _get_job_parameters(job):
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=param.default, **_get_argument_options(param)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write its result, or show a preview if no output directory is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("turnpoint").setLevel(logging.INFO)

    spark = build_session(args.master)
    job = catalog.get_jobs()[args.job]
    stages = Store(spark, args.stages) if args.stages else None
    options = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output_dir
    try:
        result_df = job(spark, Study(spark, args.data_dir, stages), **options)
    except DataError as error:
        log.error("%s stopped: %s", args.job, error)
        return 1

    if args.output_dir:
        store = Store(spark, args.output_dir)
        name = f"{args.job}_result"
        _export(store, name, result_df, args.format)
        log.info("the result is in %s", store.location(name))
    else:
        result_df.show(PREVIEW_ROWS)
    return 0


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _get_argument_options(param: inspect.Parameter) -> dict[str, Any]:
    type_name = param.annotation.removesuffix(" | None")
    if type_name in _OPTIONS:
        return _OPTIONS[type_name]
    if type_name == "Sequence[Family]":
        return {
            "type": partial(_get_model_family, param.default),
            "metavar": "FAMILY",
            "nargs": "+",
        }
    return {
        "type": partial(_apply_overrides, param.default),
        "metavar": "NAME=VALUE,...",
    }


def _export(store: Store, name: str, df: DataFrame, file_format: str) -> None:
    if file_format == "parquet":
        store.write(name, df)
    elif file_format == "json":
        store.write_files(name, df.write.json)
    else:
        json_exprs = {
            column: f"to_json({column})" for column, dtype in df.dtypes if "<" in dtype
        }
        store.write_files(
            name, partial(derive(df, **json_exprs).write.csv, header=True, escape='"')
        )
