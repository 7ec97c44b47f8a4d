"""Run one corpus job on a folder of tables and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from turnpoint.llm import jobs
from turnpoint.session import build_session
from turnpoint.storage import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result under the job name, alongside any other outputs."""
    parser = argparse.ArgumentParser(
        prog="python -m turnpoint.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument("--output-dir", required=True, help="where to store the result")
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    writes_files = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": args.output_dir} if writes_files else {}
    store = Store(spark, args.output_dir)
    store.write(args.job, job(spark, args.data_dir, **options))
    print(store.location(args.job))


if __name__ == "__main__":
    main()
