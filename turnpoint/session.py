"""Create a Spark session and run independent actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
MAX_TASK_ROWS = 1_000_000

DEFAULT_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen produces for
    # wide tables. This limit disables it for those plans, which is several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates hundreds of classes. These three settings keep them cached across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("turnpoint")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def task_count(spark: SparkSession, n_rows: int, min_task_rows: int) -> int:
    """Return the partition count for a compute-heavy stage.

    Uses all cores once each has enough rows, and adds partitions to stay within ``MAX_TASK_ROWS``.
    """
    parallelism = min(
        math.ceil(n_rows / min_task_rows), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(n_rows / MAX_TASK_ROWS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    A single report or model fit rarely saturates a cluster. The threads only wait for Spark, and
    they inherit the caller's job group, so cancelling the group stops all of them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to every item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
