"""Shared fixtures, including a single SparkSession and one refreshed study per test dataset."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import pytest

from tests.support import SqlResults, data_dir
from turnpoint.jobs.panel.refresh import full_refresh
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.plans.study import Study
from turnpoint.session import build_session
from turnpoint.storage import Store


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def refreshed(spark, tmp_path_factory):
    """Provide a cached loader that refreshes a dataset and returns its study and SQL results."""

    @cache
    def load_dataset(name: str) -> tuple[Study, SqlResults]:
        dataset_dir = data_dir(name)
        if not Path(dataset_dir).exists():
            pytest.skip(f"there are no '{name}' tables")
        stages_dir = str(tmp_path_factory.mktemp("stages"))
        full_refresh(spark, dataset_dir, stages_dir)
        return Study(spark, dataset_dir, Store(spark, stages_dir)), SqlResults(
            dataset_dir
        )

    return load_dataset


@pytest.fixture(scope="session")
def study(refreshed):
    return refreshed("sf0.01")[0]


@pytest.fixture(scope="session")
def sql(refreshed):
    return refreshed("sf0.01")[1]


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "outputs")


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles use all partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
