"""Tests that writes are atomic and scratch data stays in the shared checkpoint directory."""

from pathlib import Path

import pytest

from tests.support import to_sorted_tuples
from turnpoint.errors import DataError
from turnpoint.operators.checks import require_empty
from turnpoint.plans.study import Study
from turnpoint.storage import materialize
from turnpoint.storage.scratch import get_checkpoint_root


def test_table_can_be_overwritten_from_its_own_rows(spark, store):
    original_df = store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").selectExpr("id * 2 AS id"))
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (2,), (4,)]
    assert to_sorted_tuples(original_df) == [(0,), (1,), (2,)]


def test_failed_validation_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(1))
    with pytest.raises(DataError, match="too large"):
        store.write(
            "numbers", spark.range(9), check=lambda df: require_empty(df, "too large")
        )
    assert store.read("numbers").count() == 1
    assert store.write("numbers", spark.range(2)).count() == 2


def test_uncommitted_write_is_not_visible(spark, store, out):
    spark.range(3).write.parquet(f"{out}/numbers/v000001")
    assert not store.has("numbers")
    with pytest.raises(DataError, match="no finished numbers"):
        store.read("numbers")


def test_overwrites_only_partitions_present_in_input(frame, store):
    schema = "kind STRING, value INT"
    store.write_partitions("parts", frame(schema, []), "kind")
    assert store.read("parts").isEmpty()
    store.write_partitions(
        "parts", frame(schema, [("007", 1), ("a/b [c]", 2), (None, 3)]), "kind"
    )
    store.write_partitions("parts", frame(schema, [("007", 4)]), "kind")
    store.write_partitions("parts", frame(schema, [("007", 5), ("new", 6)]), "kind")
    assert to_sorted_tuples(store.read("parts")) == [
        (None, 3),
        ("007", 5),
        ("a/b [c]", 2),
        ("new", 6),
    ]
    assert [Path(path).name for path in store.superseded("parts")] == [
        "v000001",
        "v000003",
    ]
    with pytest.raises(DataError, match="not partitioned by value"):
        store.write_partitions("parts", frame(schema, []), "value")


def test_overwrites_specified_partitions_even_without_new_rows(frame, store):
    schema = "year INT, value INT"
    store.write_partitions("parts", frame(schema, [(1, 1), (2, 2), (3, 3)]), "year")
    store.write_partitions("parts", frame(schema, [(1, 4)]), "year", replacing=[1, 2])
    assert to_sorted_tuples(store.read("parts")) == [(1, 4), (3, 3)]
    store.write_partitions("parts", frame(schema, [(5, 5)]), "year", replacing=None)
    assert to_sorted_tuples(store.read("parts")) == [(5, 5)]
    store.report("summary", {})
    assert store.tables() == {"parts": ["year", "value"]}


def test_reports_are_fully_overwritten(store):
    store.report("summary", {"rows": 1, "place": "Höhe"})
    store.report("summary", {"rows": 2})
    assert store.read_report("summary") == {"rows": 2}


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(5)).inputFiles()
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file:")
    assert files and all(checkpoint_root in path for path in files)


def test_study_does_not_modify_session_config(spark, configure):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    configure(config_key, "12345")
    spark.conf.unset(config_key)
    original_config = spark.conf.getAll
    Study(spark, "unused")
    assert spark.conf.getAll == original_config
