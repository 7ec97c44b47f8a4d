"""Tests that streaming jobs match batch results despite out-of-order data and mid-run failures."""

from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SqlResults,
    assert_same_rows,
    data_dir,
    make_feed_row,
    months,
    make_score_row,
    to_sorted_tuples,
    write_table,
)
from turnpoint import catalog
from turnpoint.jobs.features.derivation import model_features
from turnpoint.operators.joins import lookup_join
from turnpoint.storage import Store
from turnpoint.streaming.features import (
    FEATURE_TABLE,
    LINE_TABLE,
    incremental_feature_refresh,
)
from turnpoint.streaming.sinks import run_available_now, upsert

STREAMS = {
    "stream_market_upsert": "market_tracker",
    "stream_feed_monitor": "market_tracker",
    "stream_latest_scores": "issued_scores",
}


@pytest.fixture(scope="module")
def expected():
    return SqlResults(data_dir("sf0.001"))


@contextmanager
def stop_after_writing(monkeypatch, version_ending):
    """Inject a failure after a write commits but before the job checkpoints its progress."""
    publish = Store._publish

    def publish_then_fail(store, version, **marker):
        publish(store, version, **marker)
        if version.endswith(version_ending):
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_publish", publish_then_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.mark.parametrize(("name", "table"), STREAMS.items())
def test_stream_resumes_with_out_of_order_and_duplicate_rows(
    spark, inputs, out, expected, monkeypatch, configure, name, table
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    source_dir = data_dir("sf0.001")
    job = catalog.get_jobs()[name]
    pq.write_table(
        pq.read_table(f"{source_dir}/zip_universe.parquet"),
        inputs / "zip_universe.parquet",
    )
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    landing_dir = inputs / f"{table}.parquet"
    first, second, third = np.array_split(
        np.random.default_rng(2).permutation(rows.num_rows), 3
    )
    landing_dir.mkdir()
    pq.write_table(rows.take(first), landing_dir / "1.parquet")
    pq.write_table(rows.take(second), landing_dir / "2.parquet")
    with stop_after_writing(monkeypatch, "v000002"):
        job(spark, inputs, out, files_per_batch=1)

    pq.write_table(rows.take(np.r_[third, first[::2]]), landing_dir / "3.parquet")
    assert_same_rows(job(spark, inputs, out), expected[name])
    assert_same_rows(job(spark, inputs, out), expected[name])


def test_upsert_keeps_newer_rows_and_untouched_partitions(frame, store):
    schema = "key STRING, part INT, at INT"
    upsert(
        store,
        "table",
        frame(schema, [("a", 1, 5), ("b", 1, 5), ("c", 2, 5)]),
        ["key"],
        "part",
        ["at"],
    )
    upsert(
        store,
        "table",
        frame(schema, [("a", 1, 4), ("b", 1, 6)]),
        ["key"],
        "part",
        ["at"],
    )
    assert to_sorted_tuples(store.read("table"), "key", "at") == [
        ("a", 5),
        ("b", 6),
        ("c", 5),
    ]
    assert any("v000001/part=2" in path for path in store.read("table").inputFiles())


def test_stream_joins_lookup_too_large_to_broadcast(spark, inputs, store):
    spark.range(100).selectExpr("id % 4 AS key").write.parquet(str(inputs / "facts"))
    facts_df = spark.readStream.schema("key BIGINT").parquet(str(inputs / "facts"))
    joined_df = lookup_join(
        facts_df, spark.range(2).toDF("key"), "key", "left_semi", max_broadcast_bytes=0
    )
    stored_df = run_available_now(
        store, "joined", joined_df, lambda batch_df: store.write("joined", batch_df)
    )
    assert to_sorted_tuples(stored_df) == [(0,)] * 25 + [(1,)] * 25


@pytest.mark.parametrize("last_written", [LINE_TABLE, FEATURE_TABLE])
def test_rerun_completes_interrupted_feature_merge(
    spark, out, expected, monkeypatch, last_written
):
    with stop_after_writing(monkeypatch, f"{last_written}/v000002"):
        incremental_feature_refresh(spark, data_dir("sf0.001"), out)
    rerun_df = incremental_feature_refresh(spark, data_dir("sf0.001"), out)
    assert_same_rows(rerun_df, expected["incremental_feature_refresh"])


def test_feature_refresh_handles_undated_and_late_rows_and_revised_home_values(
    spark, inputs, out, store
):
    def ingest_batch(batch_id, home_values, *feed_rows):
        header = "region_name,m2025_01_31,m2025_02_28,m2025_03_31\n"
        (inputs / "home_values.csv").write_text(header + home_values)
        write_table(inputs, "market_tracker", feed_rows, f"part-{batch_id}")
        stored_df = incremental_feature_refresh(spark, inputs, out)
        assert_same_rows(stored_df.drop("status"), model_features(spark, inputs))
        value_exprs = ("inventory", "int(home_value_mom_pct)", "status")
        return to_sorted_tuples(stored_df, "zip", "month(month)", *value_exprs)

    def make_row(row_id, zip_code, month, inventory, updated_month=None):
        updated_at = updated_month and datetime(2025, updated_month, 1, tzinfo=UTC)
        return make_feed_row(
            row_id,
            zip_code,
            f"2025-{month:02}",
            inventory=inventory,
            last_updated=updated_at,
        )

    other_zip_csv = "28001,1,1,1\n"
    initial_rows = [
        make_row(1, "28000", 1, 1.0, 2),
        make_row(2, "28000", 2, 2.0, 8),
        make_row(3, "28001", 1, 7.0),
    ]
    assert ingest_batch(1, "28000,100,125,125\n" + other_zip_csv, *initial_rows) == [
        ("28000", 1, 1, None, "carried"),
        ("28000", 2, 2, 25, "inserted"),
        ("28001", 1, 7, None, "carried"),
    ]
    late_rows = [
        make_row(4, "28000", 3, 3.0),
        make_row(5, "28000", 1, 9.0, 6),
        make_row(6, "28000", 2, 0.0, 3),
    ]
    assert ingest_batch(2, "28000,100,150,150\n" + other_zip_csv, *late_rows)[:3] == [
        ("28000", 1, 9, None, "restated"),
        ("28000", 2, 2, 50, "inserted"),
        ("28000", 3, 3, 0, "inserted"),
    ]
    assert [row[3] for row in ingest_batch(3, "28000,100,150,300\n")] == [None, 50, 100]
    version = store.version(FEATURE_TABLE)
    incremental_feature_refresh(spark, inputs, out)
    assert store.version(FEATURE_TABLE) == version


@pytest.mark.parametrize(("name", "table"), STREAMS.items())
def test_single_row_batch_rewrites_one_partition_per_table(
    spark, inputs, out, name, table
):
    def make_row(zip_offset, month):
        feed_row = make_feed_row(
            zip_offset * 100 + month.month, f"{28000 + zip_offset}", f"{month:%Y-%m}"
        )
        return (
            feed_row
            if table == "market_tracker"
            else make_score_row(f"{28000 + zip_offset}", month, 0.5)
        )

    write_table(
        inputs, "zip_universe", [{"region_name": f"{28000 + i}"} for i in range(41)]
    )
    write_table(
        inputs,
        table,
        [make_row(i, month) for i in range(40) for month in months("2020-07", 9)],
    )
    catalog.get_jobs()[name](spark, inputs, out)
    write_table(inputs, table, [make_row(40, *months("2020-08", 1))], "part-1")
    catalog.get_jobs()[name](spark, inputs, out)
    partition_counts = [
        len(list(version.glob("*=*"))) for version in Path(out).glob("*/v000002")
    ]
    assert (
        set(partition_counts) == {1}
        and not Path(out, "_progress", name, "state").exists()
    )


def test_unchanged_features_are_rewritten_without_shuffle(
    spark, inputs, out, monkeypatch, configure, capsys
):
    write_partitions = Store.write_partitions

    def explain_and_write(store, name, df, *args):
        if name == FEATURE_TABLE and store.has(name):
            df.explain()
        write_partitions(store, name, df, *args)

    monkeypatch.setattr(Store, "write_partitions", explain_and_write)
    (inputs / "home_values.csv").write_text(
        "region_name,m2025_01_31\n28000,1\n28001,1\n"
    )
    late_row = make_feed_row(
        2, "28001", "2025-01", last_updated=datetime(2025, 8, 1, tzinfo=UTC)
    )
    write_table(
        inputs, "market_tracker", [make_feed_row(1, "28000", "2025-01"), late_row]
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert incremental_feature_refresh(spark, inputs, out).count() == 2
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1 and plan.index("Union") < plan.index(
        "Exchange"
    )
