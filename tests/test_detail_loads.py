"""Dimension loads keep surrogate ids across runs and number new keys after the greatest id."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.operators.quality import ValidationError
from platewise.plans.detail import load_dimension, load_history, quarantine
from platewise.plans.store import TableStore

from .conftest import SOURCE_TABLES


def test_ids_survive_reloads_and_first_version_wins(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-dims-"))
    # User rows made up for the test.
    first = spark.createDataFrame([("u2", "Bea"), ("u1", "Al")], "user_id string, user_name string")
    load_dimension(store, "dds/dm_users", first, "user_id")
    second = spark.createDataFrame([("u1", "Al renamed"), ("u0", "Cy"), ("u3", "Di")], "user_id string, user_name string")
    out = {r.user_id: (r.id, r.user_name) for r in load_dimension(store, "dds/dm_users", second, "user_id").collect()}
    assert out == {"u1": (1, "Al"), "u2": (2, "Bea"), "u0": (3, "Cy"), "u3": (4, "Di")}


def test_updating_load_keeps_ids_and_takes_new_attributes(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-dims-"))
    first = spark.createDataFrame([("o1", "OPEN"), ("o2", "OPEN")], "order_key string, order_status string")
    load_dimension(store, "dds/dm_orders", first, "order_key", update=True)
    second = spark.createDataFrame([("o2", "CLOSED"), ("o3", "OPEN")], "order_key string, order_status string")
    out = {r.order_key: (r.id, r.order_status) for r in load_dimension(store, "dds/dm_orders", second, "order_key", update=True).collect()}
    assert out == {"o1": (1, "OPEN"), "o2": (2, "CLOSED"), "o3": (3, "OPEN")}


def test_a_new_version_closes_the_last_one_and_changes_no_id(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-dims-"))
    day = [dt.datetime(2026, 1, d) for d in range(1, 4)]
    end = dt.datetime(2099, 12, 31)
    schema = "restaurant_id string, restaurant_name string, active_from timestamp_ntz, active_to timestamp_ntz"
    # Restaurant versions made up for the test.
    load_history(store, "versions", spark.createDataFrame([("r1", "A", day[0], end), ("r2", "B", day[0], end)], schema), "restaurant_id")
    later = [("r1", "A", day[0], day[2]), ("r1", "A2", day[2], end), ("r2", "B", day[0], end)]
    stored = load_history(store, "versions", spark.createDataFrame(later, schema), "restaurant_id")
    assert {(r.id, r.restaurant_name, r.active_to) for r in stored.collect()} == {(1, "A", day[2]), (2, "B", end), (3, "A2", end)}


def test_failures_are_stored_and_raise_unless_quarantined(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-dims-"))
    # A delivery without an address, made up for the test.
    failures = spark.createDataFrame([("d1", ["null_address"])], "delivery_id string, failed array<string>")
    assert quarantine(store, "failed", failures, "quarantine").count() == 1
    with pytest.raises(ValidationError):
        quarantine(store, "failed", failures)
    assert store.read("failed").first().failed == ["null_address"]
    assert quarantine(store, "failed", failures.limit(0)).count() == 0


def test_a_second_run_over_the_same_warehouse_changes_nothing(spark, odd):
    folder = tempfile.mkdtemp(prefix="platewise-warehouse-")
    for job in (jobs.dm_deliveries, jobs.restaurant_history, jobs.fct_deliveries_backfill, jobs.orders_resolved_prefix):
        first = sorted(job(spark, odd, folder).collect(), key=str)
        assert first and sorted(job(spark, odd, folder).collect(), key=str) == first, job.__name__
    assert TableStore(spark, folder).read("dds/quarantined_deliveries").where("size(failed) = 0").count() == 0


def test_rows_that_no_longer_hold_leave_the_warehouse(spark, sf0001, tmp_path):
    """A second run over changed input equals a first run over it, and what stays keeps its id."""
    warehouse, source = str(tmp_path / "warehouse"), tmp_path / "source"
    loads = {jobs.dm_orders: "order_key", jobs.dm_deliveries: "delivery_key", jobs.fct_deliveries_backfill: "delivery_key"}
    before = {job: {r[key]: r for r in job(spark, sf0001, warehouse).collect()} for job, key in loads.items()}
    lost, doubled = sorted(before[jobs.fct_deliveries_backfill].values())[:2]

    source.mkdir()
    for name in SOURCE_TABLES:
        (source / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    # Made up for the test: one order moves to an unknown user, another gets a second delivery.
    docs = spark.read.parquet(f"{sf0001}/order_docs.parquet")
    moved = docs.where(F.col("object_id") == lost.order_key).withColumn("update_ts", F.lit("2027-01-01").cast("timestamp_ntz"))
    moved = moved.withColumn("object_value", F.regexp_replace("object_value", '"user":\\{"id":"[^"]*"\\}', '"user":{"id":"nobody"}'))
    pulls = spark.read.parquet(f"{sf0001}/delivery_feed.parquet")
    second = pulls.where(F.col("delivery_id") == doubled.delivery_key).withColumn("delivery_id", F.lit("second"))
    for name, rows in (("order_docs", docs.union(moved)), ("delivery_feed", pulls.union(second))):
        (source / f"{name}.parquet").unlink()
        rows.write.parquet(str(source / f"{name}.parquet"))

    for job, key in loads.items():
        again = {r[key]: r for r in job(spark, str(source), warehouse).collect()}
        fresh = {r[key]: r for r in job(spark, str(source)).collect()}

        def content(rows):
            return {k: {c: v for c, v in r.asDict().items() if c != "id"} for k, r in rows.items()}

        assert content(again) == content(fresh) and getattr(lost, key) not in again, job.__name__
        if job is not jobs.fct_deliveries_backfill:
            assert all(again[k].id == r.id for k, r in before[job].items() if k in again)
    assert doubled.delivery_key not in again


def test_a_small_partition_is_one_file_and_a_version_is_listed_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id", "cast(id % 5 as string) as day")
    stored = store.write_partitions("facts", rows, "day", [])
    assert len(stored.inputFiles()) == 5
    assert store.read("facts") is stored
    again = store.write_partitions("facts", rows.where("day = '1' and id < 100"), "day", ["1"])
    assert sorted(r.id for r in again.collect()) == [i for i in range(400) if i % 5 != 1 or i < 100]
