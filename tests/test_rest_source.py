"""The paged endpoint source reads every page of every slice, on executors."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from platewise.sources import rest

from . import rest_pages


def test_couriers_are_read_to_the_last_page(spark):
    rest.register(spark)
    df = (
        spark.read.format("paged_endpoint")
        .option("endpoint", "couriers")
        .option("fetcher", "tests.rest_pages:fetch")
        .option("sort_field", "_id")
        .option("limit", 5)
        .schema("_id string, name string")
        .load()
    )
    got = sorted((r["_id"], r["name"]) for r in df.collect())
    assert got == sorted((c["_id"], c["name"]) for c in rest_pages.COURIERS)


def test_delivery_slices_cover_restaurants_and_half_open_ranges(spark):
    rest.register(spark)
    slices = rest.delivery_slices(["r1", "r2"], dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1), dt.timedelta(days=7))
    df = (
        spark.read.format("paged_endpoint")
        .option("endpoint", "deliveries")
        .option("fetcher", "tests.rest_pages:fetch")
        .option("slices", slices)
        .option("limit", 4)
        .schema("delivery_id string, restaurant_id string, delivery_ts string, sum decimal(14,2), rate int")
        .load()
    )
    assert df.rdd.getNumPartitions() == 8
    ids = [r.delivery_id for r in df.collect()]
    assert sorted(ids) == sorted(d["delivery_id"] for d in rest_pages.DELIVERIES)
    assert len(ids) == len(set(ids))


def test_a_server_that_sends_short_pages_is_read_to_the_end(spark):
    rest.register(spark)
    options = {"endpoint": "couriers", "fetcher": "tests.rest_pages:fetch", "limit": "10", "server_limit": "4"}
    df = spark.read.format("paged_endpoint").options(**options).schema("_id string").load()
    assert sorted(r["_id"] for r in df.collect()) == sorted(c["_id"] for c in rest_pages.COURIERS)


@pytest.fixture
def pushdown(spark):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    yield
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_filters_arrive_as_request_parameters(spark, pushdown, tmp_path):
    rest.register(spark)
    options = {
        "endpoint": "deliveries",
        "fetcher": "tests.rest_pages:recorded_fetch",
        "record": str(tmp_path),
        "slices": json.dumps([{"restaurant_id": "r1"}, {"restaurant_id": "r2"}]),
        "pushed": json.dumps({"restaurant_id": "restaurant_id", "delivery_ts": ["from_date", "to_date"]}),
    }
    rows = spark.read.format("paged_endpoint").options(**options).schema("delivery_id string, restaurant_id string, delivery_ts timestamp_ntz").load()
    found = rows.where("restaurant_id = 'r1' and delivery_ts > timestamp_ntz'2026-02-05 12:00:00' and delivery_ts <= timestamp_ntz'2026-02-09 12:00:00'")
    expected = [d["delivery_id"] for d in rest_pages.DELIVERIES if d["restaurant_id"] == "r1" and "2026-02-06" < d["delivery_ts"] < "2026-02-10"]
    assert sorted(r.delivery_id for r in found.collect()) == expected
    requests = [json.loads(p.read_text()) for p in tmp_path.iterdir()]
    assert {(r["restaurant_id"], r["from_date"], r["to_date"]) for r in requests} == {("r1", "2026-02-05 12:00:00", "2026-02-09 12:00:01")}


def test_a_column_missing_from_the_answers_comes_from_the_request(spark):
    rest.register(spark)
    options = {"endpoint": "deliveries", "fetcher": "tests.rest_pages:fetch", "slices": json.dumps([{"restaurant_id": "r2", "city": "north"}])}
    rows = spark.read.format("paged_endpoint").options(**options).schema("delivery_id string, city string").load()
    assert {r.city for r in rows.collect()} == {"north"}


def test_a_stream_reads_each_object_once_across_restarts(spark, tmp_path):
    rest.register(spark)
    size = tmp_path / "size"
    options = {"endpoint": "couriers", "fetcher": "tests.rest_pages:growing_fetch", "limit": "2", "size": str(size)}
    for count in (0, 1, 9, 9, 23):
        size.write_text(str(count))
        stream = spark.readStream.format("paged_endpoint").options(**options).schema("_id string, name string").load()
        writer = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "progress"))
        writer.trigger(availableNow=True).start(str(tmp_path / "couriers")).awaitTermination()
        rows = spark.read.schema("_id string").parquet(str(tmp_path / "couriers"))
        assert sorted(r["_id"] for r in rows.collect()) == [c["_id"] for c in rest_pages.COURIERS[:count]]


@pytest.mark.parametrize("count", [*range(10), 22, 23])
def test_the_end_of_a_collection_is_found(tmp_path, count):
    size = tmp_path / "size"
    size.write_text(str(count))
    reader = rest.GrowingEndpointReader({"endpoint": "couriers", "fetcher": "tests.rest_pages:growing_fetch", "size": str(size)}, None)
    assert [reader.latestOffset(), reader.latestOffset()] == [{"objects": count}] * 2
