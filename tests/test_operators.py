"""Load operators: merges, window replacement, version history, ids, cursor reads, checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.functions.times import open_end, parse_fraction, parse_seconds, ts_literal
from platewise.operators.dedup import first_per_key, latest_per_key
from platewise.operators.history import versions_from_observations
from platewise.operators.incremental import resolved_prefix
from platewise.operators.keys import assign_ids, dense_ids
from platewise.operators.merge import insert_if_absent, replace_window, upsert
from platewise.operators.paging import next_batch, next_distinct_batch, page
from platewise.operators.quality import ValidationError, enforce, failed_rules


def test_upsert_last_wins_and_insert_first_wins(spark):
    batch = spark.createDataFrame([("a", "v1", 1), ("a", "v2", 2), ("b", "x", 1)], "k string, v string, seq int")
    up = {r.k: r.v for r in upsert(None, batch, ["k"], ["seq"]).collect()}
    ins = {r.k: r.v for r in insert_if_absent(None, batch, ["k"], ["seq"]).collect()}
    assert up == {"a": "v2", "b": "x"}
    assert ins == {"a": "v1", "b": "x"}


def test_upsert_to_null_keeps_surrogate_id(spark):
    target = spark.createDataFrame([(7, "a", "old")], "id long, k string, v string")
    incoming = spark.createDataFrame([("a", None, 1)], "k string, v string, seq int")
    out = upsert(target, incoming, ["k"], ["seq"], keep=["id"]).collect()
    assert [(r.id, r.k, r.v) for r in out] == [(7, "a", None)]


def test_newer_only_upsert_ignores_late_old_versions(spark):
    target = spark.createDataFrame([("a", "new", dt.datetime(2026, 1, 2), 5)], "k string, v string, ts timestamp_ntz, seq long")
    late = spark.createDataFrame(
        [("a", "old", dt.datetime(2026, 1, 1), 9), ("b", "b1", dt.datetime(2026, 1, 1), 9)],
        "k string, v string, ts timestamp_ntz, seq long",
    )
    out = {r.k: (r.v, r.seq) for r in upsert(target, late, ["k"], ["ts"], newer_only=True).collect()}
    assert out == {"a": ("new", 5), "b": ("b1", 9)}
    # replaying the stored row keeps its sequence number
    again = {r.k: r.seq for r in upsert(target, target, ["k"], ["ts"], newer_only=True).collect()}
    assert again == {"a": 5}


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([("a", "kept")], "k string, v string")
    incoming = spark.createDataFrame([("a", "ignored", 1), ("c", "new", 1)], "k string, v string, seq int")
    out = {r.k: r.v for r in insert_if_absent(target, incoming.drop("seq").withColumn("seq", F.lit(1)).drop("seq"), ["k"], ["v"]).collect()}
    assert out == {"a": "kept", "c": "new"}


def test_replace_window_closed_bounds(spark):
    lo, hi = ts_literal("2026-01-01 00:00:00"), ts_literal("2026-01-02 00:00:00")
    target = spark.createDataFrame(
        [("in", dt.datetime(2026, 1, 2, 0, 0, 0)), ("after", dt.datetime(2026, 1, 2, 0, 0, 1)), ("before", dt.datetime(2025, 12, 31, 23, 59, 59))],
        "k string, ts timestamp_ntz",
    )
    fresh = spark.createDataFrame([("in2", dt.datetime(2026, 1, 1, 12, 0, 0)), ("outside", dt.datetime(2026, 1, 5))], "k string, ts timestamp_ntz")
    assert sorted(r.k for r in replace_window(target, fresh, "ts", lo, hi).collect()) == ["after", "before", "in2"]
    empty = fresh.limit(0)
    assert sorted(r.k for r in replace_window(target, empty, "ts", lo, hi).collect()) == ["after", "before"]


def test_version_history_drops_unchanged_and_closes_intervals(spark):
    t1, t2, t3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    obs = spark.createDataFrame([("p", 10, t1), ("p", 10, t2), ("p", 12, t3)], "k string, price int, ts timestamp_ntz")
    hist = versions_from_observations(obs, "k", ["ts"], ["price"], "ts", open_end()).orderBy("active_from").collect()
    assert [(r.price, r.active_from, r.active_to) for r in hist] == [(10, t1, t3), (12, t3, dt.datetime(2099, 12, 31))]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_follow_key_order_whatever_the_partitioning(spark, partitions):
    keys = spark.createDataFrame([(k,) for k in ["b", "a", "d", "c", "a", None, "e"]], "k string").repartition(partitions)
    ids = {r.k: r.id for r in dense_ids(keys, "k", partitions=partitions).collect()}
    assert ids == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5}


def test_new_keys_numbered_after_existing_ids(spark):
    existing = spark.createDataFrame([("m", 10), ("a", 3)], "k string, id long")
    rows = spark.createDataFrame([("a",), ("z",), ("b",)], "k string")
    ids = {r.k: r.id for r in assign_ids(rows, "k", existing).collect()}
    assert ids == {"a": 3, "b": 11, "z": 12}


def test_distinct_batch_keeps_ties_for_the_next_read(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    docs = spark.createDataFrame(
        [("x", ts, "1"), ("x", ts, "1"), ("y", ts, "2"), ("z", ts, "3"), ("w", ts - dt.timedelta(seconds=1), "0")],
        "object_id string, update_ts timestamp_ntz, object_value string",
    )
    cursor = [ts_literal(ts - dt.timedelta(seconds=1)), F.lit("w")]
    first = next_distinct_batch(docs, ["update_ts", "object_id"], cursor, 2).collect()
    assert [r.object_id for r in first] == ["x", "y"]
    second = next_distinct_batch(docs, ["update_ts", "object_id"], [ts_literal(ts), F.lit("y")], 2).collect()
    assert [r.object_id for r in second] == ["z"]


def test_keyset_batch_and_page(spark):
    df = spark.createDataFrame([(i, f"n{i % 3}") for i in range(1, 8)], "id long, name string")
    assert [r.id for r in next_batch(df, ["id"], [1], 2).collect()] == [2, 3]
    p = page(df, ["name", "id"], offset=2, limit=3).collect()
    # sorted by (name, id): 3, 6, 1, 4, 7, 2, 5
    assert [(r.position, r.id) for r in p] == [(3, 1), (4, 4), (5, 7)]


def test_resolved_prefix_stops_before_first_unresolved(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "pos long, ok boolean")
    loaded, stop = resolved_prefix(df, ["pos"], F.col("ok"))
    assert [r.pos for r in loaded.collect()] == [1]
    assert stop == (2,)
    all_ok, none = resolved_prefix(df.where("ok"), ["pos"], F.col("ok"))
    assert none is None and all_ok.count() == 2


def test_failed_rules_are_sorted_and_raise_by_default(spark):
    df = spark.createDataFrame([(1, None, -1), (2, "x", 5)], "id int, address string, amount int")
    rules = {"negative": F.col("amount") < 0, "null_address": F.col("address").isNull()}
    out = {r.id: r.f for r in df.select("id", failed_rules(rules).alias("f")).collect()}
    assert out == {1: ["negative", "null_address"], 2: []}
    with pytest.raises(ValidationError):
        enforce(df, rules)
    passed, failed = enforce(df, rules, mode="quarantine")
    assert passed.count() == 1 and failed.count() == 1


def test_strict_time_parsing(spark):
    df = spark.createDataFrame(
        [("2026-01-01 10:00:00",), ("2026-01-01 10:00:00.5",), ("2026-02-30 10:00:00",), ("2026-01-01T10:00:00",), (None,)],
        "s string",
    )
    got = [(r.a, r.b) for r in df.select(parse_seconds("s").alias("a"), parse_fraction("s").alias("b")).collect()]
    assert got[0] == (dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10))
    assert got[1] == (None, dt.datetime(2026, 1, 1, 10, 0, 0, 500000))
    assert got[2:] == [(None, None)] * 3


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 1, "w")], "k string, ts int, v string")
    assert {r.k: r.v for r in latest_per_key(df, ["k"], ["ts"]).collect()} == {"a": "y", "b": "w"}
    assert {r.k: r.v for r in first_per_key(df, ["k"], ["ts"]).collect()} == {"a": "x", "b": "w"}


def test_partial_upsert_keeps_a_new_row_whole(spark):
    from platewise.operators.merge import upsert_columns

    target = spark.createDataFrame([(1, "old", 10)], "id int, name string, amount int")
    incoming = spark.createDataFrame([(1, "new", 11), (2, "fresh", 20)], "id int, name string, amount int")
    merged = upsert_columns(target, incoming, ["id"], ["amount"], ["amount"])
    assert sorted(map(tuple, merged.collect())) == [(1, "old", 11), (2, "fresh", 20)]
