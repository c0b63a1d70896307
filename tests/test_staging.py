"""Staging loads: cursors, batch caps, ties at batch boundaries, replays and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from platewise import jobs
from platewise.plans import staging as S
from platewise.plans.store import TableStore
from platewise.sources.tables import DOCUMENT_EXPORT, SOURCE_SCHEMAS


def _store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="platewise-store-"))


def _docs(spark, rows):
    # Documents made up for the test.
    return spark.createDataFrame(rows, DOCUMENT_EXPORT)


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_ties_at_batch_boundary_are_neither_lost_nor_read_twice(spark):
    store = _store(spark)
    docs = _docs(spark, [("a", T0, '{"v":1}'), ("b", T0, '{"v":2}'), ("c", T0, '{"v":3}'), ("c", T0, '{"v":3}')])
    assert S.load_documents(store, "stg_orders", docs, batch_size=2) == 2
    assert store.get_cursor("stg", "stg_orders", {})["object_id"] == "b"
    assert S.load_documents(store, "stg_orders", docs, batch_size=2) == 1
    assert S.load_documents(store, "stg_orders", docs, batch_size=2) == 0
    staged = store.read("stg/ordersystem_orders").orderBy("load_seq").collect()
    assert [(r.object_id, r.load_seq) for r in staged] == [("a", 1), ("b", 2), ("c", 3)]


def test_later_change_gets_a_larger_load_seq_and_old_version_never_wins(spark):
    store = _store(spark)
    first = _docs(spark, [("a", T0, '{"status":"OPEN"}'), ("b", T0, '{"status":"OPEN"}')])
    S.catch_up(lambda: S.load_documents(store, "stg_orders", first))
    later = _docs(spark, [("a", T0, '{"status":"OPEN"}'), ("b", T0, '{"status":"OPEN"}'), ("a", T0 + dt.timedelta(days=3), '{"status":"CLOSED"}')])
    S.catch_up(lambda: S.load_documents(store, "stg_orders", later))
    rows = {r.object_id: (r.object_value, r.load_seq) for r in S.staged_documents(store, "stg_orders").collect()}
    assert rows["a"] == ('{"status":"CLOSED"}', 3)
    assert rows["b"][1] == 2
    S.compact_documents(store, "stg_orders")
    assert store.read("stg/ordersystem_orders").count() == 2
    newest = _docs(spark, [("b", T0 + dt.timedelta(days=4), '{"status":"CLOSED"}')])
    S.catch_up(lambda: S.load_documents(store, "stg_orders", newest))
    reopened = TableStore(spark, store.root)
    assert {r.object_id: r.load_seq for r in S.staged_documents(reopened, "stg_orders").collect()} == {"a": 3, "b": 4}


def test_a_run_writes_only_its_own_documents(spark):
    store = _store(spark)
    docs = _docs(spark, [(k, T0, "{}") for k in "abcde"])
    S.catch_up(lambda: S.load_documents(store, "stg_orders", docs, batch_size=2))
    folders = store._parts["stg/ordersystem_orders"][0].values()
    assert sorted(spark.read.parquet(f).count() for f in folders) == [1, 2, 2]


def test_catching_up_makes_the_runs_of_single_loads_without_reading_the_export_for_each(spark):
    rows = [(f"d{k % 7}", T0 + dt.timedelta(seconds=k // 3), f"{k}") for k in range(24)]
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    counted = spark.createDataFrame(spark.sparkContext.parallelize(rows + rows[:5], 2).map(seen), DOCUMENT_EXPORT)
    single, whole = _store(spark), _store(spark)
    S.catch_up(lambda: S.load_documents(single, "stg_orders", _docs(spark, rows), batch_size=2))
    assert S.catch_up_documents(whole, "stg_orders", counted, batch_size=2) == 12
    assert read.value <= 3 * 29
    reopened = TableStore(spark, whole.root)
    assert reopened.cursors("stg") == single.cursors("stg")
    assert [spark.read.parquet(f).count() for f in reopened._parts["stg/ordersystem_orders"][0].values()] == [2] * 12
    staged = [sorted(map(tuple, s.read("stg/ordersystem_orders").select("load_seq", *DOCUMENT_EXPORT.names).collect())) for s in (single, reopened)]
    assert staged[0] == staged[1]
    assert S.catch_up_documents(reopened, "stg_orders", counted, batch_size=2) == 0


def test_a_catch_up_stopped_before_its_commit_is_repeated(spark, monkeypatch):
    store = _store(spark)
    docs = _docs(spark, [(k, T0, "{}") for k in "abcde"])

    def stopped(rows):
        raise RuntimeError("stopped after the data files, before the commit")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "_commit_rows", stopped)
        S.catch_up_documents(store, "stg_orders", docs, batch_size=2)
    assert store.cursors("stg") == {} and store.read("stg/ordersystem_orders") is None
    assert S.catch_up_documents(store, "stg_orders", docs, batch_size=2) == 3
    assert sorted(r.object_id for r in store.read("stg/ordersystem_orders").collect()) == list("abcde")


def test_staging_a_longer_export_takes_no_more_spark_jobs(spark, tmp_path):
    jobs_run = []
    for size in (9_000, 65_000):
        docs = spark.range(size).selectExpr("cast(id as string) as object_id", "timestamp_ntz'2026-03-01 12:00:00' as update_ts", "'{}' as object_value")
        docs.write.parquet(f"{tmp_path}/{size}/order_docs.parquet")
        spark.sparkContext.setJobGroup(f"stage {size}", "")
        assert jobs.stg_orders(spark, f"{tmp_path}/{size}").count() == size
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"stage {size}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[1] <= jobs_run[0] + 5


def test_cursors_of_a_longer_export_take_no_more_spark_jobs(spark, tmp_path):
    jobs_run = []
    for size in (9_000, 65_000):
        source = f"{tmp_path}/{size}"
        for name in ("bonus_ranks", "bonus_outbox", "restaurant_docs", "user_docs"):
            spark.createDataFrame([], SOURCE_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
        docs = spark.range(size).selectExpr("lpad(id, 6, '0') as object_id", "timestamp_ntz'2026-03-01 12:00:00' as update_ts", "'{}' as object_value")
        docs.write.parquet(f"{source}/order_docs.parquet")
        spark.sparkContext.setJobGroup(f"cursors {size}", "")
        cursors = {r.workflow_key: r.cursor_value for r in jobs.load_cursors(spark, source).collect()}
        assert cursors["stg_orders"] == f"2026-03-01 12:00:00.000000|{size - 1:06d}"
        assert cursors["stg_users"] == "2022-01-01 00:00:00.000000|" and cursors["stg_outbox"] == "-1"
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"cursors {size}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[1] <= jobs_run[0] + 5


def test_detail_loads_see_changes_after_their_load_seq_cursor(spark):
    store = _store(spark)
    S.catch_up(lambda: S.load_documents(store, "stg_orders", _docs(spark, [("a", T0, "1"), ("b", T0, "1")])))
    seen = store.read("stg/ordersystem_orders").agg({"load_seq": "max"}).first()[0]
    changed = _docs(spark, [("a", T0, "1"), ("b", T0 + dt.timedelta(days=2), "2")])
    S.catch_up(lambda: S.load_documents(store, "stg_orders", changed))
    after = S.staged_documents_after(store.read("stg/ordersystem_orders"), seen).collect()
    assert [(r.object_id, r.object_value) for r in after] == [("b", "2")]


def test_restart_between_data_and_cursor_adds_nothing_twice(spark, monkeypatch):
    store = _store(spark)
    outbox = spark.createDataFrame(
        [(1, T0, "bonus_transaction", "{}"), (2, T0, "user_rank_change", "{}"), (2, T0, "user_rank_change", "{}")],
        SOURCE_SCHEMAS["bonus_outbox"],
    )
    calls = {"n": 0}
    real = store._append

    def failing(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped after the data files, before the commit")
        return real(*args, **kwargs)

    monkeypatch.setattr(store, "_append", failing)
    with pytest.raises(RuntimeError):
        S.load_outbox(store, outbox)
    assert store.get_cursor("stg", "stg_outbox", {"last_loaded_id": -1})["last_loaded_id"] == -1
    S.catch_up(lambda: S.load_outbox(store, outbox))
    restarted = TableStore(spark, store.root)
    staged = sorted(r.id for r in restarted.read("stg/bonussystem_events").collect())
    assert staged == [1, 2]
    assert restarted.get_cursor("stg", "stg_outbox", {})["last_loaded_id"] == 2


def test_ranks_move_one_batch_per_run_and_upsert(spark):
    store = _store(spark)
    schema = SOURCE_SCHEMAS["bonus_ranks"]
    ranks = spark.createDataFrame(
        [(1, "A", Decimal("0.01"), Decimal("0")), (2, "B", Decimal("0.02"), Decimal("10")), (3, "C", Decimal("0.03"), Decimal("20"))],
        schema,
    )
    assert S.catch_up(lambda: S.load_ranks(store, ranks, batch_size=1)) == 3
    changed = ranks.selectExpr("id", "case when id = 2 then 'B2' else name end as name", "bonus_percent", "min_payment_threshold")
    # the next pass over the source picks up the changed row
    S.catch_up(lambda: S.load_ranks(store, changed, batch_size=2))
    assert {r.id: r.name for r in store.read("stg/bonussystem_ranks").collect()} == {1: "A", 2: "B2", 3: "C"}
    assert schema is not None


def test_bonus_users_keep_first_account_and_never_change(spark):
    store = _store(spark)
    users = spark.createDataFrame([(5, "u1"), (3, "u1"), (9, "u2")], SOURCE_SCHEMAS["bonus_users"])
    S.load_bonus_users(store, users)
    more = spark.createDataFrame([(1, "u1"), (11, "u3")], SOURCE_SCHEMAS["bonus_users"])
    S.load_bonus_users(store, more)
    assert {r.order_user_id: r.id for r in store.read("stg/bonussystem_users").collect()} == {"u1": 3, "u2": 9, "u3": 11}


def test_feed_upsert_keeps_latest_pull(spark):
    store = _store(spark)
    # Courier names made up for the test.
    feed = spark.createDataFrame(
        [("c1", "Ann", T0), ("c1", "Anna", T0 + dt.timedelta(days=7)), ("c2", " Bob ", T0)], SOURCE_SCHEMAS["courier_feed"]
    )
    S.load_feed(store, "stg_couriers", feed, "courier_id")
    late = spark.createDataFrame([("c1", "Old", T0 - dt.timedelta(days=7))], SOURCE_SCHEMAS["courier_feed"])
    S.load_feed(store, "stg_couriers", late, "courier_id")
    assert {r.courier_id: r.name for r in store.read("stg/api_couriers").collect()} == {"c1": "Anna", "c2": " Bob "}
