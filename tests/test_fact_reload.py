"""Partitioned reload of delivery facts: only touched order days are rewritten."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from platewise.plans import facts as Fc
from platewise.plans.store import TableStore

SCHEMA = (
    "order_key string, delivery_key string, order_ts timestamp_ntz, delivery_ts timestamp_ntz, "
    "delivery_price decimal(19,5), courier_key string, courier_name string, rate int, tip_sum decimal(19,5)"
)


def _facts(spark, rows):
    out = []
    for key, ts in rows:
        out.append((f"o-{key}", key, ts, ts + dt.timedelta(minutes=30), Decimal("10"), "c", "n", 5, Decimal("0")))
    return spark.createDataFrame(out, SCHEMA)


def test_window_reload_rewrites_only_touched_days(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-facts-"))
    jan1, jan2, jan3 = dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3, 9)
    first = _facts(spark, [("a", jan1), ("b", jan2), ("late", dt.datetime(2026, 1, 2, 0, 0, 1)), ("c", jan3)])
    Fc.reload_window(store, "f", first, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3, 23, 59, 59))
    folders_before = dict(store._parts["f"][0])
    # Reload [Jan 1, Jan 2 00:00:00]: "b" at the closed bound is replaced, "late" is untouched.
    second = _facts(spark, [("a2", dt.datetime(2026, 1, 1, 10))])
    out = Fc.reload_window(store, "f", second, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))
    assert sorted(r.delivery_key for r in out.collect()) == ["a2", "c", "late"]
    folders_after = store._parts["f"][0]
    # Jan 3 is outside the window: the same folder is still used, nothing was rewritten.
    assert folders_after["2026-01-03"] == folders_before["2026-01-03"]
    assert folders_after["2026-01-01"] != folders_before["2026-01-01"]
    # An emptied window drops its rows but keeps the other days.
    out = Fc.reload_window(store, "f", second.limit(0), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 23, 59, 59))
    assert sorted(r.delivery_key for r in out.collect()) == ["c", "late"]
    assert "2026-01-01" not in store._parts["f"][0]
    assert all(os.path.isdir(p) for p in folders_before.values())


def test_reopened_store_sees_the_same_partitioned_table(spark):
    root = tempfile.mkdtemp(prefix="platewise-facts-")
    store = TableStore(spark, root)
    facts = _facts(spark, [("a", dt.datetime(2026, 1, 1, 9)), ("b", dt.datetime(2026, 1, 3, 9))])
    Fc.reload_window(store, "f", facts, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3, 23, 59, 59))
    reopened = TableStore(spark, root)
    assert sorted(r.delivery_key for r in reopened.read("f").collect()) == ["a", "b"]
    assert sorted(r.delivery_key for r in reopened.read_partitions("f", ["2026-01-03"]).collect()) == ["b"]


def test_catch_up_appends_from_latest_loaded_time_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-facts-"))
    all_facts = _facts(
        spark,
        [("a", dt.datetime(2026, 3, 1, 8)), ("b", dt.datetime(2026, 3, 2)), ("c", dt.datetime(2026, 3, 5)), ("d", dt.datetime(2026, 3, 16))],
    )
    assert Fc.catch_up_store(store, "f", all_facts, dt.datetime(2026, 3, 15)) is None
    Fc.reload_window(store, "f", all_facts, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2))
    out = Fc.catch_up_store(store, "f", all_facts, dt.datetime(2026, 3, 15))
    assert sorted(r.delivery_key for r in out.collect()) == ["a", "b", "c"]
