"""The sales-fact load: whole-event acceptance, pending retries and event-id precedence."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from platewise.plans import facts as Fc
from platewise.plans.store import TableStore
from platewise.sources.tables import SOURCE_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _event(spark, event_id, order_id, lines):
    # Bonus transactions made up for the test.
    payload = {
        "user_id": 1,
        "order_id": order_id,
        "order_date": "2026-03-01 11:00:00",
        "product_payments": [
            {"product_id": p, "product_name": p, "price": 10, "quantity": q, "product_cost": 10 * q, "bonus_payment": 0, "bonus_grant": 1}
            for p, q in lines
        ],
    }
    return (event_id, T0, "bonus_transaction", json.dumps(payload))


def _dims(spark, products):
    orders = spark.createDataFrame(
        [("o1", dt.datetime(2026, 3, 1, 11)), ("o2", dt.datetime(2026, 3, 2, 9))], "order_key string, order_ts timestamp_ntz"
    )
    prods = spark.createDataFrame([(p,) for p in products], "product_id string")
    return orders, prods


def test_unresolved_event_waits_whole_and_is_retried(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-sales-"))
    events = spark.createDataFrame(
        [_event(spark, 1, "o1", [("p1", 1)]), _event(spark, 2, "o2", [("p1", 2), ("p9", 1)]), _event(spark, 3, "o1", [("p2", 4)])],
        SOURCE_SCHEMAS["bonus_outbox"],
    )
    orders, products = _dims(spark, ["p1", "p2"])
    Fc.load_product_sales(store, events, orders, products)
    facts = {(r.order_key, r.product_key): r["count"] for r in store.read(Fc.SALES_TABLE).collect()}
    assert facts == {("o1", "p1"): 1, ("o1", "p2"): 4}
    assert [r.id for r in store.read(Fc.PENDING_TABLE).collect()] == [2]
    # the missing product arrives; the next run retries the pending event with no new input
    orders, products = _dims(spark, ["p1", "p2", "p9"])
    Fc.load_product_sales(store, events, orders, products)
    facts = {(r.order_key, r.product_key): r["count"] for r in store.read(Fc.SALES_TABLE).collect()}
    assert facts == {("o1", "p1"): 1, ("o1", "p2"): 4, ("o2", "p1"): 2, ("o2", "p9"): 1}
    assert store.read(Fc.PENDING_TABLE).count() == 0
    assert store.get_cursor("dds", "fct_product_sales", {})["last_event_id"] == 3


def test_retried_older_event_never_overwrites_a_newer_fact(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-sales-"))
    newer = spark.createDataFrame([_event(spark, 5, "o1", [("p1", 7)])], SOURCE_SCHEMAS["bonus_outbox"])
    older = spark.createDataFrame([_event(spark, 4, "o1", [("p1", 1), ("p3", 1)])], SOURCE_SCHEMAS["bonus_outbox"])
    orders, products = _dims(spark, ["p1"])
    Fc.merge_sales_events(store, older.unionByName(newer), orders, products)
    orders, products = _dims(spark, ["p1", "p3"])
    Fc.merge_sales_events(store, older.limit(0), orders, products)
    facts = {(r.order_key, r.product_key): (r["count"], r.event_id) for r in store.read(Fc.SALES_TABLE).collect()}
    assert facts == {("o1", "p1"): (7, 5), ("o1", "p3"): (1, 4)}
