"""A warehouse kept in several runs holds what a load of everything seen so far gives, and closed months stay as paid."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from platewise import jobs
from platewise.plans import refresh as Rf
from platewise.plans.expected_sql import BY_JOB
from platewise.plans.month_close import close_months
from platewise.plans.store import TableStore
from platewise.sources.responses import array_items, latest_objects
from platewise.sources.tables import POSITIONS, Sources

from .conftest import duck
from .helpers import duck_rows, spark_rows

CUT = dt.datetime(2026, 4, 1)


def seen_before(source_dir: str, moment: dt.datetime, names=tuple(POSITIONS)):
    """DuckDB over the rows that had come before a moment."""
    con = duck(source_dir)
    for name in names:
        rule = f"{POSITIONS[name][0]} < '{moment}'"
        if name == "bonus_outbox":
            rule = f"id < (SELECT min(id) FROM '{source_dir}/{name}.parquet' WHERE event_ts >= '{moment}')"
        con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet' WHERE {rule}")
    return con


def assert_tables(store: TableStore, con) -> None:
    for name, (table, _) in Rf.TABLES.items():
        stored = store.read(table)
        columns = [c for c in stored.columns if c not in ("id", Rf.DAY)]
        assert spark_rows(stored.select(*columns)) == duck_rows(con, BY_JOB[name], columns), name


def test_each_run_gives_what_a_full_load_gives(spark, odd):
    folder = tempfile.mkdtemp(prefix="platewise-refresh-")
    store = TableStore(spark, folder)
    Rf.refresh(store, Sources(spark, odd, CUT))
    assert_tables(store, seen_before(odd, CUT))
    first_ids = {r.order_key: r.id for r in store.read(Rf.ORDERS).collect()}

    # A run that stops before its end leaves the tables and cursors of the run before.
    with pytest.raises(ZeroDivisionError), store.together():
        Rf.load_orders(store, Sources(spark, odd))
        1 / 0
    Rf.refresh(store, Sources(spark, odd))
    assert_tables(store, duck(odd))
    ids = {r.order_key: r.id for r in store.read(Rf.ORDERS).collect()}
    assert len(set(ids.values())) == len(ids)
    assert all(ids[k] == i for k, i in first_ids.items() if k in ids)

    before = {table: store.read(table) for table, _ in Rf.TABLES.values()}
    again = TableStore(spark, folder)
    Rf.refresh(again, Sources(spark, odd))
    for table, keys in Rf.TABLES.values():
        counts = Rf.change_counts(before[table], again.read(table), keys).first()
        assert (counts.inserted, counts.changed, counts.removed) == (0, 0, 0), table
    failed = {(r.row_key, tuple(r.reasons)) for r in Rf.held_back(again).where("source = 'delivery'").collect()}
    assert failed == {(k, tuple(f)) for k, f in duck_rows(duck(odd), BY_JOB["delivery_row_checks"], ["delivery_id", "failed"])}
    events = {(r.row_key, r.reasons[0]) for r in Rf.held_back(again).where("source = 'event'").collect()}
    assert events == {(str(k), r) for k, r in duck_rows(duck(odd), BY_JOB["pending_sales_events"], ["event_id", "reason"])}


def test_months_are_paid_once_and_adjusted_later(spark, sf001):
    expected, reward = {}, defaultdict(Decimal)
    for n in range(12 * 2026, 12 * 2026 + 7):
        end = dt.datetime((n + 1) // 12, (n + 1) % 12 + 1, 1)
        rows = duck_rows(seen_before(sf001, end, ["delivery_feed"]), BY_JOB["courier_ledger"], ["courier_key", "settlement_year", "settlement_month", "courier_reward_sum"])
        now = {(k, y * 12 + m - 1): v for k, y, m, v in rows if y * 12 + m - 1 <= n}
        for key in now.keys() | reward.keys():
            if change := now.get(key, Decimal(0)) - reward[key]:
                expected[*key, n] = (change, now.get(key, Decimal(0)))
            reward[key] = now.get(key, Decimal(0))

    w = jobs.Warehouse(spark, sf001)
    orders, couriers = w.orders.checkpoint(), w.couriers.checkpoint()
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-close-"))

    def paid(rows):
        return {(r.courier_key, r.settlement_year * 12 + r.settlement_month - 1, r.paid_year * 12 + r.paid_month - 1): (r.amount, r.revised_reward_sum) for r in rows.collect()}

    # Three months closed first, then the rest, then nothing is left to close.
    half = 12 * 2026 + 2
    assert paid(close_months(store, w.src.delivery_feed, orders, couriers, until=half)) == {k: v for k, v in expected.items() if k[2] <= half}
    assert paid(close_months(store, w.src.delivery_feed, orders, couriers)) == expected
    assert paid(close_months(store, w.src.delivery_feed, orders, couriers)) == expected


def test_a_pull_is_followed_to_its_empty_page(spark):
    # Endpoint responses made up for the test.
    def page(*ids, name="n"):
        return json.dumps([{"_id": i, "name": name, "more": {"x": [1]}} for i in ids])

    rows = [
        (1, "p", 0, 200, page("a", "b")),
        (2, "p", 2, 503, None),
        (3, "p", 2, 200, page("c")[:-5]),
        (4, "p", 2, 200, page("c")),
        (5, "p", 2, 200, page("c", "a", name="later")),
        (6, "p", 3, 200, page("skipped")),
        (7, "p", 4, 200, "[]"),
        (8, "p", 5, 200, page("after the end")),
        (9, "q", 1, 200, page("no first page")),
        (10, "r", 0, 200, page("b", "b", name="last") + " "),
        (11, "r", 2, 200, '{"error": []}'),
    ]
    responses = spark.createDataFrame([(i, p, "couriers", o, s, b) for i, p, o, s, b in rows], "response_id long, pull_id string, endpoint string, page_offset long, status int, body string")
    got = {r.object_id: (r.response_id, json.loads(r.object_value)) for r in latest_objects(responses).collect()}
    assert {k: (i, v["name"]) for k, (i, v) in got.items()} == {"a": (5, "later"), "b": (10, "last"), "c": (5, "later")}
    assert got["a"][1]["more"] == {"x": [1]}


def test_array_items_keep_their_own_text():
    # Response bodies made up for the test.
    long = "12345678901234567890123456789012345678901.5"
    body = f' [ {{"_id":"a", "_id":"b","n":{long}}} , [1,{{"x":"]"}}],"t" ]\n'
    assert [text for _, text in array_items(body)] == [f'{{"_id":"a", "_id":"b","n":{long}}}', '[1,{"x":"]"}]', '"t"']
    assert array_items("[]") == [] == array_items(" [ ] ")
    for broken in ['[{"_id":"c"}] junk]', "[1,]", "[1", "[", "", "{}", "[NaN]", "[1 2]", "[,1]", "[" * 100_000]:
        assert array_items(broken) is None, broken


def test_repeated_members_and_long_numbers_stay_as_sent(spark):
    # Endpoint responses made up for the test.
    sent = ['{"_id":"a","n":1,"n":1234567890123456789012345678901234567890.50}', '{"_id":5}', '{"_id":"half \\ud800"}', "null"]
    rows = [(1, "p", "couriers", 0, 200, f"[{','.join(sent)}]"), (2, "p", "couriers", 4, 200, '[{"_id":"b"}] junk]'), (3, "p", "couriers", 4, 200, '[{"_id":"c"}]')]
    got = latest_objects(spark.createDataFrame(rows, "response_id long, pull_id string, endpoint string, page_offset long, status int, body string"))
    assert {r.object_id: r.object_value for r in got.collect()} == {"a": sent[0], "half \\ud800": sent[2], "c": '{"_id":"c"}'}
