"""Transfers follow what is owed at each close, and never go back."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from platewise import jobs
from platewise.plans import payments as Pay
from platewise.plans.expected_sql import BY_JOB
from platewise.plans.menus import dish_pairs
from platewise.plans.store import TableStore

from .conftest import duck
from .helpers import duck_rows
from .test_refresh import seen_before

SETTLED = ["restaurant_key", "settlement_date", "restaurant_reward_sum"]
PAID = "courier_key string, paid_year int, paid_month int, amount decimal(14,2)"


def transfers(rows) -> dict:
    return {(r.payee_key, r.paid_year * 12 + r.paid_month - 1): (r.owed_total, r.transfer, r.balance) for r in rows.collect()}


def test_what_falls_is_set_off_later_and_paid_months_stay(spark):
    # Amounts made up for the test.
    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-transfers-"))
    none = spark.createDataFrame([], "restaurant_key string, day date, month int, total decimal(19,5), paid decimal(19,5)")
    rows = [("a", 2026, 1, Decimal(100)), ("a", 2026, 2, Decimal(-20)), ("a", 2026, 4, Decimal(70)), ("b", 2026, 1, Decimal(-5)), ("b", 2026, 2, Decimal(5))]
    january = 12 * 2026
    expected = {("a", january): (100, 100, 0), ("a", january + 1): (80, 0, -20), ("a", january + 3): (150, 50, 0), ("b", january): (-5, 0, -5), ("b", january + 1): (0, 0, 0)}
    payments = spark.createDataFrame(rows, PAID)
    for until in (january, january + 1, january + 1, None, None):
        got = transfers(Pay.pay_months(store, none, payments, until))
        assert got == {k: v for k, v in expected.items() if until is None or k[1] <= until}
    # A change dated in a closed month is paid in the next open one.
    late = spark.createDataFrame([*rows, ("a", 2026, 2, Decimal(1))], PAID)
    assert transfers(Pay.pay_months(store, none, late, january + 4)) == {**expected, ("a", january + 4): (151, 1, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restaurants_are_owed_what_each_close_knew(spark, folder, request):
    source = request.getfixturevalue(folder)
    rows = jobs.monthly_payment_run(spark, source).checkpoint()
    got = transfers(rows.where("payee_type = 'restaurant'"))
    expected, owed, most = {}, defaultdict(Decimal), defaultdict(Decimal)
    for n in range(12 * 2024, 12 * 2027 + 6):
        end = dt.datetime((n + 1) // 12, (n + 1) % 12 + 1, 1)
        now = defaultdict(Decimal)
        for key, day, reward in duck_rows(seen_before(source, end, ["order_docs"]), BY_JOB["settlement_report"], SETTLED) if n >= 12 * 2025 + 11 else []:
            if day < end.date():
                now[key] += reward
        for key in now.keys() | owed.keys():
            if now[key] != owed[key]:
                before, most[key] = most[key], max(most[key], now[key])
                expected[key, n] = (now[key], most[key] - before, now[key] - most[key])
            owed[key] = now[key]
    assert got == expected and got

    rewards = defaultdict(Decimal)
    for key, reward in duck_rows(duck(source), BY_JOB["courier_ledger"], ["courier_key", "courier_reward_sum"]):
        rewards[key] += reward
    last = {}
    for (key, month), (total, *_) in sorted(transfers(rows.where("payee_type = 'courier'")).items()):
        last[key] = total
    assert {k: v for k, v in last.items() if v} == {k: v for k, v in rewards.items() if v}


def test_dish_pairs(spark, sf0001):
    # Ten orders made up for the test: four with a, five with b, three of them with both.
    orders = ["ab", "ab", "ba", "a", "b", "b", "c", "c", "c", "c"]
    sales = spark.createDataFrame([(str(i), dish) for i, dishes in enumerate(orders) for dish in dishes], "order_key string, product_key string")
    dim = spark.createDataFrame([(str(i), "CLOSED", "r") for i in range(10)], "order_key string, order_status string, restaurant_key string")
    assert [tuple(r) for r in dish_pairs(sales, dim).collect()] == [("r", "a", "b", 3, 4, 5, 1.5)]

    w = jobs.Warehouse(spark, sf0001)
    closed = {r.order_key: r.restaurant_key for r in w.orders.where("order_status = 'CLOSED'").collect()}
    dishes = defaultdict(set)
    for r in w.sales[0].collect():
        if r.order_key in closed:
            dishes[r.order_key].add(r.product_key)
    pairs = Counter((closed[o], *pair) for o, d in dishes.items() for pair in combinations(sorted(d), 2))
    single = Counter((closed[o], dish) for o, d in dishes.items() for dish in d)
    n = Counter(closed[o] for o in dishes)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.dish_pairs(spark, sf0001).collect()}
    assert got == {(r, a, b): (k, single[r, a], single[r, b], pytest.approx(k * n[r] / (single[r, a] * single[r, b]))) for (r, a, b), k in pairs.items()}
