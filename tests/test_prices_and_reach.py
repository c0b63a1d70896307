"""Sales at another price than the menu's, customers reached, points of cancelled orders, and pay per hour."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from platewise import jobs
from platewise.operators.history import in_force_at
from platewise.plans import marts, prices, reach
from platewise.plans.dimensions import latest_orders
from platewise.plans.store import TableStore
from platewise.sources.tables import Sources

START = dt.datetime(2026, 1, 1)


def hours(k: float) -> dt.datetime:
    return START + dt.timedelta(hours=k)


def test_the_version_in_force_matches_a_plain_search(spark):
    rng = random.Random(8)
    # Made-up versions, some of them overlapping, and a dish that has half of all sales.
    versions = [(f"d{rng.randint(0, 4)}", hours(2 * k), hours(2 * k + rng.randint(1, 30)), k) for k in range(40)]
    sales = [(k, rng.choice(["d0", "d1", "d2", "d9"]) if k % 2 else "d0", hours(rng.randint(-5, 110)) if k % 50 else None) for k in range(600)]
    found = in_force_at(spark.createDataFrame(sales, "k int, dish string, at timestamp_ntz"), "at", spark.createDataFrame(versions, "dish string, active_from timestamp_ntz, active_to timestamp_ntz, v int"), "dish").collect()

    def search(dish, at):
        own = sorted(v[1:] for v in versions if v[0] == dish)
        return ([v for v in own if at is not None and v[0] <= at < v[1]][-1:] or own[:1] or [(None, None, None)])[0][2]

    assert len(found) == len(sales) and {r.k: r.v for r in found} == {k: search(dish, at) for k, dish, at in sales}


def test_a_dish_charged_above_its_menu_price(spark, tmp_path):
    # A dish made up for the test: 10 from the first hour on, 12 from the third.
    sales = spark.createDataFrame([("o", "dish", 2, Decimal(12))], "order_key string, product_key string, count int, price decimal(19,5)")
    orders = spark.createDataFrame([("o", hours(2))], "order_key string, order_ts timestamp_ntz")
    versions = spark.createDataFrame(
        [(1, "dish", Decimal(10), hours(1), hours(3)), (2, "dish", Decimal(12), hours(3), hours(9999))],
        "id long, product_id string, product_price decimal(19,5), active_from timestamp_ntz, active_to timestamp_ntz",
    )
    store = TableStore(spark, str(tmp_path))
    row = prices.price_check(store, sales, orders, versions).first()
    assert (row.version_from, row.menu_price, row.overcharge) == (hours(1), 10, 4)
    assert store.read(prices.VERSIONED_SALES).first().product_version_id == 1


def _reached(spark, source_dir: str) -> dict:
    """The exact customers and orders by restaurant (or None) and month, counted row by row."""
    users: dict = {}
    for r in latest_orders(Sources(spark, source_dir).order_docs).where("order_status = 'CLOSED'").collect():
        for key in (r.restaurant_key, None):
            users.setdefault((key, r.order_ts.year, r.order_ts.month), []).append(r.user_key)
    return {k: (len(v), len(set(v) - {None})) for k, v in users.items()}


def test_reach_from_stored_summaries_is_close_to_exact_counts(spark, sf001, tmp_path):
    exact = _reached(spark, sf001)
    store = TableStore(spark, str(tmp_path))
    reach.renew_summaries(store, Sources(spark, sf001, dt.datetime(2026, 5, 1)))
    before = store.read(reach.SUMMARIES).count()
    renewed = reach.renew_summaries(store, Sources(spark, sf001))
    # Days long past keep their summaries, and a run without new orders renews none.
    assert before and renewed and min(renewed) > "2026-03-01"
    assert reach.renew_summaries(store, Sources(spark, sf001)) == []
    found = {(r.restaurant_key, r.year, r.month): (r.orders, r.customers) for r in reach.monthly_reach(store.read(reach.SUMMARIES)).collect()}
    assert found.keys() == exact.keys()
    for key, (orders, customers) in found.items():
        assert orders == exact[key][0] and abs(customers - exact[key][1]) <= 0.05 * exact[key][1], key


def test_summaries_count_an_empty_user_id_and_no_missing_one(spark):
    rows = [("r", START.date(), "CLOSED", u) for u in ["", "a", "a", None]] + [("s", START.date(), "CLOSED", None)]
    found = reach.monthly_reach(reach.day_summaries(spark.createDataFrame(rows, "restaurant_key string, order_day date, order_status string, user_key string")))
    assert {r.restaurant_key: (r.orders, r.customers) for r in found.collect()} == {"r": (4, 2.0), "s": (1, 0.0), None: (5, 2.0)}


def test_busy_minutes_match_a_count_of_minutes(spark):
    rng = random.Random(3)
    # Made-up deliveries in whole minutes; one ends before it begins, and some end in the next month.
    spans = [(c, m, m + rng.randint(-5, 50)) for c in ("a", "b") for m in (rng.randrange(44_000, 45_200) for _ in range(60))]
    spans += [("c", 720, 760), ("c", 750, 780), ("c", 755, 758), ("c", 840, 870), ("d", 10, 10)]
    columns = "order_key string, delivery_key string, order_ts timestamp_ntz, delivery_ts timestamp_ntz, delivery_price decimal(19,5), courier_key string, courier_name string, rate int, tip_sum decimal(19,5)"
    facts = spark.createDataFrame([(str(k), str(k), hours(a / 60), hours(b / 60), Decimal(500), c, c, 4, Decimal(0)) for k, (c, a, b) in enumerate(spans)], columns)
    busy: dict = {}
    for c, a, b in spans:
        busy.setdefault((c, hours(a / 60).month), set()).update(range(a, b))
    rows = marts.courier_hourly_pay(facts).collect()
    assert {(r.courier_key, r.settlement_month): round(r.busy_minutes, 3) for r in rows} == {k: len(v) for k, v in busy.items()}
    pay = {r.courier_key: r.reward_per_hour for r in rows}
    assert pay["c"] == 100 and pay["d"] is None


def test_points_of_a_cancelled_order(spark, sf001):
    rows = jobs.cancelled_order_bonus_reversal(spark, sf001)
    assert rows.where("was_closed").count() > 0 and rows.groupBy("order_key", "user_id").count().where("count > 1").isEmpty()
