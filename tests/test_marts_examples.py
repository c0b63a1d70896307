"""Worked examples for the courier ledger and the restaurant settlement, computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from platewise.plans import marts as M

FACT_SCHEMA = (
    "order_key string, delivery_key string, order_ts timestamp_ntz, delivery_ts timestamp_ntz, "
    "delivery_price decimal(19,5), courier_key string, courier_name string, rate int, tip_sum decimal(19,5)"
)


def _facts(spark, spec):
    """spec: list of (courier, month, price, rate, tip, times)."""
    rows = []
    n = 0
    for courier, month, price, rate, tip, times in spec:
        for _ in range(times):
            n += 1
            ts = dt.datetime(2026, month, 3, 12, 0, 0)
            rows.append((f"o{n}", f"d{n}", ts, ts + dt.timedelta(minutes=40), D(price), courier, f"name {courier}", rate, D(tip)))
    return spark.createDataFrame(rows, FACT_SCHEMA)


LEDGER_SPEC = [
    ("c1", 1, "1000", 5, "50", 1),
    ("c1", 1, "3000", 4, "0", 1),
    ("c1", 2, "500", 3, "10.10", 1),
    ("c2", 1, "300", 5, "0", 9),
    ("c2", 1, "300", 4, "0", 1),
    ("c3", 1, "100", 5, "0", 26),
    ("c3", 1, "100", 4, "0", 3),
    ("c4", 1, "2000", 4, "0", 1),
]


def test_monthly_ledger_tiers_and_rounding(spark):
    ledger = M.courier_ledger(_facts(spark, LEDGER_SPEC))
    got = {
        (r.courier_key, r.settlement_month): (
            r.orders_total_sum, r.rate_avg, r.order_processing_fee, r.courier_order_sum, r.courier_reward_sum
        )
        for r in ledger.collect()
    }
    assert got[("c1", 1)] == (D("4000.00"), D("4.50"), D("1000.00"), D("320.00"), D("367.50"))
    # 500 x 5% is below the minimum; 100 + 10.10 x 0.95 = 109.595 rounds up
    assert got[("c1", 2)] == (D("500.00"), D("3.00"), D("125.00"), D("100.00"), D("109.60"))
    assert got[("c2", 1)] == (D("3000.00"), D("4.90"), D("750.00"), D("300.00"), D("300.00"))
    # mean 4.8966 shows as 4.90 but pays the 8% tier
    assert got[("c3", 1)] == (D("2900.00"), D("4.90"), D("725.00"), D("232.00"), D("232.00"))
    assert got[("c4", 1)] == (D("2000.00"), D("4.00"), D("500.00"), D("150.00"), D("150.00"))


def test_per_order_minimum_reading(spark):
    ledger = M.courier_ledger(_facts(spark, LEDGER_SPEC), per_order_minimum=True)
    got = {(r.courier_key, r.settlement_month): r.courier_order_sum for r in ledger.collect()}
    assert got == {
        ("c1", 1): D("415.00"),
        ("c1", 2): D("100.00"),
        ("c2", 1): D("2000.00"),
        ("c3", 1): D("5075.00"),
        ("c4", 1): D("150.00"),
    }


def test_monthly_tiers_count_lifted_couriers(spark):
    tiers = M.courier_monthly_tiers(_facts(spark, LEDGER_SPEC))
    got = {(r.settlement_month, r.tier): (r.couriers, r.at_minimum, r.payout) for r in tiers.collect()}
    assert got[(1, "from_4_5")] == (2, 0, D("367.50") + D("232.00"))
    assert got[(1, "from_4_9")] == (1, 0, D("300.00"))
    assert got[(1, "from_4")] == (1, 1, D("150.00"))
    assert got[(2, "below_4")] == (1, 1, D("109.60"))


def _settlement_inputs(spark, closed_only_o2: bool = False):
    ts = dt.datetime(2026, 2, 1, 10, 0, 0)
    orders = spark.createDataFrame(
        [
            ("o1", "CLOSED", "u", "r1", ts),
            ("o2", "CLOSED", "u", "r1", ts),
            ("o3", "CANCELLED", "u", "r1", ts),
            ("o4", "CLOSED", "u", "r1", ts),
        ],
        "order_key string, order_status string, user_key string, restaurant_key string, order_ts timestamp_ntz",
    )
    lines = [
        ("o1", "p1", 1, "200", "20", "10"),
        ("o1", "p2", 1, "50", "0", "2.5"),
        ("o2", "p3", 1, "300", "300", "0"),
        ("o3", "p4", 1, "999", "0", "0"),
    ]
    if closed_only_o2:
        lines = [line for line in lines if line[0] == "o2"]
    facts = spark.createDataFrame(
        [(o, p, 1, c, D(t), D(t), D(pb), D(g)) for o, p, c, t, pb, g in lines],
        "order_key string, product_key string, event_id long, count int, price decimal(19,5), "
        "total_sum decimal(19,5), bonus_payment decimal(19,5), bonus_grant decimal(19,5)",
    )
    restaurants = spark.createDataFrame([("r1", "Grill")], "restaurant_id string, restaurant_name string")
    return facts, orders, restaurants


def test_settlement_counts_closed_orders_with_sales(spark):
    facts, orders, restaurants = _settlement_inputs(spark)
    row = M.settlement_by_day(facts, orders, restaurants).collect()
    assert len(row) == 1
    r = row[0]
    assert r.settlement_date == dt.date(2026, 2, 1)
    assert (r.orders_count, r.orders_total_sum, r.orders_bonus_payment_sum, r.orders_bonus_granted_sum) == (
        2, D("550.00"), D("320.00"), D("12.50"),
    )
    assert (r.order_processing_fee, r.restaurant_reward_sum) == (D("137.50"), D("92.50"))


def test_settlement_reward_may_be_negative(spark):
    facts, orders, restaurants = _settlement_inputs(spark, closed_only_o2=True)
    r = M.settlement_by_day(facts, orders, restaurants).collect()[0]
    assert r.restaurant_reward_sum == D("-75.00")


def test_settlement_refresh_replaces_recomputed_days_and_keeps_names(spark):
    import tempfile

    from platewise.plans.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="platewise-mart-"))
    facts, orders, restaurants = _settlement_inputs(spark)
    M.refresh_settlement(store, facts, orders, restaurants)
    renamed = spark.createDataFrame([("r1", "Grill II")], "restaurant_id string, restaurant_name string")
    # o1 and o2 are cancelled later; the day is recomputed and has no closed sales left
    cancelled = orders.withColumn("order_status", F.lit("CANCELLED"))
    scope = spark.createDataFrame([("r1", dt.date(2026, 2, 1))], "restaurant_key string, settlement_date date")
    assert M.refresh_settlement(store, facts, cancelled, renamed, scope=scope).count() == 0
    # back to closed: measures return, a stored name would be kept, a new row takes the current name
    row = M.refresh_settlement(store, facts, orders, renamed, scope=scope).collect()[0]
    assert (row.restaurant_name, row.orders_count, row.restaurant_reward_sum) == ("Grill II", 2, D("92.50"))
    again = M.refresh_settlement(store, facts, orders, restaurants, scope=scope).collect()[0]
    assert again.restaurant_name == "Grill II"


def test_status_match_is_case_sensitive(spark):
    facts, orders, restaurants = _settlement_inputs(spark)
    orders = orders.withColumn("order_status", F.when(F.col("order_key") == "o2", "Closed").otherwise(F.col("order_status")))
    r = M.settlement_by_day(facts, orders, restaurants).collect()[0]
    assert r.orders_count == 1
    assert r.orders_total_sum == D("250.00")


def test_platform_keeps_fees_and_tips_less_courier_payouts(spark):
    settlement = spark.createDataFrame(
        [(dt.date(2026, 1, 3), D("600"), D("1800")), (dt.date(2026, 1, 9), D("400"), D("1200"))],
        "settlement_date date, order_processing_fee decimal(14,2), restaurant_reward_sum decimal(14,2)",
    )
    ledger = spark.createDataFrame(
        [(2026, 1, D("495"), D("100")), (2026, 2, D("30"), D("5"))],
        "settlement_year int, settlement_month int, courier_reward_sum decimal(14,2), courier_tips_sum decimal(14,2)",
    )
    rows = {(r.year, r.month): (r.restaurant_payouts, r.platform_result) for r in M.platform_monthly_result(settlement, ledger).collect()}
    assert rows == {(2026, 1): (D("3000.00"), D("605.00")), (2026, 2): (D("0.00"), D("-25.00"))}
