"""Rank review: the threshold join against a plain search, and a worked example."""

from __future__ import annotations

import random
from decimal import Decimal

from platewise.operators.thresholds import greatest_limit_reached
from platewise.plans import ranks


def test_greatest_limit_reached_matches_a_plain_search(spark):
    rng = random.Random(4)
    limits = [(k, rng.choice([None, *range(5, 60, 5)])) for k in range(30)]
    # Made-up values, a third of them equal.
    values = [(k, rng.choice([None, 20, 20, rng.randint(-5, 70)])) for k in range(400)]
    found = greatest_limit_reached(spark.createDataFrame(values, "k long, v int"), "v", "k", spark.createDataFrame(limits, "id long, bound int"), "bound", "id")
    expected = {k: max(((m, i) for i, m in limits if v is not None and m is not None and m <= v), default=(None, None))[1] for k, v in values}
    rows = found.collect()
    assert len(rows) == len(values) and {r["k"]: r["id"] for r in rows} == expected


def test_no_limits_reach_nothing(spark):
    found = greatest_limit_reached(spark.createDataFrame([(1, 5)], "k long, v int"), "v", "k", spark.createDataFrame([], "id long, bound int"), "bound", "id")
    assert found.first()["id"] is None


def test_review_of_made_up_accounts(spark):
    accounts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "id long, order_user_id string")
    table = [(1, "Low", Decimal(100)), (2, "High", Decimal(500)), (3, "High too", Decimal(500))]
    rank_table = spark.createDataFrame(table, "id long, name string, min_payment_threshold decimal(19,5)")
    orders = spark.createDataFrame([("o1", "CLOSED"), ("o2", "Closed"), ("o3", "CLOSED")], "order_key string, order_status string")
    facts = [("o1", 10, Decimal(600), Decimal(100)), ("o2", 11, Decimal(900), Decimal(0)), ("o3", 12, Decimal("99.99999"), Decimal(0)), ("o3", 13, Decimal(5), Decimal(0))]
    sales = spark.createDataFrame(facts, "order_key string, event_id long, total_sum decimal(19,5), bonus_payment decimal(19,5)")
    events = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "event_id long, user_id long")
    changes = [(1, '{"user_id":1,"rank_id":2}'), (2, '{"user_id":1,"rank_id":1}'), (2, '{"user_id":1,"rank_id":1}'), (3, '{"user_id":1,"rank_id":"3"}'), (4, '{"user_id":3,"rank_id":77}'), (5, '{"user_id":3')]
    outbox = spark.createDataFrame([(k, "user_rank_change", v) for k, v in changes], "id long, event_type string, event_value string")
    found = ranks.rank_review(accounts, rank_table, ranks.paid_sums(sales, events, orders), ranks.held_ranks(outbox)).collect()
    assert {(r.user_id, str(r.paid_sum), r.earned_rank, r.held_rank) for r in found} == {
        (1, "500.00000", "High too", "Low"),
        (2, "0.00000", None, None),
        (3, "99.99999", None, None),
        (4, "0.00000", None, None),
    }
