"""Jobs without an exact SQL statement: estimates, quantiles, the daily replay, the model,
and canonical JSON. Each is checked against a brute-force or exact computation."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from platewise import jobs
from platewise.functions.canonical import canonical_json, canonical_text
from platewise.plans import model as ML
from platewise.plans.expected_sql import WAREHOUSE

from .conftest import duck


def test_approx_daily_customers_within_ten_percent(spark, sf001):
    got = {(r.restaurant_key, r.order_date): (r.orders, r.customers) for r in jobs.approx_daily_customers(spark, sf001).collect()}
    exact = duck(sf001).sql(
        WAREHOUSE
        + """SELECT restaurant_key, order_ts::DATE AS d, count(*) AS orders, count(DISTINCT user_key) AS customers
             FROM latest_orders WHERE order_status = 'CLOSED' GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for key, d, orders, customers in exact:
        g_orders, g_customers = got[(key, d)]
        assert g_orders == orders
        assert abs(g_customers - customers) <= 0.1 * customers


def test_delivery_quantiles_are_values_of_the_group_near_the_rank(spark, sf001):
    got = {(r.restaurant_key, r.year, r.month): r for r in jobs.delivery_minutes_quantiles(spark, sf001).collect()}
    minutes = duck(sf001).sql(
        WAREHOUSE
        + """SELECT o.restaurant_key, year(d.order_ts) AS y, month(d.order_ts) AS m,
                    list(sort_key) AS v FROM (
                 SELECT *, (epoch_us(delivery_ts) - epoch_us(order_ts)) / 60000000.0 AS sort_key FROM dm_deliveries) d
             JOIN dm_orders o USING (order_key) GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(minutes)
    for key, y, m, values in minutes:
        values = sorted(values)
        row = got[(key, y, m)]
        n = len(values)
        assert row.deliveries == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks, f"{est} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= slack


def _replay_by_brute_force(source_dir: str) -> dict[dt.date, tuple[int, int]]:
    """Rebuild the dimensions for every batch day and resolve events day by day."""
    con = duck(source_dir)
    for t in ["order_docs", "user_docs", "restaurant_docs", "bonus_outbox"]:
        con.sql(f"CREATE TABLE base_{t} AS SELECT * FROM {t}")
    lo, hi = con.sql("SELECT min(event_ts)::DATE, max(event_ts)::DATE FROM base_bonus_outbox WHERE event_type = 'bonus_transaction'").fetchall()[0]
    accepted: set[int] = set()
    out = {}
    day = lo
    while day <= hi:
        cut = f"TIMESTAMP '{day + dt.timedelta(days=1)} 00:00:00'"
        for t in ["order_docs", "user_docs", "restaurant_docs"]:
            con.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM base_{t} WHERE update_ts < {cut}")
        con.sql(f"CREATE OR REPLACE VIEW bonus_outbox AS SELECT * FROM base_bonus_outbox WHERE event_ts < {cut}")
        seen = con.sql(WAREHOUSE + "SELECT event_id FROM events").fetchall()
        now = con.sql(WAREHOUSE + "SELECT event_id FROM accepted_events").fetchall()
        accepted |= {r[0] for r in now}
        out[day] = (len(accepted), len(seen) - len(accepted))
        day += dt.timedelta(days=1)
    return out


def test_batched_replay_matches_day_by_day_rebuild(spark, sf0001):
    got = {r.batch_date: (r.accepted, r.pending) for r in jobs.batched_sales_replay(spark, sf0001).collect()}
    assert got == _replay_by_brute_force(sf0001)
    accepted = [got[d][0] for d in sorted(got)]
    assert accepted == sorted(accepted)


def test_model_learns_a_real_effect(spark):
    # Deliveries made up for the test: restaurant r2 takes 30 minutes longer than r1.
    rows = []
    for i in range(400):
        start = dt.datetime(2026, 1, 1, 10, 0) + dt.timedelta(hours=i)
        rest = "r1" if i % 2 else "r2"
        minutes = 20 + (30 if rest == "r2" else 0) + (i * 7919 % 5)
        rows.append((f"d{i}", rest, f"c{i % 4}", start.hour, start.isoweekday(), float(minutes)))
    examples = spark.createDataFrame(rows, "delivery_key string, restaurant_key string, courier_key string, hour int, weekday int, minutes double")
    examples = examples.select(
        "delivery_key", "restaurant_key", "courier_key", F.col("hour").cast("string").alias("hour"),
        F.col("weekday").cast("string").alias("weekday"), "minutes",
        F.when(F.pmod(F.xxhash64("delivery_key"), F.lit(100)) < 20, "test").otherwise("train").alias("split"),
    )
    report = {r.split: r for r in ML.evaluate(ML.fit_and_predict(examples)).collect()}
    assert report["test"].mae < 0.3 * report["test"].baseline_mae


def test_model_predicts_every_delivery(spark, sf0001):
    scored = jobs.delivery_minutes_model(spark, sf0001)
    assert scored.where(F.col("predicted").isNull()).count() == 0
    assert scored.count() == jobs.dm_deliveries(spark, sf0001).count()


def test_canonical_json_laws(spark, sf0001):
    df = jobs.canonical_documents(spark, sf0001)
    source = {(r.object_id, r.update_ts): r.object_value for r in spark.read.parquet(f"{sf0001}/restaurant_docs.parquet").collect()}
    again = df.select("canonical", canonical_json("canonical").alias("twice")).collect()
    assert all(r.canonical == r.twice for r in again)
    for r in df.collect():
        assert json.loads(r.canonical) == json.loads(source[(r.object_id, r.update_ts)])


def test_canonical_json_examples(spark):
    df = spark.createDataFrame([('{"b": 150.0, "a": [1, {"z": null, "y": "\\u0436"}]}',), ("[1",)], "s string")
    assert [r.c for r in df.select(canonical_json("s").alias("c")).collect()] == ['{"a":[1,{"y":"ж","z":null}],"b":150}', None]


def test_canonical_json_keeps_exact_numbers_and_code_point_order():
    # Texts made up for the test.
    assert canonical_text('{"n": [1e3, 1.50, -0.0, 0.1e-2, 12345678901234567890123456789012345.60]}') == '{"n":[1000,1.5,0,0.001,12345678901234567890123456789012345.6]}'
    assert canonical_text('{"\U0001f600": 1, "\uffee": 2, "a": 3}') == '{"a":3,"\uffee":2,"\U0001f600":1}'
    assert canonical_text('{"a": 1, "a": 2}') == '{"a":2}'
    assert canonical_text('["\\ud800", 1.0e5000]') == '["\\ud800",1e+5000]'
    assert [canonical_text(t) for t in (None, "", "NaN", '{"a": 1} more')] == [None] * 4
