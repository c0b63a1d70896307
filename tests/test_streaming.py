"""Streams: several files per source, out-of-order versions, restarts and batch replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from platewise.plans import documents as Doc
from platewise.plans import facts as Fc
from platewise.plans.store import TableStore
from platewise.sources.tables import DOCUMENT_EXPORT, SOURCE_SCHEMAS
from platewise.streaming import loads as L

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _write_files(spark, folder: str, batches, schema) -> None:
    """Append each batch as its own Parquet file, in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_document_stream_keeps_newest_version_whatever_the_arrival_order(spark):
    root = tempfile.mkdtemp(prefix="platewise-stream-")
    source = f"{root}/orders"
    # Order versions made up for the test; the newest version of "a" arrives first.
    _write_files(
        spark,
        source,
        [
            [("a", T0 + dt.timedelta(hours=2), '{"s":"CLOSED"}')],
            [("a", T0, '{"s":"OPEN"}'), ("b", T0, '{"s":"OPEN"}')],
            [("b", T0 + dt.timedelta(hours=1), '{"s":"COOKING"}'), ("b", T0 + dt.timedelta(hours=1), '{"s":"COOKING"}')],
        ],
        DOCUMENT_EXPORT,
    )
    store = TableStore(spark, f"{root}/wh")
    on_batch = L.latest_version_batch(store, "stg/ordersystem_orders", "object_id", "update_ts")
    L.run_stream(spark, source, DOCUMENT_EXPORT, on_batch, f"{root}/ckpt", files_per_batch=1)
    rows = {r.object_id: r.object_value for r in store.read("stg/ordersystem_orders").collect()}
    assert rows == {"a": '{"s":"CLOSED"}', "b": '{"s":"COOKING"}'}


def test_ledger_stream_over_many_batches_equals_the_batch_ledger(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from platewise import jobs
    from platewise.jobs import Warehouse
    from platewise.plans import marts as M

    from .helpers import spark_rows

    root = tempfile.mkdtemp(prefix="platewise-stream-")
    source = f"{root}/deliveries"
    feed = spark.read.parquet(f"{sf0001}/delivery_feed.parquet")
    # Split the feed by pull time into four files so later pulls arrive in later batches.
    quarter = feed.withColumn("q", F.ntile(4).over(Window.orderBy("fetched_at", "delivery_id")))
    for q in range(1, 5):
        quarter.where(F.col("q") == q).drop("q").coalesce(1).write.parquet(f"{source}/pull-{q}")
    w = Warehouse(spark, sf0001)
    store = TableStore(spark, f"{root}/wh")
    on_batch = L.ledger_batch(store, w.orders.checkpoint(eager=True), w.src.courier_feed, w.couriers)
    L.run_stream(spark, source, SOURCE_SCHEMAS["delivery_feed"], on_batch, f"{root}/ckpt", files_per_batch=1)
    cols = ["courier_key", "courier_name", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS]
    got = spark_rows(store.read("cdm/dm_courier_ledger").select(*cols))
    want = spark_rows(jobs.courier_ledger(spark, sf0001).select(*cols))
    assert got == want


def test_sales_stream_over_many_batches_equals_the_batch_settlement(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from platewise import jobs
    from platewise.jobs import Warehouse
    from platewise.plans import marts as M

    from .helpers import spark_rows

    root = tempfile.mkdtemp(prefix="platewise-stream-")
    source = f"{root}/outbox"
    outbox = spark.read.parquet(f"{sf0001}/bonus_outbox.parquet")
    # Split the outbox by id into three files, read one per micro-batch.
    third = outbox.withColumn("t", F.ntile(3).over(Window.orderBy("id", "event_ts")))
    for t in range(1, 4):
        third.where(F.col("t") == t).drop("t").coalesce(1).write.parquet(f"{source}/part-{t}")
    w = Warehouse(spark, sf0001)
    store = TableStore(spark, f"{root}/wh")
    on_batch = L.sales_batch(store, w.orders.checkpoint(eager=True), w.products.checkpoint(eager=True), w.restaurants)
    L.run_stream(spark, source, SOURCE_SCHEMAS["bonus_outbox"], on_batch, f"{root}/ckpt", files_per_batch=1)
    cols = ["restaurant_key", "restaurant_name", "settlement_date", "orders_count", *M.SETTLEMENT_AMOUNTS]
    got = spark_rows(store.read(M.SETTLEMENT_MART).select(*cols))
    want = spark_rows(jobs.settlement_report(spark, sf0001).select(*cols))
    assert got == want


def test_outbox_stream_restart_and_replay_give_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="platewise-stream-")
    source = f"{root}/outbox"
    schema = SOURCE_SCHEMAS["bonus_outbox"]
    os.makedirs(source, exist_ok=True)
    _write_files(spark, source, [[(1, T0, "bonus_transaction", "{}"), (2, T0, "balance_adjustment", "{")]], schema)
    store = TableStore(spark, f"{root}/wh")
    checkpoint = f"{root}/ckpt"
    L.run_stream(spark, source, schema, L.outbox_batch(store), checkpoint)
    # more rows arrive, including a copy of an id already ingested; the stream restarts
    spark.createDataFrame([(2, T0, "balance_adjustment", "{"), (3, T0, "user_rank_change", "{}")], schema).coalesce(1).write.parquet(
        f"{source}/part-late"
    )
    restarted = TableStore(spark, f"{root}/wh")
    L.run_stream(spark, source, schema, L.outbox_batch(restarted), checkpoint)
    # a batch replayed after a failure changes nothing
    replay = spark.createDataFrame([(3, T0, "user_rank_change", "{}")], schema)
    L.outbox_batch(restarted)(replay, 99)
    ids = sorted(r.id for r in restarted.read("stg/bonussystem_events").collect())
    assert ids == [1, 2, 3]


class Stopping(TableStore):
    """A store that stops a batch after a given number of writes, as a lost driver would."""

    left = None

    def _append(self, *args, **kwargs):
        super()._append(*args, **kwargs)
        if self.left is not None:
            self.left -= 1
            if self.left == 0:
                raise InterruptedError


def run_with_stops(store: Stopping, on_batch, batches: list) -> None:
    """Run each batch again and again, stopping it after one write more each time."""
    for batch in batches:
        for stop_after in range(1, 20):
            store.left = stop_after
            try:
                on_batch(batch, 0)
                break
            except InterruptedError:
                continue
        store.left = None


def test_ledger_stream_stopped_after_every_write_gives_the_uninterrupted_result(spark, sf0001):
    from platewise import jobs
    from platewise.jobs import Warehouse
    from platewise.plans import marts as M

    from .helpers import spark_rows

    w = Warehouse(spark, sf0001)
    orders = w.orders.checkpoint(eager=True)
    store = Stopping(spark, f"{tempfile.mkdtemp(prefix='platewise-stream-')}/wh")
    half = w.src.delivery_feed.where("crc32(delivery_id) % 2 = 0"), w.src.delivery_feed
    run_with_stops(store, L.ledger_batch(store, orders, w.src.courier_feed, w.couriers), list(half))
    cols = ["courier_key", "courier_name", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS]
    assert spark_rows(store.read("cdm/dm_courier_ledger").select(*cols)) == spark_rows(jobs.courier_ledger(spark, sf0001).select(*cols))


def test_sales_stream_stopped_after_every_write_gives_the_uninterrupted_result(spark, sf0001):
    from pyspark.sql import functions as F

    from platewise.jobs import Warehouse
    from platewise.plans import marts as M

    from .helpers import spark_rows

    w = Warehouse(spark, sf0001)
    # Four days of orders keep the many repeats short.
    orders = w.orders.where("order_ts >= '2026-03-01' and order_ts < '2026-03-05'").checkpoint(eager=True)
    products, restaurants = w.products.checkpoint(eager=True), w.restaurants.checkpoint(eager=True)
    outbox = w.src.bonus_outbox.join(orders, F.get_json_object("event_value", "$.order_id") == F.col("order_key"), "left_semi").checkpoint(eager=True)
    store = Stopping(spark, f"{tempfile.mkdtemp(prefix='platewise-stream-')}/wh")
    # Products appear only with the second run, so its batch without events retries those of the first.
    run_with_stops(store, L.sales_batch(store, orders, products.where(F.crc32("product_id") % 2 == 0), restaurants), [outbox])
    run_with_stops(store, L.sales_batch(store, orders, products, restaurants), [outbox.limit(0)])
    want = M.settlement_by_day(Fc.product_sales(Doc.bonus_events(outbox), orders, products)[0], orders, restaurants)
    assert want.count() > 0
    assert spark_rows(store.read(M.SETTLEMENT_MART).select(*want.columns)) == spark_rows(want)
