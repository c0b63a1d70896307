"""Fact tables: courier deliveries and product sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..operators.dedup import latest_per_key
from ..operators.quality import failed_rules, split_by_rules
from . import documents as D

DELIVERY_FACT_COLUMNS = [
    "order_key",
    "delivery_key",
    "order_ts",
    "delivery_ts",
    "delivery_price",
    "courier_key",
    "courier_name",
    "rate",
    "tip_sum",
]


def judged_delivery_facts(deliveries_dim: DataFrame, couriers_dim: DataFrame) -> DataFrame:
    """One fact per detail delivery, priced at its order sum, with the rules it has ``failed``.

    delivery_price is delivery_sum; courier_name comes from the courier dimension; a
    negative price fails as 'negative_price'.
    """
    joined = deliveries_dim.join(couriers_dim.select("courier_key", "courier_name"), "courier_key", "inner")
    shaped = joined.select(
        "order_key",
        "delivery_key",
        "order_ts",
        "delivery_ts",
        F.col("delivery_sum").cast(P.MONEY).alias("delivery_price"),
        "courier_key",
        "courier_name",
        "rate",
        F.col("tip_sum").cast(P.MONEY).alias("tip_sum"),
    )
    return shaped.withColumn("failed", failed_rules({"negative_price": F.col("delivery_price") < 0}))


def delivery_facts(deliveries_dim: DataFrame, couriers_dim: DataFrame) -> DataFrame:
    """The delivery facts that break no rule."""
    return judged_delivery_facts(deliveries_dim, couriers_dim).where(F.size("failed") == 0).drop("failed")


def in_window(ts: Column, lo: Column, hi: Column) -> Column:
    """Closed time window [lo, hi]."""
    return (ts >= lo) & (ts <= hi)


SALES_MEASURES = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]


LINE_FIELDS = ["product_id", "product_name", "quantity", "price", "product_cost", "bonus_payment", "bonus_grant"]


def event_rows(events: DataFrame) -> DataFrame:
    """One row per product line of each event, or one row with NULL line fields for an
    event without lines or not parsed."""
    exploded = events.select(
        "event_id",
        "order_id",
        "parsed",
        F.posexplode_outer(F.when(F.col("parsed"), F.col("product_payments"))).alias("pos", "line"),
    )
    return exploded.select(
        "event_id",
        "order_id",
        "parsed",
        (F.col("pos") + 1).alias("position"),
        *[F.col(f"line.{f}").alias(f) for f in LINE_FIELDS],
    )


def judged_rows(rows: DataFrame, orders_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """``event_rows`` with the event's verdict on every row: reason (NULL when accepted, else
    'unparsable', 'unknown_order' or 'unknown_product', the first that applies) and
    unknown_products.

    One pass: left joins to the product and order keys, then aggregates over a window per
    event, which holds only that event's lines. Facts and verdicts are both read from it,
    so a job that needs one of them parses the outbox once.
    """
    products = products_dim.select(F.col("product_id").alias("_p")).distinct()
    orders = orders_dim.select(F.col("order_key").alias("_o")).distinct()
    r = rows.join(products, rows.product_id == products._p, "left").join(orders, rows.order_id == orders._o, "left")
    unknown_line = F.col("position").isNotNull() & F.col("_p").isNull()
    per_event = Window.partitionBy("event_id")
    r = r.withColumn("_unknown_lines", F.sum(unknown_line.cast("int")).over(per_event)).withColumn(
        "_unknown_ids", F.collect_set(F.when(unknown_line, F.col("product_id"))).over(per_event)
    )
    reason = (
        F.when(~F.col("parsed"), F.lit("unparsable"))
        .when(F.col("_o").isNull(), F.lit("unknown_order"))
        .when(F.col("_unknown_lines") > 0, F.lit("unknown_product"))
    )
    return r.select(
        *rows.columns,
        reason.alias("reason"),
        F.when(F.col("parsed"), F.size("_unknown_ids")).otherwise(F.lit(0)).cast("int").alias("unknown_products"),
    )


def verdicts(judged: DataFrame) -> DataFrame:
    """One row per event: event_id, order_id (NULL if not parsed), reason, unknown_products."""
    return judged.groupBy("event_id").agg(
        F.max(F.when(F.col("parsed"), F.col("order_id"))).alias("order_id"),
        F.max("reason").alias("reason"),
        F.max("unknown_products").alias("unknown_products"),
    )


def sales_acceptance(events: DataFrame, orders_dim: DataFrame, products_dim: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Every distinct bonus transaction with its verdict: event_id, order_id, reason,
    unknown_products (see ``judged_rows``). An event is accepted only as a whole."""
    rows = event_rows(events) if rows is None else rows
    return verdicts(judged_rows(rows, orders_dim, products_dim))


def sales_rules() -> dict:
    return {"negative_measure": F.greatest(*[F.col(c) < 0 for c in SALES_MEASURES])}


def fact_rows(lines: DataFrame) -> DataFrame:
    return D.last_line_per_product(lines.where(F.col("position").isNotNull()).drop("parsed")).select(
        F.col("order_id").alias("order_key"),
        F.col("product_id").alias("product_key"),
        "event_id",
        F.col("quantity").alias("count"),
        F.col("price").cast(P.MONEY).alias("price"),
        F.col("product_cost").cast(P.MONEY).alias("total_sum"),
        F.col("bonus_payment").cast(P.MONEY).alias("bonus_payment"),
        F.col("bonus_grant").cast(P.MONEY).alias("bonus_grant"),
    )


def sales_lines(events: DataFrame, accepted_ids: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Lines of accepted events as fact rows, before choosing one row per (order, product)."""
    rows = event_rows(events) if rows is None else rows
    return fact_rows(rows.join(accepted_ids, "event_id", "left_semi"))


def product_sales(events: DataFrame, orders_dim: DataFrame, products_dim: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(facts, pending, rejected) from bonus transactions.

    facts: order_key, product_key, event_id, count, price, total_sum, bonus_payment, bonus_grant;
    one row per (order, product), from the greatest event id. pending: events not accepted,
    with their reason. rejected: fact rows with a negative measure.
    """
    judged = judged_rows(event_rows(events), orders_dim, products_dim)
    pending = verdicts(judged).where(F.col("reason").isNotNull())
    accepted_lines = fact_rows(judged.where(F.col("reason").isNull()))
    rows = latest_per_key(accepted_lines, ["order_key", "product_key"], ["event_id"])
    facts, rejected = split_by_rules(rows, sales_rules())
    return facts, pending, rejected


def catch_up(loaded: DataFrame, facts: DataFrame, until) -> DataFrame:
    """Append facts with order_ts from the latest loaded order time through ``until`` (both
    included), skipping deliveries already present. An empty table loads nothing."""
    from ..functions.times import ts_literal

    latest = loaded.agg(F.max("order_ts")).first()[0]
    if latest is None:
        return loaded
    fresh = facts.where(in_window(F.col("order_ts"), ts_literal(latest), ts_literal(until)))
    fresh = fresh.join(loaded.select("delivery_key"), "delivery_key", "left_anti")
    return loaded.unionByName(fresh.select(*loaded.columns))


SALES_TABLE = "dds/fct_product_sales"
PENDING_TABLE = "dds/pending_sales_events"
SALES_WORKFLOW = ("dds", "fct_product_sales")


def merge_sales_events(
    store, raw: DataFrame, orders_dim: DataFrame, products_dim: DataFrame, cursor: dict | None = None, before_write: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Resolve new outbox rows together with the pending ones and merge accepted events into
    the stored sales facts; returns the fact rows this run produced, with their order day.

    The fact table is partitioned by the order's day, and only the days that receive rows
    are read, merged and rewritten. A fact row from a smaller event id never replaces one
    from a greater id, so a retried event cannot overwrite a newer sale. Events that still
    do not resolve are stored as pending, and the load's ``cursor`` is committed with them,
    after the facts. ``before_write`` gets the new fact rows before anything is stored.
    """
    from ..operators.dedup import first_per_key
    from ..operators.merge import upsert

    raw = raw.where(F.col("event_type") == P.BONUS_TRANSACTION_TYPE).select("id", "event_ts", "event_type", "event_value")
    pending = store.read(PENDING_TABLE)
    if pending is not None:
        raw = raw.unionByName(pending)
    raw = first_per_key(raw, ["id"], ["event_ts", "event_type", "event_value"]).checkpoint(eager=True)
    events = D.bonus_events(raw)
    # Judged once and kept: the verdicts and the fact rows are written by separate jobs.
    judged = judged_rows(event_rows(events), orders_dim, products_dim).checkpoint(eager=True)
    verdict = verdicts(judged)
    order_days = orders_dim.select("order_key", F.to_date("order_ts").alias(FACT_DAY))
    rows = fact_rows(judged.where(F.col("reason").isNull())).join(order_days, "order_key", "inner").checkpoint(eager=True)
    if before_write:
        before_write(rows)
    days = sorted(str(r[0]) for r in rows.select(FACT_DAY).distinct().collect())
    current = store.read_partitions(SALES_TABLE, days) if store.exists(SALES_TABLE) else None
    merged = upsert(current, rows, ["order_key", "product_key"], ["event_id"], newer_only=True)
    store.write_partitions(SALES_TABLE, merged, FACT_DAY, days)
    still = raw.join(verdict.where(F.col("reason").isNotNull()).select(F.col("event_id").alias("id")), "id", "left_semi")
    store.write(PENDING_TABLE, still, cursor=(*SALES_WORKFLOW, cursor) if cursor is not None else None)
    return rows


def load_product_sales(store, staged_events: DataFrame, orders_dim: DataFrame, products_dim: DataFrame) -> int:
    """One run of the sales-fact load: staged events after the event-id cursor, plus every
    pending event, retried against the current dimensions. Returns the events read."""
    last = store.get_cursor(*SALES_WORKFLOW, {"last_event_id": -1})["last_event_id"]
    fresh = staged_events.where(F.col("id") > F.lit(last))
    stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
    if not stats["n"] and store.read(PENDING_TABLE) is None:
        return 0
    top = int(stats["top"]) if stats["top"] is not None else last
    merge_sales_events(store, fresh, orders_dim, products_dim, cursor={"last_event_id": top})
    return int(stats["n"])


FACT_DAY = "order_day"


def _days(lo: dt.datetime, hi: dt.datetime) -> list[dt.date]:
    return [lo.date() + dt.timedelta(days=k) for k in range((hi.date() - lo.date()).days + 1)]


def reload_window(store, table: str, facts: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Replace the stored delivery facts whose order_ts lies in [lo, hi] with ``facts`` in that
    range, rewriting only the order-day partitions the window touches.

    Rows of a touched day outside the window (the closed upper bound touches one instant of
    the next day) are carried into the rewritten partition; a day left empty drops out.
    """
    from ..functions.times import ts_literal

    days = _days(lo, hi)
    window = in_window(F.col("order_ts"), ts_literal(lo), ts_literal(hi))
    fresh = facts.where(window).withColumn(FACT_DAY, F.to_date("order_ts"))
    current = store.read(table)
    if current is not None:
        carry = current.where(F.col(FACT_DAY).isin(days) & ~window)
        fresh = carry.unionByName(fresh.select(*current.columns))
    return store.write_partitions(table, fresh, FACT_DAY, days)


def replace_delivery_facts(store, table: str, facts: DataFrame) -> DataFrame:
    """Store ``facts``, built from the whole history, rewriting only the order days whose facts have changed.

    Facts whose delivery has left the history's detail rows go.
    """
    fresh = facts.withColumn(FACT_DAY, F.to_date("order_ts"))
    current = store.read(table)
    days = []
    if current is not None:
        fresh = fresh.select(*current.columns)
        row = F.xxhash64(F.to_json(F.struct(*current.columns))).cast("decimal(38,0)")
        then, now = (t.groupBy(FACT_DAY).agg(F.struct(F.count("*"), F.sum(row)).alias(name)) for t, name in ((current, "then"), (fresh, "now")))
        days = [r[0] for r in then.join(now, FACT_DAY, "full_outer").where(~F.col("then").eqNullSafe(F.col("now"))).select(FACT_DAY).collect()]
        if not days:
            return current
        fresh = fresh.where(F.col(FACT_DAY).isin(days))
    return store.write_partitions(table, fresh, FACT_DAY, days)


def catch_up_store(store, table: str, facts: DataFrame, until: dt.datetime) -> DataFrame | None:
    """Append facts with order_ts from the latest stored order time through ``until``, skipping
    deliveries already stored; only the order-day partitions that receive rows are rewritten.
    An empty table loads nothing."""
    from ..functions.times import ts_literal

    current = store.read(table)
    latest = current.agg(F.max("order_ts")).first()[0] if current is not None else None
    if latest is None:
        return current
    fresh = facts.where(in_window(F.col("order_ts"), ts_literal(latest), ts_literal(until)))
    fresh = fresh.join(current.select("delivery_key"), "delivery_key", "left_anti").withColumn(FACT_DAY, F.to_date("order_ts"))
    fresh = fresh.select(*current.columns).checkpoint(eager=True)
    days = [r[0] for r in fresh.select(FACT_DAY).distinct().collect()]
    if not days:
        return current
    content = current.where(F.col(FACT_DAY).isin(days)).unionByName(fresh)
    return store.write_partitions(table, content, FACT_DAY, days)


def split_valid_sales(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows passing the measure checks, failing rows with reasons)."""
    return split_by_rules(facts, sales_rules())
