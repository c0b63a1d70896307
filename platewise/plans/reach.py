"""How many different customers are reached, from stored summaries of each restaurant and day.

A summary is a HyperLogLog sketch. Sketches merge without counting anyone twice, so any span of days and any set of
restaurants can be estimated without reading orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..sources.tables import Sources
from .dimensions import latest_orders
from .refresh import stage
from .store import TableStore

LATEST_ORDERS, SUMMARIES = "dds/customer_orders", "dds/customer_days"
DAY = "order_day"
# 2^14 registers: a standard error below 1 %, in at most 8 KB for each restaurant and day.
SKETCH_BITS = 14


def day_summaries(orders: DataFrame) -> DataFrame:
    """restaurant_key, order_day, orders, customers (a sketch) of closed orders; an order without a user adds no customer."""
    # Sketches pass over empty text, which is a user id like any other, so each id gets a letter before it.
    user = F.concat(F.lit("u"), "user_key")
    return orders.where("order_status = 'CLOSED'").groupBy("restaurant_key", DAY).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("customers")
    )


def renew_summaries(store: TableStore, sources: Sources) -> list[str]:
    """Take in the order versions that came since the last run, and renew the summaries of the days they change.

    Returns these days. All tables and the cursor are committed together, so a run that fails can be repeated.
    """
    with store.together():
        return _renew(store, stage(store, sources, "order_docs"))


def _renew(store: TableStore, order_docs: DataFrame) -> list[str]:
    order = ["order_key", "update_ts", "object_id", "order_status", "user_key", "restaurant_key", "order_ts"]
    fresh = latest_orders(order_docs).select(*order, F.to_date("order_ts").alias(DAY)).checkpoint(eager=True)
    touched = fresh.select("order_key")
    current = store.read(LATEST_ORDERS)
    old = fresh.limit(0) if current is None else current.join(touched, "order_key", "left_semi").select(*fresh.columns).checkpoint(eager=True)
    latest = latest_per_key(old.unionByName(fresh), ["order_key"], ["update_ts", "object_id"]).checkpoint(eager=True)
    changed = latest.exceptAll(old).union(old.exceptAll(latest)).select(DAY).distinct()
    days = sorted(str(r[0]) for r in changed.collect())
    if days or current is None:
        content = latest.where(F.col(DAY).cast("string").isin(days))
        if current is not None:
            content = store.read_partitions(LATEST_ORDERS, days).join(touched, "order_key", "left_anti").select(*fresh.columns).unionByName(content)
        content = content.checkpoint(eager=True)
        store.write_partitions(LATEST_ORDERS, content, DAY, days)
        store.write_partitions(SUMMARIES, day_summaries(content), DAY, days)
    return days


def monthly_reach(summaries: DataFrame) -> DataFrame:
    """restaurant_key, year, month, orders (exact), customers (estimated) per restaurant, and with a null key for all together."""
    months = summaries.select("restaurant_key", F.year(DAY).alias("year"), F.month(DAY).alias("month"), "orders", "customers")
    place = [F.col(c) for c in ("restaurant_key", "year", "month")]
    merged = months.groupingSets([place, place[1:]], *place).agg(F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"))
    return merged.select(*place, "orders", F.hll_sketch_estimate("customers").cast("double").alias("customers"))
