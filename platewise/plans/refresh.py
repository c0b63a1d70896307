"""One scheduled run of a standing warehouse: new source rows, through staging and detail, to both payout marts.

A run reads only the source rows that came since the last one. What they touch decides what is judged again:

* an order is judged when it has a new version or is still pending;
* the deliveries and bonus events of an order are judged together, when one of them is new, the order was
  judged, or a courier or dish they wait for has come;
* the marts recompute the restaurant days and courier months of those orders, from stored facts.

Large tables are partitioned by order day, and only the days of touched orders are rewritten. All tables and
cursors of a run are committed together, so a run that stops on the way leaves nothing and can be repeated.
A refreshed warehouse needs a folder of its own; the jobs that load single tables keep theirs in another form.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..operators.quality import split_by_rules
from ..sources.tables import POSITIONS, Sources
from . import dimensions as Dm
from . import documents as D
from . import facts as Fc
from . import marts as M
from . import reports as R
from .detail import load_dimension, with_lasting_ids
from .store import TableStore

DAY = Fc.FACT_DAY
ORDERS, DELIVERIES, DELIVERY_FACTS = "dds/dm_orders", "dds/dm_deliveries", "dds/fct_couriers_deliveries"
PENDING_ORDERS, UNUSABLE_ORDERS = "dds/pending_orders", "dds/unusable_orders"
FAILED_DELIVERIES, PENDING_EVENTS, EVENT_LINES = "dds/failed_deliveries", "dds/pending_events", "dds/event_lines"

# The stored tables of a refreshed warehouse with their business keys.
TABLES: dict[str, tuple[str, list[str]]] = {
    "dm_users": ("dds/dm_users", ["user_id"]),
    "dm_restaurants": ("dds/dm_restaurants", ["restaurant_id"]),
    "dm_products": ("dds/dm_products", ["product_id"]),
    "dm_timestamps": ("dds/dm_timestamps", ["ts"]),
    "dm_orders": (ORDERS, ["order_key"]),
    "dm_couriers": ("dds/dm_couriers", ["courier_key"]),
    "dm_deliveries": (DELIVERIES, ["delivery_key"]),
    "fct_product_sales": (Fc.SALES_TABLE, ["order_key", "product_key"]),
    "fct_deliveries_backfill": (DELIVERY_FACTS, ["delivery_key"]),
    "settlement_report": (M.SETTLEMENT_MART, M.SETTLEMENT_KEYS),
    "courier_ledger": (M.LEDGER_MART, M.LEDGER_KEYS),
}


def stage(store: TableStore, sources: Sources, name: str) -> DataFrame:
    """Add the rows of a source that came since the last run to staging, each once, and return them.

    More rows may have come with the very position the last run ended at, so those are told apart by key.
    The cursor follows the rows, so this belongs inside ``store.together()``, which commits both at once.
    """
    table, (position, key) = f"stg/{name}", POSITIONS[name]
    source = getattr(sources, name)
    saved = store.get_cursor("stg", name, {"load_seq": 0})
    if "last" in saved:
        last = F.lit(saved["last"]).cast(source.schema[position].dataType)
        known = store.read(table).where(F.col(position) == last).select(*key)
        source = source.where(F.col(position) >= last).join(known, key, "left_anti")
    seq = saved["load_seq"] + 1
    fresh = store.append(table, latest_per_key(source, key, []).withColumn("load_seq", F.lit(seq)))
    top = fresh.agg(F.max(position).cast("string")).first()[0]
    if top is not None:
        store.set_cursor("stg", name, {"load_seq": seq, "last": top})
    return fresh.drop("load_seq")


def _keys(*parts: DataFrame) -> DataFrame:
    """The distinct values of several one-column tables."""
    return reduce(DataFrame.union, parts).distinct().checkpoint(eager=True)


def _replace(store: TableStore, table: str, fresh: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the rows of the given ``orders`` in a table kept by order day; returns their old and new rows."""
    fresh = fresh.checkpoint(eager=True)
    current = store.read(table)
    old = fresh.limit(0) if current is None else current.join(orders, "order_key", "left_semi").select(*fresh.columns).checkpoint(eager=True)
    days = sorted(str(r[0]) for r in old.select(DAY).union(fresh.select(DAY)).distinct().collect())
    if days or current is None:
        content = fresh
        if current is not None:
            content = store.read_partitions(table, days).join(orders, "order_key", "left_anti").select(*fresh.columns).unionByName(fresh)
        store.write_partitions(table, content, DAY, days)
    return old, fresh


def _replace_small(store: TableStore, table: str, fresh: DataFrame, judged: DataFrame, key: str) -> None:
    """Replace the held-back rows whose ``key`` was judged again."""
    current = store.read(table)
    store.write(table, fresh if current is None else current.join(judged, key, "left_anti").unionByName(fresh))


def load_orders(store: TableStore, sources: Sources) -> DataFrame:
    """Load users, restaurants, dishes, times and orders; returns the keys of all orders judged.

    Orders whose latest usable version names an unknown user or restaurant leave the table and wait in
    ``dds/pending_orders`` with the reasons.
    """
    restaurant_docs, order_docs = stage(store, sources, "restaurant_docs"), stage(store, sources, "order_docs")
    users = load_dimension(store, "dds/dm_users", Dm.users(stage(store, sources, "user_docs")), "user_id")
    restaurants = load_dimension(store, "dds/dm_restaurants", Dm.restaurants(restaurant_docs), "restaurant_id")
    # Menus and orders are parsed once, for all that is made of them.
    products, rejected = Dm.split_products(Dm.judged_products(restaurant_docs).checkpoint(eager=True))
    # A dish first listed with a negative price stays out, whatever its later versions say.
    refused = store.read("dds/rejected_products")
    store.append("dds/rejected_products", rejected)
    load_dimension(store, "dds/dm_products", products if refused is None else products.join(refused, "product_id", "left_anti"), "product_id")
    versions = D.order_versions(order_docs).checkpoint(eager=True)
    times = load_dimension(store, "dds/dm_timestamps", Dm.timestamps(order_docs, versions)[0], "ts")

    columns = [*Dm.ORDER_COLUMNS, "update_ts"]
    latest = Dm.latest_orders(order_docs, versions=versions).select(*columns)
    pending = store.read(PENDING_ORDERS)
    if pending is not None:
        latest = latest_per_key(latest.unionByName(pending.select(*columns)), ["order_key"], ["update_ts"])
    judged = Dm.resolve_orders(latest, users, restaurants, times).checkpoint(eager=True)
    touched = judged.select("order_key")
    resolved = judged.where("resolved").select(*Dm.ORDER_COLUMNS, F.to_date("order_ts").alias(DAY))
    old, new = _replace(store, ORDERS, with_lasting_ids(store, ORDERS, resolved, "order_key"), touched)
    store.write(PENDING_ORDERS, judged.where("not resolved").drop("resolved"))

    unusable = order_docs.select(F.col("object_id").alias("order_key"))
    before = store.read(UNUSABLE_ORDERS)
    unusable = (unusable if before is None else unusable.union(before)).distinct().join(touched, "order_key", "left_anti")
    store.write(UNUSABLE_ORDERS, unusable.join(store.read(ORDERS), "order_key", "left_anti"))
    # The days an order has left and come to, for the settlement.
    pairs = old.union(new).select("order_key", "restaurant_key", F.col(DAY).alias("settlement_date"))
    store.write("dds/moved_orders", pairs.distinct())
    return touched


def load_sales(store: TableStore, sources: Sources, orders: DataFrame) -> None:
    """Judge the bonus events of touched ``orders`` again with the new and pending ones, and refresh the settlement days they change."""
    lines = store.append(EVENT_LINES, Fc.event_rows(D.bonus_events(stage(store, sources, "bonus_outbox"))))
    waiting = store.read(PENDING_EVENTS)
    affected = _keys(orders, lines.select("order_id"), *([] if waiting is None else [waiting.select("order_id")])).where("order_key is not null")
    again = store.read(EVENT_LINES).join(affected.withColumnRenamed("order_key", "order_id"), "order_id", "left_semi").select(*lines.columns)
    stored = store.read(ORDERS)
    judged = Fc.judged_rows(again.union(lines.where("order_id is null")), stored, store.read("dds/dm_products")).checkpoint(eager=True)
    _replace_small(store, PENDING_EVENTS, Fc.verdicts(judged).where("reason is not null"), judged.select("event_id").distinct(), "event_id")
    rows = latest_per_key(Fc.fact_rows(judged.where("reason is null")), ["order_key", "product_key"], ["event_id"])
    facts, _ = split_by_rules(rows, Fc.sales_rules())
    old, new = _replace(store, Fc.SALES_TABLE, facts.join(stored.select("order_key", DAY), "order_key"), affected)

    sold = old.union(new).select("order_key").distinct()
    changed = stored.join(sold, "order_key", "left_semi").select("restaurant_key", F.col(DAY).alias("settlement_date"))
    scope = changed.union(store.read("dds/moved_orders").select("restaurant_key", "settlement_date")).distinct().checkpoint(eager=True)
    days = sorted(str(r[0]) for r in scope.select("settlement_date").distinct().collect())
    M.refresh_settlement(store, store.read_partitions(Fc.SALES_TABLE, days), store.read_partitions(ORDERS, days), store.read("dds/dm_restaurants"), scope=scope)


def load_deliveries(store: TableStore, sources: Sources, orders: DataFrame) -> None:
    """Judge all deliveries of touched ``orders`` and of newly pulled ones, and refresh the courier months they change."""
    feed = stage(store, sources, "courier_feed")
    before = store.read("dds/dm_couriers")
    hired = feed.select("courier_id") if before is None else feed.join(before, F.col("courier_id") == F.col("courier_key"), "left_anti").select("courier_id")
    couriers = load_dimension(store, "dds/dm_couriers", Dm.couriers(feed), "courier_key")
    pulls = stage(store, sources, "delivery_feed")
    staged = store.read("stg/delivery_feed").select(*pulls.columns)
    named = [staged.join(keys.distinct(), keys.columns, "left_semi").select("order_id") for keys in (pulls.select("delivery_id"), hired)]
    affected = _keys(orders, *named)
    of_affected = affected.withColumnRenamed("order_key", "order_id")
    ids = staged.join(of_affected, "order_id", "left_semi").select("delivery_id").distinct()
    latest = Dm.latest_pulls(staged.join(ids, "delivery_id", "left_semi")).join(of_affected, "order_id", "left_semi").checkpoint(eager=True)

    known = couriers.select(F.col("courier_key").alias("courier_id"))
    failed = R.delivery_row_checks(latest, store.read(ORDERS), known).join(latest.select("delivery_id", F.col("order_id").alias("order_key")), "delivery_id")
    _replace_small(store, FAILED_DELIVERIES, failed, affected, "order_key")
    valid = Dm.deliveries(latest, store.read(ORDERS), known).withColumn(DAY, F.to_date("order_ts"))
    _, valid = _replace(store, DELIVERIES, with_lasting_ids(store, DELIVERIES, valid, "delivery_key"), affected)
    facts = Fc.delivery_facts(valid, couriers).withColumn(DAY, F.to_date("order_ts"))
    old, new = _replace(store, DELIVERY_FACTS, facts, affected)

    scope = M.with_period(old.union(new)).select(*M.LEDGER_KEYS).distinct().checkpoint(eager=True)
    months = sorted({f"{r[0]:04d}-{r[1]:02d}" for r in scope.select("settlement_year", "settlement_month").distinct().collect()})
    M.refresh_ledger(store, store.read_partitions(DELIVERY_FACTS, months), scope=scope)


def refresh(store: TableStore, sources: Sources, sales: bool = True, deliveries: bool = True) -> None:
    """Bring the warehouse up to date with its sources.

    ``sales`` and ``deliveries`` choose the facts and marts to keep, which must stay the same for all runs.
    """
    for kept, table in ((sales, Fc.SALES_TABLE), (deliveries, DELIVERY_FACTS)):
        if store.exists(ORDERS) and store.exists(table) != kept:
            raise ValueError(f"earlier runs {'did not keep' if kept else 'kept'} {table}")
    with store.together():
        orders = load_orders(store, sources)
        if sales:
            load_sales(store, sources, orders)
        if deliveries:
            load_deliveries(store, sources, orders)


def compared(before: DataFrame | None, after: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """Every key of two states of a table, with ``was``, ``stays`` and ``same``: present before, after, and with equal ``measures``
    (all columns but the surrogate id, if not named)."""
    chosen = F.struct(*[c for c in measures or after.columns if c not in ("id", *keys)])
    new = after.select(*keys, chosen.alias("_new"))
    old = new.limit(0).withColumnRenamed("_new", "_old") if before is None else before.select(*keys, chosen.alias("_old"))
    both = old.join(new, list(keys), "full_outer")
    return both.select(*keys, F.col("_old").isNotNull().alias("was"), F.col("_new").isNotNull().alias("stays"), F.col("_old").eqNullSafe(F.col("_new")).alias("same"))


def change_counts(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many keys were inserted, changed and removed, and how many there are now."""
    return compared(before, after, keys).agg(
        F.count_if(F.expr("not was")).alias("inserted"),
        F.count_if(F.expr("was and stays and not same")).alias("changed"),
        F.count_if(F.expr("not stays")).alias("removed"),
        F.count_if("stays").alias("total"),
    )


def held_back(store: TableStore) -> DataFrame:
    """source, row_key, reasons: the orders, deliveries and bonus events that wait for a later run."""
    parts = [
        store.read(PENDING_ORDERS).select(F.lit("order"), "order_key", "reasons"),
        store.read(UNUSABLE_ORDERS).select(F.lit("order"), "order_key", F.array(F.lit("unusable"))),
        store.read(FAILED_DELIVERIES).select(F.lit("delivery"), "delivery_id", "failed"),
        store.read(PENDING_EVENTS).select(F.lit("event"), F.col("event_id").cast("string"), F.array("reason")),
    ]
    return reduce(DataFrame.union, parts).toDF("source", "row_key", "reasons")
