"""Named jobs of the warehouse, each a function of (spark, source_dir) returning a DataFrame.

``source_dir`` holds the raw inputs as Parquet (see ``sources.tables``). Jobs that persist
tables (staging loads, dimensions, facts, marts, streams) take an optional ``warehouse`` folder and
return the table they wrote. With the same folder the next run continues where the last one ended: cursors,
surrogate ids and pending rows are kept. Without one, a run gets a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.times import ts_literal
from .operators.keys import assign_ids
from .operators.merge import upsert
from .operators.paging import after_cursor, next_batch, next_distinct_batch, page
from .operators.incremental import resolved_prefix
from .plans import analytics as A
from .plans import dimensions as Dm
from .plans import documents as Doc
from .plans import facts as Fc
from .plans import marts as M
from .plans import payments as Pay
from .plans import prices as Pr
from .plans import ranks as Rk
from .plans import reach as Re
from .plans import refresh as Rf
from .plans import reports as R
from .plans import staging as S
from .plans.cancellations import bonus_reversals
from .plans.detail import load_dimension, load_history, quarantine, replace_dimension
from .plans.menus import dish_pairs as pairs_of_dishes
from .plans.month_close import close_months
from .sources.responses import OBJECT_IDS, RESPONSES, latest_objects
from .sources.tables import Sources, source_path


class Warehouse:
    """Dimensions, facts and marts derived from one source folder, built once per job."""

    def __init__(self, spark: SparkSession, source_dir: str, before: dt.datetime | None = None):
        self.spark = spark
        self.src = Sources(spark, source_dir, before)

    @cached_property
    def users(self) -> DataFrame:
        return Dm.users(self.src.user_docs)

    @cached_property
    def restaurants(self) -> DataFrame:
        return Dm.restaurants(self.src.restaurant_docs)

    @cached_property
    def products(self) -> DataFrame:
        return Dm.products(self.src.restaurant_docs)[0]

    @cached_property
    def timestamps(self) -> DataFrame:
        return Dm.timestamps(self.src.order_docs)[0]

    @cached_property
    def orders(self) -> DataFrame:
        return Dm.orders(self.src.order_docs, self.users, self.restaurants, self.timestamps)

    @cached_property
    def couriers(self) -> DataFrame:
        return Dm.couriers(self.src.courier_feed)

    @cached_property
    def staged_deliveries(self) -> DataFrame:
        return Dm.latest_pulls(self.src.delivery_feed)

    @cached_property
    def deliveries(self) -> DataFrame:
        return Dm.deliveries(self.staged_deliveries, self.orders, self.src.courier_feed)

    @cached_property
    def delivery_facts(self) -> DataFrame:
        return Fc.delivery_facts(self.deliveries, self.couriers)

    @cached_property
    def events(self) -> DataFrame:
        return Doc.bonus_events(self.src.bonus_outbox)

    @cached_property
    def sales(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return Fc.product_sales(self.events, self.orders, self.products)


def _with_ids(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return assign_ids(df, key).select("id", *cols)


def _load_dimension(
    spark: SparkSession, table: str, rows: DataFrame, key: str, cols: list[str], warehouse: str | None
) -> DataFrame:
    """Load ``rows`` into a stored detail table and return it."""
    store = _store(spark, table.replace("/", "-").replace("_", "-"), warehouse)
    return load_dimension(store, table, rows.select(*cols), key).select("id", *cols)


# ---------------------------------------------------------------- dimensions


def dm_users(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """User dimension: first usable version of each user wins; stable surrogate ids."""
    return _load_dimension(spark, "dds/dm_users", Warehouse(spark, source_dir).users, "user_id", ["user_id", "user_name", "user_login"], warehouse)


def dm_restaurants(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Restaurant dimension: first usable version wins; valid until 2099-12-31."""
    return _load_dimension(
        spark,
        "dds/dm_restaurants",
        Warehouse(spark, source_dir).restaurants,
        "restaurant_id",
        ["restaurant_id", "restaurant_name", "active_from", "active_to"],
        warehouse,
    )


def dm_products(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Product dimension: one row per dish from its first menu appearance."""
    return _load_dimension(
        spark,
        "dds/dm_products",
        Warehouse(spark, source_dir).products,
        "product_id",
        ["product_id", "product_name", "product_price", "restaurant_key", "active_from", "active_to"],
        warehouse,
    )


def dm_timestamps(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Time dimension: distinct order placement times with their calendar parts."""
    return _load_dimension(
        spark, "dds/dm_timestamps", Warehouse(spark, source_dir).timestamps, "ts", ["ts", "year", "month", "day", "time", "date"], warehouse
    )


def dm_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Order dimension: latest status of each order whose user, restaurant and time are loaded;
    a status update keeps the order's id. The other orders are stored as pending."""
    w = Warehouse(spark, source_dir)
    judged = Dm.judged_orders(w.src.order_docs, w.users, w.restaurants, w.timestamps).checkpoint(eager=True)
    store = _store(spark, "dds-dm-orders", warehouse)
    store.write("dds/pending_orders", judged.where("not resolved").drop("resolved"))
    orders = judged.where("resolved").select(*Dm.ORDER_COLUMNS)
    return replace_dimension(store, "dds/dm_orders", orders, "order_key").select("id", *Dm.ORDER_COLUMNS)


def dm_couriers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Courier dimension: the first name a courier was pulled with."""
    return _load_dimension(spark, "dds/dm_couriers", Warehouse(spark, source_dir).couriers, "courier_key", ["courier_key", "courier_name"], warehouse)


def dm_deliveries(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Delivery dimension: valid deliveries of known orders and couriers, one per order.
    Deliveries that break a rule are stored in quarantine with the rules they failed."""
    w = Warehouse(spark, source_dir)
    judged = Dm.judged_deliveries(w.staged_deliveries, w.orders, w.src.courier_feed).checkpoint(eager=True)
    store = _store(spark, "dds-dm-deliveries", warehouse)
    quarantine(store, "dds/quarantined_deliveries", judged.where("size(failed) > 0"), "quarantine")
    valid = judged.where("size(failed) = 0").select(*Dm.DELIVERY_COLUMNS)
    return replace_dimension(store, "dds/dm_deliveries", valid, "delivery_key").select("id", *Dm.DELIVERY_COLUMNS)


def restaurant_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Restaurant dimension with name versions and validity intervals."""
    hist = Dm.restaurant_history(Sources(spark, source_dir).restaurant_docs)
    stored = load_history(_store(spark, "restaurant-history", warehouse), "dds/restaurant_versions", hist, "restaurant_id")
    return stored.select("id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def product_price_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Product dimension with versions for name, price and owner changes."""
    hist = Dm.product_history(Sources(spark, source_dir).restaurant_docs)
    stored = load_history(_store(spark, "product-history", warehouse), "dds/product_versions", hist, "product_id")
    return stored.select("id", "product_id", "restaurant_key", "product_name", "product_price", "active_from", "active_to")


def restaurant_full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Restaurant dimension rebuilt from the latest staged version of each restaurant, ids in key order."""
    latest = Dm.restaurants_latest(Sources(spark, source_dir).restaurant_docs)
    store = _store(spark, "restaurant-refresh", warehouse)
    # The new table is written as a new version; the old one stays readable until the
    # commit switches to it.
    table = store.write("dds/dm_restaurants", _with_ids(latest, "restaurant_id", ["restaurant_id", "restaurant_name", "active_from", "active_to"]))
    return table.select("id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def restaurant_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants with their current names."""
    return Dm.restaurant_directory(Sources(spark, source_dir).restaurant_docs)


def conform_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged deliveries cast to the detail types."""
    return Dm.conform_deliveries(Warehouse(spark, source_dir).staged_deliveries)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids for every order key, in ascending key order from 1."""
    keys = Sources(spark, source_dir).order_docs.select(F.col("object_id").alias("order_key"))
    from .operators.keys import dense_ids

    return dense_ids(keys, "order_key")


# ---------------------------------------------------------------- facts

WINDOW_FROM = dt.datetime(2026, 3, 1)
WINDOW_TO = dt.datetime(2026, 3, 2)
CATCHUP_TO = dt.datetime(2026, 3, 15)


DELIVERY_FACTS_TABLE = "dds/fct_couriers_deliveries"


def _priced_deliveries(store, w: Warehouse) -> DataFrame:
    """The delivery facts; those with a negative price are stored in quarantine."""
    judged = Fc.judged_delivery_facts(w.deliveries, w.couriers).checkpoint(eager=True)
    quarantine(store, "dds/quarantined_delivery_facts", judged.where("size(failed) > 0"), "quarantine")
    return judged.where("size(failed) = 0").select(*Fc.DELIVERY_FACT_COLUMNS)


def fct_deliveries_backfill(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Courier delivery facts over the whole history; stored facts whose delivery no longer counts go."""
    store = _store(spark, "fct-backfill", warehouse)
    facts = _priced_deliveries(store, Warehouse(spark, source_dir))
    return Fc.replace_delivery_facts(store, DELIVERY_FACTS_TABLE, facts).select(*Fc.DELIVERY_FACT_COLUMNS)


def fct_deliveries_window(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Delivery facts reloaded for the closed window [2026-03-01, 2026-03-02] into an empty
    table partitioned by order day."""
    store = _store(spark, "fct-window", warehouse)
    facts = _priced_deliveries(store, Warehouse(spark, source_dir))
    return Fc.reload_window(store, DELIVERY_FACTS_TABLE, facts, WINDOW_FROM, WINDOW_TO).select(*Fc.DELIVERY_FACT_COLUMNS)


def fct_deliveries_catchup(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """After the window load, append facts from the latest loaded order time to 2026-03-15."""
    store = _store(spark, "fct-catchup", warehouse)
    facts = _priced_deliveries(store, Warehouse(spark, source_dir))
    Fc.reload_window(store, DELIVERY_FACTS_TABLE, facts, WINDOW_FROM, WINDOW_TO)
    loaded = Fc.catch_up_store(store, DELIVERY_FACTS_TABLE, facts, CATCHUP_TO)
    return loaded.select(*Fc.DELIVERY_FACT_COLUMNS)


def latest_order_ts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order time loaded into the delivery facts."""
    return A.latest_order_ts(Warehouse(spark, source_dir).delivery_facts)


def _load_sales(spark: SparkSession, source_dir: str, warehouse: str | None = None):
    """Run the sales-fact load over the outbox (event-id cursor, pending retries)."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "sales", warehouse)
    Fc.load_product_sales(store, w.src.bonus_outbox, w.orders, w.products)
    return w, store, w.orders, w.products


def fct_product_sales(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sales facts per order and product from fully resolved bonus transactions."""
    _, store, _, _ = _load_sales(spark, source_dir, warehouse)
    valid, _ = Fc.split_valid_sales(store.read(Fc.SALES_TABLE))
    return valid.select("order_key", "product_key", "event_id", *Fc.SALES_MEASURES)


def pending_sales_events(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bonus transactions held back from the sales facts, with the reason."""
    _, store, orders, products = _load_sales(spark, source_dir, warehouse)
    pending = store.read(Fc.PENDING_TABLE)
    verdict = Fc.sales_acceptance(Doc.bonus_events(pending), orders, products)
    return verdict.select("event_id", "order_id", "reason", "unknown_products")


# ---------------------------------------------------------------- marts


def settlement_report(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each restaurant is owed per day from closed orders' sales, validated and written
    to the settlement mart."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "settlement", warehouse)
    mart = M.refresh_settlement(store, w.sales[0], w.orders, w.restaurants)
    return mart.select("restaurant_key", "restaurant_name", "settlement_date", "orders_count", *M.SETTLEMENT_AMOUNTS)


def restaurant_monthly_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The restaurant settlement per calendar month."""
    w = Warehouse(spark, source_dir)
    return M.settlement_by_month(w.sales[0], w.orders, w.restaurants)


def settlement_with_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement named by the restaurant version in force."""
    w = Warehouse(spark, source_dir)
    return M.settlement_with_history(w.sales[0], w.orders, Dm.restaurant_history(w.src.restaurant_docs))


def courier_ledger(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each courier is owed per month, validated and written to the ledger mart."""
    store = _store(spark, "ledger", warehouse)
    mart = M.refresh_ledger(store, Warehouse(spark, source_dir).delivery_facts)
    return mart.select("courier_key", "courier_name", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS)


def courier_ledger_by_order_ts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger per courier and raw order timestamp."""
    return M.courier_ledger_by_order_ts(Warehouse(spark, source_dir).delivery_facts).select(
        "courier_key", "courier_name", "order_ts", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS
    )


def courier_ledger_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly ledger with the tier minimum applied to each delivered order."""
    return M.courier_ledger(Warehouse(spark, source_dir).delivery_facts, per_order_minimum=True).select(
        "courier_key", "courier_name", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS
    )


def courier_monthly_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers per month and rating tier, and how many were lifted to the minimum."""
    return M.courier_monthly_tiers(Warehouse(spark, source_dir).delivery_facts)


def top_products_by_restaurant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's three best-selling dishes per month."""
    w = Warehouse(spark, source_dir)
    return M.top_products(w.sales[0], w.orders, w.products)


def platform_monthly_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the platform keeps each month after paying restaurants and couriers."""
    return M.platform_monthly_result(settlement_report(spark, source_dir), courier_ledger(spark, source_dir))


# ---------------------------------------------------------------- reports and analytics


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in later months."""
    return A.customer_retention(Warehouse(spark, source_dir).orders)


def order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and their value per restaurant, day and latest status, for operations."""
    return A.order_status_daily(Sources(spark, source_dir).order_docs)


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders and estimated distinct customers per restaurant and day."""
    return A.approx_daily_customers(Sources(spark, source_dir).order_docs)


def delivery_minutes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile delivery minutes per restaurant and month."""
    w = Warehouse(spark, source_dir)
    return A.delivery_minutes_quantiles(w.deliveries, w.orders)


def heavy_hitter_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants carrying at least one percent of all deliveries."""
    return A.heavy_hitter_restaurants(Warehouse(spark, source_dir).staged_deliveries)


def late_delivery_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries first pulled after the daily fact reload for their order day had run."""
    return A.late_delivery_arrivals(Sources(spark, source_dir).delivery_feed)


def bonus_flow_by_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus points paid and granted per bonus account and month."""
    s = Sources(spark, source_dir)
    return A.bonus_flow_by_user_month(s.bonus_outbox, s.bonus_users)


def bonus_rank_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rank each bonus account holds beside the rank its payments have earned, so that ranks can be corrected."""
    w = Warehouse(spark, source_dir)
    paid = Rk.paid_sums(w.sales[0], w.events, w.orders)
    return Rk.rank_review(w.src.bonus_users, w.src.bonus_ranks, paid, Rk.held_ranks(w.src.bonus_outbox))


def sales_price_check(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The price charged in each sale beside the one the menu showed when it was ordered."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "price-check", warehouse)
    versions = load_history(store, "dds/product_versions", Dm.product_history(w.src.restaurant_docs), "product_id")
    return Pr.price_check(store, w.sales[0], w.orders, versions)


def monthly_customer_reach(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Different customers per month of each restaurant and of all together, from stored summaries of days."""
    store = _store(spark, "reach", warehouse)
    Re.renew_summaries(store, Sources(spark, source_dir))
    return Re.monthly_reach(store.read(Re.SUMMARIES))


def cancelled_order_bonus_reversal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus points to give back and to take back for orders cancelled after their transaction was booked."""
    w = Warehouse(spark, source_dir)
    return bonus_reversals(w.sales[0], w.events, w.orders, w.src.order_docs).select(
        "order_key", "user_id", "points_to_return", "points_to_revoke", "cancelled_at", "was_closed"
    )


def dish_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes of a restaurant that are ordered together, and how much more often than chance."""
    w = Warehouse(spark, source_dir)
    return pairs_of_dishes(w.sales[0], w.orders)


def courier_hourly_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """What couriers are paid per hour on duty in each month."""
    return M.courier_hourly_pay(Warehouse(spark, source_dir).delivery_facts)


SLICE_FROM = dt.datetime(2026, 2, 1)
SLICE_TO = dt.datetime(2026, 3, 1)


def deliveries_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """February 2026 deliveries of the restaurant with the most deliveries."""
    staged = Warehouse(spark, source_dir).staged_deliveries
    busiest = A.busiest_restaurant(staged)
    return A.deliveries_slice(staged, busiest, SLICE_FROM, SLICE_TO)


def courier_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers whose name changed between pulls (the dimension keeps the first name)."""
    return A.courier_renames(Sources(spark, source_dir).courier_feed)


def courier_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Third page start: couriers sorted by name ascending, offset 2, limit 10."""
    couriers = Dm.couriers_latest(Sources(spark, source_dir).courier_feed)
    return page(couriers, ["name", "courier_id"], offset=2, limit=10).select("position", "courier_id", "name")


def ranks_keyset_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two ranks after id 1."""
    return next_batch(Sources(spark, source_dir).bonus_ranks, ["id"], [1], 2)


def outbox_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus transactions with id above 0, one row per id."""
    from .operators.dedup import first_per_key

    out = Sources(spark, source_dir).bonus_outbox
    tail = out.where((F.col("id") > 0) & (F.col("event_type") == "bonus_transaction")).select("id", "event_ts", "event_value")
    return first_per_key(tail, ["id"], ["event_ts", "event_value"])


DOCUMENT_CURSOR = (dt.datetime(2026, 3, 1, 12, 0, 0), "")


def document_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next 10,000 order documents after (2026-03-01 12:00:00, '')."""
    docs = Sources(spark, source_dir).order_docs
    cursor = [ts_literal(DOCUMENT_CURSOR[0]), F.lit(DOCUMENT_CURSOR[1])]
    return next_distinct_batch(docs, ["update_ts", "object_id"], cursor, 10_000).select("object_id", "update_ts", "object_value")


def order_item_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item line of each order's latest document version."""
    return R.order_item_lines(Sources(spark, source_dir).order_docs)


def canonical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant documents as canonical JSON text, so equal documents give equal text."""
    from .functions.canonical import canonical_documents as canon

    return canon(Sources(spark, source_dir).restaurant_docs)


def delivery_row_checks(spark: SparkSession, source_dir: str, warehouse: str | None = None, on_failure: str = "quarantine") -> DataFrame:
    """Every detail-layer rule each staged delivery breaks, stored in quarantine."""
    w = Warehouse(spark, source_dir)
    failures = R.delivery_row_checks(w.staged_deliveries, w.orders, w.src.courier_feed)
    return quarantine(_store(spark, "delivery-checks", warehouse), "dds/failed_deliveries", failures, on_failure)


def outbox_event_checks(spark: SparkSession, source_dir: str, warehouse: str | None = None, on_failure: str = "quarantine") -> DataFrame:
    """Every rule each bonus transaction breaks before it can become facts, stored in quarantine."""
    s = Sources(spark, source_dir)
    failures = R.outbox_event_checks(s.bonus_outbox, s.bonus_users)
    return quarantine(_store(spark, "event-checks", warehouse), "dds/failed_events", failures, on_failure)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repeated where the warehouse requires them to be unique."""
    w = Warehouse(spark, source_dir)
    return R.duplicate_key_report(w.staged_deliveries, w.src.bonus_users, w.src.bonus_outbox)


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References from orders, deliveries, sales and accounts that name no parent row."""
    w = Warehouse(spark, source_dir)
    return R.orphan_report(
        Dm.latest_orders(w.src.order_docs),
        w.users,
        w.restaurants,
        w.products,
        w.orders,
        w.staged_deliveries,
        w.src.courier_feed,
        w.events,
        w.src.bonus_users,
    )


def order_cost_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders whose document cost differs from the sum of their sales facts."""
    w = Warehouse(spark, source_dir)
    return R.order_cost_reconciliation(w.src.order_docs, w.orders, w.sales[0])


def settlement_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status and delivery records disagree, between the two payout flows."""
    w = Warehouse(spark, source_dir)
    return R.settlement_delivery_reconciliation(w.orders, w.staged_deliveries)


def orders_resolved_prefix(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Staged orders in load order up to the first one whose user or restaurant is unknown."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "orders-prefix", warehouse)
    position = ["update_ts", "object_id"]
    # The cursor is the last loaded position; a run starts after it, at the first order that did not resolve.
    saved = store.get_cursor("dds", "dm_orders", {})
    staged = Dm.latest_pulls_documents(w.src.order_docs)
    if saved:
        staged = staged.where(after_cursor(position, [ts_literal(dt.datetime.fromisoformat(saved["update_ts"])), saved["object_id"]]))
    versions = Doc.order_versions(staged).join(
        w.users.select(F.col("user_id").alias("_u")), F.col("user_key") == F.col("_u"), "left"
    ).join(w.restaurants.select(F.col("restaurant_id").alias("_r")), F.col("restaurant_key") == F.col("_r"), "left")
    resolved = F.col("usable") & F.col("_u").isNotNull() & F.col("_r").isNotNull()
    loaded, _ = resolved_prefix(versions, position, resolved)
    loaded = loaded.select(F.col("object_id").alias("order_key"), "order_status", "update_ts").checkpoint(eager=True)
    last = loaded.agg(F.max(F.struct("update_ts", "order_key")).alias("c")).first()["c"]
    cursor = {"update_ts": last["update_ts"].isoformat(sep=" ", timespec="microseconds"), "object_id": last["order_key"]} if last else saved
    merged = upsert(store.read("dds/prefix_orders"), loaded, ["order_key"], ["update_ts"])
    return store.write("dds/prefix_orders", merged, cursor=("dds", "dm_orders", cursor))


def batched_sales_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and pending bonus transactions after each daily batch of the outbox."""
    s = Sources(spark, source_dir)
    return A.batched_sales_replay(s.order_docs, s.user_docs, s.restaurant_docs, s.bonus_outbox)


# ---------------------------------------------------------------- staging loads


def _store(spark: SparkSession, label: str, warehouse: str | None):
    """The tables under ``warehouse``, or under a new folder if none is given."""
    from .plans.store import TableStore
    from .session import fresh_folder

    return TableStore(spark, warehouse or fresh_folder(spark, label))


def stg_ranks(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bonus ranks copied into staging, batch by batch after an id cursor."""
    store = _store(spark, "stg-ranks", warehouse)
    ranks = Sources(spark, source_dir).bonus_ranks
    S.catch_up(lambda: S.load_ranks(store, ranks))
    return store.read(S.TABLES["stg_ranks"])


def stg_bonus_users(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bonus accounts staged with the first account per order user id."""
    store = _store(spark, "stg-bonus-users", warehouse)
    S.load_bonus_users(store, Sources(spark, source_dir).bonus_users)
    return store.read(S.TABLES["stg_bonus_users"])


def stg_outbox(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every outbox event staged once, after an id cursor."""
    store = _store(spark, "stg-outbox", warehouse)
    outbox = Sources(spark, source_dir).bonus_outbox
    S.catch_up(lambda: S.load_outbox(store, outbox))
    return store.read(S.TABLES["stg_outbox"])


def _stage_documents(spark: SparkSession, source_dir: str, workflow: str, source: str, warehouse: str | None) -> DataFrame:
    store = _store(spark, workflow.replace("_", "-"), warehouse)
    S.catch_up_documents(store, workflow, getattr(Sources(spark, source_dir), source))
    return S.staged_documents(store, workflow).select("object_id", "object_value", "update_ts", "load_seq")


def stg_restaurants(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest version of each restaurant document, loaded 10,000 versions per run."""
    return _stage_documents(spark, source_dir, "stg_restaurants", "restaurant_docs", warehouse)


def stg_users(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest version of each user document, loaded 10,000 versions per run."""
    return _stage_documents(spark, source_dir, "stg_users", "user_docs", warehouse)


def stg_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest version of each order document, loaded 10,000 versions per run."""
    return _stage_documents(spark, source_dir, "stg_orders", "order_docs", warehouse)


def stg_couriers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Couriers staged from the couriers feed, the latest pull winning."""
    store = _store(spark, "stg-couriers", warehouse)
    S.load_feed(store, "stg_couriers", Sources(spark, source_dir).courier_feed, "courier_id")
    return store.read(S.TABLES["stg_couriers"]).select("courier_id", "name")


def stg_deliveries(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Deliveries staged from the deliveries feed, the latest pull winning."""
    store = _store(spark, "stg-deliveries", warehouse)
    S.load_feed(store, "stg_deliveries", Sources(spark, source_dir).delivery_feed, "delivery_id")
    return store.read(S.TABLES["stg_deliveries"])


def load_cursors(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """High-water marks of the five cursor-driven staging loads after they caught up."""
    store = _store(spark, "stg-cursors", warehouse)
    src = Sources(spark, source_dir)
    S.catch_up(lambda: S.load_ranks(store, src.bonus_ranks))
    S.catch_up(lambda: S.load_outbox(store, src.bonus_outbox))
    for workflow, source in (("stg_restaurants", "restaurant_docs"), ("stg_users", "user_docs"), ("stg_orders", "order_docs")):
        S.catch_up_documents(store, workflow, getattr(src, source))
    return S.cursor_report(store, ["stg_ranks", "stg_outbox", "stg_restaurants", "stg_users", "stg_orders"])


# ---------------------------------------------------------------- standing warehouse

# The history is replayed in two runs: what had come by this time, and then everything.
FIRST_RUN_BEFORE = dt.datetime(2026, 4, 1)


def _replay(spark: SparkSession, source_dir: str, store, **marts: bool) -> Iterator[int]:
    """Refresh the warehouse twice, and give control back after each run."""
    for run, before in enumerate((FIRST_RUN_BEFORE, None), 1):
        Rf.refresh(store, Sources(spark, source_dir, before), **marts)
        yield run


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring a standing warehouse up to date in two runs, and log what each changed in every table."""
    store = _store(spark, "refresh", warehouse)
    states = {name: store.read(table) for name, (table, _) in Rf.TABLES.items()}
    log = []
    for run in _replay(spark, source_dir, store):
        for name, (table, keys) in Rf.TABLES.items():
            now = store.read(table)
            log.append(Rf.change_counts(states[name], now, keys).select(F.lit(run).alias("run"), F.lit(name).alias("table_name"), "*"))
            states[name] = now
    return reduce(DataFrame.union, log)


def dm_orders_incremental(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The order dimension loaded in two runs, with the run each order came in and the run that last changed it."""
    store = _store(spark, "orders-refresh", warehouse)
    first, second = (store.read(Rf.ORDERS) for _ in _replay(spark, source_dir, store, sales=False, deliveries=False))
    seen = Rf.compared(first, second, ["order_key"])
    return second.join(seen, "order_key").select(
        "id", *Dm.ORDER_COLUMNS, F.when(F.col("was"), 1).otherwise(2).alias("first_run"), F.when(F.col("same"), 1).otherwise(2).alias("changed_run")
    )


def settlement_incremental_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily restaurant settlement kept in two runs, with the run that last changed each day."""
    store = _store(spark, "settlement-refresh", warehouse)
    first, second = (store.read(M.SETTLEMENT_MART) for _ in _replay(spark, source_dir, store, deliveries=False))
    seen = Rf.compared(first, second, M.SETTLEMENT_KEYS, ["orders_count", *M.SETTLEMENT_AMOUNTS])
    return second.join(seen, M.SETTLEMENT_KEYS).select(
        "restaurant_key", "restaurant_name", "settlement_date", "orders_count", *M.SETTLEMENT_AMOUNTS, F.when(F.col("same"), 1).otherwise(2).alias("changed_run")
    )


def quarantine_retry(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders, deliveries and bonus events held back by either of two runs; those the second no longer holds were released."""
    store = _store(spark, "quarantine-refresh", warehouse)
    first, second = (Rf.held_back(store) for _ in _replay(spark, source_dir, store))
    both = first.withColumnRenamed("reasons", "_first").join(second.withColumnRenamed("reasons", "_second"), ["source", "row_key"], "full_outer")
    return both.select(
        "source", "row_key", F.col("_first").isNotNull().alias("held_run_1"), F.col("_second").isNotNull().alias("held_run_2"), F.coalesce("_second", "_first").alias("reasons")
    )


def courier_ledger_month_close(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each courier month was paid when it closed, and the adjustments paid in later months."""
    w = Warehouse(spark, source_dir)
    return close_months(_store(spark, "month-close", warehouse), w.src.delivery_feed, w.orders, w.couriers)


def monthly_payment_run(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The transfers to every restaurant and courier at each month's close, with later changes set off."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "payments", warehouse)
    states = Pay.order_states(w.src.order_docs, w.users, w.restaurants).checkpoint(eager=True)
    sales = Fc.product_sales(w.events, states, w.products)[0]
    changes = store.write(Pay.DAY_CHANGES, Pay.settlement_changes(sales, states))
    return Pay.pay_months(store, changes, close_months(store, w.src.delivery_feed, w.orders, w.couriers))


def rest_paging_replay(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Couriers and deliveries staged from recorded endpoint responses, page after page to the end of each pull."""
    store = _store(spark, "paging", warehouse)
    objects = latest_objects(spark.read.schema(RESPONSES).parquet(source_path(source_dir, "api_responses"))).checkpoint(eager=True)
    staged = []
    for endpoint in OBJECT_IDS:
        table = f"stg/api_{endpoint}_objects"
        fresh = objects.where(F.col("endpoint") == endpoint)
        staged.append(store.write(table, upsert(store.read(table), fresh, ["endpoint", "object_id"], ["response_id"], newer_only=True)))
    return reduce(DataFrame.unionByName, staged)


# ---------------------------------------------------------------- streams


def _stream_source(source_dir: str, name: str) -> str:
    from .sources.tables import source_path

    return source_path(source_dir, name)


def outbox_stream_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The outbox read as a stream into staging, each event once."""
    from .sources.tables import SOURCE_SCHEMAS
    from .streaming import loads as L

    store = _store(spark, "outbox-stream", warehouse)
    L.run_stream(
        spark, _stream_source(source_dir, "bonus_outbox"), SOURCE_SCHEMAS["bonus_outbox"],
        L.outbox_batch(store), f"{store.root}/_checkpoints/outbox",
    )
    return store.read("stg/bonussystem_events")


def document_stream_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Three document exports read as streams; staging keeps each document's newest version."""
    from .sources.tables import SOURCE_SCHEMAS
    from .streaming import loads as L

    store = _store(spark, "document-stream", warehouse)
    parts = []
    for collection, source in L.COLLECTIONS.items():
        table = f"stg/ordersystem_{collection}"
        L.run_stream(
            spark, _stream_source(source_dir, source), SOURCE_SCHEMAS[source],
            L.latest_version_batch(store, table, "object_id", "update_ts"), f"{store.root}/_checkpoints/{collection}",
        )
        parts.append(store.read(table).select(F.lit(collection).alias("collection"), "object_id", "object_value", "update_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_stream_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The deliveries feed read as a stream; staging keeps each delivery's latest pull."""
    from .sources.tables import DELIVERY_COLUMNS, SOURCE_SCHEMAS
    from .streaming import loads as L

    store = _store(spark, "delivery-stream", warehouse)
    L.run_stream(
        spark, _stream_source(source_dir, "delivery_feed"), SOURCE_SCHEMAS["delivery_feed"],
        L.latest_version_batch(store, "stg/api_deliveries", "delivery_id", "fetched_at"), f"{store.root}/_checkpoints/deliveries",
    )
    return store.read("stg/api_deliveries").select(*DELIVERY_COLUMNS)


def sales_stream_settlement(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Streamed bonus transactions turned into sales facts, keeping the daily settlement current."""
    from .sources.tables import SOURCE_SCHEMAS
    from .streaming import loads as L

    w = Warehouse(spark, source_dir)
    store = _store(spark, "sales-stream", warehouse)
    orders = w.orders.checkpoint(eager=True)
    products = w.products.checkpoint(eager=True)
    L.run_stream(
        spark, _stream_source(source_dir, "bonus_outbox"), SOURCE_SCHEMAS["bonus_outbox"],
        L.sales_batch(store, orders, products, w.restaurants), f"{store.root}/_checkpoints/sales",
    )
    mart = store.read(M.SETTLEMENT_MART)
    if mart is None:
        return M.settlement_by_day(w.sales[0].limit(0), orders, w.restaurants)
    return mart.select("restaurant_key", "restaurant_name", "settlement_date", "orders_count", *M.SETTLEMENT_AMOUNTS)


def courier_ledger_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Delivery pulls read as a stream, keeping the monthly courier ledger current."""
    from .sources.tables import SOURCE_SCHEMAS
    from .streaming import loads as L

    w = Warehouse(spark, source_dir)
    store = _store(spark, "ledger-stream", warehouse)
    orders = w.orders.checkpoint(eager=True)
    L.run_stream(
        spark, _stream_source(source_dir, "delivery_feed"), SOURCE_SCHEMAS["delivery_feed"],
        L.ledger_batch(store, orders, w.src.courier_feed, w.couriers), f"{store.root}/_checkpoints/ledger",
    )
    ledger = store.read(M.LEDGER_MART)
    cols = ["courier_key", "courier_name", "settlement_year", "settlement_month", *M.LEDGER_AMOUNTS]
    if ledger is None:
        return M.courier_ledger(w.delivery_facts.limit(0)).select(*cols)
    return ledger.select(*cols)


def endpoint_change_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Endpoint responses read as a stream into a log of every change to a courier or delivery."""
    from .session import checkpoint_root, fresh_folder
    from .streaming import endpoints as E
    from .streaming import loads as L

    checkpoint_root(spark)
    root = warehouse or fresh_folder(spark, "endpoint-changes")
    L.run_stream(spark, _stream_source(source_dir, "api_responses"), RESPONSES, E.change_batch(spark, root), f"{root}/_checkpoints/responses")
    return E.change_log(spark, root)


def delivery_minutes_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-minute predictions for every detail delivery, from a model fitted on the
    training part (the ``split`` column marks the held-out part)."""
    from .plans import model as ML

    w = Warehouse(spark, source_dir)
    return ML.fit_and_predict(ML.delivery_examples(w.deliveries, w.orders))
