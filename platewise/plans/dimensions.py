"""Detail-layer dimensions built from the staged inputs.

Every builder here is a pure function over the whole history of its inputs, so it gives
the same table as the incremental loads converge to. Surrogate ids are added separately
(``operators.keys``) so that the incremental loads can keep ids already given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.times import open_end, parse_fraction, time_text
from ..operators.dedup import first_per_key, latest_per_key
from ..operators.history import versions_from_observations
from ..operators.quality import failed_rules, split_by_rules
from . import documents as D


def users(user_docs: DataFrame) -> DataFrame:
    """user_id, user_name, user_login: the first usable version of each user wins."""
    v = D.user_versions(user_docs).where("usable").drop("usable")
    first = first_per_key(v, ["user_id"], ["update_ts", "object_id"])
    return first.select("user_id", "user_name", "user_login")


def restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """restaurant_id, restaurant_name, active_from, active_to: first usable version wins."""
    v = D.restaurant_versions(restaurant_docs).where("usable").select(
        "restaurant_id", "update_ts", "object_id", "restaurant_name", "doc_ts"
    )
    first = first_per_key(v, ["restaurant_id"], ["update_ts", "object_id"])
    return first.select(
        "restaurant_id",
        "restaurant_name",
        F.col("doc_ts").alias("active_from"),
        open_end().alias("active_to"),
    )


def restaurant_directory(restaurant_docs: DataFrame) -> DataFrame:
    """restaurant_id, name: the current name, from the latest version with a string _id and name."""
    v = D.restaurant_versions(restaurant_docs).where("named").select("object_id", "update_ts", "restaurant_name")
    latest = latest_per_key(v, ["object_id"], ["update_ts"])
    return latest.select(F.col("object_id").alias("restaurant_id"), F.col("restaurant_name").alias("name"))


def restaurants_latest(restaurant_docs: DataFrame) -> DataFrame:
    """restaurant_id, restaurant_name, active_from (staging update_ts), active_to: the latest
    version of each staged restaurant that carries a string name."""
    v = D.restaurant_versions(restaurant_docs).where(F.col("restaurant_name").isNotNull())
    v = v.select("object_id", "update_ts", "restaurant_name")
    latest = latest_per_key(v, ["object_id"], ["update_ts"])
    return latest.select(
        F.col("object_id").alias("restaurant_id"),
        "restaurant_name",
        F.col("update_ts").alias("active_from"),
        open_end().alias("active_to"),
    )


def restaurant_history(restaurant_docs: DataFrame) -> DataFrame:
    """Versions of each restaurant's name: restaurant_id, restaurant_name, active_from, active_to.

    Identical repeated rows are one version; a version repeating the previous name is dropped.
    """
    v = D.restaurant_versions(restaurant_docs).where("usable").select(
        "restaurant_id", "update_ts", "restaurant_name", "doc_ts"
    ).dropDuplicates(["restaurant_id", "update_ts", "restaurant_name", "doc_ts"])
    hist = versions_from_observations(
        v, "restaurant_id", ["update_ts", "doc_ts", "restaurant_name"], ["restaurant_name"], "doc_ts", open_end()
    )
    return hist.select("restaurant_id", "restaurant_name", "active_from", "active_to")


def judged_products(restaurant_docs: DataFrame) -> DataFrame:
    """One row per menu item id from its first appearance, with the rules it has ``failed``.

    product_id, product_name, product_price, restaurant_key, active_from, active_to.
    A first appearance with a negative price fails as 'negative_price'.
    """
    items = D.menu_appearances(restaurant_docs)
    first = first_per_key(items, ["product_id"], ["update_ts", "restaurant_key", "position"])
    shaped = first.select(
        "product_id",
        "product_name",
        F.col("product_price").cast(P.MONEY).alias("product_price"),
        "restaurant_key",
        F.col("doc_ts").alias("active_from"),
        open_end().alias("active_to"),
    )
    return shaped.withColumn("failed", failed_rules({"negative_price": F.col("product_price") < 0}))


def split_products(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, rejected) of ``judged_products``."""
    return judged.where(F.size("failed") == 0).drop("failed"), judged.where(F.size("failed") > 0)


def products(restaurant_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, rejected): the menu items by their first appearance, and those that fail there."""
    return split_products(judged_products(restaurant_docs))


def product_history(restaurant_docs: DataFrame) -> DataFrame:
    """Versions of each dish: product_id, restaurant_key, product_name, product_price, active_from, active_to.

    Appearances are ordered by version time (first position within a version); one equal in
    name, price and restaurant to the previous is dropped; versions omitting the dish change nothing.
    """
    items = D.menu_appearances(restaurant_docs)
    per_version = first_per_key(items, ["product_id", "update_ts"], ["position", "restaurant_key"])
    hist = versions_from_observations(
        per_version,
        "product_id",
        ["update_ts", "doc_ts"],
        ["product_name", "product_price", "restaurant_key"],
        "doc_ts",
        open_end(),
    )
    return hist.select(
        "product_id",
        "restaurant_key",
        "product_name",
        F.col("product_price").cast(P.MONEY).alias("product_price"),
        "active_from",
        "active_to",
    )


def timestamp_rules() -> dict:
    return {
        "year_out_of_range": (F.col("year") < 2020) | (F.col("year") >= 2500),
        "month_out_of_range": (F.col("month") < 0) | (F.col("month") > 12),
        "day_out_of_range": (F.col("day") < 0) | (F.col("day") > 31),
    }


def timestamps(order_docs: DataFrame, versions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(timestamps, rejected): distinct order placement times of any status, with their parts.

    ``versions`` are the documents already parsed, if they are.
    """
    versions = D.order_versions(order_docs) if versions is None else versions
    ts = versions.where(F.col("order_ts").isNotNull()).select(F.col("order_ts").alias("ts")).distinct()
    parts = ts.select(
        "ts",
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        time_text("ts").alias("time"),
        F.to_date("ts").alias("date"),
    )
    return split_by_rules(parts, timestamp_rules())


def latest_orders(order_docs: DataFrame, with_items: bool = False, versions: DataFrame | None = None) -> DataFrame:
    """The latest usable version of each order (whatever its references), from the ``versions`` already parsed if given."""
    versions = D.order_versions(order_docs, with_items=with_items) if versions is None else versions
    v = versions.where("usable").drop("usable")
    return latest_per_key(v, ["order_key"], ["update_ts", "object_id"])


ORDER_COLUMNS = ["order_key", "order_status", "user_key", "restaurant_key", "order_ts"]


def resolve_orders(latest: DataFrame, users_dim: DataFrame, restaurants_dim: DataFrame, timestamps_dim: DataFrame | None = None) -> DataFrame:
    """Orders with ``resolved``, whether their user, restaurant and time are loaded, and the ``reasons`` if not."""
    u = users_dim.select(F.col("user_id").alias("_u"))
    r = restaurants_dim.select(F.col("restaurant_id").alias("_r"))
    found = latest.join(u, latest.user_key == u._u, "left").join(r, latest.restaurant_key == r._r, "left")
    rules = {"unknown_user": F.col("_u").isNull(), "unknown_restaurant": F.col("_r").isNull()}
    if timestamps_dim is not None:
        t = timestamps_dim.select(F.col("ts").alias("_t"))
        found = found.join(t, found.order_ts == t._t, "left")
        rules["unknown_time"] = F.col("_t").isNull()
    return found.select(*ORDER_COLUMNS, "update_ts", failed_rules(rules).alias("reasons")).withColumn("resolved", F.size("reasons") == 0)


def judged_orders(order_docs: DataFrame, users_dim: DataFrame, restaurants_dim: DataFrame, timestamps_dim: DataFrame | None = None) -> DataFrame:
    """The latest usable version per order, judged by ``resolve_orders``."""
    return resolve_orders(latest_orders(order_docs), users_dim, restaurants_dim, timestamps_dim)


def orders(order_docs: DataFrame, users_dim: DataFrame, restaurants_dim: DataFrame, timestamps_dim: DataFrame | None = None) -> DataFrame:
    """order_key, order_status, user_key, restaurant_key, order_ts of the orders that resolve."""
    return judged_orders(order_docs, users_dim, restaurants_dim, timestamps_dim).where("resolved").select(*ORDER_COLUMNS)


def couriers(courier_feed: DataFrame) -> DataFrame:
    """courier_key, courier_name: the name of a courier's first pull; later renames are ignored."""
    first = first_per_key(courier_feed.select("courier_id", "fetched_at", "name"), ["courier_id"], ["fetched_at"])
    return first.select(F.col("courier_id").alias("courier_key"), F.col("name").alias("courier_name"))


def couriers_latest(courier_feed: DataFrame) -> DataFrame:
    """courier_id, name: one row per courier, from its latest pull."""
    latest = latest_per_key(courier_feed.select("courier_id", "fetched_at", "name"), ["courier_id"], ["fetched_at"])
    return latest.select("courier_id", "name")


def latest_pulls(delivery_feed: DataFrame) -> DataFrame:
    """The staged deliveries: one row per delivery_id from its latest pull, columns as given."""
    return latest_per_key(delivery_feed, ["delivery_id"], ["fetched_at"])


def conform_deliveries(staged: DataFrame, *keep: str) -> DataFrame:
    """Cast staged deliveries to the detail types; explicit NULLs stay NULL. Columns to ``keep`` come last."""
    return staged.select(
        F.col("delivery_id").alias("delivery_key"),
        F.col("order_id").alias("order_key"),
        F.col("courier_id").alias("courier_key"),
        parse_fraction("order_ts").alias("order_ts"),
        parse_fraction("delivery_ts").alias("delivery_ts"),
        "address",
        F.col("rate").cast("int").alias("rate"),
        F.col("sum").cast(P.CASH).alias("delivery_sum"),
        F.col("tip_sum").cast(P.CASH).alias("tip_sum"),
        *keep,
    )


def delivery_row_rules() -> dict:
    return {
        "null_address": F.col("address").isNull(),
        "null_rate": F.col("rate").isNull(),
        "null_tip_sum": F.col("tip_sum").isNull(),
        "bad_time": F.col("order_ts").isNull() | F.col("delivery_ts").isNull(),
    }


DELIVERY_COLUMNS = ["delivery_key", "order_key", "courier_key", "delivery_sum", "order_ts", "delivery_ts", "address", "rate", "tip_sum"]


def judged_deliveries(staged: DataFrame, orders_dim: DataFrame, courier_feed: DataFrame) -> DataFrame:
    """Deliveries of known orders and couriers, with the rules each one has ``failed``.

    Besides the row rules, every delivery of an order that has two or more valid deliveries fails.
    """
    conformed = conform_deliveries(staged)
    known_orders = orders_dim.select(F.col("order_key").alias("_o")).distinct()
    known_couriers = courier_feed.select(F.col("courier_id").alias("_c")).distinct()
    known = conformed.join(known_orders, conformed.order_key == known_orders._o, "left_semi").join(
        known_couriers, conformed.courier_key == known_couriers._c, "left_semi"
    )
    checked = known.select(*DELIVERY_COLUMNS, failed_rules(delivery_row_rules()).alias("failed"))
    valid = F.size("failed") == 0
    valid_of_order = F.count(F.when(valid, 1)).over(Window.partitionBy("order_key"))
    repeated = F.when(valid & (valid_of_order >= 2), F.array(F.lit("duplicate_order")))
    return checked.withColumn("failed", F.coalesce(repeated, "failed"))


def deliveries(staged: DataFrame, orders_dim: DataFrame, courier_feed: DataFrame) -> DataFrame:
    """The valid deliveries for the detail layer, one per order."""
    return judged_deliveries(staged, orders_dim, courier_feed).where(F.size("failed") == 0).select(*DELIVERY_COLUMNS)


def latest_pulls_documents(docs: DataFrame) -> DataFrame:
    """Staged documents: the latest version of each object_id, its text unchanged."""
    return latest_per_key(docs.select("object_id", "update_ts", "object_value"), ["object_id"], ["update_ts"])
