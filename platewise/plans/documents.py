"""Parsed versions of the exported documents, with a ``usable`` flag per version.

A version is one row of an export. Each payload is parsed once per row (see
``payloads.parse_once``) with a schema reduced to the fields the caller needs; versions
that fail the shape rules are kept with ``usable = false`` so that loads can tell "no
version yet" from "no valid version yet".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.times import parse_seconds
from ..operators.dedup import first_per_key, latest_per_key

_KEEP = ["object_id", "update_ts"]


def user_versions(user_docs: DataFrame) -> DataFrame:
    """object_id, update_ts, user_id, user_name, user_login, usable."""
    parsed = P.parse_once(user_docs, "object_value", P.subset(P.USER_DOC, ["_id", "name", "login"]), _KEEP)
    return parsed.select(
        *_KEEP,
        F.col("j._id").alias("user_id"),
        F.col("j.name").alias("user_name"),
        F.col("j.login").alias("user_login"),
    ).withColumn("usable", F.col("user_id").isNotNull() & F.col("user_name").isNotNull())


def restaurant_versions(restaurant_docs: DataFrame, with_menu: bool = False) -> DataFrame:
    """object_id, update_ts, restaurant_id, restaurant_name, doc_ts (the JSON update_ts),
    named (has string _id and name), usable (also a valid JSON update_ts), and the menu."""
    fields = ["_id", "name", "update_ts"] + (["menu"] if with_menu else [])
    parsed = P.parse_once(restaurant_docs, "object_value", P.subset(P.RESTAURANT_DOC, fields), _KEEP)
    cols = [
        *_KEEP,
        F.col("j._id").alias("restaurant_id"),
        F.col("j.name").alias("restaurant_name"),
        parse_seconds(F.col("j.update_ts")).alias("doc_ts"),
    ]
    if with_menu:
        cols.append(F.col("j.menu").alias("menu"))
    shaped = parsed.select(*cols)
    named = F.col("restaurant_id").isNotNull() & F.col("restaurant_name").isNotNull()
    return shaped.withColumn("named", named).withColumn("usable", named & F.col("doc_ts").isNotNull())


def menu_appearances(restaurant_docs: DataFrame) -> DataFrame:
    """One row per menu item of each usable restaurant version:
    product_id, product_name, product_price, restaurant_key, update_ts, doc_ts, position (from 1)."""
    versions = restaurant_versions(restaurant_docs, with_menu=True).where("usable")
    exploded = versions.select("restaurant_id", "update_ts", "doc_ts", F.posexplode("menu").alias("pos", "item"))
    return exploded.select(
        F.col("item._id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        F.col("item.price").alias("product_price"),
        F.col("restaurant_id").alias("restaurant_key"),
        "update_ts",
        "doc_ts",
        (F.col("pos") + 1).alias("position"),
    ).where(F.col("product_id").isNotNull())


def order_versions(order_docs: DataFrame, with_items: bool = False, with_cost: bool = False) -> DataFrame:
    """object_id, update_ts, order_key, order_status, order_ts, user_key, restaurant_key
    (and cost, order_items when asked), usable (string _id, final_status, restaurant.id and a
    'yyyy-MM-dd HH:mm:ss' date)."""
    fields = ["_id", "date", "final_status", "restaurant", "user"]
    fields += (["cost"] if with_cost else []) + (["order_items"] if with_items else [])
    parsed = P.parse_once(order_docs, "object_value", P.subset(P.ORDER_DOC, fields), _KEEP)
    cols = [
        *_KEEP,
        F.col("j._id").alias("order_key"),
        F.col("j.final_status").alias("order_status"),
        parse_seconds(F.col("j.date")).alias("order_ts"),
        F.col("j.user.id").alias("user_key"),
        F.col("j.restaurant.id").alias("restaurant_key"),
    ]
    if with_cost:
        cols.append(F.col("j.cost").alias("cost"))
    if with_items:
        cols.append(F.col("j.order_items").alias("order_items"))
    shaped = parsed.select(*cols)
    usable = (
        F.col("order_key").isNotNull()
        & F.col("order_status").isNotNull()
        & F.col("order_ts").isNotNull()
        & F.col("restaurant_key").isNotNull()
    )
    return shaped.withColumn("usable", usable)


def order_item_versions(order_docs: DataFrame) -> DataFrame:
    """object_id, update_ts, order_key, items for versions with a string _id and an items array."""
    parsed = P.parse_once(order_docs, "object_value", P.subset(P.ORDER_DOC, ["_id", "order_items"]), _KEEP)
    return parsed.select(*_KEEP, F.col("j._id").alias("order_key"), F.col("j.order_items").alias("items")).where(
        F.col("order_key").isNotNull() & F.col("items").isNotNull()
    )


def bonus_events(outbox: DataFrame) -> DataFrame:
    """Distinct bonus transactions: event_id, event_ts, event_value, user_id, order_id,
    order_date text, order_ts, product_payments, parsed (string order_id and an array of
    product payments)."""
    tx = outbox.where(F.col("event_type") == P.BONUS_TRANSACTION_TYPE).select("id", "event_ts", "event_value")
    distinct = first_per_key(tx, ["id"], ["event_ts", "event_value"])
    parsed = P.parse_once(distinct, "event_value", P.BONUS_TRANSACTION, ["id", "event_ts", "event_value"])
    return parsed.select(
        F.col("id").alias("event_id"),
        "event_ts",
        "event_value",
        F.col("j.user_id").alias("user_id"),
        F.col("j.order_id").alias("order_id"),
        F.col("j.order_date").alias("order_date"),
        parse_seconds(F.col("j.order_date")).alias("order_ts"),
        F.col("j.product_payments").alias("product_payments"),
    ).withColumn("parsed", F.col("order_id").isNotNull() & F.col("product_payments").isNotNull())


def event_lines(events: DataFrame) -> DataFrame:
    """One row per product line of each parsed event, with its 1-based position."""
    return events.where("parsed").select(
        "event_id", "order_id", "user_id", "order_ts", F.posexplode("product_payments").alias("pos", "line")
    ).select(
        "event_id",
        "order_id",
        "user_id",
        "order_ts",
        (F.col("pos") + 1).alias("position"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.product_name").alias("product_name"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.price").alias("price"),
        F.col("line.product_cost").alias("product_cost"),
        F.col("line.bonus_payment").alias("bonus_payment"),
        F.col("line.bonus_grant").alias("bonus_grant"),
    )


def last_line_per_product(lines: DataFrame) -> DataFrame:
    """A product listed twice in one event keeps its later line."""
    return latest_per_key(lines, ["event_id", "product_id"], ["position"])
