"""Bonus points to put right after orders that were booked and then cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import documents as D
from .ranks import PAID


def bonus_reversals(sales: DataFrame, events: DataFrame, orders: DataFrame, order_docs: DataFrame) -> DataFrame:
    """order_key, user_id, points_to_return, points_to_revoke, cancelled_at, was_closed of cancelled orders with sales facts.

    Customers get back the points they paid with and lose those they were granted. A transaction without a readable
    account keeps a null ``user_id``. ``was_closed`` tells whether any version of the order was closed.
    """
    cancelled = orders.where("order_status = 'CANCELLED'").select("order_key")
    facts = sales.join(cancelled, "order_key", "left_semi").join(events.select("event_id", "user_id"), "event_id")
    points = facts.groupBy("order_key", "user_id").agg(
        F.sum("bonus_payment").cast(PAID).alias("points_to_return"), F.sum("bonus_grant").cast(PAID).alias("points_to_revoke")
    )
    versions = D.order_versions(order_docs).where("usable").groupBy("order_key").agg(
        F.max("update_ts").alias("cancelled_at"), F.bool_or(F.col("order_status") == "CLOSED").alias("was_closed")
    )
    return points.join(versions, "order_key")
