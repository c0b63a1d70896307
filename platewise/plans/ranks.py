"""Bonus ranks: the rank an account holds beside the one its payments have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import payloads as P
from ..operators.thresholds import greatest_limit_reached

PAID = T.DecimalType(24, 5)
_RANK_CHANGE = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("rank_id", T.LongType())])


def held_ranks(outbox: DataFrame) -> DataFrame:
    """user_id, rank_id from each account's last readable rank change."""
    changes = P.parse_once(outbox.where("event_type = 'user_rank_change'"), "event_value", _RANK_CHANGE, ["id"])
    readable = changes.select("id", "j.*").where("user_id is not null and rank_id is not null")
    return readable.groupBy("user_id").agg(F.max_by("rank_id", "id").alias("rank_id"))


def paid_sums(sales: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """user_id, paid_sum: what each account has paid for closed orders, without the part paid in bonus points."""
    closed = orders.where("order_status = 'CLOSED'").select("order_key")
    facts = sales.join(closed, "order_key", "left_semi").groupBy("event_id").agg(F.sum(F.col("total_sum") - F.col("bonus_payment")).alias("paid"))
    accounts = events.where("user_id is not null").select("event_id", "user_id")
    return facts.join(accounts, "event_id").groupBy("user_id").agg(F.sum("paid").cast(PAID).alias("paid_sum"))


def rank_review(accounts: DataFrame, ranks: DataFrame, paid: DataFrame, held: DataFrame) -> DataFrame:
    """user_id, order_user_id, paid_sum, earned_rank, held_rank for every bonus account.

    The earned rank is the one with the greatest payment threshold that the account has reached, null if it has
    reached none. An account without payments has paid 0.
    """
    reviewed = accounts.select(F.col("id").alias("user_id"), "order_user_id").join(paid, "user_id", "left")
    reviewed = reviewed.withColumn("paid_sum", F.coalesce("paid_sum", F.lit(0)).cast(PAID)).checkpoint()
    thresholds = ranks.select(F.col("id").alias("earned_id"), F.col("min_payment_threshold").cast(PAID).alias("limit"))
    earned = greatest_limit_reached(reviewed, "paid_sum", "user_id", thresholds, "limit", "earned_id")
    named = reviewed.join(earned, "user_id", "left").join(held, "user_id", "left")
    names = {c: ranks.select(F.col("id").alias(i), F.col("name").alias(c)) for c, i in (("earned_rank", "earned_id"), ("held_rank", "rank_id"))}
    named = named.join(names["earned_rank"], "earned_id", "left").join(names["held_rank"], "rank_id", "left")
    return named.select("user_id", "order_user_id", "paid_sum", "earned_rank", "held_rank")
