"""Close courier months: pay each once, and pay later changes to it in the next month that is still open.

The reward of a courier month depends on sums over its deliveries, and these change only when an order's
deliveries are pulled anew. So each order gives a few signed changes, dated by month, and running sums over them
give the reward at every close in one pass, without computing the ledger again for each month.
Months are counted as 12 x year + month - 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import payloads as P
from ..operators.dedup import latest_per_key
from ..operators.quality import failed_rules
from . import dimensions as Dm
from . import marts as M
from .store import TableStore

PAYMENTS = "cdm/courier_payments"
WORKFLOW = ("cdm", "courier_payments")
SUMS = {"n": "1", "total": "price", "rate_sum": "rate", "rated": "if(rate is null, 0, 1)", "tips": "tip_sum"}
COLUMNS = ["courier_key", "courier_name", "settlement_year", "settlement_month", "paid_year", "paid_month", "amount", "revised_reward_sum"]


def month_of(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def delivery_changes(delivery_feed: DataFrame, orders_dim: DataFrame, couriers_dim: DataFrame) -> DataFrame:
    """courier_key, settled (month of the order), seen (month of the pull) and the change of each of ``SUMS``."""
    pulled = delivery_feed.where("fetched_at is not null").withColumn("seen", month_of(F.col("fetched_at")))
    last_of_month = latest_per_key(pulled, ["delivery_id", "seen"], ["fetched_at"])
    rows = Dm.conform_deliveries(last_of_month, "seen")
    # What a pull says of a delivery holds until the month of the next one.
    rows = rows.withColumn("until", F.lead("seen").over(Window.partitionBy("delivery_key").orderBy("seen")))
    months = rows.select("order_key", F.explode(F.array("seen", "until")).alias("at")).where("at is not null").distinct()
    months = months.withColumn("next", F.lead("at").over(Window.partitionBy("order_key").orderBy("at")))

    valid = rows.where(F.size(failed_rules(Dm.delivery_row_rules())) == 0)
    known = valid.join(orders_dim.select("order_key"), "order_key", "left_semi").join(couriers_dim.select("courier_key"), "courier_key", "left_semi")
    states = known.join(months, "order_key").where("at >= seen and (until is null or at < until)")
    fact = F.struct("courier_key", month_of(F.col("order_ts")).alias("settled"), F.col("delivery_sum").cast(P.MONEY).alias("price"), "rate", F.col("tip_sum").cast(P.MONEY).alias("tip_sum"))
    # An order with two valid deliveries counts for neither.
    alone = states.groupBy("order_key", "at", "next").agg(F.count("*").alias("deliveries"), F.max(fact).alias("fact")).where("deliveries = 1 and fact.price >= 0")
    signed = alone.select("fact.*", F.explode(F.expr("array(struct(at as seen, 1 as sign), struct(next as seen, -1 as sign))")).alias("c")).where("c.seen is not null")
    return signed.groupBy("courier_key", "settled", F.col("c.seen").alias("seen")).agg(*(F.sum(F.expr(f"c.sign * ({value})")).alias(name) for name, value in SUMS.items()))


def close_months(store: TableStore, delivery_feed: DataFrame, orders_dim: DataFrame, couriers_dim: DataFrame, until: int | None = None) -> DataFrame:
    """Close every open month up to ``until`` and return all payments ever made.

    Without ``until``, months are closed until every delivery seen is paid. Payments made before are neither changed
    nor made again: the first month closed now also pays what its rewards differ from the sum of earlier payments.
    """
    changes = delivery_changes(delivery_feed, orders_dim, couriers_dim).checkpoint(eager=True)
    first, last = changes.agg(F.min("settled"), F.max(F.greatest("settled", "seen"))).first()
    last = until if until is not None else last
    closed = store.get_cursor(*WORKFLOW, {"closed": None})["closed"]
    opened = closed + 1 if closed is not None else first
    paid = store.read(PAYMENTS)
    if paid is None:
        paid = store.spark.createDataFrame([], "courier_key string, courier_name string, settlement_year int, settlement_month int, paid_year int, paid_month int, amount decimal(14,2), revised_reward_sum decimal(14,2)")
        store.append(PAYMENTS, paid)
    if last is None or opened is None or last < opened:
        return store.read(PAYMENTS)

    key = ["courier_key", "settled"]
    before = paid.groupBy("courier_key", (F.col("settlement_year") * 12 + F.col("settlement_month") - 1).alias("settled")).agg(F.sum("amount").alias("before"))
    # A month paid before is looked at again at the first close, also if none of its deliveries is left.
    looked_at = before.select(*key, F.lit(opened).alias("seen"), *(F.lit(0).alias(name) for name in SUMS))
    dated = changes.unionByName(looked_at).withColumn("paying", F.greatest("settled", "seen", F.lit(opened))).where(F.col("paying") <= last)
    dated = dated.groupBy(*key, "paying").agg(*(F.sum(name).alias(name) for name in SUMS))
    in_order = Window.partitionBy(*key).orderBy("paying")
    so_far = dated.select(*key, "paying", *(F.sum(name).over(in_order).alias(name) for name in SUMS))
    reward = M.ledger_amounts(so_far, [*key, "paying", "n"]).select(
        *key, "paying", F.when(F.col("n") > 0, F.col("courier_reward_sum")).otherwise(F.lit(0)).cast(P.CASH).alias("revised_reward_sum")
    )
    due = reward.join(before, key, "left").withColumn("before", F.coalesce(F.lag("revised_reward_sum").over(in_order), "before", F.lit(0)))
    due = due.withColumn("amount", (F.col("revised_reward_sum") - F.col("before")).cast(P.CASH)).where("amount != 0")
    named = due.join(couriers_dim.select("courier_key", "courier_name"), "courier_key", "left")
    parts = {"settlement_year": "settled div 12", "settlement_month": "settled % 12 + 1", "paid_year": "paying div 12", "paid_month": "paying % 12 + 1"}
    rows = named.withColumns({name: F.expr(value).cast(T.IntegerType()) for name, value in parts.items()}).select(*COLUMNS)
    store.append(PAYMENTS, rows, cursor=(*WORKFLOW, {"closed": int(last)}))
    return store.read(PAYMENTS)
