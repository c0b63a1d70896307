"""The transfers to make to every restaurant and courier when a month closes.

What a payee is owed can fall after it was paid, as orders are cancelled and deliveries corrected. Nothing is taken back
then: the difference is set off against later months. So all transfers so far equal the most that was ever owed.

What a restaurant is owed per day is rounded once per day, from sums over its orders. An order changes these sums only in the
months its document changes, so a few dated changes per day give the amount at every close without computing it anew.
Months are counted as 12 x year + month - 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money
from ..operators.dedup import latest_per_key
from . import documents as D
from .marts import CLOSED
from .month_close import month_of
from .store import TableStore

DAY_CHANGES, TRANSFERS = "cdm/settlement_changes", "cdm/transfers"
WORKFLOW = ("cdm", "transfers")
PAYEE = ["payee_type", "payee_key"]
AMOUNT = "decimal(24,2)"


def order_states(order_docs: DataFrame, users_dim: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Each order as known at the end of a month, from ``seen`` to the month before ``until``, while its user and restaurant are known."""
    versions = D.order_versions(order_docs).where("usable").withColumn("seen", month_of(F.col("update_ts")))
    states = latest_per_key(versions, ["order_key", "seen"], ["update_ts", "object_id"])
    states = states.withColumn("until", F.lead("seen").over(Window.partitionBy("order_key").orderBy("seen")))
    known = states.join(users_dim.select(F.col("user_id").alias("user_key")), "user_key", "left_semi")
    return known.join(restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key")), "restaurant_key", "left_semi")


def settlement_changes(sales: DataFrame, states: DataFrame) -> DataFrame:
    """restaurant_key, day, month, total, paid: by how much each month changes the sums over a restaurant's closed orders of a day."""
    per_order = sales.groupBy("order_key").agg(F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid"))
    # An order counts from the month it is seen closed to the month it is seen otherwise.
    closed = states.where(F.col("order_status") == CLOSED).join(per_order, "order_key")
    spans = F.explode(F.expr("array(struct(seen as month, 1 as sign), struct(until as month, -1 as sign))"))
    signed = closed.select("restaurant_key", F.to_date("order_ts").alias("day"), "total", "paid", spans.alias("change")).where("change.month is not null")
    month = F.greatest(month_of(F.col("day")), "change.month").alias("month")
    return signed.groupBy("restaurant_key", "day", month).agg(*(F.sum(F.col("change.sign") * F.col(c)).alias(c) for c in ("total", "paid")))


def restaurant_changes(changes: DataFrame, opened: int | None) -> DataFrame:
    """payee_key, month, change: what each close adds to the sum owed to a restaurant. Changes of months before ``opened`` come in that month."""
    day = ["restaurant_key", "day"]
    dated = changes.groupBy(*day, F.greatest("month", F.lit(opened).cast("int")).alias("month")).agg(F.sum("total").alias("total"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy(*day).orderBy("month")
    total, paid = (F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("total", "paid"))
    owed = dated.select(*day, "month", total.alias("total"), paid.alias("paid"))
    owed = owed.select(*day, "month", money.to_cash(F.col("total") - money.fee(F.col("total")) - F.col("paid")).alias("owed"))
    change = F.col("owed") - F.coalesce(F.lag("owed").over(so_far), F.lit(0))
    return owed.select(F.col("restaurant_key").alias("payee_key"), "month", change.alias("change"))


def transfers_due(changes: DataFrame, before: DataFrame) -> DataFrame:
    """The transfers for ``changes`` (payee_type, payee_key, month, change) of what is owed, after those made ``before``.

    A payee gets a row for each month in which the sum owed differs from the month before.
    """
    done = before.groupBy(*PAYEE).agg(F.sum("transfer").alias("done"), F.max_by("owed_total", F.struct("paid_year", "paid_month")).alias("last"))
    monthly = changes.groupBy(*PAYEE, "month").agg(F.sum("change").cast(AMOUNT).alias("change"))
    in_order = Window.partitionBy(*PAYEE).orderBy("month")
    owed = monthly.select(*PAYEE, "month", F.sum("change").over(in_order).cast(AMOUNT).alias("owed_total")).join(done, PAYEE, "left")
    most = F.greatest(F.max("owed_total").over(in_order), F.coalesce("done", F.lit(0))).cast(AMOUNT)
    rows = owed.withColumn("most", most).withColumns(
        {"earlier": F.coalesce(F.lag("most").over(in_order), "done", F.lit(0)), "previous": F.coalesce(F.lag("owed_total").over(in_order), "last", F.lit(0))}
    )
    return rows.where("owed_total != previous").select(
        *PAYEE,
        F.expr("int(month div 12)").alias("paid_year"),
        F.expr("int(month % 12 + 1)").alias("paid_month"),
        "owed_total",
        (F.col("most") - F.col("earlier")).cast(AMOUNT).alias("transfer"),
        (F.col("owed_total") - F.col("most")).cast(AMOUNT).alias("balance"),
    )


def pay_months(store: TableStore, changes: DataFrame, courier_payments: DataFrame, until: int | None = None) -> DataFrame:
    """Make the transfers of every open month up to ``until`` and return all transfers ever made.

    ``changes`` are the stored ``settlement_changes``, ``courier_payments`` what was paid for courier months as they closed.
    Without ``until``, months close until everything known is paid. Transfers made before stay as they are.
    """
    couriers = courier_payments.select(F.col("courier_key").alias("payee_key"), F.expr("paid_year * 12 + paid_month - 1").alias("month"), F.col("amount").alias("change"))
    if until is None:
        until = changes.select("month").union(couriers.select("month")).agg(F.max("month")).first()[0]
    closed = store.get_cursor(*WORKFLOW, {"closed": None})["closed"]
    made = store.read(TRANSFERS)
    if made is None:
        made = store.spark.createDataFrame([], f"payee_type string, payee_key string, paid_year int, paid_month int, owed_total {AMOUNT}, transfer {AMOUNT}, balance {AMOUNT}")
        store.append(TRANSFERS, made)
    if until is None or (closed is not None and until <= closed):
        return store.read(TRANSFERS)
    opened = None if closed is None else closed + 1
    couriers = couriers.withColumn("month", F.greatest("month", F.lit(opened).cast("int")))
    owed = restaurant_changes(changes.where(F.col("month") <= until), opened).select(F.lit("restaurant").alias("payee_type"), "*")
    owed = owed.unionByName(couriers.where(F.col("month") <= until).select(F.lit("courier").alias("payee_type"), "*"))
    if opened is not None:  # payees of whom nothing is left are looked at as well
        owed = owed.unionByName(made.select(*PAYEE, F.lit(opened).alias("month"), F.lit(0).alias("change")).distinct())
    store.append(TRANSFERS, transfers_due(owed, made), cursor=(*WORKFLOW, {"closed": int(until)}))
    return store.read(TRANSFERS)
