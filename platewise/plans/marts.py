"""Marts: what each restaurant is owed per day or month, and what each courier is owed per month.

Amounts stay exact decimals until the end, where each stored amount is rounded once, half
away from zero, to 2 places. Sums are pre-aggregated per order before the join with the
order dimension, which shares the order-key partitioning, so the join adds no shuffle and
the hot restaurant is spread over map-side partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import money as M

CLOSED = "CLOSED"

SETTLEMENT_AMOUNTS = [
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
]


def closed_order_sales(sales_facts: DataFrame, orders_dim: DataFrame) -> DataFrame:
    """Per closed order (status exactly 'CLOSED'): restaurant_key, order_key, order_ts and its sums."""
    per_order = sales_facts.groupBy("order_key").agg(
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("paid"),
        F.sum("bonus_grant").alias("granted"),
    )
    closed = orders_dim.where(F.col("order_status") == CLOSED).select("order_key", "restaurant_key", "order_ts")
    return per_order.join(closed, "order_key", "inner")


def _settle(grouped, keys: Sequence[str], latest: str | None = None) -> DataFrame:
    """Order count and amounts per group; ``latest`` names a further column for the group's latest order time."""
    agg = grouped.agg(
        *([F.max("order_ts").alias(latest)] if latest else []),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("t"),
        F.sum("paid").alias("p"),
        F.sum("granted").alias("g"),
    )
    fee = M.fee(F.col("t"))
    return agg.select(
        *keys,
        "orders_count",
        M.to_cash(F.col("t")).alias("orders_total_sum"),
        M.to_cash(F.col("p")).alias("orders_bonus_payment_sum"),
        M.to_cash(F.col("g")).alias("orders_bonus_granted_sum"),
        M.to_cash(fee).alias("order_processing_fee"),
        M.to_cash(F.col("t") - fee - F.col("p")).alias("restaurant_reward_sum"),
        *([latest] if latest else []),
    )


def settlement_by_day(sales_facts: DataFrame, orders_dim: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """restaurant_key, restaurant_name, settlement_date, orders_count and the five amounts."""
    sales = closed_order_sales(sales_facts, orders_dim).withColumn("settlement_date", F.to_date("order_ts"))
    daily = _settle(sales.groupBy("restaurant_key", "settlement_date"), ["restaurant_key", "settlement_date"])
    names = restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    return daily.join(names, "restaurant_key", "left").select(
        "restaurant_key", "restaurant_name", "settlement_date", "orders_count", *SETTLEMENT_AMOUNTS
    )


def settlement_by_month(sales_facts: DataFrame, orders_dim: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """Monthly settlement from the month's exact totals (not from rounded days)."""
    sales = closed_order_sales(sales_facts, orders_dim).select(
        "*", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")
    )
    keys = ["restaurant_key", "settlement_year", "settlement_month"]
    monthly = _settle(sales.groupBy(*keys), keys)
    names = restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    return monthly.join(names, "restaurant_key", "left").select(
        "restaurant_key", "restaurant_name", "settlement_year", "settlement_month", "orders_count", *SETTLEMENT_AMOUNTS
    )


def settlement_with_history(sales_facts: DataFrame, orders_dim: DataFrame, history: DataFrame) -> DataFrame:
    """Daily settlement by restaurant business key, named by the version in force at the
    day's latest counted order (the earliest version if that order precedes them all)."""
    sales = closed_order_sales(sales_facts, orders_dim).withColumn("settlement_date", F.to_date("order_ts"))
    keys = ["restaurant_key", "settlement_date"]
    daily = _settle(sales.groupBy(*keys), keys, latest="_at")
    # Days and versions of a restaurant in one line of time: each day takes the version before it.
    versions = history.select(F.col("restaurant_id").alias("restaurant_key"), F.col("active_from").alias("_at"), F.struct("restaurant_name").alias("_version"))
    both = daily.unionByName(versions, allowMissingColumns=True)
    restaurant = Window.partitionBy("restaurant_key").orderBy("_at", F.col("_version").isNull())
    in_force = F.last("_version", ignorenulls=True).over(restaurant.rowsBetween(Window.unboundedPreceding, 0))
    earliest = F.first("_version", ignorenulls=True).over(restaurant.rowsBetween(0, Window.unboundedFollowing))
    named = both.withColumn("_named", F.coalesce(in_force, earliest)).where("settlement_date is not null")
    return named.select("restaurant_key", F.col("_named.restaurant_name").alias("restaurant_name"), "settlement_date", "orders_count", *SETTLEMENT_AMOUNTS)


LEDGER_AMOUNTS = [
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
]


def _ledger_aggregates(facts: DataFrame, keys: Sequence[str], per_order_minimum: bool) -> DataFrame:
    """count, sums and, for the per-order reading, the per-tier sums of max(price x share, minimum).

    The per-order sums are computed for all tiers in the same pass, so the group's tier
    (known only after the pass) picks its sum without a second pass or a join back.
    """
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("delivery_price").alias("total"),
        F.sum(F.col("rate").cast("long")).alias("rate_sum"),
        F.count("rate").alias("rated"),
        F.sum("tip_sum").alias("tips"),
    ]
    if per_order_minimum:
        for i, tier in enumerate(M.RATING_TIERS):
            pay = F.greatest(F.col("delivery_price") * M.dec(tier.share), M.dec(tier.minimum))
            aggs.append(F.sum(pay).alias(f"per_order_{i}"))
    return facts.groupBy(*keys).agg(*aggs)


def ledger_amounts(agg: DataFrame, keys: Sequence[str | Column], per_order_minimum: bool = False) -> DataFrame:
    """The ledger's amounts from the sums of each group."""
    tier = M.tier_index(F.col("rate_sum"), F.col("rated"))
    share = M.tier_value(tier, "share")
    minimum = M.tier_value(tier, "minimum")
    if per_order_minimum:
        order_sum = None
        for i in range(len(M.RATING_TIERS)):
            expr = F.col(f"per_order_{i}")
            order_sum = F.when(tier == i, expr) if order_sum is None else order_sum.when(tier == i, expr)
    else:
        order_sum = F.greatest(F.col("total") * share, minimum)
    tips = F.coalesce(F.col("tips"), M.dec("0"))
    return agg.select(
        *keys,
        F.col("n").alias("orders_count"),
        M.to_cash(F.col("total")).alias("orders_total_sum"),
        M.rounded_mean_rate(F.col("rate_sum"), F.col("rated")).alias("rate_avg"),
        M.to_cash(M.fee(F.col("total"))).alias("order_processing_fee"),
        M.to_cash(order_sum).alias("courier_order_sum"),
        M.to_cash(tips).alias("courier_tips_sum"),
        M.to_cash(order_sum + M.tips_kept(tips)).alias("courier_reward_sum"),
    )


def with_period(facts: DataFrame) -> DataFrame:
    return facts.withColumn("settlement_year", F.year("order_ts")).withColumn("settlement_month", F.month("order_ts"))


def courier_ledger(facts: DataFrame, per_order_minimum: bool = False) -> DataFrame:
    """Monthly courier ledger keyed on (courier_key, settlement_year, settlement_month) of order_ts.

    The tier comes from the unrounded mean rate. With ``per_order_minimum`` the tier's
    minimum applies to each delivered order instead of to the month.
    """
    keys = ["courier_key", "courier_name", "settlement_year", "settlement_month"]
    agg = _ledger_aggregates(with_period(facts), keys, per_order_minimum)
    return ledger_amounts(agg, keys, per_order_minimum)


def courier_ledger_by_order_ts(facts: DataFrame) -> DataFrame:
    """The ledger grouped by courier and raw order timestamp, so the minimum applies per group."""
    keys = ["courier_key", "courier_name", "order_ts", "settlement_year", "settlement_month"]
    agg = _ledger_aggregates(with_period(facts), keys, False)
    return ledger_amounts(agg, keys, False)


def courier_monthly_tiers(facts: DataFrame) -> DataFrame:
    """Per month and rating tier: couriers, those lifted to the tier minimum, and their payout."""
    keys = ["courier_key", "courier_name", "settlement_year", "settlement_month"]
    agg = _ledger_aggregates(with_period(facts), keys, False)
    tier = M.tier_index(F.col("rate_sum"), F.col("rated"))
    rows = ledger_amounts(agg, [*keys, tier.alias("_tier"), F.col("total").alias("_total")], False)
    lifted = F.col("_total") * M.tier_value(F.col("_tier"), "share") < M.tier_value(F.col("_tier"), "minimum")
    return rows.groupBy("settlement_year", "settlement_month", M.tier_value(F.col("_tier"), "label").alias("tier")).agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum(lifted.cast("long")).alias("at_minimum"),
        F.sum("courier_reward_sum").cast(T.DecimalType(24, 2)).alias("payout"),
    )


def top_products(sales_facts: DataFrame, orders_dim: DataFrame, products_dim: DataFrame, places: int = 3) -> DataFrame:
    """Each restaurant's best-selling dishes per month among closed orders: by quantity, then
    revenue, then product key. The ranking window holds one restaurant-month's products."""
    closed = orders_dim.where(F.col("order_status") == CLOSED).select("order_key", "restaurant_key", "order_ts")
    sold = sales_facts.join(closed, "order_key", "inner").select(
        "restaurant_key",
        F.year("order_ts").alias("settlement_year"),
        F.month("order_ts").alias("settlement_month"),
        "product_key",
        "count",
        "total_sum",
    )
    keys = ["restaurant_key", "settlement_year", "settlement_month"]
    totals = sold.groupBy(*keys, "product_key").agg(
        F.sum(F.col("count").cast("long")).alias("quantity"), F.sum("total_sum").alias("revenue")
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("quantity"), F.desc("revenue"), F.asc("product_key"))
    ranked = totals.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
    names = products_dim.select(F.col("product_id").alias("product_key"), "product_name")
    return ranked.join(names, "product_key", "left").select(
        *keys,
        F.col("place").cast("int").alias("place"),
        "product_key",
        "product_name",
        "quantity",
        F.col("revenue").cast(T.DecimalType(19, 5)).alias("revenue"),
    )


# ------------------------------------------------------------------ stored marts

SETTLEMENT_MART = "cdm/dm_settlement_report"
LEDGER_MART = "cdm/dm_courier_ledger"
SETTLEMENT_KEYS = ["restaurant_key", "settlement_date"]
LEDGER_KEYS = ["courier_key", "settlement_year", "settlement_month"]


def _mart_rules(amounts: Sequence[str]) -> dict:
    rules = {"no_orders": F.col("orders_count") <= 0}
    for a in amounts:
        rules[f"null_{a}"] = F.col(a).isNull()
    return rules


def _refresh(store, table: str, fresh: DataFrame, keys: Sequence[str], amounts: Sequence[str], frozen: Sequence[str], scope: DataFrame | None, mode: str) -> DataFrame:
    """Validate ``fresh`` rows, then replace the mart rows of the recomputed scope: keys in
    ``scope`` (or every key when no scope is given) take their new measures, ``frozen``
    columns of rows already stored keep their value, and a key of the scope that no longer
    has rows is removed."""
    from ..operators.quality import enforce

    # Computed once: the checks and the write both read the materialised rows.
    passed, _ = enforce(fresh.checkpoint(eager=True), _mart_rules(amounts), mode=mode)
    current = store.read(table)
    if current is None:
        return store.write(table, passed)
    stored = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in frozen])
    updated = passed.join(stored, list(keys), "left").select(
        *[F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in frozen else F.col(c) for c in passed.columns]
    )
    if scope is None:
        return store.write(table, updated)
    untouched = current.join(scope.select(*keys).distinct(), list(keys), "left_anti")
    return store.write(table, untouched.select(*passed.columns).unionByName(updated))


def refresh_settlement(
    store, sales_facts: DataFrame, orders_dim: DataFrame, restaurants_dim: DataFrame, scope: DataFrame | None = None, mode: str = "raise"
) -> DataFrame:
    """Recompute the daily settlement for the (restaurant_key, settlement_date) pairs in
    ``scope`` (all days when None) from all their facts and store it; stored restaurant
    names are kept, only measures change."""
    fresh = settlement_by_day(sales_facts, orders_dim, restaurants_dim)
    if scope is not None:
        fresh = fresh.join(scope, SETTLEMENT_KEYS, "left_semi")
    return _refresh(store, SETTLEMENT_MART, fresh, SETTLEMENT_KEYS, SETTLEMENT_AMOUNTS, ["restaurant_name"], scope, mode)


def refresh_ledger(store, facts: DataFrame, scope: DataFrame | None = None, mode: str = "raise") -> DataFrame:
    """Recompute the monthly courier ledger for the courier-months in ``scope`` (all when
    None) from all their facts and store it, upserting on (courier, year, month)."""
    if scope is not None:
        facts = with_period(facts).join(scope, LEDGER_KEYS, "left_semi").drop("settlement_year", "settlement_month")
    fresh = courier_ledger(facts).select("courier_key", "courier_name", "settlement_year", "settlement_month", *LEDGER_AMOUNTS)
    amounts = [a for a in LEDGER_AMOUNTS if a != "orders_count"]
    return _refresh(store, LEDGER_MART, fresh, LEDGER_KEYS, amounts, [], scope, mode)


def platform_monthly_result(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the platform keeps per month: restaurant fees and tips less courier payouts.

    A month that has rows in one of the two marts only counts as zero in the other.
    """
    amounts = ["restaurant_fees", "restaurant_payouts", "courier_payouts", "tips"]
    none = F.lit(0).cast("decimal(14,2)")
    fees = settlement.select(
        F.year("settlement_date").alias("year"), F.month("settlement_date").alias("month"), F.col("order_processing_fee"), F.col("restaurant_reward_sum"), none, none
    ).toDF("year", "month", *amounts)
    pay = ledger.select("settlement_year", "settlement_month", none, none, "courier_reward_sum", "courier_tips_sum").toDF("year", "month", *amounts)
    sums = fees.union(pay).groupBy("year", "month").agg(*(F.sum(c).cast("decimal(24,2)").alias(c) for c in amounts))
    return sums.withColumn("platform_result", (F.col("restaurant_fees") + F.col("tips") - F.col("courier_payouts")).cast("decimal(24,2)"))


def courier_hourly_pay(facts: DataFrame) -> DataFrame:
    """The monthly ledger's reward beside the minutes each courier was busy, and the reward per hour.

    A delivery keeps its courier busy from order to delivery, and time shared by several counts once. Deliveries are
    walked in order of time within one courier's month, which is as many as one person can make.
    """
    keys = ["courier_key", "settlement_year", "settlement_month"]
    earlier = Window.partitionBy(*keys).orderBy("order_ts", "delivery_ts").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest("order_ts", F.max("delivery_ts").over(earlier))
    added = with_period(facts).select(*keys, F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", free_from, "delivery_ts")).alias("added"))
    busy = added.groupBy(*keys).agg((F.sum("added") / F.lit(60_000_000.0)).alias("busy_minutes"))
    paid = courier_ledger(facts).select(*keys, "orders_count", "courier_reward_sum").join(busy, keys)
    per_hour = F.when(F.col("busy_minutes") > 0, F.col("courier_reward_sum").cast("double") / F.col("busy_minutes") * 60)
    return paid.select(*keys, "orders_count", "busy_minutes", "courier_reward_sum", per_hour.alias("reward_per_hour"))
