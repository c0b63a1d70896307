"""Which dishes go together, to plan menu combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .marts import CLOSED


def dish_pairs(sales: DataFrame, orders_dim: DataFrame) -> DataFrame:
    """restaurant_key, product_a, product_b, orders_together, orders_a, orders_b, lift for each pair of dishes in a closed order.

    ``lift`` compares the orders with both dishes with those expected if dishes were chosen independently: above 1, they go
    together. A dish counts once per order, whatever its quantity. The dishes of one order stay in its row, so pairs need no join.
    """
    closed = orders_dim.where(F.col("order_status") == CLOSED).select("order_key", "restaurant_key")
    orders = sales.groupBy("order_key").agg(F.array_sort(F.collect_set("product_key")).alias("dishes")).join(closed, "order_key")
    orders = orders.select("restaurant_key", "dishes").checkpoint(eager=True)

    first = orders.select("restaurant_key", "dishes", F.posexplode("dishes").alias("place", "product_a"))
    pairs = first.select("restaurant_key", "product_a", F.explode(F.expr("slice(dishes, place + 2, size(dishes))")).alias("product_b"))
    together = pairs.groupBy("restaurant_key", "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    single = first.groupBy("restaurant_key", "product_a").agg(F.count("*").alias("orders_a"))
    # The number of a restaurant's orders travels with its dishes, which are few beside its pairs.
    whole = orders.groupBy("restaurant_key").agg(F.count("*").alias("n"))
    other = single.select("restaurant_key", F.col("product_a").alias("product_b"), F.col("orders_a").alias("orders_b"))
    counted = together.join(single.join(whole, "restaurant_key"), ["restaurant_key", "product_a"]).join(other, ["restaurant_key", "product_b"])
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("restaurant_key", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
