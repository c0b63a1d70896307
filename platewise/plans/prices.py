"""Sales tied to the dish version that the menu showed when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import in_force_at
from .store import TableStore

VERSIONED_SALES = "dds/fct_product_sales_versions"


def versioned_sales(sales: DataFrame, orders: DataFrame, dish_versions: DataFrame) -> DataFrame:
    """Each sale with its order's time and the id, start and price of the dish version in force then."""
    timed = sales.select("order_key", "product_key", "count", "price").join(orders.select("order_key", "order_ts"), "order_key")
    versions = dish_versions.select(F.col("product_id").alias("product_key"), "active_from", "active_to", F.col("id").alias("product_version_id"), "product_price")
    return in_force_at(timed, "order_ts", versions, "product_key")


def price_check(store: TableStore, sales: DataFrame, orders: DataFrame, dish_versions: DataFrame) -> DataFrame:
    """Store every sale with its dish version, and compare the price charged with the one on the menu.

    ``overcharge`` is what the customer paid above the menu's price for all pieces, below 0 if it was less.
    """
    stored = store.write(VERSIONED_SALES, versioned_sales(sales, orders, dish_versions))
    overcharge = (F.col("price") - F.col("product_price")) * F.col("count")
    return stored.select(
        "order_key",
        "product_key",
        "order_ts",
        F.col("active_from").alias("version_from"),
        F.col("product_price").alias("menu_price"),
        F.col("price").alias("charged_price"),
        overcharge.cast(T.DecimalType(30, 5)).alias("overcharge"),
    )
