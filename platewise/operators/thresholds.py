"""The greatest limit that a value reaches, for every value of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def greatest_limit_reached(values: DataFrame, value: str, key: str, limits: DataFrame, limit: str, limit_id: str) -> DataFrame:
    """``key`` and ``limit_id`` of the greatest ``limit`` not above ``value``, of equal limits the one with the greater id.

    Values below every limit, and null ones, get a null id. ``key`` must be unique. Values and limits are sorted together over all
    partitions; each value takes the last limit before it, which may come from an earlier partition. So neither table
    has to fit in a task, and very many equal values spread over several.
    """
    checkpoint_root(values.sparkSession)
    steps = limits.where(F.col(limit).isNotNull()).select(F.col(limit).alias("at"), F.struct(F.col(limit).alias("at"), F.col(limit_id).alias("id")).alias("reached"), F.lit(None).cast(values.schema[key].dataType).alias("key"))
    asked = values.select(F.col(value).alias("at"), F.lit(None).cast(steps.schema["reached"].dataType).alias("reached"), F.col(key).alias("key"))
    # A limit has no key and null sorts first, so it comes before the values that equal it.
    order = ["at", "key", "reached"]
    # Written before use: the borders between partitions must not move.
    placed = steps.union(asked).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("part").agg(F.max("reached").alias("last")).select("part", F.max("last").over(before).alias("carried"))
    here = F.max("reached").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = placed.withColumn("here", here).join(F.broadcast(carried), "part").where(F.col("key").isNotNull())
    reached = F.when(F.col("at").isNotNull(), F.coalesce("here", "carried"))
    return found.select(F.col("key").alias(key), reached["id"].alias(limit_id))
