"""Stable surrogate ids: new keys are numbered after the current greatest id, in key order.

The numbering is a distributed dense rank. Keys are range-partitioned and sorted inside each
partition, so their global position is (rows in earlier partitions) + (position in the
partition). ``monotonically_increasing_id`` already carries both parts (partition index in
the upper bits, row index in the lower 33 bits); the rows before each partition are a table with
one row per partition, small enough to broadcast. The ranged keys are
checkpointed first so the partition boundaries cannot move between the count and the use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _target_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_in_order(rows: DataFrame, order: Sequence[str], id_col: str = "id", start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Number ``rows`` as start_after + 1, + 2, ... in ascending ``order``; of rows equal in it one is kept."""
    n = partitions or _target_partitions(rows)
    ranged = (
        rows.repartitionByRange(n, *order)
        .dropDuplicates(list(order))
        .sortWithinPartitions(*order)
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = ranged.withColumn("_pid", F.shiftright("_m", _ROW_BITS))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_pid").agg(F.count("*").alias("_n")).select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_m").bitwiseAND(F.lit(_ROW_MASK))
    numbered = placed.join(F.broadcast(offsets), "_pid")
    return numbered.select(*rows.columns, (F.lit(start_after).cast("long") + F.col("_before") + local + 1).alias(id_col))


def dense_ids(keys: DataFrame, key: str, id_col: str = "id", start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``keys[key]`` as start_after + 1, + 2, ... in ascending key order.

    NULL keys are not numbered. The result has columns (key, id_col).
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return number_in_order(distinct, [key], id_col, start_after, partitions)


def assign_ids(rows: DataFrame, key: str, existing: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """Give each row of ``rows`` an id: its existing id if ``existing`` has the key, else a new one.

    New keys are numbered after max(existing id) in ascending key order, so ids never change
    once given and never collide.
    """
    if existing is None:
        ids = dense_ids(rows, key, id_col)
        return rows.join(ids, key, "left")
    known = existing.select(key, id_col)
    top = existing.agg(F.max(id_col)).first()[0] or 0
    fresh = rows.select(key).join(known, key, "left_anti")
    ids = known.unionByName(dense_ids(fresh, key, id_col, start_after=int(top)))
    return rows.join(ids, key, "left")
