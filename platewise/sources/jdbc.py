"""Relational sources (the bonus system's ranks, users and outbox) read over JDBC.

The cursor predicates and limits are sent to the database, so only the new rows travel;
whole-table reads are split into ranges of the numeric key and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keyset_batch(spark: SparkSession, url: str, table: str, key: str, cursor: int, limit: int, properties: dict) -> DataFrame:
    """The next ``limit`` rows with ``key > cursor``, smallest keys first, limited in the database."""
    query = f"(SELECT * FROM {table} WHERE {key} > {int(cursor)} ORDER BY {key} LIMIT {int(limit)}) AS keyset_batch"
    return spark.read.jdbc(url, query, properties=properties)


def snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict,
    partitions: int = 8,
) -> DataFrame:
    """The whole table, read as ``partitions`` parallel ranges of the numeric ``key``."""
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) AS bounds", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )


def tail_after(spark: SparkSession, url: str, table: str, key: str, cursor: int, properties: dict, partitions: int = 8) -> DataFrame:
    """Every row with ``key > cursor`` (an outbox tail); the predicate is pushed to the database."""
    return snapshot(spark, url, table, key, properties, partitions).where(F.col(key) > F.lit(int(cursor)))
