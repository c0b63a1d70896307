"""Raw inputs of the warehouse, read from Parquet with declared schemas.

Each input is one Parquet dataset named after the table under a source folder. Declaring
the schema (instead of inferring it) keeps the read cheap and fails loudly when an export
changes shape; column pruning and pushed filters still apply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import ts_literal

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(19, 5)
_CASH = T.DecimalType(14, 2)

DOCUMENT_EXPORT = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("update_ts", _TS),
        T.StructField("object_value", T.StringType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_docs": DOCUMENT_EXPORT,
    "restaurant_docs": DOCUMENT_EXPORT,
    "user_docs": DOCUMENT_EXPORT,
    "bonus_outbox": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("event_ts", _TS),
            T.StructField("event_type", T.StringType()),
            T.StructField("event_value", T.StringType()),
        ]
    ),
    "bonus_users": T.StructType([T.StructField("id", T.LongType()), T.StructField("order_user_id", T.StringType())]),
    "bonus_ranks": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("bonus_percent", _MONEY),
            T.StructField("min_payment_threshold", _MONEY),
        ]
    ),
    "courier_feed": T.StructType(
        [
            T.StructField("courier_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
    "delivery_feed": T.StructType(
        [
            T.StructField("delivery_id", T.StringType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("order_ts", T.StringType()),
            T.StructField("courier_id", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("delivery_ts", T.StringType()),
            T.StructField("rate", T.IntegerType()),
            T.StructField("sum", _CASH),
            T.StructField("tip_sum", _CASH),
            T.StructField("restaurant_id", T.StringType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
}

# Where the rows of a growing source stand in time, and what tells its rows apart.
POSITIONS: dict[str, tuple[str, list[str]]] = {
    "order_docs": ("update_ts", ["object_id", "update_ts"]),
    "restaurant_docs": ("update_ts", ["object_id", "update_ts"]),
    "user_docs": ("update_ts", ["object_id", "update_ts"]),
    "bonus_outbox": ("id", ["id"]),
    "courier_feed": ("fetched_at", ["courier_id", "fetched_at"]),
    "delivery_feed": ("fetched_at", ["delivery_id", "fetched_at"]),
}

# Columns of the staged tables that the detail loads read.
DELIVERY_COLUMNS = [f.name for f in SOURCE_SCHEMAS["delivery_feed"].fields]


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class Sources:
    """The raw inputs under one folder, read lazily by name.

    With ``before``, growing sources show only the rows that had come by then, to replay past runs. The outbox
    commits some events late, so it ends at the first id with a later event.
    """

    def __init__(self, spark: SparkSession, source_dir: str, before: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        rows = read_source(self.spark, self.source_dir, name)
        if self.before is None or name not in POSITIONS:
            return rows
        if name == "bonus_outbox":
            later = rows.where(F.col("event_ts") >= ts_literal(self.before)).agg(F.min("id")).first()[0]
            return rows if later is None else rows.where(F.col("id") < later)
        return rows.where(F.col(POSITIONS[name][0]) < ts_literal(self.before))
