"""Schemas of the JSON payloads and their parsing into typed columns.

Payloads are read schema-on-read: unknown keys are ignored, a missing key gives NULL, and text that is not
exactly one JSON object gives a NULL struct. A field declared as a string holds JSON strings only; a number, object
or array in its place gives NULL. Every parse is a JVM-side ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 5)
CASH = T.DecimalType(14, 2)

USER_DOC = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("update_ts", T.StringType()),
    ]
)

MENU_ITEM = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
    ]
)

RESTAURANT_DOC = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("update_ts", T.StringType()),
        T.StructField("menu", T.ArrayType(MENU_ITEM)),
    ]
)

ORDER_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)

ORDER_DOC = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("cost", MONEY),
        T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("update_ts", T.StringType()),
        T.StructField("order_items", T.ArrayType(ORDER_ITEM)),
    ]
)

PRODUCT_PAYMENT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("product_cost", MONEY),
        T.StructField("bonus_payment", MONEY),
        T.StructField("bonus_grant", MONEY),
    ]
)

BONUS_TRANSACTION = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_payments", T.ArrayType(PRODUCT_PAYMENT)),
    ]
)

# The only event type that turns into sales facts.
BONUS_TRANSACTION_TYPE = "bonus_transaction"


#: Closes the array in which a payload is parsed. It is lost if the payload's text goes on after its object.
_END = T.StructField("$end", T.BooleanType())


def _typed(kind: T.DataType) -> T.DataType:
    """The type to parse ``kind`` as: strings become variants, which remember what they were."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_typed(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _typed(f.dataType)) for f in kind.fields])
    return kind


def _strict(value: Column, kind: T.DataType) -> Column:
    """The parsed ``value`` as ``kind``, with NULL for what should be a string and is not."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _strict(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_strict(value[f.name], f.dataType).alias(f.name) for f in kind.fields)))
    return value


def subset(schema: T.StructType, names: list[str]) -> T.StructType:
    """The payload schema reduced to the named top-level fields, so the parser skips the rest."""
    return T.StructType([f for f in schema.fields if f.name in names])


def parse_once(df: DataFrame, column: str, schema: T.StructType, keep: list[str], name: str = "j") -> DataFrame:
    """``keep`` columns plus the parsed payload as struct column ``name``, parsed once per row.

    The parse sits inside a generator (``inline`` of a one-element array). The optimizer
    pushes filters and merges projections through plain projections by copying
    expressions, which would run the JSON parser once per referenced field; it cannot do
    that through a generator, so every later use reads the parsed struct.
    """
    typed = T.StructType([*_typed(schema).fields, _END])
    closed = F.concat(F.lit("["), column, F.lit(f',{{"{_END.name}":true}}]'))
    parsed = F.from_json(closed, T.ArrayType(typed), {"mode": "PERMISSIVE"})
    whole = F.transform(F.array(parsed), lambda p: F.struct(F.when((F.size(p) == 2) & p[1][_END.name], _strict(p[0], schema)).alias(name)))
    return df.select(*keep, F.inline(whole))
