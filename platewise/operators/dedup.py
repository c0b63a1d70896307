"""One row per key: the latest or the first by an ordering.

Both are aggregations, so Spark combines map-side before the shuffle and a hot key never
lands whole in one sort. Ties are broken by the rest of the row, which makes the pick
deterministic (rows that tie completely are identical copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return picked.select(
        *keys,
        *[F.col(f"_row._o{i}").alias(c) for i, c in enumerate(order) if c not in keys],
        *[F.col(f"_row.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` for each ``keys`` value."""
    return _pick(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` for each ``keys`` value."""
    return _pick(df, keys, order, F.min)
