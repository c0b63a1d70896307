"""Incremental-load helpers: load a resolved prefix, or split into accepted and pending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def before_position(cols: Sequence[str], values: Sequence) -> Column:
    """(c1, c2, ...) < values in lexicographic order."""
    cols = list(cols)
    expr = None
    for i in reversed(range(len(cols))):
        lt = F.col(cols[i]) < F.lit(values[i])
        expr = lt if expr is None else lt | ((F.col(cols[i]) == F.lit(values[i])) & expr)
    return expr


def first_unresolved(df: DataFrame, position: Sequence[str], resolved: Column):
    """Position (as a tuple) of the first row that does not resolve, or None."""
    pos = F.struct(*[F.col(c) for c in position])
    row = df.where(~F.coalesce(resolved, F.lit(False))).agg(F.min(pos).alias("_stop")).first()
    stop = row["_stop"] if row else None
    return None if stop is None else tuple(stop)


def resolved_prefix(df: DataFrame, position: Sequence[str], resolved: Column) -> tuple[DataFrame, tuple | None]:
    """Rows in ``position`` order up to, not including, the first row that does not resolve,
    and that stopping position (None when every row resolves).

    The stopping point is one aggregate (the smallest unresolved position), so no global
    sort or single-partition window is needed; the prefix is then a plain filter.
    """
    stop = first_unresolved(df, position, resolved)
    if stop is None:
        return df, None
    return df.where(before_position(position, stop)), stop


def split_pending(df: DataFrame, accepted: Column) -> tuple[DataFrame, DataFrame]:
    """(rows to load now, rows to keep pending and retry in a later run)."""
    tagged = df.withColumn("_ok", F.coalesce(accepted, F.lit(False)))
    return tagged.where("_ok").drop("_ok"), tagged.where(~F.col("_ok")).drop("_ok")
