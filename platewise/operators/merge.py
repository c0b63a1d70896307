"""Write rules for tables without MERGE: upsert, partial upsert, insert-if-absent, window reload.

Each rule is a pure function from (current table, incoming rows) to the new table, so a
replayed batch gives the same table (idempotence) and the caller decides where to write.
Within one batch the incoming rows are first reduced to one per key by an explicit ordering,
because the order rows happen to arrive in is not defined in a distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedup import first_per_key, latest_per_key


def upsert(
    target: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] = (),
    newer_only: bool = False,
) -> DataFrame:
    """Insert new keys and overwrite existing ones with the last incoming row per key.

    ``keep`` lists target columns an update leaves alone (such as a surrogate id); a new key
    takes them from its incoming row.
    With ``newer_only`` an incoming row replaces a stored one only if its ``order`` is
    greater, so an old version arriving late never overwrites a newer one.
    An update to NULL stores NULL: the new row is chosen by presence, not by coalesce.
    """
    keys = list(keys)
    latest = latest_per_key(incoming, keys, order)
    if target is None:
        return latest
    cols = target.columns
    if newer_only:
        # Rows of both sides compete on `order`; a stored row wins ties so replays keep it.
        both = target.withColumn("_src", F.lit(1)).unionByName(
            latest.withColumn("_src", F.lit(0)).select(*[c if c in latest.columns else F.lit(None).alias(c) for c in cols], "_src"),
        )
        kept = latest_per_key(both, keys, [*order, "_src"])
        if keep:
            stored = target.select(*keys, *[F.col(c).alias(f"_keep_{c}") for c in keep])
            kept = kept.join(stored, keys, "left").select(
                *[F.coalesce(F.col(f"_keep_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in cols]
            )
        return kept.select(*cols)
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = latest.select(*[F.col(c).alias(f"_n_{c}") for c in latest.columns], F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        eq = F.col(f"_t_{k}") == F.col(f"_n_{k}")
        cond = eq if cond is None else cond & eq
    joined = t.join(n, cond, "full_outer")
    present = F.col("_in_new").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(present, F.col(f"_n_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c not in latest.columns:
            out.append(F.col(f"_t_{c}").alias(c))
        elif c in keep:
            out.append(F.when(F.col("_in_old").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_n_{c}")).alias(c))
        else:
            out.append(F.when(present, F.col(f"_n_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    return joined.select(*out)


def upsert_columns(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str], update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert where an existing row changes only the ``update`` columns."""
    if target is None:
        return latest_per_key(incoming, keys, order)
    frozen = [c for c in target.columns if c not in keys and c not in update]
    return upsert(target, incoming, keys, order, keep=frozen)


def insert_if_absent(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add only keys the target lacks; within the batch the first row per key wins."""
    first = first_per_key(incoming, keys, order)
    if target is None:
        return first
    fresh = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def in_closed_range(ts: Column, lo, hi) -> Column:
    return (ts >= lo) & (ts <= hi)


def replace_window(target: DataFrame | None, incoming: DataFrame, ts_col: str, lo: Column, hi: Column) -> DataFrame:
    """Delete target rows whose ``ts_col`` lies in [lo, hi], then insert incoming rows in that range.

    Rows outside the range are untouched, and the range is emptied even when nothing new
    falls in it.
    """
    fresh = incoming.where(in_closed_range(F.col(ts_col), lo, hi))
    if target is None:
        return fresh
    kept = target.where(~in_closed_range(F.col(ts_col), lo, hi) | F.col(ts_col).isNull())
    return kept.unionByName(fresh.select(*target.columns))
