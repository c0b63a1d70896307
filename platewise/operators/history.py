"""Version history (slowly changing dimension, type 2) from a table of observed versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions_from_observations(
    observed: DataFrame,
    key: str,
    order: Sequence[str],
    compare: Sequence[str],
    valid_from: str,
    open_end: Column,
) -> DataFrame:
    """Keep an observation only when ``compare`` differs from the previous kept one; close each
    kept version at the next one's ``valid_from`` and leave the last open until ``open_end``.

    Comparing with the previous observation is the same as comparing with the previous kept
    version, because every dropped observation equals the version kept before it. The
    window is per key, so its size is the number of versions of one entity.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    same = None
    for c in compare:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.row_number().over(w) == 1
    kept = observed.withColumn("_keep", first | ~same).where("_keep").drop("_keep")
    w2 = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return kept.withColumn("active_from", F.col(valid_from)).withColumn(
        "active_to", F.coalesce(F.lead(valid_from).over(w2), open_end)
    )


def in_force_at(rows: DataFrame, at: str, versions: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the version of their ``key`` that was in force at the time ``at``.

    That is the latest version whose [active_from, active_to) contains the time, or the earliest one if none does.
    A key without versions gives nulls. The versions of a key meet in one array, so each row is joined
    once, however many there are, and adaptive execution can split the rows of a frequent key.
    """
    values = [c for c in versions.columns if c != key]
    ordered = F.struct("active_from", "active_to", *[c for c in values if c not in ("active_from", "active_to")])
    known = versions.groupBy(key).agg(F.array_sort(F.collect_list(ordered)).alias("_versions"))
    holding = F.filter("_versions", lambda v: (v["active_from"] <= F.col(at)) & (F.col(at) < v["active_to"]))
    found = rows.join(known, key, "left").withColumn("_version", F.coalesce(F.try_element_at(holding, F.lit(-1)), F.get("_versions", F.lit(0))))
    return found.select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in values])
