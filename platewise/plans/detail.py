"""Detail-layer loads into stored tables: dimensions keep their surrogate ids across runs.

``load_dimension`` merges freshly built dimension rows (one per business key) into the
stored table. New keys get ids after the current greatest id, in key order; keys already
stored keep their id, and either keep their row (first version wins) or take the new
attributes (latest version wins, for orders and deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_ids, dense_ids
from ..operators.quality import ValidationError
from .store import TableStore


def load_dimension(store: TableStore, table: str, rows: DataFrame, key: str, update: bool = False) -> DataFrame:
    """Merge ``rows`` (unique per ``key``) into ``table`` and return the stored result."""
    cols = ["id", *[c for c in rows.columns if c != "id"]]
    # Numbering reads the rows twice (keys, then the rows with their ids); materialise them once.
    rows = rows.checkpoint(eager=True)
    current = store.read(table)
    if current is None:
        return store.write(table, assign_ids(rows, key).select(*cols))
    top = current.agg(F.max("id")).first()[0] or 0
    if update:
        numbered = assign_ids(rows, key, existing=current.select(key, "id"))
        kept = current.join(rows.select(key), key, "left_anti")
        merged = kept.select(*cols).unionByName(numbered.select(*cols))
    else:
        fresh = rows.join(current.select(key), key, "left_anti")
        ids = dense_ids(fresh, key, start_after=int(top))
        merged = current.select(*cols).unionByName(fresh.join(ids, key).select(*cols))
    return store.write(table, merged)


def with_lasting_ids(store: TableStore, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Number ``rows``; a key keeps the id it first got, also when it leaves the table and comes back."""
    known = store.read(f"{table}_ids")
    if known is None and store.exists(table):  # the table was numbered before its ids were kept apart
        store.append(f"{table}_ids", store.read(table).select(key, "id"))
        known = store.read(f"{table}_ids")
    top = known.agg(F.max("id")).first()[0] if known is not None else None
    fresh = rows.select(key) if known is None else rows.select(key).join(known, key, "left_anti")
    store.append(f"{table}_ids", dense_ids(fresh, key, start_after=top or 0))
    return rows.join(store.read(f"{table}_ids"), key)


def replace_dimension(store: TableStore, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Store ``rows`` (unique per ``key``), built from the whole history, in place of all earlier ones.

    A row that the history no longer supports goes, such as an order whose newest version names an unknown user.
    """
    rows = rows.checkpoint(eager=True)
    return store.write(table, with_lasting_ids(store, table, rows, key))


def load_history(store: TableStore, table: str, versions: DataFrame, key: str) -> DataFrame:
    """Store the version history of a dimension: one row per ``key`` and ``active_from``.

    A version keeps the id it was first stored with. When a newer one follows, only its ``active_to`` changes.
    """
    begun = F.date_format("active_from", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    named = versions.withColumn("version", F.concat_ws("|", key, begun)).checkpoint(eager=True)
    current = store.read(table)
    known = None if current is None else current.select("version", "id")
    return store.write(table, assign_ids(named, "version", existing=known))


def quarantine(store: TableStore, table: str, failures: DataFrame, on_failure: str = "raise") -> DataFrame:
    """Store rows that broke a rule, with their reasons; unless asked to ``quarantine`` them, raise if there are any."""
    if on_failure not in ("raise", "quarantine"):
        raise ValueError(f"unknown on_failure {on_failure!r}")
    stored = store.write(table, failures)
    if on_failure == "raise" and (some := stored.limit(5).collect()):
        raise ValidationError(f"rows failed their checks, see {table}: {some}")
    return stored
