"""Staging loads: copy each source into the staging layer incrementally, behind a cursor.

Each ``load_*`` function runs one batch: read the rows after the saved cursor, merge them
into the staging table, write the table's files, and then commit the new table version and
the moved cursor in one manifest record. A run stopped before the commit leaves both as
they were and is repeated safely, because every merge is idempotent. ``catch_up`` runs
batches until one loads nothing; ``catch_up_documents`` does so with a single pass over the export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..functions.times import ts_literal
from ..operators.dedup import first_per_key, latest_per_key
from ..operators.keys import number_in_order
from ..operators.merge import insert_if_absent, upsert
from ..operators.paging import after_cursor, next_batch, next_distinct_batch
from .store import TableStore

LAYER = "stg"
# Cursor starting points before any load.
FIRST_ID = -1
FIRST_DOCUMENT_TS = dt.datetime(2022, 1, 1)
# Documents moved per run and collection.
DOCUMENT_BATCH = 10_000

TABLES = {
    "stg_ranks": "stg/bonussystem_ranks",
    "stg_bonus_users": "stg/bonussystem_users",
    "stg_outbox": "stg/bonussystem_events",
    "stg_restaurants": "stg/ordersystem_restaurants",
    "stg_users": "stg/ordersystem_users",
    "stg_orders": "stg/ordersystem_orders",
    "stg_couriers": "stg/api_couriers",
    "stg_deliveries": "stg/api_deliveries",
}


def catch_up(load: Callable[[], int]) -> int:
    """Run ``load`` until a run loads nothing; returns the number of runs that loaded rows."""
    runs = 0
    while load() > 0:
        runs += 1
    return runs


def load_ranks(store: TableStore, ranks: DataFrame, batch_size: int = DOCUMENT_BATCH) -> int:
    """Upsert the next ``batch_size`` ranks after the id cursor, smallest ids first.

    A run that finds none ends the pass over the table. The next run starts again from the first id,
    so a rank changed in the source overwrites the staged row.
    """
    saved = store.get_cursor(LAYER, "stg_ranks", {"last_loaded_id": FIRST_ID})
    cursor = FIRST_ID if saved.get("pass_ended") else saved["last_loaded_id"]
    batch = next_batch(ranks, ["id"], [cursor], batch_size).checkpoint(eager=True)
    stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
    if not stats["n"]:
        store.set_cursor(LAYER, "stg_ranks", {**saved, "pass_ended": True})
        return 0
    merged = upsert(store.read(TABLES["stg_ranks"]), batch, ["id"], ["id"])
    store.write(TABLES["stg_ranks"], merged, cursor=(LAYER, "stg_ranks", {"last_loaded_id": int(stats["top"])}))
    return int(stats["n"])


def load_bonus_users(store: TableStore, users: DataFrame) -> int:
    """Add accounts of order user ids not staged yet; the smallest id per order user id wins."""
    table = TABLES["stg_bonus_users"]
    current = store.read(table)
    merged = insert_if_absent(current, users.select("id", "order_user_id"), ["order_user_id"], ["id"])
    merged = merged.checkpoint(eager=True)
    before = current.count() if current is not None else 0
    after = merged.count()
    if after == before and current is not None:
        return 0
    store.write(table, merged)
    return after - before


def load_outbox(store: TableStore, outbox: DataFrame) -> int:
    """Append outbox events with an id above the cursor, each id once; the cursor becomes the
    largest id staged, and an empty batch leaves it."""
    table = TABLES["stg_outbox"]
    cursor = store.get_cursor(LAYER, "stg_outbox", {"last_loaded_id": FIRST_ID})["last_loaded_id"]
    batch = outbox.where(F.col("id") > F.lit(cursor)).select("id", "event_ts", "event_type", "event_value")
    # Ids above the cursor are not staged yet, so the batch is added without reading the table.
    batch = first_per_key(batch, ["id"], ["event_ts", "event_type", "event_value"]).checkpoint(eager=True)
    stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
    if not stats["n"]:
        return 0
    store.append(table, batch, cursor=(LAYER, "stg_outbox", {"last_loaded_id": int(stats["top"])}))
    return int(stats["n"])


def _document_cursor(store: TableStore, key: str) -> tuple[dt.datetime, str]:
    c = store.get_cursor(LAYER, key, {"update_ts": FIRST_DOCUMENT_TS.isoformat(sep=" "), "object_id": ""})
    return dt.datetime.fromisoformat(c["update_ts"]), c["object_id"]


def _cursor_at(top: Row) -> dict:
    """The cursor of a run whose last document is ``top``."""
    return {
        "update_ts": top["update_ts"].isoformat(sep=" ", timespec="microseconds"),
        "object_id": top["object_id"],
        "load_seq": int(top["load_seq"]),
    }


def load_documents(store: TableStore, workflow: str, docs: DataFrame, batch_size: int = DOCUMENT_BATCH) -> int:
    """Stage the next ``batch_size`` document versions after the (update_ts, object_id) cursor.

    Copies of a version count once, so ties at a batch boundary are neither lost nor read
    twice. A run writes only its own versions; ``staged_documents`` picks the newest of each document.
    ``load_seq`` rises with every staged version, so detail loads can read changes after their own cursor.
    """
    saved = store.get_cursor(LAYER, workflow, {})
    ts, oid = _document_cursor(store, workflow)
    base = int(saved.get("load_seq", 0))
    batch = next_distinct_batch(docs, ["update_ts", "object_id"], [ts_literal(ts), F.lit(oid)], batch_size)
    # The batch holds at most batch_size rows, so one ordered window numbers it.
    order = Window.orderBy("update_ts", "object_id")
    batch = batch.select(
        "object_id", "object_value", "update_ts", (F.lit(base) + F.row_number().over(order)).cast("long").alias("load_seq")
    ).checkpoint(eager=True)
    last = batch.agg(F.max(F.struct("update_ts", "object_id", "load_seq")).alias("c"), F.count(F.lit(1)).alias("n")).first()
    if not last["n"]:
        return 0
    store.append(TABLES[workflow], batch, cursor=(LAYER, workflow, _cursor_at(last["c"])))
    return int(last["n"])


def catch_up_documents(store: TableStore, workflow: str, docs: DataFrame, batch_size: int = DOCUMENT_BATCH) -> int:
    """Stage all document versions after the cursor, in the runs that ``load_documents`` would make one by one; returns their number.

    The export is sorted once for all runs, so a long backlog costs no more per document than a short one. Each run
    keeps its own files and cursor. All are committed at once when the files are complete; a catch-up that stops before is repeated.
    """
    ts, oid = _document_cursor(store, workflow)
    base = int(store.get_cursor(LAYER, workflow, {}).get("load_seq", 0))
    position = ["update_ts", "object_id"]
    backlog = docs.where(after_cursor(position, [ts_literal(ts), F.lit(oid)])).select("object_id", "object_value", "update_ts")
    backlog = number_in_order(backlog, position, "load_seq", start_after=base)
    run = F.floor((F.col("load_seq") - F.lit(base + 1)) / F.lit(batch_size)).cast("long")
    ends = backlog.groupBy(run.alias("run")).agg(F.max(F.struct(*position, "load_seq")).alias("top")).orderBy("run").collect()
    if ends:
        with store.together():
            store.append_runs(TABLES[workflow], backlog, run, {end["run"]: (LAYER, workflow, _cursor_at(end["top"])) for end in ends})
    return len(ends)


def staged_documents(store: TableStore, workflow: str) -> DataFrame:
    """The staged documents: the newest version of each one."""
    staged = store.read(TABLES[workflow])
    if staged is None:
        return store.spark.createDataFrame([], "object_id string, object_value string, update_ts timestamp_ntz, load_seq long")
    return latest_per_key(staged, ["object_id"], ["update_ts", "load_seq"])


def compact_documents(store: TableStore, workflow: str) -> None:
    """Rewrite a staging table to the newest version of each document, after many runs have added to it."""
    store.write(TABLES[workflow], staged_documents(store, workflow))


def load_feed(store: TableStore, workflow: str, feed: DataFrame, key: str) -> int:
    """Upsert a REST feed's pulls on ``key``; the latest pull (by fetched_at) wins, so a
    replayed or late page never replaces a newer one."""
    table = TABLES[workflow]
    current = store.read(table)
    merged = upsert(current, feed, [key], ["fetched_at"], newer_only=True)
    store.write(table, merged)
    return 1 if current is None else 0


def staged_documents_after(staged: DataFrame, load_seq: int) -> DataFrame:
    """Staged documents changed after a detail load's ``load_seq`` cursor."""
    return staged.where(after_cursor(["load_seq"], [load_seq]))


def cursor_report(store: TableStore, workflows: list[str]) -> DataFrame:
    """workflow_key, cursor_value text for the given staging loads (their start value if
    they never loaded anything)."""
    saved = store.cursors(LAYER)
    rows = []
    for key in workflows:
        settings = saved.get(key)
        if settings is None:
            settings = (
                {"last_loaded_id": FIRST_ID}
                if key in ("stg_ranks", "stg_outbox")
                else {"update_ts": FIRST_DOCUMENT_TS.isoformat(sep=" "), "object_id": ""}
            )
        if "last_loaded_id" in settings:
            rows.append((key, str(settings["last_loaded_id"])))
        else:
            ts = dt.datetime.fromisoformat(settings["update_ts"])
            rows.append((key, f"{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}|{settings['object_id']}"))
    return store.spark.createDataFrame(rows, "workflow_key string, cursor_value string")
