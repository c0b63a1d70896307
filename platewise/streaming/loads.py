"""Structured Streaming versions of the incremental loads.

Each stream reads a source folder of Parquet files with a declared schema and merges every
micro-batch into warehouse tables inside ``foreachBatch``. ``foreachBatch`` may run a batch
again after a failure, so every merge is idempotent: inserts skip keys already present, and
upserts let a row replace the stored one only if it is newer. No watermark is used, because
late rows must still be merged, not dropped. Progress lives in the checkpoint folder, so a
restarted stream resumes after the last committed batch; ``trigger(availableNow=True)``
processes what is available and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import first_per_key
from ..operators.merge import upsert
from ..plans import dimensions as Dm
from ..plans import facts as Fc
from ..plans import marts as M
from ..plans.store import TableStore

COLLECTIONS = {"restaurants": "restaurant_docs", "users": "user_docs", "orders": "order_docs"}


def as_glob(path: str) -> str:
    """The path as a glob matching only itself.

    The file stream source wants a folder as its base path; a glob lets the same call
    stream a single exported file or a folder that receives new files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType | str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Read ``source`` as a stream, call ``on_batch`` per micro-batch, stop when caught up."""
    # New exports may land in sub-folders (one per pull or per day), so look into them too.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(as_glob(source))
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def outbox_batch(store: TableStore, table: str = "stg/bonussystem_events") -> Callable[[DataFrame, int], None]:
    """Insert each outbox id once; repeated ids inside or across batches give one row."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        rows = first_per_key(batch.select("id", "event_ts", "event_type", "event_value"), ["id"], ["event_ts", "event_type", "event_value"])
        staged = store.read(table)
        store.append(table, rows if staged is None else rows.join(staged.select("id"), "id", "left_anti"))

    return on_batch


def latest_version_batch(store: TableStore, table: str, key: str, order: str) -> Callable[[DataFrame, int], None]:
    """Keep the newest row per key by ``order``; an older row arriving later changes nothing."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        merged = upsert(store.read(table), batch, [key], [order], newer_only=True)
        store.write(table, merged.checkpoint(eager=True))

    return on_batch


def remember(store: TableStore, table: str, changed: DataFrame) -> DataFrame:
    """Add to the stored list of what a mart has yet to recompute.

    It is written before the tables a mart reads and emptied after the mart. A batch that
    stops in between and runs again therefore also finds what its first attempt had changed.
    """
    left = store.read(table)
    return store.write(table, (changed if left is None else left.unionByName(changed)).distinct().checkpoint(eager=True))


def sales_batch(
    store: TableStore,
    orders_dim: DataFrame,
    products_dim: DataFrame,
    restaurants_dim: DataFrame,
) -> Callable[[DataFrame, int], None]:
    """Turn a micro-batch of outbox rows into sales facts and refresh the touched settlement days.

    New events and the pending ones are resolved together; accepted events become fact
    rows, where a row from a smaller event id never replaces one from a greater id; the
    rest stay pending for the next batch. Only (restaurant, day) pairs touched by accepted
    events are recomputed, each from all facts of that day.
    """
    stale = "cdm/stale_settlement_days"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        def note(rows: DataFrame) -> None:
            days = orders_dim.join(rows, "order_key", "left_semi").select("restaurant_key", F.to_date("order_ts").alias("settlement_date"))
            remember(store, stale, days)

        Fc.merge_sales_events(store, batch, orders_dim, products_dim, before_write=note)
        touched = store.read(stale)
        # Only the order days the batch touched are read back from the partitioned facts.
        days = sorted(str(r[0]) for r in touched.select("settlement_date").distinct().collect())
        valid, _ = Fc.split_valid_sales(store.read_partitions(Fc.SALES_TABLE, days))
        M.refresh_settlement(store, valid, orders_dim, restaurants_dim, scope=touched)
        store.write(stale, touched.limit(0))

    return on_batch


def ledger_batch(
    store: TableStore,
    orders_dim: DataFrame,
    courier_feed: DataFrame,
    couriers_dim: DataFrame,
) -> Callable[[DataFrame, int], None]:
    """Merge delivery pulls into staging and refresh only what they can change.

    A delivery's detail row depends only on the deliveries of its own order (one delivery
    per order), so the batch's orders, including the orders its deliveries named before, are
    rebuilt from staging. Their old and new fact rows give the changed order days (only
    those fact partitions are rewritten) and the changed courier-months (only those ledger
    rows are recomputed, each from all facts of its month).
    """
    staged_table, facts_table, stale = "stg/api_deliveries", "dds/fct_couriers_deliveries", "cdm/stale_courier_months"
    cols = Fc.DELIVERY_FACT_COLUMNS
    period = ["courier_key", "courier_name", "settlement_year", "settlement_month"]

    def periods(facts: DataFrame) -> DataFrame:
        return M.with_period(facts).select(*period)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        before = store.read(staged_table)
        batch = batch.checkpoint(eager=True)
        affected = batch.select(F.col("order_id").alias("order_key"))
        if before is not None:
            moved = before.join(batch.select("delivery_id"), "delivery_id", "left_semi").select(F.col("order_id").alias("order_key"))
            affected = affected.unionByName(moved)
        affected = affected.distinct().checkpoint(eager=True)
        # Staging is stored after the facts: until then a batch that runs again still sees which
        # orders its deliveries named before.
        staged = upsert(before, batch, ["delivery_id"], ["fetched_at"], newer_only=True).checkpoint(eager=True)

        scope = staged.join(affected.withColumnRenamed("order_key", "order_id"), "order_id", "left_semi")
        deliveries = Dm.deliveries(scope, orders_dim, courier_feed)
        new_rows = Fc.delivery_facts(deliveries, couriers_dim).select(*cols)
        new_rows = new_rows.withColumn(Fc.FACT_DAY, F.to_date("order_ts")).checkpoint(eager=True)
        old_facts = store.read(facts_table)
        old_rows = old_facts.join(affected, "order_key", "left_semi") if old_facts is not None else None
        changed_rows = new_rows if old_rows is None else new_rows.unionByName(old_rows)
        days = [r[0] for r in changed_rows.select(Fc.FACT_DAY).distinct().collect()]
        changed = remember(store, stale, periods(changed_rows))
        if old_facts is None:
            content = new_rows
        else:
            keep = old_facts.where(F.col(Fc.FACT_DAY).isin(days)).join(affected, "order_key", "left_anti")
            content = keep.unionByName(new_rows.select(*old_facts.columns))
        store.write_partitions(facts_table, content, Fc.FACT_DAY, days)
        store.write(staged_table, staged)
        months = sorted({f"{r.settlement_year:04d}-{r.settlement_month:02d}" for r in changed.select("settlement_year", "settlement_month").distinct().collect()})
        facts = store.read_partitions(facts_table, months)

        M.refresh_ledger(store, facts.select(*cols), scope=changed)
        store.write(stale, changed.limit(0))

    return on_batch
