"""A log of what changed in the objects of the paged endpoints, kept from their responses read as a stream.

Which pages of a pull count can change until its last response is in: a page asked again replaces the earlier
answer, and a missing page ends the pull. Each batch therefore logs anew from the first response of the earliest
pull it touches, and what earlier batches logged from there on no longer counts.

The tables are plain Parquet folders that only grow. A batch that stops and runs again appends the same rows once
more, and readers take each row once; its changes count from the moment its row in ``starts``, written last, is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.canonical import canonical_members
from ..sources.responses import PAGES, good_pages, pages_followed

OBJECT = ["endpoint", "object_id"]
PLACE = ["response_id", "position"]
CHANGES = "endpoint string, object_id string, response_id long, position int, object_value string, members map<string,string>, changed array<string>, batch long"
STARTS = "batch long, first long"


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def logged_changes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The changes that count after all batches, or after those ``before`` a batch; each once."""
    starts = _read(spark, f"{root}/starts", STARTS).distinct()
    if before is not None:
        starts = starts.where(F.col("batch") < before)
    # One row per batch, so a single task orders them.
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("batch", F.min("first").over(later).alias("until"))
    changes = _read(spark, f"{root}/changes", CHANGES).join(starts, "batch")
    return changes.where("until is null or response_id < until").dropDuplicates([*OBJECT, *PLACE]).drop("batch", "until")


def changes_since(objects: DataFrame, last: DataFrame) -> DataFrame:
    """The ``objects`` that differ from the one before them, with the names of the members that do.

    ``last`` holds the latest change logged for each object before these. The first object of an id always counts.
    """
    rows = objects.withColumn("known", F.lit(False)).unionByName(last.select(*objects.columns, F.lit(True).alias("known")))
    rows = rows.withColumn("previous", F.lag("members").over(Window.partitionBy(*OBJECT).orderBy(*PLACE)))
    names = F.array_union(F.map_keys("members"), F.map_keys("previous"))
    differing = F.filter(names, lambda name: ~F.element_at("members", name).eqNullSafe(F.element_at("previous", name)))
    rows = rows.withColumn("changed", F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(differing)))
    return rows.where("not known and (previous is null or size(changed) > 0)").drop("known", "previous")


def change_batch(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Log the changes that a micro-batch of endpoint responses brings."""

    def on_batch(batch: DataFrame, number: int) -> None:
        good_pages(batch).write.mode("append").parquet(f"{root}/pages")
        pages = _read(spark, f"{root}/pages", PAGES)
        answered = batch.where("status = 200").select("endpoint", "pull_id").distinct()
        first = pages.join(answered, ["endpoint", "pull_id"], "left_semi").agg(F.min("response_id")).first()[0]
        if first is None:
            return
        # Whole pulls, as the pages of a pull that count are found from its start.
        pulls = pages.where(F.col("response_id") >= first).select("endpoint", "pull_id").distinct()
        pages = pages.join(pulls, ["endpoint", "pull_id"], "left_semi").dropDuplicates(["response_id"]).checkpoint(eager=True)
        objects = pages_followed(pages).where(F.col("response_id") >= first).select("endpoint", "response_id", F.posexplode("objects").alias("position", "object"))
        objects = objects.select("endpoint", "object.object_id", *PLACE, "object.object_value").where("object_id is not null")
        objects = objects.withColumn("members", canonical_members("object_value"))
        logged = logged_changes(spark, root, before=number).where(F.col("response_id") < first)
        last = logged.groupBy(*OBJECT).agg(F.max_by(F.struct(*[c for c in logged.columns if c not in OBJECT]), F.struct(*PLACE)).alias("row")).select(*OBJECT, "row.*")
        changes_since(objects, last).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{root}/changes")
        spark.createDataFrame([(number, first)], STARTS).coalesce(1).write.mode("append").parquet(f"{root}/starts")

    return on_batch


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """endpoint, object_id, change_no, response_id, changed, object_value: every change, numbered from 1 for each object."""
    number = F.row_number().over(Window.partitionBy(*OBJECT).orderBy(*PLACE)).cast("long")
    return logged_changes(spark, root).select(*OBJECT, number.alias("change_no"), "response_id", "changed", "object_value")
