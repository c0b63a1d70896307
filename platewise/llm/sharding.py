"""Distribution of documents over shards of nearly equal size.

Documents are ordered by a checksum of their text, so that equal texts lie together, and then by id.
A sample in which a document's chance grows with its size gives the splitters that cut this order
into ranges of about equal bytes. Ranges that turn out overfull are subdivided. Running sums
within and across the ranges then give each document its place, and its place gives the shard.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import checkpoint_root

ROW_BYTES = 16
_RANGES_PER_SHARD = 8
_SAMPLES_PER_RANGE = 50


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Keys that cut the order into ranges of about equal bytes, from a sample of bounded expected size."""
    step = max(1, total // (ranges * _SAMPLES_PER_RANGE))
    chance = F.shiftrightunsigned(F.xxhash64("text_crc32", "doc_id"), 11) / float(1 << 53)
    sample = rows.where(chance < F.col("size") / step).select("text_crc32", "doc_id", F.greatest("size", F.lit(step)).alias("weight"))
    sample = sample.orderBy("text_crc32", F.asc_nulls_first("doc_id")).collect()
    sums = list(accumulate(r["weight"] for r in sample))
    if not sums:
        return []
    cuts = {bisect_left(sums, sums[-1] * k / ranges) for k in range(1, ranges)}
    return [(sample[k]["text_crc32"], sample[k]["doc_id"]) for k in sorted(cuts)]


def assign_shards(docs: DataFrame, shards: int, *keep: str) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document, and the columns to ``keep``.

    ``size`` is the text's UTF-8 bytes plus 16, so that a null or empty text still counts. The
    shards differ in size by about one document at most; ``slot`` numbers the documents of a shard from 0
    without gaps. Equal texts share a shard unless its end falls among them. The checksum of a null
    text is 0, as of an empty one. Repeated rows are placed one by one.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *keep).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * _RANGES_PER_SHARD
    splitters = _splitters(rows, total, ranges)

    # Binary search for the number of splitters at or before a document's key.
    steps = F.lit([1 << k for k in range(len(splitters).bit_length() - 1, -1, -1)] or [1])
    keys = F.array(*(F.struct(F.lit(c).cast("long").alias("text_crc32"), F.lit(d).cast("long").alias("doc_id")) for c, d in splitters)) if splitters else None
    key = F.struct(F.col("text_crc32"), F.col("doc_id").cast("long").alias("doc_id"))
    search = F.lit(0) if keys is None else F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= len(splitters)) & (F.get(keys, at + step - 1) <= key), at + step).otherwise(at))
    ranged = rows.withColumn("range", search)

    full = 2 * total // ranges + 1
    pieces = ranged.groupBy("range").agg(F.ceil(F.sum("size") / full).cast("long").alias("pieces"))
    ranged = ranged.join(pieces, "range").withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces"))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = offsets.select("range", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))

    within = Window.partitionBy("range", "piece").orderBy("text_crc32", "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.expr("size div 2")
    placed = ranged.join(offsets, ["range", "piece"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
        *keep,
    ).checkpoint()
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), *keep)


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write every row of ``docs`` once, to one folder ``shard=N`` per shard and in the order of the slots.

    Repeated rows and rows without ``doc_id`` are placed one by one. Columns named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("doc"), F.monotonically_increasing_id().alias("row_key"))
    # Written down first, as a row computed again could get another key.
    rows = rows.checkpoint()
    places = assign_shards(rows.select("doc.doc_id", "doc.text", "row_key"), shards, "row_key").select("row_key", "shard", "slot")
    placed = rows.join(places, "row_key").select("doc.*", "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
