"""Token counts of the documents in flat token files that have no index.

A flat file holds the ids of one document after another, each closed by an end-of-document id.
The files are read in blocks, without regard to where documents end. Each block is searched for the
end id at once; a running scan over the blocks' summaries then tells how many documents came
before a block and where the one begins that runs into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _separators(blocks: DataFrame, end_id: int, id_bytes: int) -> DataFrame:
    """``path, first, tokens, ends`` for each block: its first token's number, and where end ids stand."""
    kind = np.dtype(f"<u{id_bytes}")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = np.frombuffer(batch["content"][k].as_buffer() or b"", kind)
                first = batch["offset"][k].as_py() // id_bytes
                ends = pa.array([np.flatnonzero(ids == end_id) + first], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["path"].slice(k, 1), pa.array([first]), pa.array([len(ids)]), ends], ["path", "first", "tokens", "ends"])

    rows = blocks.where("content is not null").select("path", F.col("offset").cast("long").alias("offset"), "content")
    return rows.mapInArrow(search, "path string, first long, tokens long, ends array<long>")


def count_tokens(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """``path, document, first_token, n_tokens, ended`` for every document of the files, in order from 0.

    ``blocks`` has the columns ``path``, ``offset`` (in bytes) and ``content``. Files read whole with
    Spark's ``binaryFile`` source are blocks at offset 0; larger ones may come in any number of pieces
    that each hold whole ids. ``n_tokens`` leaves the end id out. Tokens after a file's last end id are a document
    with ``ended`` false. An empty file has no documents, and a block with null content is skipped.
    """
    in_order = Window.partitionBy("path").orderBy("first")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    summary = _separators(blocks, end_id, id_bytes).where("tokens > 0")
    placed = summary.select(
        "path",
        "ends",
        (F.col("first") + F.col("tokens")).alias("stop"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents_before"),
        (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)) + 1).alias("begun"),
        F.lead("first").over(in_order).isNull().alias("last_block"),
    )
    # The end of the file closes a document that has no end id.
    rest = F.when(F.col("last_block") & (F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("begun")) < F.col("stop")), F.array("stop")).otherwise(F.array().cast("array<long>"))
    closed = placed.withColumn("rest", rest).withColumn("starts", F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1)))
    documents = closed.select("path", "documents_before", "starts", F.size("ends").alias("n_ends"), F.posexplode(F.concat("ends", "rest")).alias("k", "end"))
    start = F.get("starts", F.col("k"))
    return documents.select("path", (F.col("documents_before") + F.col("k")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"), (F.col("k") < F.col("n_ends")).alias("ended"))
