"""Helpers for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separators between words of running text, as a class for Java and Python patterns.
BLANKS = r"[\x20\x09-\x0D]+"
#: Upper-case ASCII letters become lower-case, all other ASCII characters but digits become blanks.
ALPHANUMERIC = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def identified(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``doc_id`` as a long and the text as UTF-8 bytes (null texts stay null), with further columns if named."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *columns)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 21, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece has about ``size`` bytes in ``column``, or a single row.

    Working arrays then depend on this size and on the longest value, not on Spark's batch size.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, done + size, "right"))), start + rows)
            yield batch.slice(start, stop - start)
            start = stop
