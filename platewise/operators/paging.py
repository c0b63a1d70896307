"""Cursor reads and pages: the next rows after a keyset cursor, and one page of a sorted list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def after_cursor(cols: Sequence[str], cursor: Sequence) -> Column:
    """(c1, c2, ...) > cursor in lexicographic order.

    The first column's ``>=`` is added as its own conjunct so it reaches the Parquet scan as
    a pushed filter.
    """
    cols = list(cols)
    values = [F.lit(v) if not isinstance(v, Column) else v for v in cursor]
    strictly = None
    for i in reversed(range(len(cols))):
        gt = F.col(cols[i]) > values[i]
        strictly = gt if strictly is None else gt | ((F.col(cols[i]) == values[i]) & strictly)
    return (F.col(cols[0]) >= values[0]) & strictly


def next_batch(df: DataFrame, cols: Sequence[str], cursor: Sequence, limit: int) -> DataFrame:
    """The ``limit`` rows after ``cursor`` in ``cols`` order (a top-k, no full sort)."""
    return df.where(after_cursor(cols, cursor)).orderBy(*cols).limit(limit)


def next_distinct_batch(df: DataFrame, cols: Sequence[str], cursor: Sequence, limit: int) -> DataFrame:
    """The first ``limit`` distinct rows after ``cursor``, where rows equal in ``cols`` are copies.

    A top-k read may return copies that crowd out later rows, so the read widens by the
    number of copies it met until it holds ``limit`` distinct keys or the input is exhausted.
    Copies are rare, so this normally takes one pass; each pass is a top-k without a shuffle
    of the remaining input.
    """
    cols = list(cols)
    remaining = df.where(after_cursor(cols, cursor))
    take = limit
    while True:
        # The top rows are kept (at most `take` of them) so counting and returning them
        # does not read the input again.
        top = remaining.orderBy(*cols).limit(take).persist()
        stats = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*cols).alias("keys")).first()
        rows, keys = int(stats["rows"]), int(stats["keys"])
        if keys >= limit or rows < take:
            break
        top.unpersist()
        take += limit - keys
    return top.dropDuplicates(cols).orderBy(*cols).limit(limit)


def page(df: DataFrame, order: Sequence[Column | str], offset: int, limit: int, position: str = "position") -> DataFrame:
    """Rows offset+1 .. offset+limit of the sorted list, with their 1-based ``position``.

    Only the first offset+limit rows are ranked, after a top-k, so the window is bounded
    by the page end rather than by the table.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    head = df.orderBy(*order).limit(offset + limit)
    ranked = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col(position) > offset)
