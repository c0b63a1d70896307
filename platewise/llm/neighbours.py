"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) turns each
unit vector, and the signed axis nearest to it is its cell. Several rotations give several tables.
A query looks into the cells of its nearest axes in each table, and everything found
there is compared with it exactly, on the original vectors. Vectors are turned as seen from the
mean of all rows, so that rows in a narrow cone spread over the cells as well. A query that finds too few
rows in its cells is compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import checkpoint_root

TABLES = 4
PROBED_SHARE = 0.25
_BLOCK_ROWS = 20_000


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Rotate the vectors' directions, padded with zeros to a power of two."""
    n, dimension = vectors.shape
    size = 1 << max(0, dimension - 1).bit_length()
    x = np.zeros((n, size))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    x[:, :dimension] = vectors / np.where(norms > 0, norms, 1)
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for k in range(3):
        x *= signs[k]
        step = 1
        while step < size:
            pairs = x.reshape(n, -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
        x /= np.sqrt(size)
    return x


def _means(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean of all vectors of each length."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch["vector"].to_pylist():
                sums[len(row)] = sums.get(len(row), 0) + np.array([*row, 1.0])
        for length, total in sums.items():
            yield pa.RecordBatch.from_pydict({"length": [length] * (length + 1), "place": list(range(length + 1)), "total": total})

    sums = vectors.select("vector").mapInArrow(add, "length long, place long, total double").groupBy("length", "place").agg(F.sum("total").alias("total"))
    table = sums.toPandas().sort_values("place")
    return {int(length): own["total"].to_numpy()[:-1] / own["total"].iloc[-1] for length, own in table.groupby("length")}


def _cells(vectors: DataFrame, means: dict[int, np.ndarray], tables: int, share: float | None) -> DataFrame:
    """``id, vector, cell``: each vector under its nearest signed axis of each table, or under a share of all axes, nearest first."""

    def assign(batches):
        for batch in batches:
            rows = batch["vector"].to_pylist()
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                own = batch.take(pa.array(at))
                matrix = np.array([rows[k] for k in at], np.float64) - means.get(length, 0.0)
                for table in range(tables):
                    turned = _rotated(matrix, table)
                    both = np.concatenate([turned, -turned], axis=1)
                    count = 1 if share is None else max(1, round(share * both.shape[1]))
                    for axes in np.argpartition(-both, count - 1, axis=1)[:, :count].T:
                        cell = (np.int64(length) << 32) + (table << 24) + axes
                        yield pa.RecordBatch.from_arrays([own["id"], own["vector"], pa.array(cell)], ["id", "vector", "cell"])

    return vectors.mapInArrow(assign, "id long, vector array<double>, cell long")


def _nearest_in_cell(count: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [np.zeros(0, np.int64)], "id": [np.zeros(0, np.int64)], "distance": [np.zeros(0)]}
        if queries.num_rows and rows.num_rows:
            ids = rows["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            matrix = np.array(rows["vector"].to_pylist(), np.float64)[order]
            lengths = (matrix**2).sum(axis=1)
            for query, vector in zip(queries["id"].to_pylist(), np.array(queries["vector"].to_pylist(), np.float64)):
                squares = lengths - 2 * (matrix @ vector) + vector @ vector
                squares[ids == query] = np.inf
                near = np.flatnonzero(np.isfinite(squares))
                if len(near) > count:  # leave room for rounding, then measure exactly
                    limit = np.partition(squares[near], count - 1)[count - 1]
                    near = near[squares[near] <= limit + 1e-9 * (1 + vector @ vector)]
                exact = np.sqrt(((matrix[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:count]
                found["query_id"].append(np.full(len(best), query))
                found["id"].append(ids[near][best])
                found["distance"].append(exact[best])
        return pa.table({k: np.concatenate(v) for k, v in found.items()})

    return compare


def nearest(rows: DataFrame, queries: DataFrame, count: int, tables: int = TABLES, probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``count`` nearest rows found for each query: ``query_id, rank, id, distance``.

    Both inputs have the columns ``id`` and ``vector``. ``distance`` is Euclidean, in double precision;
    equal ones are ranked by the smaller id, and a row of the query's own id is left out.
    Vectors that are null, zero, or hold a null or a non-finite number take no part, and vectors
    of different lengths never meet. Repeated rows of one id count once.

    ``probed_share`` is the part of the cells that a query visits in each table: more finds more
    neighbours and compares more rows. A query with fewer than ``count`` results from its cells is compared
    with all rows, so that it lacks some only where there are no more. Large cells are cut into blocks on either side, so that a task
    holds a bounded number of vectors however many lie around one axis.
    """

    def usable(vectors: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return vectors.select(F.col("id").cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & ~odd & F.exists(vector, lambda x: x != 0))

    def compared(filed: DataFrame, asked: DataFrame) -> DataFrame:
        """The nearest rows of each query among those that share a cell with it."""

        def blocks(side: DataFrame, name: str) -> DataFrame:
            return side.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias(name))

        parts = blocks(filed, "row_blocks").join(blocks(asked, "query_blocks"), "cell")

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            """Each vector goes to one block of its side, and meets every block of the other."""
            mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[:-1])
            return side.join(parts, "cell").select("id", "vector", "cell", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

        keys = ["cell", "row_block", "query_block"]
        found = (
            dealt(asked, "query_blocks", "row_blocks")
            .groupBy(*keys)
            .cogroup(dealt(filed, "row_blocks", "query_blocks").groupBy(*keys))
            .applyInArrow(_nearest_in_cell(count), "query_id long, id long, distance double")
        )
        ranked = Window.partitionBy("query_id").orderBy("distance", "id")
        return found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select("query_id", "rank", "id", "distance")

    checkpoint_root(rows.sparkSession)
    filed, asked = usable(rows), usable(queries)
    means = _means(filed)
    found = compared(_cells(filed, means, tables, None), _cells(asked, means, tables, probed_share)).checkpoint()
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    by_length = F.size("vector").cast("long").alias("cell")
    whole = compared(filed.select("id", "vector", by_length), short.select("id", "vector", by_length))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(*whole.columns).unionByName(whole)
