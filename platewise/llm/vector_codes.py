"""Compression of vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are refined by Lloyd's rounds over resident members. The parts of all vectors lie in partitions owned by
(position, entry, salt); owners sum up the members that live with them, and when entries have moved, only the parts
that are now nearer to another entry are shuffled to its owner. The salt spreads an entry that very many
parts belong to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpoint_root

#: Components are kept as whole numbers of this fraction, and within these limits, so that doubles hold every distance exactly.
SCALE = 256
_LARGEST = 1 << 24
_PARTS_PER_PARTITION = 1_000_000
_MEMBERS_PER_OWNER = 25_000

Owner = tuple[int, int, int]
Members = tuple[np.ndarray, np.ndarray]


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of several, and the squared distance to it."""
    x, c = parts.astype(float), entries.astype(float)
    distances = (x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _deal(position: int, ids: np.ndarray, parts: np.ndarray, entry: np.ndarray, salts: int) -> Iterator[tuple[Owner, Members]]:
    """Group the parts of one position by their owners."""
    owner = entry * salts + ids % salts
    order = np.argsort(owner, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        if len(rows):
            yield (position, *divmod(int(owner[rows[0]]), salts)), (ids[rows], parts[rows])


def _placed(vectors: DataFrame, books: np.ndarray, salts: int) -> RDD:
    """All parts of all vectors, grouped by their owners under the first codebooks."""
    n_parts, _, width = books.shape

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            whole = _whole_numbers(batch["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, n_parts, width)
            for position in range(n_parts):
                parts = whole[:, position]
                rows = [(*owner, i.tobytes(), p.tobytes()) for owner, (i, p) in _deal(position, ids, parts, _nearest(parts, books[position])[0], salts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["position", "entry", "salt", "ids", "parts"])

    rows = vectors.mapInArrow(place, "position long, entry long, salt long, ids binary, parts binary").rdd
    return rows.map(lambda r: ((r[0], r[1], r[2]), (np.frombuffer(r[3], np.int64), np.frombuffer(r[4], np.int32).reshape(-1, width))))


def _whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(float) * SCALE), -_LARGEST, _LARGEST).astype(np.int32)


def _updated(residents: RDD, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the rounded-down mean of its members; an entry without any stays."""
    n_parts, n_entries, width = books.shape

    def add_up(groups: Iterable[tuple[Owner, Members]]) -> Iterator[np.ndarray]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for (position, entry, _), (ids, parts) in groups:
            total[position, entry, 0] += len(ids)
            total[position, entry, 1:] += parts.sum(0, dtype=np.int64)
        yield total

    total = residents.mapPartitions(add_up).treeReduce(np.add)
    count = total[..., :1]
    return np.where(count > 0, total[..., 1:] // np.maximum(count, 1), books)


def _migrated(residents: RDD, books: np.ndarray, salts: int, n_partitions: int, home: Callable[[Owner], int]) -> RDD:
    """The parts at the owners of their nearest entries; those that stay where they are aren't shuffled."""

    def staying(groups: Iterable[tuple[Owner, Members]]) -> Iterator[tuple[Owner, Members]]:
        for owner, (ids, parts) in groups:
            stays = _nearest(parts, books[owner[0]])[0] == owner[1]
            if stays.any():
                yield owner, (ids[stays], parts[stays])

    def leaving(groups: Iterable[tuple[Owner, Members]]) -> Iterator[tuple[Owner, Members]]:
        leavers: dict[int, list[tuple]] = defaultdict(list)
        for (position, entry, _), (ids, parts) in groups:
            nearest = _nearest(parts, books[position])[0]
            moves = nearest != entry
            if moves.any():
                leavers[position].append((ids[moves], parts[moves], nearest[moves]))
        for position, moved in leavers.items():
            yield from _deal(position, *map(np.concatenate, zip(*moved)), salts)

    moved = residents.mapPartitions(leaving).partitionBy(n_partitions, home)
    return residents.mapPartitions(staying, preservesPartitioning=True).union(moved)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null and size(vector) > 0").where(finite)
    n_rows, n_ids, width = kept.agg(F.count("*"), F.count_distinct("id"), F.min_by(F.size("vector"), F.struct("id", "vector"))).first()
    if n_rows > n_ids:
        kept = kept.groupBy("id").agg(F.min("vector").alias("vector"))
    return kept.where(F.size("vector") == F.lit(width))


def compress(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``id, vector``), and the codebooks they refer to.

    The codes have the columns ``id``, ``code`` (two hexadecimal digits for each part) and ``error``, the squared
    distance between the vector and what its code stands for, in units of 1/256. The codebooks are an array of
    whole numbers by part, entry and component. They start with the vectors of the smallest ids.

    Vectors that are null, empty or hold a null or non-finite component take no part, nor do rows without an id and
    vectors of another length than the first one's. Of repeated rows of one id the smallest vector counts.
    Components beyond 65,536 in size count as that.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    kept = _usable(vectors)
    first = kept.orderBy("id").limit(n_entries).collect()
    if not first:
        return spark.createDataFrame([], "id long, code string, error long"), np.zeros((n_parts, 0, 0), np.int64)
    if len(first[0]["vector"]) % n_parts:
        raise ValueError(f"vectors of {len(first[0]['vector'])} components can't be cut into {n_parts} equal parts")
    books = _whole_numbers(np.array([r["vector"] for r in first])).reshape(len(first), n_parts, -1).swapaxes(0, 1).astype(np.int64)
    n_rows = kept.select("id").count()
    # No owner has more members than this on average over its salts, even if all parts are nearest to one entry.
    salts = n_rows // _MEMBERS_PER_OWNER + 1
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows * n_parts // _PARTS_PER_PARTITION)

    def home(owner: Owner) -> int:
        return (owner[0] * n_entries + owner[1]) * salts + owner[2]

    residents = _placed(kept, books, salts).partitionBy(n_partitions, home)
    for number in range(rounds):
        if number:
            residents = _migrated(residents, books, salts, n_partitions, home)
        books = _updated(residents, books)
    return _codes(residents, books, spark).checkpoint(), books


def _codes(residents: RDD, books: np.ndarray, spark) -> DataFrame:
    """The nearest entry of every resident part, brought together for each vector."""

    def final(groups: Iterable[tuple[Owner, Members]]) -> Iterator[tuple]:
        for (position, _, _), (ids, parts) in groups:
            code, error = _nearest(parts, books[position])
            yield position, ids.tobytes(), code.astype(np.uint8).tobytes(), error.tobytes()

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, ids, code, error in zip(*(c.to_pylist() for c in batch.columns)):
                columns = np.frombuffer(ids, np.int64), np.full(len(code), position), np.frombuffer(code, np.uint8).astype(np.int64), np.frombuffer(error, np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "position", "code", "error"])

    blocks = spark.createDataFrame(residents.mapPartitions(final), "position long, ids binary, code binary, error binary", verifySchema=False)
    parts = blocks.mapInArrow(unpack, "id long, position long, code long, error long")
    # Eight codes share one long integer, so that all sixteen of a vector are gathered by two aggregates.
    n_parts = len(books)
    starts = range(0, n_parts, 8)
    eights = [F.bit_or(F.when(F.col("position").between(k, k + 7), F.expr(f"shiftleft(code, int(8 * ({k + 7} - position)))")).otherwise(0)).alias(f"from_{k}") for k in starts]
    digits = [F.substring(F.lpad(F.lower(F.hex(f"from_{k}")), 16, "0"), 1, 2 * min(8, n_parts - k)) for k in starts]
    return parts.groupBy("id").agg(*eights, F.sum("error").alias("error")).select("id", F.concat(*digits).alias("code"), "error")
