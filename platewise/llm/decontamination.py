"""Search for benchmark items inside training documents.

An item is cut into windows of consecutive words, and a document is contaminated where one of
them occurs. A window is a set of word shingles that a document must contain whole, so its
rarest shingle is a sufficient prefix for the join. Candidates pass the length and positional
bounds of that shingle before their words are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import ALPHANUMERIC, identified, portions
from platewise.session import checkpoint_root

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
_FILTER_BITS = 25
_HITS = "array<struct<position: int, shingle: long, before: int, context: string>>"


def _shingles(words: list[bytes], size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        out = (out ^ out >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + len(out)]
    return out ^ out >> np.uint64(32)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, window, length, offset, size, shingle``: each window of each item with its shingles."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            rows = []
            for item, text in zip(part["item_id"].to_pylist(), part["text"].to_pylist()):
                words = (text or b"").translate(ALPHANUMERIC).split()
                length = min(window, len(words))
                size = min(SHINGLE_WORDS, length)
                shingles = _shingles(words, size).view(np.int64).tolist() if words else []
                for start in range(len(words) - length + 1 if words else 0):
                    line = b" ".join(words[start : start + length]).decode()
                    rows += [(item, line, length, k, size, shingles[start + k]) for k in range(length - size + 1)]
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "window", "length", "offset", "size", "shingle"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return items.mapInArrow(cut, "item_id string, window string, length int, offset int, size int, shingle long")


def _hits(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_words, hits``: where documents have shingles that may be an item's, with the words around.

    The shingles go to the tasks as a bit map of fixed size (4 MB). With very many items it lets
    more foreign shingles pass, which the joins that follow discard.
    """
    slot = F.col("shingle").bitwiseAND((1 << _FILTER_BITS) - 1)
    cells = windows.groupBy(F.shiftright(slot, 5).alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    known = docs.sparkSession.sparkContext.broadcast(table)
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            total, hits = [], []
            for text in part["text"].to_pylist():
                words = (text or b"").translate(ALPHANUMERIC).split()
                found = []
                for size in sizes:
                    shingles = _shingles(words, size)
                    at = (shingles & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
                    for k in np.flatnonzero(known.value[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)).tolist():
                        first = max(0, k - window + 1)
                        found.append({"position": k, "shingle": int(shingles[k].view(np.int64)), "before": k - first, "context": b" ".join(words[first : k + window]).decode()})
                total.append(len(words))
                hits.append(found)
            kind = pa.list_(pa.struct([("position", pa.int32()), ("shingle", pa.int64()), ("before", pa.int32()), ("context", pa.string())]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(total, pa.int64()), pa.array(hits, kind)], ["doc_id", "n_words", "hits"])

    return identified(docs).mapInArrow(find, f"doc_id long, n_words long, hits {_HITS}")


def occurrences(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The words counted in each document (``doc_id, n_words``), and each place where a window of an item occurs in one: ``doc_id, item_id, start, length`` in words."""
    checkpoint_root(docs.sparkSession)
    windows = _windows(benchmark, window_words)
    scanned = _hits(docs, windows, window_words).checkpoint()
    hits = scanned.select("doc_id", "n_words", F.inline("hits"))
    rarity = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document has drops out with the inner join on its rarest one.
    prefixes = (
        windows.join(rarity, "shingle", "left")
        .groupBy("item_id", "window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .where("rarest.n > 0")
        .select("item_id", "window", "length", "rarest.offset", "rarest.shingle")
    )
    start = F.col("position") - F.col("offset")
    words = F.array_join(F.slice(F.split("context", " "), F.col("before") - F.col("offset") + 1, F.col("length")), " ")
    places = hits.join(prefixes, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    places = places.where(F.when(F.col("before") >= F.col("offset"), words == F.col("window")))
    return scanned.select("doc_id", "n_words"), places.select("doc_id", "item_id", start.alias("start"), "length")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, contaminated`` for every document.

    Words are runs of ASCII letters and digits and of any other character beyond ASCII, A-Z
    lower-cased. ``n_hit`` counts the words inside any occurrence, ``item_ids`` lists the items found,
    as sorted strings. An item with fewer words than a window is one window; an item or document
    without words, or with a null text, matches nothing. Items without ``item_id`` count as hits but
    have no name to list. Equal items are all listed.
    """
    counted, places = occurrences(docs, benchmark, window_words)
    found = places.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("spans").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("spans").isNotNull().alias("contaminated"),
    )
