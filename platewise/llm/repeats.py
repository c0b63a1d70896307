"""Removal of passages that occur earlier in the corpus.

A window of consecutive words is a repeat if the same words start earlier: in a document with a
smaller id, or earlier in the same one. Repeats are found with suffix automata over shards of the
corpus. The automaton of a shard is fed its passages in order, and its last state tells after each word
how long a match with something earlier ends there (the matching statistics). Where very many windows belong to
one shard, as in a long text that says the same over and over, equal ones are found by their hash instead.

Which shard a passage belongs to follows from its words: all windows that have the same smallest
hashed word group (their anchor) go together, so equal windows always meet. Passages whose
anchor occurs once in the corpus have no match and are dropped before any automaton is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.llm.text import identified, portions
from platewise.session import checkpoint_root, fresh_folder

WINDOW_WORDS = 20
_ANCHOR_WORDS = 6
#: An automaton is fed at most so many windows. Beyond that, the windows under an anchor are compared one by one.
_SHARD_WINDOWS = 20_000
_SPANS = "array<struct<start: int, windows: int>>"


class SuffixAutomaton:
    """The suffix automaton of a growing sequence of words."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.suffix = [-1]
        self.length = [0]
        self.last = 0

    def append(self, word: bytes | int) -> int:
        """Add a word; return the length of the longest match ending here that also ends earlier."""
        steps, suffix, length = self.steps, self.suffix, self.length
        new, state = len(steps), self.last
        steps.append({})
        length.append(length[state] + 1)
        suffix.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = suffix[state]
        if state >= 0:
            found = steps[state][word]
            if length[found] > length[state] + 1:  # the match is shorter than what led to this state: split it
                copy = len(steps)
                steps.append(dict(steps[found]))
                length.append(length[state] + 1)
                suffix.append(suffix[found])
                suffix[found] = copy
                while state >= 0 and steps[state].get(word) == found:
                    steps[state][word] = copy
                    state = suffix[state]
                found = copy
            suffix[new] = found
        self.last = new
        return length[suffix[new]]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """Every document cut into ranges of windows with one anchor: ``anchor, passage, doc_id, start, windows, inner``.

    ``inner`` marks a range in which the anchor itself recurs, as in text that says the same over
    and over. Only such a range can hold a repeat of its own windows.
    """
    group = min(_ANCHOR_WORDS, window)
    factor = np.uint64(0x9E3779B97F4A7C15)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                words = (text or b"").split()
                if len(words) < window:
                    continue
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                groups = np.zeros(len(words) - group + 1, np.uint64)
                for k in range(group):
                    groups = (groups ^ groups >> np.uint64(29)) * factor + hashes[k : k + len(groups)]
                groups = (groups ^ groups >> np.uint64(32)) * factor
                anchor = np.lib.stride_tricks.sliding_window_view(groups, window - group + 1).argmin(axis=1)
                anchor += np.arange(len(anchor))
                start = np.concatenate([[0], np.flatnonzero(np.diff(groups[anchor])) + 1])
                end = np.append(start[1:], len(anchor))
                content = [xxhash.xxh3_64_intdigest(b" ".join(words[a : b + window - 1])) for a, b in zip(start.tolist(), end.tolist())]
                row = (groups[anchor[start]].view(np.int64), np.array(content, np.uint64).view(np.int64), np.full(len(start), doc), start, end - start, anchor[start] != anchor[end - 1])
                for column, values in zip(found, row):
                    column.append(values)
            anchor, passage, doc, start, windows, inner = (np.concatenate(x) for x in found)
            yield pa.RecordBatch.from_pydict({"anchor": anchor, "passage": passage, "doc_id": doc, "start": start.astype(np.int32), "windows": windows.astype(np.int32), "inner": inner.astype(bool)})

    return docs.mapInArrow(cut, "anchor long, passage long, doc_id long, start int, windows int, inner boolean")


def _texts(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of the wanted passages: ``shard, doc_id, start, words``.

    From a crowded shard come single windows: their hash in ``shard``, and no words.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            rows: list[tuple] = []
            for doc, text, spans in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                words = text.split()
                for s in spans:
                    if not s["crowded"]:
                        rows.append((s["anchor"], doc, s["start"], b" ".join(words[s["start"] : s["start"] + s["windows"] + window - 1])))
                        continue
                    for start in range(s["start"], s["start"] + s["windows"]):
                        rows.append((xxhash.xxh3_64_intdigest(b" ".join(words[start : start + window])) - (1 << 63), doc, start, None))
            for k in range(0, len(rows), 10_000):
                shard, doc, start, line = zip(*rows[k : k + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(line, pa.binary())], ["shard", "doc_id", "start", "words"])

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("spans"))
    return docs.join(spans, "doc_id").mapInArrow(cut, "shard long, doc_id long, start int, words binary")


def _matches(texts: DataFrame, window: int) -> DataFrame:
    """Windows of the passages that match something earlier in their shard: ``doc_id, start, windows``."""

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = at = line = None
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for key, doc, start, words in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "start", "words"))):
                if key != shard:
                    shard, at, line, automaton = key, None, None, SuffixAutomaton()
                if (doc, start) == at:  # the same row once more
                    continue
                at = doc, start
                if words == line:  # wholly known, as with the many copies of one window
                    rows.append((doc, start, words.count(b" ") + 2 - window))
                    continue
                line = words
                automaton.append(len(automaton.length))  # a number parts the passages, as no word equals it
                ends = np.array([automaton.append(w) for w in words.split(b" ")][window - 1 :]) >= window
                rows += [(doc, start + a, n) for a, n in zip(*(x.tolist() for x in _runs(ends)))]
            doc, start, windows = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(windows, pa.int32())], ["doc_id", "start", "windows"])

    return texts.repartition("shard").sortWithinPartitions("shard", "doc_id", "start").mapInArrow(match, "doc_id long, start int, windows int")


def _later_copies(windows: DataFrame) -> DataFrame:
    """``doc_id, start, windows`` for every window but the first of those with one hash.

    Hashes that more than a thousandth of all windows share are at most a thousand, so these are broadcast; no task has to
    read all copies of a window.
    """
    place = F.struct("doc_id", "start")
    first = windows.groupBy("shard").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    many = windows.count() / 1000
    common = F.broadcast(first.where(F.col("n") > many))
    rest = windows.join(common, "shard", "left_anti").join(first.where(F.col("n") <= many), "shard")
    return windows.join(common, "shard").union(rest).where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, start, windows``: ranges of windows (by first word, from 0) that occur earlier.

    Copies of one passage are recognised by their hash before any text is moved. Each different
    passage under a shared anchor then goes through the automaton of its shard.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = identified(docs).where("doc_id is not null and text is not null")
    anchor, passage = Window.partitionBy("anchor"), Window.partitionBy("anchor", "passage")
    place = F.struct("doc_id", "start")
    shared = (
        _passages(texts, window_words)
        .withColumn("varied", F.min("passage").over(anchor) != F.max("passage").over(anchor))
        .withColumn("crowded", F.sum("windows").over(anchor) > _SHARD_WINDOWS)
        .withColumn("copy", place > F.min(place).over(passage))
        .where("varied or copy or inner")
        .checkpoint()
    )
    folder = fresh_folder(spark, "passages")
    _texts(texts, shared.where("not copy"), window_words).write.parquet(folder)
    passages = spark.read.parquet(folder)
    matched = _matches(passages.where("words is not null"), window_words).union(_later_copies(passages.where("words is null")))
    return shared.where("copy").select("doc_id", "start", "windows").union(matched)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every document, without words of repeated windows.

    Columns of ``docs`` named in ``carry`` follow as the fields of one column ``carried``.

    Words are separated by ASCII white space and compared as they are. Kept words keep the white
    space behind them; a text that loses nothing stays as it is, a null text stays null with 0 words.
    Repeated rows of one ``doc_id`` count as one document and get equal results. A row without
    ``doc_id`` is not searched and loses nothing.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            total, lost, kept = [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                words = (text or b"").split()
                removed = np.zeros(len(words), bool)
                for s in spans or ():
                    removed[s["start"] : s["start"] + s["windows"] + window_words - 1] = True
                if removed.any():
                    pieces, end, position = [], 0, 0
                    starts, lengths = _runs(removed)
                    place = np.zeros(len(words) + 1, np.int64)
                    for k, word in enumerate(words):
                        position = text.index(word, position)
                        place[k] = position
                        position += len(word)
                    place[-1] = len(text)
                    for start, length in zip(starts, lengths):
                        pieces.append(text[end : place[start]])
                        end = place[start + length]
                    text = b"".join([*pieces, text[end:]])
                total.append(len(words))
                lost.append(int(removed.sum()))
                kept.append(text)
            columns = [part["doc_id"], pa.array(total, pa.int64()), pa.array(lost, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *(part[c] for c in carried)], ["doc_id", "n_words", "n_removed", "kept_text", *carried])

    spans = repeated_spans(docs, window_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).cast(_SPANS).alias("spans"))
    carried = ["carried"] if carry else []
    texts = identified(docs, *(F.struct(*carry).alias(c) for c in carried))
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    schema = StructType([*schema, *(texts.schema[c] for c in carried)])
    return texts.join(spans, "doc_id", "left").mapInArrow(keep, schema)
