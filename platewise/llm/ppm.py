"""Scores of whole texts under a language model learned from the corpus.

The model predicts each byte by partial matching: it looks the byte up under the bytes before it
and, where it is new there, escapes to ever shorter contexts. What a longer context would have
predicted is left out of the shorter ones. The counts of all contexts of the training texts are kept in
parts: strings whose contexts end in the same two bytes are together, with all that is needed to
predict from contexts that long. Only the counts of shorter contexts, of which there are few, go to every
task. A block of texts asks the parts for the probabilities of its own different strings.

Beside it stands a plain word-frequency score, whose counts cover every word of every training text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.text import identified, portions
from platewise.session import checkpoint_root

#: Bytes of the longest context.
CONTEXT_BYTES = 5
_EDGE = b"\xff"  # never part of UTF-8: stands before a text and ends it
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK_BYTES = 16 << 20
_RUN_BYTES = 1 << 22
_SMOOTHING = 0.1
_BUCKET_BITS = 20
_PART_BITS = 9


def _runs(texts: list[bytes | None], depth: int = CONTEXT_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of the texts and their ends, packed into one number with the ``depth`` bytes before it.

    They come in runs of bounded size, each with the places of the texts that the bytes are from.
    """

    def run(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
        line, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        codes = np.zeros(len(line) - depth, np.uint64)
        for k in range(depth + 1):
            codes = codes << np.uint64(8) | line[k : k + len(codes)]
        whole = np.ones(len(line), bool)  # not those that reach into the next piece
        whole[(np.cumsum(sizes)[:, None] - np.arange(1, depth + 1)).ravel()] = False
        return codes[whole[: len(codes)]], np.repeat(owners, sizes - depth)

    pieces, owners, size = [], [], 0
    for place, text in enumerate(texts):
        framed = _EDGE * depth + (text or b"").translate(_LOWER) + _EDGE
        for start in range(0, len(framed) - depth, _RUN_BYTES):
            pieces.append(framed[start : start + _RUN_BYTES + depth])
            owners.append(place)
            size += len(pieces[-1])
            if size >= _RUN_BYTES:
                yield run(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield run(pieces, owners)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, with their summed counts."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    return codes[first], np.add.reduceat(counts, first) if len(codes) else counts


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted codes are among the sorted ones, and whether they are there."""
    at = np.minimum(np.searchsorted(codes, wanted), max(0, len(codes) - 1))
    return at, codes[at] == wanted if len(codes) else np.zeros(len(wanted), bool)


class ContextTrie:
    """Counts of the bytes that follow each context of up to ``depth`` bytes.

    ``below`` has the levels of the shortest contexts where ``codes`` are only a part of all strings.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int, below: list[tuple[np.ndarray, ...]] | None = None) -> None:
        self.codes, self.counts, self.depth, self.below = codes, counts, depth, below or []

    @cached_property
    def levels(self) -> list[tuple[np.ndarray, ...]]:
        """For each context length: strings and their counts; contexts, the sum and number of the bytes
        that follow them, and how much of the next shorter context's sum these bytes make up."""
        levels = list(self.below)
        for length in range(len(levels), self.depth + 1):
            codes, counts = _summed(self.codes & np.uint64((1 << 8 * (length + 1)) - 1), self.counts)
            contexts, first, different = np.unique(codes >> np.uint64(8), return_index=True, return_counts=True)
            covered = np.zeros(len(contexts))
            if levels and len(codes):
                at, _ = _find(levels[-1][0], codes & np.uint64((1 << 8 * length) - 1))
                covered = np.add.reduceat(levels[-1][1][at], first)
            levels.append((codes, counts, contexts, np.add.reduceat(counts, first) if len(codes) else counts, different, covered))
        return levels

    def log_probabilities(self, strings: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the others.

        An escape weighs as much as there are different bytes in its context.
        """
        codes, counts, contexts, total, different, _ = self.levels[-1]
        place, known = _find(codes, strings)
        at, _ = _find(contexts, strings[known] >> np.uint64(8))
        result = np.zeros(len(strings))
        result[known] = np.log10(counts[place[known]] / (total[at] + different[at]))
        result[~known] = self._escaped(strings[~known])
        return result

    def _escaped(self, strings: np.ndarray) -> np.ndarray:
        result, open_ = np.zeros(len(strings)), np.ones(len(strings), bool)
        out_sum, out_different = np.zeros(len(strings)), np.zeros(len(strings))  # excluded by the longer context
        for length in range(self.depth, -1, -1):
            codes, counts, contexts, total, different, covered = self.levels[length]
            string = strings & np.uint64((1 << 8 * (length + 1)) - 1)
            at, seen = _find(contexts, string >> np.uint64(8))
            if not seen.any():
                continue
            left = np.where(seen, total[at] - out_sum, 0)
            others = np.where(seen, different[at] - out_different, 0)
            place, found = _find(codes, string)
            found &= open_
            result[found] += np.log10(counts[place[found]] / (left[found] + others[found]))
            open_ &= ~found
            passed = open_ & (left > 0)
            result[passed] += np.log10(others[passed] / (left[passed] + others[passed]))
            out_sum, out_different = np.where(seen, covered[at], 0), np.where(seen, different[at], 0)
        result[open_] -= np.log10(256 - out_different[open_])  # new to the whole corpus
        return result


class _Lookup:
    """Values of strings, in buckets by hash, so that a string is found in a step or two."""

    def __init__(self, codes: np.ndarray, values: np.ndarray) -> None:
        bucket = self._bucket(codes)
        order = np.argsort(bucket, kind="stable")
        self.codes, self.values = codes[order], values[order]
        self.starts = np.searchsorted(bucket[order], np.arange(1 << _BUCKET_BITS))

    @staticmethod
    def _bucket(strings: np.ndarray) -> np.ndarray:
        return (strings * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)

    def of(self, strings: np.ndarray) -> np.ndarray:
        """The value of each string; all of them must be there."""
        at = self.starts[self._bucket(strings)]
        open_ = np.flatnonzero(self.codes[at] != strings)
        while len(open_):
            at[open_] += 1
            open_ = open_[self.codes[at[open_]] != strings[open_]]
        return self.values[at]


def _joined(values: Iterable[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _by_part(codes: np.ndarray, *sides: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The parts that the strings belong to, and for each side (the strings first) its values in each part."""
    ending = codes >> np.uint64(8) & np.uint64(0xFFFF)
    part = (ending * np.uint64(40503) & np.uint64(0xFFFF)) >> np.uint64(16 - _PART_BITS)
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    return numbers.astype(np.int64), [[x.tobytes() for x in np.split(side[order], starts[1:])] if len(codes) else [] for side in (codes, *sides)]


def _count_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different strings of the texts by part, with their counts."""

    def counted(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        parts, (some, n) = _by_part(codes, counts)
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(some, pa.binary()), pa.array(n, pa.binary())], ["part", "codes", "counts"])

    codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for portion in portions(batches, size=_RUN_BYTES, rows=1 << 14):
        for run, _ in _runs(portion["text"].to_pylist()):
            found, n = np.unique(run, return_counts=True)
            codes, counts = _summed(np.concatenate([codes, found]), np.concatenate([counts, n]))
        if len(codes) > _RUN_BYTES:
            yield counted(codes, counts)
            codes, counts = codes[:0], counts[:0]
    yield counted(codes, counts)


def _ask_strings(table: pa.Table) -> pa.Table:
    """The different strings of a block by part."""
    codes = np.zeros(0, np.uint64)
    for run, _ in _runs(table["text"].to_pylist()):
        codes = np.unique(np.concatenate([codes, np.unique(run)]))
    parts, (some,) = _by_part(codes)
    return pa.table({"block": np.full(len(parts), table["block"][0].as_py()), "part": parts, "codes": pa.array(some, pa.binary())})


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, from rows in the order of parts: the strings of all training texts."""

    def total(part: int, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": [part], "codes": [codes.tobytes()], "counts": [counts.tobytes()]})

    last, codes, counts, more, size = None, np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for batch in batches:
        for part, *row in zip(*(batch[c].to_pylist() for c in ("part", "codes", "counts"))):
            if more and (part != last or size > 8 * len(codes) + (1 << 20)):
                codes, counts = _summed(np.concatenate([codes, _joined((m[0] for m in more), np.uint64)]), np.concatenate([counts, _joined((m[1] for m in more), np.int64)]))
                more, size = [], 0
            if part != last and last is not None:
                yield total(last, codes, counts)
                codes, counts = codes[:0], counts[:0]
            last = part
            more.append(row)
            size += len(row[0])
    if more:
        yield total(last, *_summed(np.concatenate([codes, _joined((m[0] for m in more), np.uint64)]), np.concatenate([counts, _joined((m[1] for m in more), np.int64)])))


def _shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of single bytes after single bytes."""
    for batch in batches:
        for codes, counts in zip(batch["codes"].to_pylist(), batch["counts"].to_pylist()):
            code, n = _summed(np.frombuffer(codes, np.uint64) & np.uint64(0xFFFF), np.frombuffer(counts, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])


def string_probabilities(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """``block, codes, logs``: the different strings of each block's texts with log10 of their probabilities.

    ``texts`` has the columns ``text`` (as bytes) and ``training``, ``blocks`` the same rows with their ``block``.
    Each block has a row for each part that it asks.
    """
    counted = texts.where("training").select("text").mapInArrow(_count_strings, "part long, codes binary, counts binary")
    totals = counted.repartition("part").sortWithinPartitions("part").mapInArrow(_add_up, "part long, codes binary, counts binary").checkpoint()
    short = totals.mapInArrow(_shortened, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    below = ContextTrie(short["code"].to_numpy().view(np.uint64), short["n"].to_numpy().astype(np.float64), 1).levels

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, trie = None, None
        for batch in batches:
            for part, block, codes, counts in zip(*(batch[c].to_pylist() for c in ("part", "block", "codes", "counts"))):
                own = np.frombuffer(codes, np.uint64)
                if part != last:  # it has no totals if no training text has a string of it
                    last, trie = part, ContextTrie(own[:0], np.zeros(0), CONTEXT_BYTES, below)
                if counts is not None:  # the totals of a part come before its questions
                    trie = ContextTrie(own, np.frombuffer(counts, np.int64).astype(np.float64), CONTEXT_BYTES, below)
                else:
                    yield pa.RecordBatch.from_pydict({"block": [block], "codes": [codes], "logs": [trie.log_probabilities(own).tobytes()]})

    asked = blocks.groupBy("block").applyInArrow(_ask_strings, "block long, part long, codes binary").select("part", "block", "codes", F.lit(None).cast("binary").alias("counts"))
    both = totals.select("part", F.lit(None).cast("long").alias("block"), "codes", "counts").unionByName(asked)
    return both.repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first()).mapInArrow(answer, "block long, codes binary, logs binary")


def _word_hashes(text: bytes | None) -> np.ndarray:
    """A hash for each word of the text, and one for its end."""
    words = (text or b"").translate(_LOWER).split()
    words.append(b"\n")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``training`` tells of a row whether the model learns from it; null counts as false. A-Z are
    lower-cased. ``score`` is log10 of the text's probability under the byte model. For
    ``base_score`` the tokens are the words between ASCII white space and one end of text. It sums
    log10 of their smoothed frequency in the ``train_tokens`` training tokens, of which ``n_known``
    of the text's own occur. Words are told apart by a 64-bit hash. A null text is an empty one.

    Documents are dealt out to blocks of bounded size. Each block asks once for the counts of its different
    words and the probabilities of its different strings, so frequent ones are not sent once per document. Repeated rows are scored alike.
    """
    checkpoint_root(docs.sparkSession)
    texts = identified(docs, F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // _BLOCK_BYTES + 1)))

    def count_words(table: pa.Table) -> pa.Table:
        training = table["training"].to_numpy()
        found = [_word_hashes(t) for t in table["text"].to_pylist()]
        words, place = np.unique(np.concatenate(found), return_inverse=True)
        counts = np.bincount(place, np.repeat(training, [len(f) for f in found]), len(words)).astype(np.int64)
        return pa.table({"block": np.full(len(words), table["block"][0].as_py()), "word": words, "n": counts})

    def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        strings, counts = (answers.filter(x) for x in (pc.is_valid(answers["codes"]), pc.is_null(answers["codes"])))
        lookup = _Lookup(_joined(strings["codes"].to_pylist(), np.uint64), _joined(strings["logs"].to_pylist(), np.float64))
        scores = np.zeros(texts.num_rows)
        for run, owners in _runs(texts["text"].to_pylist()):
            scores += np.bincount(owners, lookup.of(run), len(scores))
        order = np.argsort(counts["word"].to_numpy())
        words, n = counts["word"].to_numpy()[order], counts["n"].to_numpy()[order]
        logs = np.log10(n + _SMOOTHING)
        lengths, known, sums = [], [], []
        for text in texts["text"].to_pylist():
            at = np.searchsorted(words, _word_hashes(text))
            lengths.append(len(at))
            known.append(int((n[at] > 0).sum()))
            sums.append(float(logs[at].sum()))
        new_words = np.zeros(len(lengths), np.int64)
        new_words[:1] = (counts["first"].to_numpy() & (counts["n"].to_numpy() > 0)).sum()
        return pa.table({"doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": pa.array(lengths, pa.int64()), "n_known": pa.array(known, pa.int64()), "log_counts": pa.array(sums, pa.float64()), "score": pa.array(scores, pa.float64()), "new_words": new_words})

    same = Window.partitionBy("word")
    counts = blocks.groupBy("block").applyInArrow(count_words, "block long, word long, n long")
    counts = counts.select("block", "word", F.sum("n").over(same).alias("n"), (F.min("block").over(same) == F.col("block")).alias("first"))
    answers = counts.unionByName(string_probabilities(texts, blocks), allowMissingColumns=True)
    scored = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score_block, "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, score double, new_words long")
        .checkpoint()
    )
    total, different = scored.agg(F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.sum("new_words")).first()
    total, different = total or 0, different or 0
    scale = math.log10(total + _SMOOTHING * (different + 1))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), (F.col("log_counts") - F.col("n_tokens") * scale).alias("base_score"), "score")
