"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut into pieces by the tokenizer's split pattern. A piece that is itself a token is
resolved by a minimal perfect hash of the vocabulary: one probe, one comparison. Any other piece
starts as single bytes in a linked list, whose neighbours merge in the order of their ranks, taken from a heap.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.text import portions

#: Splits a text into contractions, words, numbers, other signs, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED_PIECES = 400_000
_REMEMBERED_BYTES = 64


class PerfectHash:
    """A minimal perfect hash: every key has a slot of its own, and there are as many slots as keys.

    Keys fall into small buckets. Each bucket has a shift that sends its keys to free slots; the
    largest buckets choose first.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.shifts = [0] * max(1, self.size // 3)
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.shifts]
        for key in keys:
            digest = xxhash.xxh3_64_intdigest(key)
            buckets[digest % len(buckets)].append((digest >> 32, digest >> 8 & 0xFFFFFF | 1))
        free = bytearray(b"\1") * self.size
        for number in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            shift, slots = 0, [a % self.size for a, _ in buckets[number]]
            while len(set(slots)) < len(slots) or not all(free[s] for s in slots):
                shift += 1
                slots = [(a + shift * b + (shift * shift >> 3)) % self.size for a, b in buckets[number]]
            self.shifts[number] = shift
            for slot in slots:
                free[slot] = 0

    def slot(self, key: bytes) -> int:
        """The key's own slot; for any other value some slot, so callers compare what is there."""
        digest = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[digest % len(self.shifts)]
        return ((digest >> 32) + shift * (digest >> 8 & 0xFFFFFF | 1) + (shift * shift >> 3)) % self.size


class Vocabulary:
    """Tokens as bytes with their ids; a smaller id merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pattern = pattern

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a file with one base64 token and its id on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}, pattern)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _slots(self) -> tuple[PerfectHash, list[tuple[bytes, int]]]:
        table = PerfectHash(list(self.ranks))
        slots: list[tuple[bytes, int]] = [(b"", 0)] * table.size
        for token, rank in self.ranks.items():
            slots[table.slot(token)] = token, rank
        return table, slots

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split text."""
        table, slots = self._slots
        token, rank = slots[table.slot(piece)]
        return [rank] if token == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost first among equals."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is merged away
        previous = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of the two parts has merged otherwise meanwhile
            end[start], end[middle] = stop, 0
            if stop < size:
                previous[stop] = start
                if (rank := ranks.get(piece[start : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, start, end[stop]))
            if start and (rank := ranks.get(piece[previous[start] : stop])) is not None:
                heapq.heappush(heap, (rank, previous[start], stop))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : end[start]]])
            start = end[start]
        return ids

    @cached_property
    def pieces(self) -> _Pieces:
        return _Pieces(self)


class _Pieces(dict):
    """Remembers the packed ids of recent short pieces; it starts afresh when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.vocabulary.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= _REMEMBERED_BYTES:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def default_vocabulary_path() -> str:
    """The 50,000-token vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids`` for every document: its token ids as packed little-endian 32-bit integers.

    Special tokens have no meaning in a text. A null or empty text has no ids. The vocabulary is sent
    to each worker once.
    """
    shared = _share(docs.sparkSession, vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        split = regex.compile(shared.value.pattern).findall
        for part in portions(batches):
            ids = [b"".join(map(pieces.__getitem__, split(text or ""))) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` with the UTF-8 bytes of their ``ids`` in a column ``decoded``; null ids give null."""
    shared = _share(encoded.sparkSession, vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.tokens.__getitem__
        for part in portions(batches, "ids"):
            texts = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def _share(spark: SparkSession, vocabulary: Vocabulary):
    return spark.sparkContext.broadcast(vocabulary)
