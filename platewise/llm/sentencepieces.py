"""SentencePiece BPE encoding and decoding with a given model file.

For every prefix of a text there is exactly one token that its encoding can end with. A table of these last
tokens is filled from left to right: an automaton reports the pieces that end at each character, and the first one
that can stand behind the last token of what comes before it is kept. The ids are then read from the
table backwards, in time linear in the text however long it runs without a blank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import portions

#: Stands for a blank in pieces.
BLANK = "▁"
#: Finds words behind one blank each; further blanks stay with the word that follows.
_LATER_BLANKS = re.compile(f"{BLANK}({BLANK}*[^{BLANK}]*)").findall
_UNKNOWN_SURFACE = " ⁇ "
_REMEMBERED_WORDS = 300_000
_REMEMBERED_PAIRS = 400_000
_REMEMBERED_LETTERS = 64


class PieceModel:
    """Pieces with their ids and scores; of two neighbouring pairs the one whose merged piece scores higher merges first.

    Characters without a piece are written as the ids of their UTF-8 bytes.
    """

    def __init__(self, pieces: list[str], scores: list[float], special: dict[int, bytes]) -> None:
        self.pieces = pieces
        self.special = special  # ids that never match text, with what they decode to
        self.scores = {p: s for i, (p, s) in enumerate(zip(pieces, scores)) if i not in special}
        self.ids = {p: i for i, p in enumerate(pieces)}
        if 0 not in special:
            raise ValueError("id 0 must not be an ordinary piece")

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a model of type BPE whose texts are taken as they are, with a blank in front."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in numbers]
        special = {i: b"" for i in numbers if model.is_control(i) or model.is_unused(i)}
        special |= {i: bytes([int(pieces[i][3:5], 16)]) for i in numbers if model.is_byte(i)}
        special[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        if any(BLANK in p.lstrip(BLANK) for i, p in enumerate(pieces) if i not in special):
            raise ValueError("a piece of this model spans two words")
        return cls(pieces, [model.get_score(i) for i in numbers], special)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.scores:
            automaton.add_word(piece, (len(piece), self.ids[piece]))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self.ids[f"<0x{b:02X}>"] for b in range(256)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two joined pieces, pair after pair, ends with just these pieces."""
        parts, border = list(left + right), len(left)
        while found := [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]:
            _, i = min(found)
            if i + 1 == border:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            border -= i < border
        return parts == [p for p in (left, right) if p]

    @cached_property
    def fits(self) -> _Pairs:
        return _Pairs(self)

    def encode_word(self, word: str) -> list[int]:
        """The ids of a text in which no blank follows another character."""
        last = [0] * (len(word) + 1)  # the last token of the prefix up to each character, 0 if that has no piece
        fits, n_pieces = self.fits, len(self.pieces)
        for end, (size, piece) in self._automaton.iter(word):
            # Before the first character stands the 0 at the end of the list.
            if not last[end] and fits[last[end - size] * n_pieces + piece]:
                last[end] = piece
        ids: list[int] = []
        end = len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= len(self.pieces[piece])
            else:
                ids += [self._byte_ids[b] for b in reversed(word[end].encode())]
                end -= 1
        return ids[::-1]

    @cached_property
    def words(self) -> _Words:
        return _Words(self)

    @cached_property
    def surfaces(self) -> list[bytes]:
        return [self.special.get(i, p.replace(BLANK, " ").encode()) for i, p in enumerate(self.pieces)]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "surrogateescape")
        first = next((i for i in ids if self.surfaces[i]), None)
        if first is not None and self.pieces[first].startswith(BLANK):
            text = text[1:]
        return text if text.isascii() else re.sub("[\udc80-\udcff]", "�", text)


class _Pairs(dict):
    """Whether two pieces stay apart when their joined text is merged; pairs are keyed by first id * number of pieces + second id."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _REMEMBERED_PAIRS:
            self.clear()
        # Id 0 stands for nothing on the left.
        left, right = (self.model.pieces[i] if i else "" for i in divmod(pair, len(self.model.pieces)))
        self[pair] = apart = self.model._stay_apart(left, right)
        return apart


class _Words(dict):
    """Remembers the packed ids of recent short words, each without the blank in front of it.

    When it is full it starts afresh, but takes over what it meets again.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = array("i", self.model.encode_word(BLANK + word)).tobytes()
        if len(word) <= _REMEMBERED_LETTERS:
            if len(self) >= _REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text, which gets a blank in front unless it is empty."""
        if not text:
            return b""
        if text[0] == " " or "  " in text or BLANK in text:
            return b"".join(map(self.__getitem__, _LATER_BLANKS(BLANK + text.replace(" ", BLANK))))
        return b"".join(map(self.__getitem__, text.split(" ")))


def default_model_path() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids of its whole text, without begin and end ids.

    A null or empty text has no ids. Rows are independent, so repeated ones give equal results and a null
    ``doc_id`` stays null. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value.words
        for part in portions(batches):
            ids = [words.encode(text) for text in part["text"].to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """The rows of ``encoded`` with the text of their ``ids`` in a column ``decoded``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else shared.value.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
