"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter and its two neighbours are bound into one
vector: the vectors are permuted by their place in the trigram and multiplied. A text's profile
bundles (adds up) the vectors of all its trigrams, a language's prototype bundles those of all its
texts, and a text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import portions

DIMENSIONS = 1024
_BLOCK = 4096
UNDETERMINED = "und"


class Prototypes(NamedTuple):
    """One unit vector for each language, in the order of their names."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


@lru_cache(maxsize=1 << 14)
def _letter_vector(letter: int, dimensions: int) -> np.ndarray:
    """The letter's random signs, the same in every task; 0 stands for the edge of a word."""
    return np.random.default_rng(letter).choice(np.array([-1, 1], np.int8), dimensions)


def _numbered(codes: np.ndarray, space: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and each code's place among them."""
    if space > 1 << 24:
        return np.unique(codes, return_inverse=True)
    used = np.zeros(space, bool)
    used[codes] = True
    return np.flatnonzero(used), (np.cumsum(used) - 1)[codes]


def _bundles(texts: list[str | None], groups: np.ndarray, n_groups: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The bundled trigram vectors of each group of texts, and each group's number of letters."""
    joined = "\n".join(["", *(t or "" for t in texts), ""])
    points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(points)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    group = groups[np.searchsorted(ends, at, "right")]
    if not len(at):
        return np.zeros((n_groups, dimensions)), np.zeros(n_groups)
    letters, place = _numbered(points, 0x110000)
    n = len(letters)
    grams, gram = _numbered((place[at - 1] * n + place[at]) * n + place[at + 1], n**3)
    # Counted and bound a block of trigrams at a time: scripts with many letters have almost as many trigrams as letters.
    block = (gram // _BLOCK).astype(np.uint16)
    in_blocks = np.argsort(block, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(block))])
    signs = np.stack([_letter_vector(int(x), dimensions) for x in letters])
    before, middle = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    total = np.zeros((n_groups, dimensions), np.float32)
    for k, (first, end) in enumerate(zip(edges, edges[1:])):
        left, rest = np.divmod(grams[k * _BLOCK : (k + 1) * _BLOCK], n * n)
        bound = before[left] * middle[rest // n] * signs[rest % n]
        here = in_blocks[first:end]
        counts = np.bincount(group[here] * len(left) + gram[here] - k * _BLOCK, minlength=n_groups * len(left))
        total += counts.reshape(n_groups, -1).astype(np.float32) @ bound.astype(np.float32)
    return total, np.bincount(group, minlength=n_groups)


def learn(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Bundle a prototype for each value of ``lang`` from all rows that have a text and a language.

    The driver receives ``dimensions`` sums per language, whatever the number of documents.
    A language whose texts have no letter gets no prototype. Without any prototype every text stays undetermined.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in portions(batches):
            names, group = np.unique(part["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            found, _ = _bundles(part["text"].to_pylist(), group, len(names), dimensions)
            for name, vector in zip(names.tolist(), found):
                sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * dimensions, "dimension": np.arange(dimensions, dtype=np.int32), "total": vector})

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    rows = known.mapInArrow(partial, "lang string, dimension int, total double").groupBy("lang", "dimension").agg(F.sum("total").alias("total")).toPandas()
    table = rows.pivot(index="lang", columns="dimension", values="total").sort_index()
    table = table[(table != 0).any(axis=1)]
    vectors = table.to_numpy(np.float64).reshape(len(table), dimensions)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes(table.index.tolist(), vectors / np.where(norms > 0, norms, 1))


def identify(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """``doc_id, lang_pred, score, n_letters`` for every row of ``docs``, from its whole text.

    ``score`` is the cosine with the chosen prototype, 0 where it is negative. A text that is null
    or has no letter, and any text when nothing was learned, is ``und`` with score 0. Of equal
    cosines the first language by name wins. Only ``doc_id`` and ``text`` are read.
    """
    languages = np.array([*prototypes.languages, UNDETERMINED], object)
    vectors = prototypes.vectors.astype(np.float32)
    dimensions = vectors.shape[1] if len(vectors) else DIMENSIONS

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, rows=256):
            n = part.num_rows
            profiles, letters = _bundles(part["text"].to_pylist(), np.arange(n), n, dimensions)
            best, score = np.full(n, len(vectors)), np.zeros(n)
            if len(vectors):
                norms = np.linalg.norm(profiles, axis=1)
                cosines = (profiles @ vectors.T) / np.where(norms > 0, norms, 1)[:, None]
                best = np.where(letters > 0, cosines.argmax(axis=1), best)
                score = np.where(letters > 0, cosines.max(axis=1).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(languages[best], pa.string()), pa.array(score.astype(np.float64)), pa.array(letters.astype(np.int64))],
                ["doc_id", "lang_pred", "score", "n_letters"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, n_letters long")


def rejected(found: DataFrame, min_score: float = 0.15, min_letters: int = 100) -> DataFrame:
    """Of the rows of ``identify``, those in no known language.

    These are texts without a letter, and texts of some length that no prototype resembles. Short texts have
    few trigrams and so a small cosine with any prototype; their score rejects nothing. Nor does it where no
    language was learned, as there is nothing to compare with.
    """
    return found.where((F.col("n_letters") == 0) | ((F.col("lang_pred") != UNDETERMINED) & (F.col("n_letters") >= min_letters) & (F.col("score") < min_score)))
