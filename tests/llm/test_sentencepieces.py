"""Piece encoding and decoding against the library that defines them."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from platewise.llm import queries, sentencepieces
from tests.llm.texts import SCHEMA, made_up


@pytest.fixture(scope="module")
def model():
    return sentencepieces.PieceModel.read(sentencepieces.default_model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=sentencepieces.default_model_path())


def odd_texts(pieces: list[str]) -> list[str | None]:
    """Made-up texts: mixed scripts, control characters, literal piece marks, runs of blanks, and joined pieces."""
    rng = random.Random(5)
    letters = "  ▁aeth\n\t\r\x00é日本x<0x4>s.。😀﻿́"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 40))).replace(" ", " " * rng.randint(1, 40)) for _ in range(1500)]
    texts += ["".join(rng.choices(pieces[259:], k=rng.randint(1, 6))) for _ in range(1500)]
    return [*texts, None, "", " ", "▁", "<s></s><unk>", "ab" * 100_000, "日" * 50_000, " " * 50_000, "\U0001f9ff" * 9]


def test_same_ids_and_texts_as_the_library(spark, model, library):
    texts = odd_texts(model.pieces)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in sentencepieces.decode(sentencepieces.encode(docs, model), model).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[k]["ids"] == ids and found[k]["decoded"] == library.decode(ids)


def test_decoding_of_any_ids(model, library):
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, len(model.pieces)), rng.randrange(3, 259), 0]) for _ in range(rng.randint(0, 8))]
        assert model.decode(ids) == library.decode(ids)


def test_null_ids_decode_to_null(spark, model):
    assert sentencepieces.decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), model).first()["decoded"] is None


@pytest.mark.parametrize("rows", [0, 1])
def test_digests_of_a_documents_table(spark, library, tmp_path, rows):
    docs = made_up(3) * rows
    spark.createDataFrame(docs + docs[:5], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(queries.document_pieces(spark, str(tmp_path)).collect())
    expected = []
    for doc, text, *_ in docs + docs[:5]:
        ids = library.encode(text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        expected.append((doc, len(ids), *digests))
    assert [tuple(r) for r in found] == sorted(expected)
