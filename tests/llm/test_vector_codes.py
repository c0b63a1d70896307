"""Codes of vectors against a plain computation, vector by vector."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from platewise.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows: list[tuple], n_parts: int = 16, n_entries: int = 64) -> tuple[dict, list]:
    """(code and error by id, codebooks), with whole Python numbers only."""
    vectors = {}
    for key, vector, *_ in sorted(r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])):
        vectors[key] = [math.floor(256 * x) for x in vector]
    width = len(next(iter(vectors.values()), [])) // n_parts
    parts = {k: [v[p * width : (p + 1) * width] for p in range(n_parts)] for k, v in vectors.items()}
    books = [[parts[k][p] for k in sorted(parts)[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in parts.values():
                members[nearest(v[p], book)[1]].append(v[p])
            for e, own in members.items():
                book[e] = [sum(c) // len(own) for c in zip(*own)]
    found = {k: [nearest(v[p], books[p]) for p in range(n_parts)] for k, v in parts.items()}
    return {k: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def made_up(n: int) -> list[tuple]:
    """Made-up vectors in loose clusters; a third of them are copies of one, some are not usable."""
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(9)]
    rows = []
    for k in rng.sample(range(-50, 5 * n), n):
        vector = [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(centres)]
        rows.append((k, centres[0] if rng.random() < 0.33 else vector, rng.choice([None, 0, 1, 2]), "x"))
    rows = [(k, [float(np.float32(x)) for x in v], label, c) for k, v, label, c in rows]
    odd = [None, [], [None] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31, [0.0] * 32]
    return rows + [(10_000 * n + k, v, None, None) for k, v in enumerate(odd)]


@pytest.mark.parametrize("n, members", [(0, 25_000), (20, 25_000), (400, 25_000), (400, 30)])
def test_codes_errors_and_codebooks(spark, tmp_path, monkeypatch, n, members):
    monkeypatch.setattr(vector_codes, "_MEMBERS_PER_OWNER", members)
    rows = made_up(n) if n else [(1, None, 1, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, books = plain_codes(rows)
    label = {r[0]: r[2] for r in rows}
    errors: dict = defaultdict(int)
    for k, (_, error) in expected.items():
        errors[label[k]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {tuple(r) for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    assert found == {(k, code, error, errors[label[k]], digest) for k, (code, error) in expected.items()}


def test_repeated_ids_other_lengths_and_huge_components(spark):
    rows = [(1, [1.0] * 16), (1, [1.0] * 16), (1, [0.5] * 16), (2, [1.0] * 32), (3, [1e30] * 16), (None, [1.0] * 16)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "id long, vector array<double>"))
    assert sorted(map(tuple, codes.collect())) == [(1, "00" * 16, 0), (3, "01" * 16, 0)]
    assert books[0].tolist() == [[128], [1 << 24]]


def test_only_moving_parts_are_shuffled_again(spark):
    vectors = spark.createDataFrame([(r[0], r[1]) for r in made_up(300)[:300]], "id long, vector array<double>")
    books = np.stack([np.zeros((16, 2)), np.full((16, 2), 99.0)], 1).astype(np.int64)

    def home(owner):
        return owner[0] * 2 + owner[1]

    residents = vector_codes._placed(vectors, books, 1).partitionBy(5, home)
    moved = vector_codes._migrated(residents, books + [[[0, 0], [40, 40]]], 1, 5, home)
    assert moved.getNumPartitions() == 5 and moved.partitioner == residents.partitioner
    assert moved.map(lambda g: len(g[1][0])).sum() == 300 * 16
