"""Language, vector, shard and token-file operators, and the stages of the corpus pipeline."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm import language, neighbours, sharding, token_counts
from tests.llm.texts import SCHEMA, made_up

SAMPLES = {
    "en": "the and that with which there their would about these other when your said each time from have this".split(),
    "de": "der und die nicht eine auch werden sich über können schon wieder zwischen immer müssen durch noch".split(),
    "ru": "что это как его только время если когда даже ничего себя может они есть надо люди жизнь".split(),
}


def sentences(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = [rng.choice(list(SAMPLES)) for _ in range(n)]
    return [(k, " ".join(rng.choices(SAMPLES[lang], k=rng.randint(4, 30))).title(), lang) for k, lang in enumerate(langs)]


def test_texts_with_very_many_letters_need_little_memory():
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 2500))) for _ in range(256)]
    language._bundles(texts[:1], np.array([0]), 1, 8)
    tracemalloc.start()
    found, letters = language._bundles(texts, np.arange(256), 256, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6 and letters.tolist() == [2500] * 256
    alone, _ = language._bundles(texts[9:10], np.array([0]), 1, 8)
    assert np.array_equal(found[9], alone[0])


def test_languages_of_new_sentences(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(900, None, "en"), (901, "", "en"), (902, "123 ?!", "de"), (903, "the and that", None)]
    model = language.learn(spark.createDataFrame(sentences(1, 90) + odd, schema))
    assert model.languages == ["de", "en", "ru"] and np.allclose(np.linalg.norm(model.vectors, axis=1), 1)
    tests = sentences(2, 200)
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(tests + odd + tests[:1], schema), model).collect()}
    assert np.mean([found[k]["lang_pred"] == lang for k, _, lang in tests]) >= 0.98
    assert [found[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_learned_leaves_texts_undetermined(spark):
    docs = spark.createDataFrame(made_up(1), SCHEMA)
    found = language.identify(docs, language.learn(docs.where("doc_id < 0")))
    assert {(r["lang_pred"], r["score"]) for r in found.collect()} == {("und", 0.0)}


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_with_letters_stay_where_no_language_was_learned(spark, label):
    rows = [(1, "the cat sat on the mat " * 20, None), (2, "short", None), (3, "12 34 !!", label), (4, None, label)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}


def test_profile_is_the_bundle_of_bound_trigrams():
    found, letters = language._bundles(["Ab a", None], np.array([0, 1]), 2, 64)
    a, b, edge = (language._letter_vector(x, 64).astype(int) for x in (97, 98, 0))

    def bound(x, y, z):
        return np.roll(x, 2) * np.roll(y, 1) * z

    assert (found[0] == bound(edge, a, b) + bound(a, b, edge) + bound(edge, a, edge)).all()
    assert letters.tolist() == [3, 0] and not found[1].any()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(900, 24)) * rng.uniform(0.9, 1.1, (900, 1)))]
    rows += [(1000 + k, rows[5][1]) for k in range(60)] + [rows[7]]  # many equal vectors, and a repeated row
    return rows + [(2000, None), (2001, [0.0] * 24), (2002, [None] + [1.0] * 23), (2003, [float("nan")] * 24), (2004, [float("inf")] * 24), (2005, [1.0, 2.0]), (None, [1.0] * 24)]


def exact(rows, query, count):
    own = dict(rows)[query]
    near = [(np.sqrt(((np.array(v) - np.array(own)) ** 2).sum()), k) for k, v in dict(rows[:961]).items() if k != query]
    return sorted(near)[:count]


def test_neighbours_in_all_cells_are_the_exact_ones(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 50)
    data = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(data, data.where("id % 100 = 0 or id in (5, 2005)"), 10, probed_share=1.0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["distance"], r["id"]))
    assert set(found) == {*range(0, 900, 100), 1000, 5}
    for query, got in found.items():
        assert [k for _, k in got] == [k for _, k in exact(vectors, query, 10)]
        assert [d for d, _ in got] == [d for d, _ in exact(vectors, query, 10)]


def test_neighbours_recall(spark, vectors):
    data = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(data, data.where("id < 100"), 10).collect():
        found[r["query_id"]].add(r["id"])
    hits = [len(found[q] & {k for _, k in exact(vectors, q, 10)}) / 10 for q in range(100)]
    assert np.mean(hits) >= 0.9


def test_neighbours_of_queries_outside_a_narrow_cone(spark):
    rng = np.random.default_rng(4)
    axis = rng.normal(size=32)
    rows = axis / np.linalg.norm(axis) + rng.normal(size=(3000, 32)) * 0.02
    queries = np.concatenate([rng.normal(size=(80, 32)), rows[:20] + 0.001])
    schema = "id long, vector array<double>"
    data, asked = (spark.createDataFrame([(k + first, v.tolist()) for k, v in enumerate(side)], schema) for first, side in ((0, rows), (5000, queries)))
    found = defaultdict(set)
    for r in neighbours.nearest(data, asked, 10).collect():
        found[r["query_id"] - 5000].add(r["id"])
    nearest = [set(np.argsort(((rows - q) ** 2).sum(axis=1))[:10].tolist()) for q in queries]
    assert all(len(found[k]) == 10 for k in range(100))
    assert np.mean([len(found[k] & own) / 10 for k, own in enumerate(nearest)]) >= 0.9


@pytest.mark.parametrize("n_rows", [1, 7, 11])
def test_all_of_few_rows_are_neighbours(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    data = spark.createDataFrame([(k, rng.normal(size=24).tolist()) for k in range(n_rows)], "id long, vector array<double>")
    found = {(r["query_id"], r["rank"]) for r in neighbours.nearest(data, data, 10).collect()}
    assert found == {(k, rank) for k in range(n_rows) for rank in range(1, n_rows)}


@pytest.mark.parametrize("copies", [0, 400])
def test_shards_are_even_and_their_slots_gapless(spark, copies):
    rng = random.Random(copies)
    rows = [(k, "é" * min(4000, int(rng.paretovariate(1.2) * 20))) for k in range(600)]
    rows += [(1000 + k, "the same text") for k in range(copies)] + [(5000, None), (5001, ""), (5001, ""), (None, "no id")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == sorted((str(k), len((t or "").encode()) + 16) for k, t in rows)
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in by_shard[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 8016
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in by_shard.values())


def test_shards_of_few_documents_and_written_files(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {r["slot"] for r in sharding.assign_shards(docs, 40).collect()} == {0}
    assert sharding.assign_shards(docs.where("doc_id > 5"), 40).count() == 0
    sharding.write_shards(docs, 2, str(tmp_path / "shards"))
    assert sorted((r["shard"], r["slot"]) for r in spark.read.parquet(str(tmp_path / "shards")).collect()) == [(0, 0), (1, 0)]


def test_every_row_is_written_to_its_shard_once(spark, tmp_path):
    rows = [(1, "a", 5), (1, "a", 5), (1, "b", 6), (None, "a", 7), (None, None, 7), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumn("row_key", F.lit("own"))
    sharding.write_shards(docs, 3, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(((r["doc_id"], r["text"], r["row_key"]) for r in written), key=repr) == sorted(((i, t, "own") for i, t, _ in rows), key=repr)
    assert len({(r["shard"], r["slot"]) for r in written}) == len(rows)


@pytest.mark.parametrize("block", [4, 8, 28, 4000])
def test_token_counts_whatever_the_blocks(spark, tmp_path, block):
    rng = random.Random(block)
    files = {"a": [9, 9, 1, 9], "b": [], "c": [1, 2, 3], "d": [rng.choice([9, 1, 2, 3, 4, 5]) for _ in range(200)]}
    blocks, expected = [(None, 0, None)], set()
    for path, ids in files.items():
        data = np.array(ids, "<u4").tobytes()
        blocks += [(path, k, bytearray(data[k : k + block])) for k in range(0, max(1, len(data)), block)]
        first, number = 0, 0
        for k, token in enumerate([*ids, None]):
            if token == 9 or (token is None and first < k):
                expected.add((path, number, first, k - first, token == 9))
                first, number = k + 1, number + 1
    rng.shuffle(blocks)
    found = token_counts.count_tokens(spark.createDataFrame(blocks, "path string, offset long, content binary"), 9)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_pipeline_keeps_clean_documents_and_acts_on_the_others(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, item = text(60), text(30)
    clean = {k: text(200) for k in range(20)}
    docs = [(k, t, "en", "s", len(t)) for k, t in clean.items()]
    docs += [(20, clean[3], "en", "s", 1), (21, "12 34 !!", "en", "s", 8), (22, None, None, None, None)]
    docs += [(30, f"{text(80)} {passage} {text(80)}", "en", "s", 1), (31, f"{text(80)} {passage} {text(80)}", "en", "s", 1), (32, f"{text(90)} {item} {text(9)}", "en", "s", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = rows.columns
        rows = stage(spark, rows, str(tmp_path)).checkpoint()
        assert rows.columns == columns
        seen.append({r["doc_id"]: r["text"] for r in rows.collect()})
    assert set(seen[0]) == {*range(21), 30, 31, 32}
    assert set(seen[1]) == {*range(20), 30, 31, 32}
    assert passage in seen[2][30] and passage not in seen[2][31] and len(seen[2][31].split()) == 160
    assert set(seen[3]) == {*range(20), 30, 31}
    assert all(seen[3][k] == t for k, t in clean.items())
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(seen[3])


def test_pipeline_decides_on_repeated_rows_and_rows_without_id(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, item, clean = text(60), text(30), text(200)
    holder, other = f"{text(80)} {passage} {text(80)}", f"{text(80)} {passage} {text(80)}"
    docs = [(1, holder), *[(2, other)] * 3, (3, clean), (None, clean), (None, "12 34 !!"), (None, f"{text(90)} {item} {text(9)}"), (None, text(150))]
    rows = spark.createDataFrame([(k, t, "en", len(t)) for k, t in docs], "doc_id long, text string, lang string, n_chars long").checkpoint()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path)).checkpoint()
        counts.append(rows.count())
    assert counts == [8, 5, 5, 4]
    found = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert found == {1: holder, 2: found[2], 3: clean, None: docs[-1][1]} and len(found[2].split()) == 160
