"""Text operators against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from platewise.llm import byte_bpe, decontamination, licenses, ppm, repeats, simhash
from tests.llm.texts import SCHEMA, made_up

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_a_search_through_all_windows(spark, seed):
    rows, size = made_up(seed), 5
    words = {r[0]: BLANK_WORDS.findall(r[1] or "") for r in rows}
    seen, removed = set(), defaultdict(set)
    for doc in sorted(words):
        for k in range(len(words[doc]) - size + 1):
            window = tuple(words[doc][k : k + size])
            if window in seen:
                removed[doc].update(range(k, k + size))
            seen.add(window)
    found = by_id(repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), size))
    assert len(found) == len(rows) and any(removed.values())
    for doc, text, *_ in rows:
        kept = [w for k, w in enumerate(words[doc]) if k not in removed[doc]]
        assert (found[doc]["n_words"], found[doc]["n_removed"]) == (len(words[doc]), len(removed[doc]))
        assert BLANK_WORDS.findall(found[doc]["kept_text"] or "") == kept
        assert removed[doc] or found[doc]["kept_text"] == text


def test_repeats_in_crowded_shards(spark, monkeypatch):
    rows = made_up(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    usual = by_id(repeats.remove_repeats(docs, 5))
    monkeypatch.setattr(repeats, "_SHARD_WINDOWS", 1)
    assert by_id(repeats.remove_repeats(docs, 5)) == usual


def test_a_long_text_that_repeats_itself(spark):
    text = "one two three four five six seven " * 20_000
    docs = spark.createDataFrame([(1, text, "a"), (2, text + "end", "b")], "doc_id long, text string, kept_text string")
    found = by_id(repeats.remove_repeats(docs, carry=["kept_text"]))
    # Every window from the eighth word on has started seven words earlier already.
    assert [(found[k]["n_words"], found[k]["n_removed"]) for k in (1, 2)] == [(140_000, 139_993), (140_001, 140_000)]
    assert found[1]["kept_text"].split() == text.split()[:7]
    assert found[2]["carried"]["kept_text"] == "b" and found[2]["kept_text"] == "end"


def test_a_repeated_row_is_not_its_own_repeat(spark):
    row = (1, " ".join(f"w{k}" for k in range(30)))
    found = repeats.remove_repeats(spark.createDataFrame([row, row, (None, row[1])], "doc_id long, text string")).collect()
    assert [(r["n_words"], r["n_removed"]) for r in found] == [(30, 0)] * 3


def test_matching_statistics_of_the_automaton():
    text = "a b a b b a b a b b b a".split()
    automaton = repeats.SuffixAutomaton()
    for end in range(1, len(text) + 1):
        earlier = [n for n in range(end) for e in range(n, end) if text[e - n : e] == text[end - n : end]]
        assert automaton.append(text[end - 1]) == max(earlier)


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    rows = made_up(seed)
    prints = {}
    for doc, text, *_ in rows:
        words = BLANK_WORDS.findall((text or "").translate(CAPITALS))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)))
    assert {d: r["fingerprint"] % (1 << 64) for d, r in found.items()} == prints
    assert {d: r["component_id"] for d, r in found.items()} == root


def test_links_of_close_fingerprints_match_all_pairs(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):  # clouds of neighbours, some within three bits and some just beyond
        for _ in range(25):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    order = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in order}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(order):
        for b in order[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    links = simhash._links(spark.createDataFrame([(v,) for v in order], "fingerprint long"), 3)
    found = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert {v: found.get(v, v) for v in order} == {v: top(v) for v in order}


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination_matches_a_search_for_every_window(spark, seed):
    rows = made_up(seed)
    body = [r[1] for r in rows if r[1] and len(r[1].split()) > 30]
    items = [(k, " ".join(t.split()[5 : 5 + n])) for k, (t, n) in enumerate(zip(body, [12, 25, 3, 10, 4, 2]))]
    items += [(40, None), (41, ""), (42, "never seen before in any of these documents at all"), (43, items[0][1]), (None, items[1][1])]
    hits, named, any_hit = defaultdict(set), defaultdict(set), set()
    words = {r[0]: PLAIN_WORDS.findall((r[1] or "").translate(CAPITALS)) for r in rows}
    for item, text in items:
        own = PLAIN_WORDS.findall((text or "").translate(CAPITALS))
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for doc, line in words.items():
            for k in range(len(line) - size + 1):
                if tuple(line[k : k + size]) in windows:
                    hits[doc].update(range(k, k + size))
                    any_hit.add(doc)
                    if item is not None:
                        named[doc].add(str(item))
    found = by_id(decontamination.contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")))
    expected = {d: (len(w), len(hits[d]), sorted(named[d]), d in any_hit) for d, w in words.items()}
    assert {d: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for d, r in found.items()} == expected
    assert any_hit


def test_license_phrases_and_notices(spark):
    texts = [
        None,
        "",
        "CC-BY? Mit license; then more.\nReleased under the (MIT) license\nthe apache licenses, an Apache\n\nLICENSE",
        "xmit license mit licenseé cc by1",
        "Licensed under version 2.0 of the Apache License",
        "Redistribution and use in source and binary forms, with modification, are permitted",
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = by_id(licenses.license_scan(docs))
    for doc, text in enumerate(texts):
        words = PLAIN_WORDS.findall((text or "").translate(CAPITALS))
        starts = {(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()}
        row, at = found[doc], [k for k, _ in starts]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(starts), min(at, default=None), max(at, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in starts}))
    assert found[2]["labels"] == "apache,cc-by,mit" and found[4]["labels"] == "apache,apache-2.0"
    assert (found[5]["labels"], found[3]["labels"], found[3]["score"]) == ("bsd", "", 0.0)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_matching_notices_match_all_runs_of_words(spark, threshold):
    rows = made_up(4, 12)
    notices = [(f"n{k}", " ".join((r[1] or "").split()[:9])) for k, r in enumerate(rows) if len((r[1] or "").split()) > 9][:6]
    expected = set()
    for doc, text, *_ in rows:
        line = PLAIN_WORDS.findall((text or "").lower())
        for label, notice in notices:
            words = PLAIN_WORDS.findall(notice.lower())
            size = math.ceil(len(words) * 1.5)
            share = max((len({*line[k : k + size]} & {*words}) / len({*words}) for k in range(len(line))), default=0)
            if share >= threshold - 1e-12:
                expected.add((doc, label, round(share, 9)))
    found = licenses.matching_notices(spark.createDataFrame(rows, SCHEMA).na.fill("", "text"), notices, threshold).collect()
    assert sorted((r["doc_id"], r["label"], round(r["containment"], 9)) for r in found) == sorted(expected) and expected


def test_notices_need_the_words_that_tell_them_apart(spark):
    expected = {
        "Released under the BSD License": "",
        "Released under the Apache License": "apache",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "The film was released in May under a new title, and the mit of the glove wore out before the license came": "",
        "Released under the MIT License": "mit",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "",
    }
    found = by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")))
    assert {text: found[k]["labels"] for k, text in enumerate(expected)} == expected


def test_every_notice_matches_itself(spark):
    docs = spark.createDataFrame([(k, n[1]) for k, n in enumerate(licenses.NOTICES)], "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in licenses.matching_notices(docs).where("containment = 1").collect()}
    assert found >= {(k, n[0]) for k, n in enumerate(licenses.NOTICES)}


def test_notices_wrapped_over_lines(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not */",
    ]
    found = by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k]["labels"] for k in (0, 1)] == ["bsd", "mpl-2.0"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(byte_bpe.default_vocabulary_path())


def test_encoding_matches_the_public_library_and_decodes(spark, vocabulary):
    rows = made_up(6) + [(5000 + k, t, None, 1, "", None) for k, t in enumerate(["<|endoftext|>", "a" * 5000, "  \n\n  x  ", "I'll we've 3²", "\x00\x01", "é" * 300])]
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, SCHEMA), vocabulary), vocabulary)
    found = by_id(coded)
    for doc, text, *_ in rows:
        ids = public.encode_ordinary(text or "")
        assert bytes(found[doc]["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(found[doc]["decoded"]).decode() == (text or "")


def test_perfect_hash_gives_every_key_its_own_slot(vocabulary):
    for keys in (list(vocabulary.ranks), [b"one"], [b"a", b"b", b"c"]):
        table = byte_bpe.PerfectHash(keys)
        assert {table.slot(k) for k in keys} == set(range(len(keys)))


def test_word_scores_and_totals(spark):
    rows = made_up(7)
    tokens = {r[0]: [*BLANK_WORDS.findall((r[1] or "").translate(CAPITALS)), None] for r in rows}
    counts = Counter(t for doc, line in tokens.items() if doc % 3 for t in line)
    total, different = sum(counts.values()), len(counts)
    found = by_id(ppm.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0))
    for doc, line in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (different + 1))) for t in line)
        row = found[doc]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(line), sum(counts[t] > 0 for t in line), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def whole_trie(texts: list, depth: int) -> ppm.ContextTrie:
    codes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(run for run, _ in ppm._runs(texts, depth))]), return_counts=True)
    return ppm.ContextTrie(codes, counts.astype(float), depth)


@pytest.mark.parametrize("depth", [0, 1, 3, 5])
def test_byte_model_probabilities_add_up(depth):
    trie = whole_trie([b"the cat sat on the mat", b"the hat", b"", None, b"banana"], depth)
    for context in (b"n the", b"azzth", b"anana", b"\xff\xff\xff\xff\xff", b"qqqqq"):
        packed = int.from_bytes(context[5 - depth :], "big") << 8
        strings = np.array([packed | b for b in range(256)], np.uint64)
        assert (10 ** trie.log_probabilities(strings)).sum() == pytest.approx(1)


@pytest.mark.parametrize("run_bytes", [7, 1 << 22])
def test_byte_scores_match_one_trie_of_all_texts(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(ppm, "_BLOCK_BYTES", 2000)
    rows = made_up(7)
    trie = whole_trie([(r[1] or "").encode() for r in rows if r[0] % 3], 5)
    found = by_id(ppm.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0))
    monkeypatch.setattr(ppm, "_RUN_BYTES", run_bytes)
    for doc, text, *_ in rows:
        assert found[doc]["score"] == pytest.approx(sum(trie.log_probabilities(run).sum() for run, _ in ppm._runs([(text or "").encode()])))


def test_long_contexts_count_in_a_varied_corpus(spark):
    letters = np.random.default_rng(1).integers(97, 123, (50, 100_000), np.uint8)
    docs = spark.createDataFrame([(k, row.tobytes().decode()) for k, row in enumerate(letters)], "doc_id long, text string")
    found = ppm.score_texts(docs, F.lit(True)).collect()
    assert all(r["score"] > -0.7 * 100_000 for r in found)  # four bytes of context would give about -1.2 a byte


def test_operators_take_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert licenses.license_scan(docs).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).count() == 0
    assert ppm.score_texts(docs, docs["doc_id"] > 0).count() == 0
    some = spark.createDataFrame(made_up(1), SCHEMA)
    assert not any(r["contaminated"] for r in decontamination.contamination(some, items).collect())
    assert {r["train_tokens"] for r in ppm.score_texts(some, some["doc_id"] < 0).collect()} == {0}


def test_vocabulary_path_is_that_of_the_environment():
    assert byte_bpe.default_vocabulary_path().startswith(os.environ["TOKENIZER_DIR"])
