"""The tree of conversations and its subtree totals against plain enumeration."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from platewise.llm import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


@pytest.mark.parametrize("shape", ["random", "list", "star", "forest"])
def test_totals_of_all_subtrees(shape):
    rng = random.Random(3)
    for n in (1, 2, 3, 40, 500):
        parent = {"random": lambda k: rng.randrange(k), "list": lambda k: k - 1, "star": lambda k: 0, "forest": lambda k: rng.randrange(-1, k)}[shape]
        tree = np.array([-1, *(parent(k) for k in range(1, n))])
        names = np.array(rng.sample(range(n), n))  # parents need not come first
        parents = np.empty(n, np.int64)
        parents[names] = np.where(tree < 0, -1, names[tree])
        values = np.array([rng.randint(-9, 9) for _ in range(n)])
        total, least = values.copy(), values.copy()
        for k in range(n):
            above = parents[k]
            while above >= 0:
                total[above] += values[k]
                least[above] = min(least[above], values[k])
                above = parents[above]
        subtrees = conversation_tree.Subtrees(parents)
        assert (subtrees.total(values) == total).all() and (subtrees.total(values, np.minimum) == least).all()
        assert len(subtrees.levels) <= n.bit_length()


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def subtree(path):
        yield path
        for child in children[path]:
            yield from subtree(child)

    rows = set()
    for path, own in members.items():
        below = list(subtree(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        above = members[path[:-1]][0] if path else None
        rows.add((own[0], len(path), above, len(own), len(children[path]), sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: a third start alike, many are equal, one is long, some have no turn."""
    rng = random.Random(seed)
    words = ["", "hi", "what?", "日本", "no " * 9]
    found = {}
    for c in rng.sample(range(-20, 9 * n), n):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(words)) for _ in range(rng.randint(0, 5))]
        found[c] = [("user", "hi"), ("assistant", "what?")][: rng.randint(1, 2)] + turns[:2] if rng.random() < 0.33 else turns
    if n:
        found[10 * n] = [("user", rng.choice(words)) for _ in range(90)]
    return found


@pytest.mark.parametrize("n, block, copies", [(0, 100, 0), (1, 100, 0), (150, 10**6, 0), (300, 40, 0), (300, 7, 0), (50, 3000, 1900)])
def test_tree_of_conversations(spark, n, block, copies):
    conversations = made_up(n, n)
    conversations |= {10_000 + c: [("user", "hi"), ("assistant", "hi")] for c in range(copies)}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA)
    silent = spark.createDataFrame([(c,) for c, t in conversations.items() if not t] * 2 + [(None,)], "conv_id long")
    found = [tuple(r) for r in conversation_tree.prefix_tree(turns, silent, block).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 1, "user", "a", None)] * 2 + [(2, 1, "user", "a", None)]
    found = {tuple(r)[:7] for r in conversation_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}
