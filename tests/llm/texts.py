"""Small made-up documents for the tests of text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, shard int, word string, n_words string"


def made_up(seed: int, vocabulary: int = 40) -> list[tuple]:
    """Rows with copies, near copies, shared passages, nulls, blanks and odd letters; the last columns clash with operators' own names."""
    rng = random.Random(seed)
    words = ["The", "of", "été", "Ünder", "cc", "by", "x1", "don't", "end.", "naïve"] + ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(vocabulary)]
    passage = rng.choices(words, k=35)
    texts: list[str | None] = [None, "", "   \n\t", "one", "A", "?!", "12 34", "日本語 の 文", "😀 ok"]
    for _ in range(40):
        body = rng.choices(words, k=rng.randint(1, 90))
        if rng.random() < 0.4:
            at = rng.randint(0, len(body))
            body[at:at] = passage[rng.randint(0, 8) : rng.randint(25, 35)]
        texts.append(rng.choice([" ", "  ", "\n", " \t"]).join(body))
    texts += rng.choices(texts[9:], k=8)
    for text in rng.choices(texts[9:], k=6):
        body = text.split()
        body[rng.randrange(len(body))] = "changed"
        texts.append(" ".join(body))
    texts.append("ha " * 70)
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["en", "de", None]), 7, "w", None) for i, t in zip(ids, texts)]
