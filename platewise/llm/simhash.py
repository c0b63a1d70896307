"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of the text's word shingles. Two
fingerprints link if few of their bits differ. To find links without comparing all pairs, the
bits are cut into a ring of four segments: if at most three bits differ in all, there is a segment
from which every chain of consecutive segments stays within its share of the differences (0 in
the first, at most 1 in the first two, 2 in three, 3 in four). Fingerprints therefore meet on
the first two segments of a chain, 32 bits, and are pruned by the third before all bits count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import components
from platewise.llm.text import identified, portions
from platewise.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEGMENT = 16
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[size - 1 :] - 1 if len(words) > size else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # counts of up to 255 fit in a byte
        ones += np.unpackbits(hashes[k : k + 255].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every whole text.

    Words are separated by ASCII white space and A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            bits = np.array([_fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits)], ["doc_id", "fingerprint"])

    return identified(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def _meeting_keys(prints: DataFrame) -> DataFrame:
    """Each fingerprint under the first two segments of its four chains.

    A pair may differ by one bit in the second segment. The fingerprint that has a 0 there
    is also filed under the value with a 1, so both meet on exactly equal keys.
    """

    def segment(k: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", 48 - _SEGMENT * (k % 4)).bitwiseAND(0xFFFF)

    def chain(k: int) -> F.Column:
        second = segment(k + 1)
        raised = F.filter(F.array(*(second.bitwiseOR(1 << b) for b in range(_SEGMENT))), lambda x: x != second)
        return F.transform(F.array_append(raised, second), lambda x: F.lit(k << 32) + F.shiftleft(segment(k), _SEGMENT) + x)

    return prints.select("fingerprint", F.explode(F.concat(*(chain(k) for k in range(4)))).alias("key"))


def _roots(bits: np.ndarray, chain: int, max_bits: int) -> np.ndarray:
    """For fingerprints that share a key, the place of the first one that each is connected to.

    The comparisons run block by block and keep one root per fingerprint, not the pairs.
    """
    turn = np.uint64(_SEGMENT * chain)
    three = (bits << turn | bits >> (np.uint64(64) - turn) if chain else bits) >> np.uint64(_SEGMENT)
    root = np.arange(len(bits))
    step = max(1, (1 << 22) // len(bits))
    for start in range(0, len(bits), step):
        a, b = np.nonzero(np.bitwise_count(three[start : start + step, None] ^ three[None, :]) <= min(2, max_bits))
        linked = np.bitwise_count(bits[a + start] ^ bits[b]) <= max_bits
        a, b = a[linked] + start, b[linked]
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the same fingerprints as all pairs within ``max_bits`` do."""

    def within_keys(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            same = bits[start:end]
            root = _roots(same, int(keys[start]) >> 32, max_bits)
            moved = np.flatnonzero(root != np.arange(len(same)))
            a.append(same[moved])
            b.append(same[root[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            if whole:
                yield within_keys(keys[:whole], bits[:whole])
                keys, bits = keys[whole:], bits[whole:]
        if len(keys):
            yield within_keys(keys, bits)

    return _meeting_keys(prints).repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are in one component if a chain of fingerprints with at most ``max_bits`` (up to 3)
    differing bits joins them; ``component_id`` is its smallest ``doc_id``. Equal fingerprints
    count once in the search, so groups of copies cost no more than one document. Repeated rows
    get equal results; a row without ``doc_id`` keeps a null component if nothing else is in it.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(_links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
