"""The tree of shared beginnings of conversations, with totals for every subtree.

A node stands for a sequence of first turns that some conversations have in common. Conversations are sorted by
their turns, so that those with a common beginning are neighbours, and cut into blocks of limited size. A
block knows all about its nodes except those on its two edges, which neighbouring blocks may share; these few are
merged afterwards.

Totals are added up by centroid decomposition: a tree is split at a node that leaves no part with more than half of the
nodes, and the total below this centroid is added to every node between it and the top of the tree. Then the
parts are split in the same way, all parts of a level at once. A tree as deep as a list takes no longer than a broad one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpoint_root

#: Turns and conversations that one block holds at most, if none is longer by itself.
BLOCK_SIZE = 200_000
_PIECE_IDS = 400
_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = "key binary, parent_key binary, top binary, conv_id long, depth long, parent_conv_id long, size long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class Subtrees:
    """Adds up values over all subtrees of a forest, given the parent of every node (-1 for none)."""

    def __init__(self, parents: np.ndarray) -> None:
        n = len(parents)
        order, stop = _depth_first(parents)
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        parent = np.where(parents[order] < 0, -1, rank[parents[order]])
        self.order = order
        self.levels: list[tuple[np.ndarray, ...]] = []
        # Nodes are numbered depth first and kept sorted by their part, so that subtrees are ranges.
        node, size = np.arange(n), stop - np.arange(n)
        part = np.cumsum(parent < 0) - 1
        while len(node):
            place = np.arange(len(node))
            top = np.flatnonzero(np.diff(part, prepend=-1))
            part = np.cumsum(np.diff(part, prepend=-1) != 0) - 1
            heavy = 2 * size >= size[top][part]
            at = np.zeros(len(top), np.int64)
            at[part[heavy]] = place[heavy]  # the last of these is the deepest
            centroid = node[at][part]
            below = (node >= centroid) & (node < stop[centroid])
            above = (node <= centroid) & (centroid < stop[node])
            self.levels.append((node[below], part[below], node[above], part[above]))
            size = size - np.where(above, size[at][part], 0)
            child = np.maximum.accumulate(np.where(below & (parent[node] == centroid), place, 0))
            part, rest = np.where(below, child, top[part]), node != centroid
            again = np.argsort(part[rest], kind="stable")
            node, size, part = node[rest][again], size[rest][again], part[rest][again]

    def total(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """For every node the combined values of itself and all nodes below it."""
        own = np.asarray(values, np.int64)[self.order]
        neutral = 0 if combine is np.add else np.iinfo(np.int64).max
        found = np.full(len(own), neutral)
        for below, part_below, above, part_above in self.levels:
            totals = np.full(part_below.max() + 1, neutral)
            combine.at(totals, part_below, own[below])
            found[above] = combine(found[above], totals[part_above])
        result = np.empty_like(found)
        result[self.order] = found
        return result


def _depth_first(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes in depth-first order, and for each place there the place behind its subtree."""
    children: list[list[int]] = [[] for _ in range(len(parents) + 1)]
    for node, parent in enumerate(parents.tolist()):
        children[parent].append(node)
    order, stop, open_places = [], [0] * len(parents), []
    waiting = children[-1][::-1]
    while waiting:
        node = waiting.pop()
        if node < 0:
            stop[open_places.pop()] = len(order)
            continue
        open_places.append(len(order))
        order.append(node)
        waiting.append(-1)
        waiting += reversed(children[node])
    return np.array(order, np.int64), np.array(stop, np.int64)


def _block(ids: list[int], paths: list[list[bytes]]) -> pa.RecordBatch:
    """The nodes of some neighbouring conversations: whole ones, and parts of those on the edges, which have a ``key``."""
    parents, depth, sizes, ends = [-1], [0], [0], [[]]
    path, before = [0], []
    first: list[int] = []
    for conversation, turns in zip(ids, paths):
        same = next((k for k, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
        del path[same + 1 :]
        for turn in turns[same:]:
            path.append(len(parents))
            parents.append(path[-2])
            depth.append(len(path) - 1)
            sizes.append(int.from_bytes(turn[16:], "big"))
            ends.append([])
        ends[path[-1]].append(conversation)
        first, before = first or list(path), turns
    keys: dict[int, bytes] = {}
    for edge, turns in ((first, paths[0]), (path, paths[-1])):
        digest = hashlib.sha256()
        keys[0] = digest.digest()
        for node, turn in zip(edge[1:], turns):
            digest.update(turn)
            keys[node] = digest.digest()

    parent, size, inner = np.array(parents), np.array(sizes), np.ones(len(parents), bool)
    inner[list(keys)] = False
    edge = np.flatnonzero(~inner)
    subtrees = Subtrees(parent)
    n_convs = subtrees.total(np.array([len(e) for e in ends]))
    smallest = subtrees.total(np.array([min(e, default=np.iinfo(np.int64).max) for e in ends]), np.minimum)
    n_children = np.bincount(parent[1:], minlength=len(parent))
    n_leaves = subtrees.total(inner & (n_children == 0))
    saved = subtrees.total(np.where(inner, (n_convs - 1) * size, 0))
    # A node on the edge reports only what hangs on it directly; the nodes of the edge below it report for themselves.
    n_children = n_children.astype(np.int64)
    for totals, below in ((n_convs, n_convs), (n_leaves, n_leaves), (saved, saved), (n_children, np.ones_like(n_convs))):
        np.subtract.at(totals, parent[edge[1:]], below[edge[1:]].copy())

    number = np.arange(len(parent))
    top = keys[first[1]] if len(first) > 1 else None
    last_top = keys[path[1]] if len(path) > 1 else None
    rows = {
        "key": [keys.get(k) for k in number.tolist()],
        "parent_key": [keys.get(p) for p in parents],
        "top": [None if k not in keys or not k else top if k in first else last_top for k in number.tolist()],
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=~inner[parent] | (parent < 0)),
        "size": size,
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved,
        "ends": [None if k in keys else _digest(e) for k, e in enumerate(ends)],
    }
    # Ids of conversations that end on the edge follow as text, in pieces.
    pieces = [(keys[k], ends[k][a : a + _PIECE_IDS]) for k in keys for a in range(0, len(ends[k]), _PIECE_IDS)]
    listed = {c: pa.nulls(len(pieces), pa.array(v).type) for c, v in rows.items()}
    listed |= {"key": pa.array([k for k, _ in pieces], pa.binary()), "conv_id": pa.array([e[0] for _, e in pieces], pa.int64()), "ends": pa.array([",".join(map(str, e)) for _, e in pieces], pa.string())}
    types = pa.schema([(c, pa.binary() if c in ("key", "parent_key", "top") else pa.string() if c == "ends" else pa.int64()) for c in rows])
    tables = [pa.table([pa.array(v, t.type) if isinstance(v, list) else pa.array(v).cast(t.type) for v, t in zip(columns.values(), types)], types) for columns in (rows, listed)]
    return pa.concat_tables(tables).combine_chunks().to_batches()[0]


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else _NO_ENDS


def _blocks(batches: Iterable[pa.RecordBatch], block_size: int) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    paths: list[list[bytes]] = []
    turns = 0
    for batch in batches:
        for conversation, path in zip(batch["conv_id"].to_pylist(), batch["path"]):
            ids.append(conversation)
            paths.append(path.as_py())
            turns += len(paths[-1])
            if turns + len(ids) >= block_size:
                yield _block(ids, paths)
                ids, paths, turns = [], [], 0
    if ids:
        yield _block(ids, paths)


def _ends_of_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the joined pieces of each key, which come in order; only one piece is held at a time."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for of_key, piece in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if of_key == key:
                piece = "," + piece
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = of_key, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["end_key", "edge_ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["end_key", "edge_ends"])


def _merged_edges(nodes: pd.DataFrame) -> pd.DataFrame:
    """Complete the totals of edge nodes that have their first turn in common."""
    place = {key: k for k, key in enumerate(nodes["key"])}
    parents = np.array([place.get(p, -1) for p in nodes["parent_key"]])
    subtrees = Subtrees(parents)
    nodes["conv_id"] = subtrees.total(nodes["conv_id"], np.minimum)
    nodes["n_convs"] = subtrees.total(nodes["n_convs"])
    nodes["n_children"] += np.bincount(parents[parents >= 0], minlength=len(nodes))
    nodes["n_leaves"] = subtrees.total(nodes["n_leaves"] + (nodes["n_children"] == 0))
    nodes["saved_tokens"] = subtrees.total(nodes["saved_tokens"] + (nodes["n_convs"] - 1) * nodes["size"])
    return nodes


def prefix_tree(turns: DataFrame, without_turns: DataFrame | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row for every different sequence of first turns in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns, ``parent_conv_id`` the same for
    the sequence without its last turn, ``n_convs`` the number of conversations, ``n_children`` that of different next
    turns, ``n_leaves`` the different complete conversations that nobody continues. ``saved_tokens`` are the characters
    not stored twice if each turn of the subtree is kept once. ``ends_sha256`` is a digest of the ids that end here.

    The root has depth 0 and no parent. Conversations listed in ``without_turns`` (``conv_id``) count there only. Turns
    are ordered by ``turn``, null first, then by role and by a fixed order of texts; repeated rows are turns of their
    own. A null role or text counts as empty, rows without ``conv_id`` are left out, and no conversation gives no row.
    The turns of one conversation, as digests of 20 bytes, must fit in a task.
    """
    checkpoint_root(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # A turn is told by the digest of its role and text, followed by its length.
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    code = F.concat(digest, F.unhex(F.lpad(F.hex(F.length(text)), 8, "0")))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), code.alias("code")).alias("step"))
    paths = coded.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("step")), lambda s: s["code"]).alias("path"))
    if without_turns is not None:
        empty = F.array().cast("array<binary>").alias("path")
        paths = paths.union(without_turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), empty).distinct())
    found = paths.orderBy("path", "conv_id").mapInArrow(lambda batches: _blocks(batches, block_size), _NODES).checkpoint()

    inner = found.where("key is null")
    pieces = found.where("key is not null and depth is null").select("key", "conv_id", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_ends_of_edges, "end_key binary, edge_ends string")
    same = [F.first(c).alias(c) for c in ("parent_key", "top", "depth", "size")]
    edges = found.where("key is not null and depth is not null").groupBy("key").agg(*same, F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _TOTALS))
    edges = edges.select("key", "parent_key", "top", "conv_id", "depth", "size", *_TOTALS)
    merged = edges.where("depth > 0").groupBy("top").applyInPandas(_merged_edges, edges.schema).checkpoint()

    # The root has the totals of all nodes below it, most of which the blocks have added up already.
    below = merged.where("depth = 1").withColumn("n_children", F.lit(1).cast("long"))
    tops = edges.where("depth = 0").unionByName(below)
    root = tops.agg(F.min_by("key", "depth").alias("key"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _TOTALS)).where("key is not null")
    root = root.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("depth", F.lit(0).cast("long")).checkpoint()

    columns = ["conv_id", "depth", "parent_conv_id", *_TOTALS, "ends"]
    edge_nodes = merged.unionByName(root, allowMissingColumns=True).join(ends, F.col("key") == F.col("end_key"), "left")
    edge_nodes = edge_nodes.select("parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *_TOTALS, F.coalesce("edge_ends", F.lit(_NO_ENDS)).alias("ends"))
    hanging = inner.where("parent_key is not null").select("parent_key", *columns).union(edge_nodes)
    parents = merged.select("key", F.col("conv_id").alias("of_parent")).union(root.select("key", "conv_id"))
    joined = hanging.join(parents, F.col("parent_key") == F.col("key"), "left").withColumn("parent_conv_id", F.col("of_parent"))
    return inner.where("parent_key is null").select(*columns).union(joined.select(*columns)).withColumnRenamed("ends", "ends_sha256")
