"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpoint_root


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` this moves the neighbours above the node; without, the node itself and
    the neighbours below it. Minima are aggregated before the join, so a node with very many
    links costs one row on that side.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger_only:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    moved = both.join(least, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("root").alias("b")).union(least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the root is the smallest node of its component.

    ``links`` has the columns ``a`` and ``b`` of one ordered type. The links are rewired in
    alternating steps until they are stars around the smallest nodes, which takes a number of
    rounds logarithmic in the size of a component. Each round is written to the shared
    checkpoint folder, so that a lost executor costs one round at most. Nulls and links of a node
    to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _towards_smallest(_towards_smallest(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
