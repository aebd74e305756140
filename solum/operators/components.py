"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of the edges ``a, b``; a component is named by its smallest node.

    Alternates two star steps: nodes are attached to the smallest node around
    them, first from the larger side, then from the smaller. A node keeps one
    edge at the end, and no step gathers the neighbours of a node. Each round is
    written to the shared run area. Nodes may be numbers or strings.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = staged(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b"))).first()
        if state == before or not state[0]:
            break
        before = state
        pairs = staged(small_star(large_star(pairs)), "components")
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def large_star(pairs: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to its smallest neighbour or itself."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(pairs: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    moved = pairs.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
