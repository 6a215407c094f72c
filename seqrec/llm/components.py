"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.llm.tables import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest node known in its
    neighbourhood.  The number of edges doesn't grow, and the graph becomes a set of stars in a number of passes that
    grows with the logarithm of its size.  Minima are pre-aggregated before each shuffle, so that a node with many
    neighbours doesn't gather them in one task.
    """
    now = cut(_oriented(edges))
    seen = _fingerprint(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
        now = _oriented(larger)
        least = now.groupBy("b").agg(F.min("a").alias("least"))
        smaller = now.join(least, "b")
        now = cut(_oriented(smaller.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))))
        after = _fingerprint(now)
        if after == seen:
            break
        seen = after
    nodes = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.unionByName(now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller to the larger node."""
    pair = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pair.where("a < b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())
