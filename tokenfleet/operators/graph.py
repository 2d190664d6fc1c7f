"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import stored_once


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``: the smallest node reachable from it.

    Alternates the large-star and small-star steps: each node links its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The edges become one star per component in a number of steps that
    grows with the logarithm of the longest path.  Rows never exceed the number of edges and nodes, and no node's neighbours are ever
    gathered in one place.  NULL nodes and edges from a node to itself are left out."""
    current = stored_once(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _fingerprint(current)
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(nearest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        current = stored_once(small)
        before, state = state, _fingerprint(current)
        if state == before:
            break
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").bitwiseAND(F.lit((1 << 32) - 1)))).first())
