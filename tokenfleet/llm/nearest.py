"""Approximate nearest neighbours by largest inner product, from a forest of sorted hash prefixes.

The vectors are dealt into shards.  In a shard every tree holds all vectors sorted by a long string of hash bits.  A query
descends each tree to its longest matching prefix, and then all trees ascend together, one bit at a time, until
they hold enough candidates.  Those are scored exactly in double precision.  Queries come in blocks, so neither shards nor
queries ever meet whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .staging import settle
from .vectors import comparable, stack, unpack

SHARD, QUERY_BLOCK = 16384, 1024
# Trees, bits of a hash string, and the part of a shard that the trees together offer each query before it stops ascending.
TREES, BITS, CANDIDATES = 8, 16, 1.6


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """For each tree (row) and vector, the signs of its products with that tree's planes as one number, first plane first."""
    signs = np.einsum("nd,tbd->tnb", vectors, planes, optimize=True) > 0
    return signs @ (1 << np.arange(planes.shape[1], dtype=np.int64)[::-1])


class PrefixForest:
    """Sorted hash strings of ``vectors`` for each tree.

    Vectors get one more component that makes them equally long, and queries a zero there, so that the largest inner product
    is also the smallest angle; the longest vector sets that length."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 0):
        lengths = np.linalg.norm(vectors, axis=1)
        even = np.column_stack([vectors, np.sqrt(np.maximum(0, lengths.max() ** 2 - lengths ** 2))])
        self.centre = even.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, bits, even.shape[1]))
        codes = hash_strings(even - self.centre, self.planes)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)
        self.vectors, self.bits, self.scale = vectors, bits, lengths.max()

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query the run of sorted vectors to look at: the longest common prefix length at which all trees
        together hold ``wanted`` vectors."""
        even = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True) * self.scale, np.zeros(len(queries))])
        codes = hash_strings(even - self.centre, self.planes)
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        open_ = np.ones(len(queries), dtype=bool)
        for dropped in range(self.bits + 1):
            at = np.flatnonzero(open_)
            for t in range(len(codes)):
                prefix = codes[t, at] >> dropped << dropped
                low[t, at] = np.searchsorted(self.codes[t], prefix)
                high[t, at] = np.searchsorted(self.codes[t], prefix + (1 << dropped))
            open_[at] = (high[:, at] - low[:, at]).sum(axis=0) < wanted
            if not open_.any():
                break
        return low, high

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, part: float = CANDIDATES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(query positions, vector ids, scores)`` of up to ``k`` best candidates of each query, without its own id."""
        low, high = self.ranges(queries, max(4 * k, math.ceil(part * len(self.vectors))))
        best = [[] for _ in range(len(queries))]
        for t in range(len(low)):
            runs = pd.DataFrame({"low": low[t], "high": high[t]}).groupby(["low", "high"]).indices
            for (a, b), asking in runs.items():
                if a == b:
                    continue
                rows = self.order[t, a:b]
                scores = queries[asking] @ self.vectors[rows].T
                scores[own[asking][:, None] == ids[rows][None, :]] = -np.inf
                if len(rows) > k:
                    # Ties at the edge stay: the k-th score bounds what is kept, not its position.
                    edge = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k]
                else:
                    edge = np.full(len(asking), -np.inf)
                q, v = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
                cuts = np.searchsorted(q, np.arange(len(asking) + 1))
                for n, position in enumerate(asking):
                    best[position].append((rows[v[cuts[n]:cuts[n + 1]]], scores[n, v[cuts[n]:cuts[n + 1]]]))
        for position, found in enumerate(best):
            if found:
                rows, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
                scores = (self.vectors[rows] * queries[position]).sum(axis=1)
                top = np.lexsort((ids[rows], -scores))[:k]
                yield np.full(len(top), position), ids[rows[top]], scores[top]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors (vec_id, embedding)`` with the largest inner product for each row of ``queries (vec_id, embedding)``.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the smaller vec_id; a query's own id is never
    among them.  Scores are exact, the choice of candidates is approximate.  Vectors that are NULL, zero or hold NULL or
    non-finite components take no part, nor do NULL ids; vectors meet only those of equal length; exactly repeated rows count once.
    With fewer than ``k`` others all are returned; an empty table gives an empty result."""

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.size("embedding").alias("size")).dropDuplicates())

    def packed(rows: DataFrame, each: int) -> DataFrame:
        """Blocks of about ``each`` vectors of equal length."""
        blocks = rows.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / each).alias("blocks"))

        def pack(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("vec_id")
            return pd.DataFrame({"size": group["size"].iloc[:1], "block": group["block"].iloc[:1], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                                 "data": [stack(group["embedding"]).tobytes()]})

        return (rows.join(F.broadcast(blocks), "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
                .groupBy("size", "block").applyInPandas(pack, "size int, block int, ids binary, data binary"))

    shards = settle(packed(clean(vectors), SHARD))
    asked = settle(packed(clean(queries), QUERY_BLOCK))
    meeting = asked.select("size", F.col("ids").alias("ids2"), F.col("data").alias("data2")).join(shards, "size").repartition("size", "block", F.crc32("ids2"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids, own = np.frombuffer(r.ids, np.int64), np.frombuffer(r.ids2, np.int64)
                found = list(PrefixForest(unpack(r.data, r.size)).search(unpack(r.data2, r.size), own, ids, k))
                if found:
                    q, v, s = map(np.concatenate, zip(*found))
                    yield pd.DataFrame({"query_id": own[q], "vec_id": v, "score": s})

    best = meeting.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    ranked = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("top"))
    return (ranked.select("query_id", F.posexplode("top").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose vec_id is divisible by 20."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0), 20)
