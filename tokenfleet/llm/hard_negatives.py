"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

The vectors of each label are dealt into shards, and each shard is an R-tree packed by sorting and tiling.  The bounding box of a node
gives an interval for each term of an inner product, and so for the score of everything below it.  A search takes the nodes with the highest
possible score first and leaves out those outside all score windows or strictly below the last place.  Anchors come in blocks, so neither they nor the
shards ever meet whole.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import rewritten

SCALE, POSITIVES, NEGATIVES = 256, 5, 5
# Negatives score from LOW to HIGH percent of the positive.
LOW, HIGH = 80, 100
SHARD, ANCHOR_BLOCK = 16384, 256
# Vectors in a leaf, nodes below a node, and the coordinates that are tiled at most.
LEAF, FANOUT, TILED = 64, 16, 4


def tile(points: np.ndarray, capacity: int) -> np.ndarray:
    """An order of ``points`` in which each run of ``capacity`` lies close together: sort by the widest coordinate, cut into equal slabs, and
    go on in each slab with the next coordinate."""
    widest = np.argsort(-points.astype(np.float64).var(axis=0), kind="stable")[:TILED]

    def order(rows: np.ndarray, left: int) -> np.ndarray:
        rows = rows[np.argsort(points[rows, widest[len(widest) - left]], kind="stable")]
        leaves = math.ceil(len(rows) / capacity)
        if left == 1 or leaves <= 1:
            return rows
        slab = math.ceil(leaves / math.ceil(leaves ** (1 / left))) * capacity
        return np.concatenate([order(rows[i:i + slab], left - 1) for i in range(0, len(rows), slab)])

    return order(np.arange(len(points)), len(widest))


class BoxTree:
    """An R-tree over integer ``vectors`` that already stand in the order of :func:`tile`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low, high = (f.reduceat(vectors, np.arange(0, len(vectors), LEAF), axis=0) for f in (np.minimum, np.maximum))
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            cuts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, cuts, axis=0), np.maximum.reduceat(high, cuts, axis=0)
            self.levels.append((low, high))

    def search(self, query: np.ndarray, own: int, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window ``(least, most)`` the ``k`` best ``(score, id)`` with a score in it, ties to the smaller id, without the id ``own``."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [least for least, _ in windows]
        queue: list[tuple] = []

        def offer(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] * query for side in self.levels[level])
            for i, (most, least) in enumerate(zip(np.maximum(low, high).sum(axis=1).tolist(), np.minimum(low, high).sum(axis=1).tolist())):
                heapq.heappush(queue, (-most, least, level, first + i))

        offer(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            most, least, level, node = heapq.heappop(queue)
            if -most < min(floors):
                break
            if not any(-most >= floor and least <= top for floor, (_, top) in zip(floors, windows)):
                continue
            if level:
                offer(level - 1, node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0])))
                continue
            part = slice(node * LEAF, (node + 1) * LEAF)
            scores, ids = self.vectors[part] @ query, self.ids[part]
            for w, (_, top) in enumerate(windows):
                hits = np.flatnonzero((scores >= floors[w]) & (scores <= top) & (ids != own))
                if len(hits):
                    best[w] = sorted(best[w] + [(int(scores[i]), int(ids[i])) for i in hits], key=lambda hit: (-hit[0], hit[1]))[:k]
                    if len(best[w]) == k:
                        floors[w] = best[w][-1][0]
        return best


def exact(*values: np.ndarray) -> type:
    """The number type in which inner products of integer arrays are exact: doubles, or Python's integers for very large components."""
    sizes = [float(np.abs(v.astype(np.float64)).max(initial=0)) for v in values]
    return np.float64 if math.prod(sizes) * values[0].shape[1] < 2 ** 53 else object


def _search_blocks(meetings: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score``: the best ``k`` of each shard for each anchor and, where ``asked`` has them, positives."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids, vectors = np.frombuffer(r.ids, np.int64), np.frombuffer(r.data, np.int64).reshape(-1, r.size)
                queries = np.stack([a["vector"] for a in r.asked])
                kind = exact(vectors, queries)
                tree, rows = BoxTree(ids, vectors.astype(kind)), []
                for asked, query in zip(r.asked, queries.astype(kind)):
                    positives = [(p["vec_id"], p["score"]) for p in asked["positives"]] or [(None, None)]
                    windows = [(-math.inf, math.inf) if s is None else (-(-low * s // 100), high * s // 100) for _, s in positives]
                    for (positive, score), found in zip(positives, tree.search(query, asked["vec_id"], windows, k)):
                        rows += [(asked["vec_id"], positive, score, i, max(-2 ** 63, min(s, 2 ** 63 - 1))) for s, i in found]
                frame = pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
                yield frame.astype({"positive_id": "Int64", "positive_score": "Int64"})

    found = meetings.select("ids", "data", "size", "asked").mapInPandas(run, "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
                        scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors (vec_id, embedding, label)`` whose id is in ``anchors (vec_id)``: its ``positives`` best rows of the same label, and for each of
    those the ``negatives`` best rows of other labels that score from ``low`` to ``high`` percent of it.

    Scores are inner products of components multiplied by ``scale`` and rounded down, exact as integers; ties go to the smaller vec_id.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows with a NULL id or label, a NULL or empty vector or a NULL or non-finite
    component take no part; vectors meet only those of equal length; exactly repeated rows count once and other columns are dropped.
    With fewer rows than asked for all are returned; an empty table gives an empty result.  Scores beyond 64 bits end at the largest number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.size("embedding").alias("size"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector")).dropDuplicates())

    def dealt(table: DataFrame, each: int) -> DataFrame:
        blocks = table.groupBy("size", "label").agg(F.ceil(F.count(F.lit(1)) / each).alias("blocks"))
        return table.join(blocks, ["size", "label"]).withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), "blocks")).drop("blocks")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(group["vector"])
        order = tile(points, LEAF)
        return pd.DataFrame({**{c: group[c].iloc[:1] for c in ("size", "label", "block")}, "ids": [group["vec_id"].to_numpy(np.int64)[order].tobytes()],
                             "data": [points[order].astype(np.int64).tobytes()]})

    label_type = rows.schema["label"].dataType.simpleString()
    shards = rewritten(dealt(rows, SHARD).groupBy("size", "label", "block")
                       .applyInPandas(pack, f"size int, label {label_type}, block bigint, ids binary, data binary"))
    shards = shards.withColumn("shard", F.struct("size", "label", "block"))
    chosen = dealt(rows.join(anchors.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id", "left_semi"), ANCHOR_BLOCK)

    def meetings(asking: DataFrame, same: bool) -> DataFrame:
        """Each block of anchors beside each shard of its own label, or of all others.  Only names of shards are matched before the data is joined."""
        blocks = asking.groupBy("size", "label", "block").agg(F.collect_list(F.struct("vec_id", "vector", "positives")).alias("asked"))
        names = shards.select("size", F.col("label").alias("shard_label"), "shard")
        fits = F.col("shard_label") == F.col("label") if same else F.col("shard_label") != F.col("label")
        return blocks.join(names, "size").where(fits).select("shard", "asked").join(shards, "shard")

    nothing = F.array().cast("array<struct<vec_id: bigint, score: bigint>>")
    best = rewritten(_search_blocks(meetings(chosen.withColumn("positives", nothing), True), positives, low, high))
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _search_blocks(meetings(chosen.join(known, "vec_id"), False), negatives, low, high)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
