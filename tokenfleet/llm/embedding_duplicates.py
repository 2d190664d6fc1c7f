"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are laid on a grid with cells as wide as the largest distance of a pair, along the leading principal
dimensions, and sorted by cell.  The sorted sequence is cut into intervals.  Two intervals meet only if their cells
are neighbours in every dimension; inside a task they are halved again and again, and halves that are provably distant
are skipped.  A crowded cell simply fills several intervals, so no task depends on how the vectors are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..tables import read_table
from .samples import bounded_sample
from .staging import settle
from .vectors import comparable, stack, unpack

# Vectors in an interval, vectors from which the principal dimensions are found, and dimensions of the grid.  The sample only
# decides how well the grid separates: any set of orthogonal directions gives the same links.
INTERVAL, AXES_SAMPLE, GRID_DIMENSIONS = 1024, 4096, 8
_LEAF = 128


def principal_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` leading principal directions of the rows of ``vectors``, as columns."""
    if not len(vectors):
        return np.zeros((vectors.shape[1], 0))
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


def interval_pairs(a: np.ndarray, b: np.ndarray, cells_a: np.ndarray, cells_b: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked pairs between two sorted intervals of unit vectors; each pair once if they are the ``same``."""
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if same and b1 <= a0:
            continue
        one, two = cells_a[a0:a1], cells_b[b0:b1]
        if ((one.min(axis=0) > two.max(axis=0) + 1) | (two.min(axis=0) > one.max(axis=0) + 1)).any():
            continue
        if a1 - a0 > _LEAF or b1 - b0 > _LEAF:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                waiting += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
            else:
                middle = (b0 + b1) // 2
                waiting += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= least)
        i, j = i + a0, j + b0
        if same:
            i, j = i[i < j], j[i < j]
        yield i, j


def _intervals(vectors: DataFrame, least: float) -> DataFrame:
    """Sorted intervals of unit vectors: ``label, size, ids, data, low, high`` with the smallest and largest cell in each
    dimension."""
    epsilon = math.sqrt(max(0.0, 2 - 2 * least)) * (1 + 1e-9) + 1e-9
    sample = [np.asarray(r["embedding"], dtype=np.float64) for r in bounded_sample(vectors, AXES_SAMPLE, "vec_id").collect()]
    longest = max((len(v) for v in sample), default=0)
    unit = np.stack([np.pad(v, (0, longest - len(v))) / np.linalg.norm(v) for v in sample]) if sample else np.zeros((0, 1))
    axes = principal_axes(unit, GRID_DIMENSIONS)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                data = stack(rows["embedding"])
                data /= np.linalg.norm(data, axis=1, keepdims=True)
                shared = min(int(size), len(axes))
                cell = np.zeros((len(rows), GRID_DIMENSIONS), dtype=np.int32)
                # Directions cut to a shorter vector still never lengthen a distance.
                cell[:, :axes.shape[1]] = np.floor(data[:, :shared] @ axes[:shared] / epsilon)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "size": size, "cell": list(cell),
                                    "data": [v.tobytes() for v in data]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            change = (held["label"] != held["label"].shift()) | (held["size"] != held["size"].shift())
            number = held.groupby(change.cumsum()).cumcount() // INTERVAL
            interval = (change | (number != number.shift())).cumsum()
            last = interval.iloc[-1]
            if (done := held[interval < last]).shape[0]:
                yield pack(done, interval[interval < last])
            held = held[interval == last].reset_index(drop=True)
        if held is not None and len(held):
            yield pack(held, pd.Series(0, index=held.index))

    def pack(rows: pd.DataFrame, interval: pd.Series) -> pd.DataFrame:
        out = []
        for _, part in rows.groupby(interval):
            cell = np.stack(part["cell"])
            out.append((part["label"].iloc[0], part["size"].iloc[0], part["vec_id"].to_numpy(np.int64).tobytes(), b"".join(part["data"]),
                        cell.astype(np.int32).tobytes(), cell.min(axis=0), cell.max(axis=0)))
        return pd.DataFrame(out, columns=["label", "size", "ids", "data", "cells", "low", "high"])

    placed = vectors.mapInPandas(cells, "vec_id bigint, label string, size int, cell array<int>, data binary")
    order = ["label", "size", "cell", "vec_id"]
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(cut, "label string, size int, ids binary, data binary, cells binary, low array<int>, high array<int>"))


def duplicate_embeddings(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` (above 0) or more, in double precision.

    Returns one row for each row of ``vectors (vec_id, embedding, label)``: ``vec_id``; ``n_links``, the vectors with another id that
    it is linked with directly; ``component_id``, the smallest vec_id reachable by links, its own included; ``kept``, true where that is its
    own.  NULL labels and vectors that are NULL, zero or hold NULL or non-finite components link with nothing, nor do vectors
    of different length or NULL id.  Exactly repeated rows count once.  An empty table gives an empty result."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    usable = rows.where(comparable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).dropDuplicates()
    blocks = settle(_intervals(usable, least).withColumn("block", F.monotonically_increasing_id()))

    # Intervals meet on the cells of the two leading dimensions that one covers and the other covers or borders.
    def covered(dimension: int, border: int) -> F.Column:
        return F.explode(F.sequence(F.col("low")[dimension] - border, F.col("high")[dimension] + border))

    outline = blocks.select("label", "size", "block", "low", "high")
    own = outline.withColumn("c0", covered(0, 0)).withColumn("c1", covered(1, 0))
    near = (outline.withColumn("c0", covered(0, 1)).withColumn("c1", covered(1, 1))
            .select("label", "size", "c0", "c1", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high")))
    apart = F.exists(F.arrays_zip("low", "high", "other_low", "other_high"),
                     lambda c: (c["low"] > c["other_high"] + 1) | (c["other_low"] > c["high"] + 1))
    pairs = own.join(near, ["label", "size", "c0", "c1"]).where((F.col("block") <= F.col("other")) & ~apart).select("block", "other").distinct()
    data = blocks.select("block", "size", "ids", "data", "cells")
    meeting = (pairs.join(data, "block").join(data.select(F.col("block").alias("other"), F.col("ids").alias("ids2"), F.col("data").alias("data2"),
                                                          F.col("cells").alias("cells2")), "other"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = np.concatenate([np.frombuffer(r.ids, np.int64), np.frombuffer(r.ids2, np.int64)])
                a, b = unpack(r.data, r.size), unpack(r.data2, r.size)
                cells = [np.frombuffer(c, np.int32).reshape(-1, GRID_DIMENSIONS) for c in (r.cells, r.cells2)]
                found = list(interval_pairs(a, b, *cells, least, r.block == r.other))
                i = np.concatenate([p[0] for p in found] or [np.zeros(0, np.int64)])
                j = np.concatenate([p[1] for p in found] or [np.zeros(0, np.int64)]) + (0 if r.block == r.other else len(a))
                different = ids[i] != ids[j]
                i, j = i[different], j[different]
                links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                root = ids.copy()
                while True:
                    before = root.copy()
                    np.minimum.at(root, i, before[j])
                    np.minimum.at(root, j, before[i])
                    if (root == before).all():
                        break
                at = np.flatnonzero(links)
                yield pd.DataFrame({"vec_id": ids[at], "links": links[at], "root": root[at]})

    # A meeting holds two whole intervals, so few of them go to Python at once.
    links = settle(meeting.repartition("block", "other").mapInPandas(compare, "vec_id bigint, links bigint, root bigint"))
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("vec_id").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "vec_id"), "vec_id")
    return (rows.select("vec_id", (F.col("label").isNotNull() & comparable(F.col("embedding"))).alias("usable")).join(linked, "vec_id", "left")
            .select("vec_id", F.when(F.col("usable"), F.coalesce("links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
                    F.when(F.col("usable"), F.coalesce("root", "vec_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings with equal labels at a cosine of 0.98."""
    return duplicate_embeddings(read_table(spark, data_dir, "embeddings"))
