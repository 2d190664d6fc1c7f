"""Near-duplicate documents by a join on the Jaccard similarity of their word n-grams.

Documents with the same words form one class, which is compared once.  MinHash signatures are cut into bands, with
numbers of bands and rows that find pairs at the threshold with a target recall.  Only band hashes are shuffled to
find classes that may be alike.  The texts of those classes then meet in bounded blocks, and every pair is verified on its full
n-gram sets.  Classes that share band hashes, also over several steps, form a group.  A group of true copies is cheapest to
compare as a whole.  In a large corpus chance meetings can tie many unlike texts into one group, which is then compared one band hash at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..tables import read_table
from .staging import settle
from .words import mix, ngrams, text_slices, words_of

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
MAX_HASHES = 80
# A block of documents that are compared with each other holds about this many documents and n-grams.
BLOCK_DOCS, BLOCK_GRAMS = 1500, 1 << 20
_COLUMNS_AT_ONCE = 4096


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most rows in a band, and so the fewest chance meetings, with which ``most`` hashes still find
    pairs of ``similarity`` with probability ``recall``."""
    best = (most, 1)
    for rows in range(1, most + 1):
        miss = 1 - similarity ** rows
        bands = 1 if miss <= 0 else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def _binary(keys: np.ndarray, width: int) -> pa.Array:
    offsets = np.arange(0, (len(keys) + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys).view(np.uint8))])


def signatures(docs: DataFrame, bands: int, rows: int, n: int = WORDS) -> DataFrame:
    """Adds to ``docs (text, ...)``, whose text is dropped, ``key``: a 128-bit hash of the text's word sequence, NULL without
    words; ``grams``: its number of n-grams; ``bands``: one hash for each band of its MinHash signature."""
    kept = [c for c in docs.columns if c != "text"]
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                grams, first = ngrams(words_of(data, offsets), n)
                count = np.diff(first)
                full = np.flatnonzero(count)
                out = np.zeros((high - low, bands), dtype=np.uint64)
                keys = np.zeros((high - low, 2), dtype=np.uint64)
                if len(full):
                    starts = first[:-1][full]
                    place = (np.arange(len(grams)) - np.repeat(first[:-1], count)).astype(np.uint64)
                    keys[full, 0] = np.add.reduceat(mix(grams + place), starts)
                    keys[full, 1] = np.add.reduceat(mix(grams ^ (place * factors[0])), starts)
                    for band in range(bands):
                        value = np.full(len(full), band, dtype=np.uint64)
                        for factor in factors[band * rows:(band + 1) * rows]:
                            value = mix(value + np.minimum.reduceat(grams * factor, starts))
                        out[full, band] = value
                part = batch.slice(low, high - low)
                key = _binary(keys, 16)
                key = pa.compute.if_else(pa.array(count > 0), key, pa.scalar(None, pa.binary()))
                lists = pa.ListArray.from_arrays(np.arange(0, (high - low + 1) * bands, bands, dtype=np.int32), pa.array(out.view(np.int64).ravel()))
                yield pa.record_batch([*(part[c] for c in kept), key, pa.array(count), lists], names=[*kept, "key", "grams", "bands"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, schema + "key binary, grams bigint, bands array<bigint>")


def _gram_sets(docs: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` by ``set``: its distinct n-gram hashes, packed."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                grams, first = ngrams(words_of(data, offsets), n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                part = batch.slice(low, high - low)
                yield pa.record_batch([*(part[c] for c in kept), pa.array(sets, pa.binary())], names=[*kept, "set"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, schema + "set binary")


def overlaps(sets: list[np.ndarray], own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets numbered ``own`` with those numbered ``other``."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(times > 1)
    number = np.full(len(times), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(own), len(other)), dtype=np.float32)
    for low in range(0, len(shared), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + _COLUMNS_AT_ONCE])
        present = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, len(shared) - low)), dtype=np.float32)
        present[row[a:b], column[a:b] - low] = 1
        out += present[own] @ present[other].T
    return out


def _compare(keys: list[bytes], copies: np.ndarray, blocks: np.ndarray, earlier: np.ndarray, sets: list[np.ndarray], pair: tuple[int, int],
             similarity: float) -> list[tuple[bytes, int, bytes]]:
    """``(key, linked documents, smallest key it is connected with here)`` for the linked classes of one pair of blocks.  Pairs that agree in
    a column of ``earlier`` have met before and are left out."""
    own, other = np.flatnonzero(blocks == pair[0]), np.flatnonzero(blocks == pair[1])
    if not len(own) or not len(other):
        return []
    common = overlaps(sets, own, other).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    linked = common >= similarity * (sizes[own][:, None] + sizes[other][None, :] - common) - 1e-9
    if pair[0] == pair[1]:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    new = ~(earlier[own[a]] == earlier[other[b]]).any(axis=1)
    a, b = a[new], b[new]
    links = np.zeros(len(keys), dtype=np.int64)
    np.add.at(links, own[a], copies[other[b]])
    if pair[0] != pair[1]:
        np.add.at(links, other[b], copies[own[a]])
    a, b = own[a], other[b]
    root = np.argsort(np.argsort(np.array(keys, dtype=object)))
    by_rank = np.argsort(root)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    return [(keys[i], int(links[i]), keys[by_rank[root[i]]]) for i in np.flatnonzero(links)]


def _verify(rows: DataFrame, similarity: float) -> DataFrame:
    """Compare the sets of each block pair; rows arrive sorted by group and pair, so one pair is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(held: list[tuple]) -> pa.RecordBatch:
            found = []
            if len(held) > 1:
                keys, copies, blocks, earlier, sets = zip(*held)
                bands = np.array(earlier, dtype=np.int64)
                found = _compare(list(keys), np.array(copies), np.array(blocks), bands, [np.frombuffer(s, np.uint64) for s in sets], pair, similarity)
            key, links, root = zip(*found) if found else ([], [], [])
            return pa.record_batch([pa.array(key, pa.binary()), pa.array(links, pa.int64()), pa.array(root, pa.binary())], names=["key", "links", "root"])

        now, pair, held, seen = None, (0, 0), [], None
        for batch in batches:
            for group, i, j, key, copies, block, earlier, grams in zip(*(batch[c].to_pylist() for c in ("group", "i", "j", "key", "copies", "block", "earlier", "set"))):
                if (group, i, j) != now:
                    if len(held) > 1:
                        yield done(held)
                    now, pair, held, seen = (group, i, j), (i, j), [], None
                if key != seen:
                    held.append((key, copies, block, earlier, grams))
                    seen = key
        if len(held) > 1:
            yield done(held)

    return rows.mapInArrow(run, "key binary, links bigint, root binary")


def near_duplicates(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Find documents whose sets of ``n``-word sequences have a Jaccard similarity of ``similarity`` or more.

    Returns one row for each row of ``docs (doc_id, text)``: ``doc_id``; ``class_id``, the smallest doc_id reachable by links, its own
    included; ``n_links``, the documents it is linked with directly, copies counted; ``kept``, true for one document of each class;
    and ``text_hash``, which with doc_id names the row.  Words are as in :mod:`.words`, so case and punctuation do not count.  A text of fewer than
    ``n`` words has one sequence, all its words.  Documents without words (NULL or empty text) link with nothing and are kept.
    Of rows that repeat both id and text all are returned alike.  An empty table gives an empty result.

    Pairs are found with probability ``recall`` at the threshold and more above it; none below it is returned."""
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    signed = settle(signatures(texts, bands, rows, n))
    classes = settle(signed.where(F.col("key").isNotNull()).groupBy("key")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
                          F.first("grams").alias("grams"), F.first("bands").alias("bands")))

    meets = classes.select("key", "grams", F.posexplode("bands").alias("band", "value"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")
    moved = (F.count(F.lit(1)) * blocks).alias("moved")
    buckets = (meets.groupBy("band", "value").agg(F.min("key").alias("low"), F.max("key").alias("high"), blocks, moved)
               .where("low < high").drop("high"))
    members = meets.select("key", "band", "value").join(buckets, ["band", "value"])
    groups = settle(connected_components(members.select(F.col("key").alias("a"), F.col("low").alias("b")))
                    .select(F.col("node").alias("key"), F.col("root").alias("group")).join(classes.select("key", "grams"), "key"))
    # A group is compared as a whole or by its buckets, whichever moves fewer texts.
    by_bucket = (buckets.select(F.col("low").alias("key"), F.col("moved").alias("m")).join(groups.select("key", "group"), "key")
                 .groupBy("group").agg(F.sum("m").alias("in_buckets")))
    sizes = (groups.groupBy("group").agg(blocks, moved).join(by_bucket, "group")
             .select("group", "blocks", (F.col("in_buckets") < F.col("moved")).alias("split")))
    placed = groups.select("key", "group").join(sizes, "group")
    whole = placed.where(~F.col("split")).select("key", F.struct("group", F.lit(-1).alias("band"), F.lit(0).cast("bigint").alias("value")).alias("group"), "blocks")
    split = (placed.where("split").select("key", "group").join(members, "key")
             .select("key", F.struct("group", "band", "value").alias("group"), "blocks"))
    alike = (whole.unionByName(split).join(classes, "key").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
             .select("group", "key", "copies", "block", "blocks", F.slice("bands", 1, F.greatest(F.col("group.band"), F.lit(0))).alias("earlier"),
                     F.col("first.doc_id").alias("d"), F.col("first.text_hash").alias("h")))
    found = texts.join(alike, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    sets = _gram_sets(found.select("group", "key", "copies", "block", "blocks", "earlier", "text"), n)
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (sets.withColumn("partner", partner).withColumns({"i": F.least("block", "partner"), "j": F.greatest("block", "partner")})
             .select("group", "i", "j", "key", "copies", "block", "earlier", "set"))
    links = settle(_verify(pairs.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "key"), similarity))

    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    linked = (links.groupBy("key").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "key"), "key"))
    merged = (classes.select("key", "copies", "first").join(linked, "key", "left").withColumn("root", F.coalesce("root", "key")))
    heads = merged.groupBy("root").agg(F.min("first").alias("head"))
    merged = merged.join(heads, "root").select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "head")
    return (signed.select("doc_id", "text_hash", "key").join(merged, "key", "left")
            .select("doc_id", F.coalesce(F.col("head.doc_id"), "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("head").isNull() | F.col("head").eqNullSafe(F.struct("doc_id", "text_hash"))).alias("kept"), "text_hash"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs (doc_id, text, ...)`` without near duplicates: one row of each class stays, with all its columns."""
    def named(rows: DataFrame, text_hash: Column) -> DataFrame:
        # Plain equality of keys that are never NULL lets the join and the removal of repeated rows share one shuffle of the texts.
        return rows.withColumns({"__id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), "__unnamed": F.col("doc_id").isNull(), "__hash": text_hash})

    key = ["__id", "__unnamed", "__hash"]
    kept = named(near_duplicates(docs, **options).where("kept"), F.col("text_hash")).select(*key).distinct()
    return named(docs, F.xxhash64("text")).join(kept, key).dropDuplicates(key).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
