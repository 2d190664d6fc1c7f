"""Grouping spelling variants: words that differ by one letter, and the frequent word that each rare one stands for.

All words form a trie that is a distributed table of edges.  A frontier of states ``(word, position, node, edits)`` walks down it,
one level at a time and for all words at once: each step joins the states with the edges below their nodes.  A state that ends at a
word after one edit is a pair of neighbours.  An edit in the second half of a word is found in the trie of words, one in
the first half in the trie of reversed words, so no state starts near the root, where every word would meet every branch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import rewritten
from .url_filter import LOWER, UPPER
from .words import mix

LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
# Longer words, which are rare, are compared by hashes of the word without each letter in turn.
TRIE_LETTERS = 64
_BASE = 0x9E3779B97F4A7C15


def text_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``least`` Latin letters in ``docs (doc_id, text)``, with A-Z in lower case.  NULL texts have none."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    # Most words have no upper case, and looking is much faster than translating.
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def _spelled(words: DataFrame) -> DataFrame:
    """Every word as ``path`` on side 0 and reversed on side 1."""
    both = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("path")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("path")))
    return words.select(F.explode(both).alias("s")).select("s.*")


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges ``(side, node, letter, leaf)`` of the tries of ``words (word)`` (side 0) and of reversed words (side 1).

    A node is named by the letters that lead to it; the letter of a word that ends at a node is empty.  Below a node with one word there are no edges:
    the edge to it holds a hash of that word's letters as ``leaf``.  Nodes above the middle of their words are left out, as no state starts there."""
    depths = F.sequence(F.floor((F.length("path") - 1) / 2).cast("int"), F.length("path"))
    steps = _spelled(words).withColumn("depth", F.explode(depths))
    edges = (steps.groupBy("side", F.expr("left(path, depth)").alias("node"), F.expr("substr(path, depth + 1, 1)").alias("letter"))
             .agg(F.count(F.lit(1)).alias("below"), F.min(F.xxhash64("path")).alias("leaf")))
    return (edges.withColumn("all", F.sum("below").over(Window.partitionBy("side", "node"))).where("all > 1")
            .select("side", "node", "letter", F.when(F.col("below") == 1, F.col("leaf")).alias("leaf")))


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a word of ``words (word)`` and one that is an edit apart, some of them twice.  ``b`` is a word as surely as its hash tells."""
    edges = rewritten(trie_edges(words))
    # States start at every position of a word's second half, with no edit.
    start = (_spelled(words).withColumn("depth", F.explode(F.sequence(F.floor(F.length("path") / 2).cast("int"), F.length("path") - 1)))
             .withColumns({"node": F.expr("left(path, depth)"), "own": F.expr("substr(path, depth + 1, 1)"), "next": F.expr("substr(path, depth + 2, 1)")}))
    # The first step makes the edit: another letter in place of the word's own, or none.  An added letter is one left out of the other word.
    edits = F.filter(F.array(F.when(F.col("letter") > F.col("own"), F.expr("node || letter || substr(path, depth + 2)")),
                             F.when(F.col("letter") == F.col("next"), F.expr("node || substr(path, depth + 2)"))), lambda near: near.isNotNull())
    edited = start.join(edges, ["side", "node"]).withColumn("near", F.explode(edits))
    found = []
    while True:
        # A state is now ``path`` with an edit, ``near``, of which the trie holds the first letters.  A leaf has one word below it: either that is it, or the state ends.
        states = rewritten(edited.where(F.col("leaf").isNull() | (F.col("leaf") == F.xxhash64("near"))).select("side", "path", "near", F.expr("depth + 1").alias("depth"), "leaf"))
        found.append(states.where("leaf is not null").select("side", "path", "near"))
        going = states.where("leaf is null").drop("leaf")
        if going.isEmpty():
            break
        edited = going.withColumns({"node": F.expr("left(near, depth)"), "letter": F.expr("substr(near, depth + 1, 1)")}).join(edges, ["side", "node", "letter"])
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.select(*(F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(n) for c, n in (("path", "a"), ("near", "b"))))


def _gap_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, length, gap, hash, word``: for each word the hash of what is left without the letter at each gap.  The row of gap -1 holds the whole
    word and its hash, which is its id."""
    for batch in batches:
        for word in batch["word"]:
            letters = np.frombuffer(word.as_py().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
            powers = np.full(len(letters), _BASE, dtype=np.uint64)
            powers[0] = 1
            before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.multiply.accumulate(powers))])
            # Letters behind the gap move one place forward.
            left = before[:-1] + (before[-1] - before[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
            hashes = mix(np.append(before[-1], left)).view(np.int64)
            for low in range(0, len(hashes), 1 << 16):
                part = hashes[low:low + (1 << 16)]
                named = pa.array([None if low + i else word.as_py() for i in range(len(part))], pa.string())
                yield pa.record_batch([pa.array(np.full(len(part), hashes[0])), pa.array(np.full(len(part), len(letters))),
                                       pa.array(np.arange(low, low + len(part)) - 1), pa.array(part), named], names=["id", "length", "gap", "hash", "word"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of long ``words (word)`` that are one edit apart.

    Words that differ in one letter are equal without it, and no more words than there are letters share such a rest."""
    hashes = rewritten(words.select("word").mapInArrow(_gap_hashes, "id bigint, length bigint, gap bigint, hash bigint, word string"))
    gaps, whole = hashes.where("gap >= 0").drop("word"), hashes.where("gap < 0")
    replaced = gaps.join(gaps.withColumnRenamed("id", "other"), ["length", "gap", "hash"]).where("id < other")
    dropped = gaps.withColumn("length", F.col("length") - 1).join(whole.select("length", "hash", F.col("id").alias("other")), ["length", "hash"])
    pairs = replaced.select("id", "other").unionByName(dropped.select("id", "other")).distinct()
    return (pairs.join(whole.select("id", F.col("word").alias("a")), "id").join(whole.select(F.col("id").alias("other"), F.col("word").alias("b")), "other")
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "b"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)`` for every two different words of ``words (word)`` that one inserted, deleted or replaced letter turns into each other, both
    ways round.  NULL words have no neighbours and repeated ones count once."""
    words = words.select("word").where("word is not null").distinct()
    short, long = words.where(F.length("word") <= TRIE_LETTERS), words.where(F.length("word") >= TRIE_LETTERS)
    pairs = _trie_neighbours(short).unionByName(_long_neighbours(long))
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().toDF("word", "near")


def spelling_variants(occurrences: DataFrame, least: int = LEAST_LETTERS, count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of ``occurrences (word)``, one row for each place where a word stands, by the spelling they vary.

    Takes words of at least ``least`` letters that occur at least ``count`` times and returns one row for each: ``word``, its number of occurrences ``n``
    and of near words ``n_near``, ``form`` (the near word of largest ``n``, ties to the smallest by code point, if that is at least
    ``ratio`` times the word's, else NULL), ``form_n`` (its ``n``) and ``root`` (the end of the chain of forms, the word itself if it has none).
    NULL words are left out, other columns dropped; an empty table gives an empty result.  Long words are compared whole."""
    if ratio < 2:
        raise ValueError("A form must be at least twice as frequent as its variant, or chains of forms could turn in circles")
    words = rewritten(occurrences.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= F.col("n") * ratio
    found = rewritten(words.join(best, "word", "left").select("word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                                           F.when(fits, -F.col("best.less")).alias("form_n")))
    # Each link of a chain is ``ratio`` times as frequent as the one before, so that a few doublings reach every end.
    ends = found.where("form is not null").select("word", F.col("form").alias("root"))
    links = math.log(max(1, (found.agg(F.max("n")).first()[0] or 1) / count), ratio)
    for _ in range(math.ceil(math.log2(links + 1))):
        ends = rewritten(ends.join(ends.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root")))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
