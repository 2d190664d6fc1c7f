"""Mixing sources to target weights by fitting a word budget exactly to documents.

Each source's documents are counted by exact length.  The budget that whole copies leave is filled from those
counts, its last part by a bounded-knapsack search for the subset of lengths that comes nearest.  Documents are
then picked by length count in a seeded order.  Only the counts, never documents, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import rank_within
from ..tables import read_table
from .staging import settle

# The knapsack search covers about this many words; its table takes one bit for each word and length.
SEARCH_WORDS = 1 << 15
HASH_CHUNKS = 64


def text_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes (source, size)``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``share`` times all words by weight.
    A target stops at ``most`` times its source's size and the excess is shared again by weight until no target is
    above.  Sources by their limit for each unit of weight: those under the level that solves the sum are capped.
    One row for each source is sorted in one task."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    listed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("w", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                     ((F.row_number().over(order) - 1) % len(weights)).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    before = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("w").over(before.rowsBetween(0, Window.unboundedFollowing)))
    # The level at the first source whose limit is above it holds for that source and all after it.
    return (listed.withColumn("level", level).withColumn("free", F.when(F.col("limit") > F.col("w") * F.col("level"), F.col("level")))
            .withColumn("final", F.first("free", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", F.coalesce(F.least("limit", F.col("final") * F.col("w")), "limit").alias("target")))


def fit_counts(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as near below ``budget`` as they can.

    Every length first gives its even share, rounded down, then the lengths that lost most by rounding give one more
    until the rest is small enough to search.  Which sums the remaining documents can make is kept as one bitset for
    each length, and the largest sum within the rest is traced back."""
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, taken))
    for i in sorted(range(len(lengths)), key=lambda i: -(counts[i] * budget % total)):
        if rest <= SEARCH_WORDS:
            break
        if lengths[i] <= rest and taken[i] < counts[i]:
            taken[i] += 1
            rest -= lengths[i]
    reach, steps, within = 1, [], (1 << rest + 1) - 1
    for i, n in enumerate(lengths):
        left, size = min(counts[i] - taken[i], rest // n), 1
        while left > 0 and not reach >> rest & 1:
            part = min(size, left)
            steps.append((i, part, reach))
            reach |= reach << part * n & within
            left, size = left - part, size * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    copies = int(target // size)
    extra = fit_counts([int(n) for n in group["size"]], [int(c) for c in group["n"]], round(target - copies * size))
    return pd.DataFrame({"source": group["source"], "size": group["size"], "copies": copies, "extra": extra})


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Decide how often the mix takes each row of ``docs (doc_id, source, ...)``.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` and the columns ``keep``, one row for each input row; ``size`` is its
    length in words, ``taken`` the words the mix takes of it (``copies * size``).  Every document is taken the same number of
    whole times, up to ``most``, and the documents picked for the remaining budget once more.  The pick follows a hash
    of ``doc_id`` and ``seed``, so reruns agree.  Documents of size 0 are never taken.  NULL sources form one source
    of their own; repeated rows count each.  An empty table gives an empty result."""
    sized = settle(docs.select("doc_id", "source", *keep, F.coalesce(size, F.lit(0)).cast("bigint").alias("size")))
    targets = source_targets(sized, weights, share, most)
    counts = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    plan = settle(counts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                  .groupBy("source").applyInPandas(_fit, "source string, size bigint, copies bigint, extra bigint"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = rank_within(sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                         .withColumn("pick", order), ["source_key", "size"], [F.col("pick"), F.col("doc_id")],
                         F.floor(F.col("pick") / F.lit((1 << 64) // HASH_CHUNKS)))
    plan = plan.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "size", "copies", "extra")
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target")
    copies = F.coalesce(F.col("copies") + F.when(F.col("position") <= F.col("extra"), 1).otherwise(0), F.lit(0))
    return (ranked.join(targets, "source_key").join(plan, ["source_key", "size"], "left")
            .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                    copies.cast("bigint").alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken"), *keep))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs (doc_id, text, source, ...)`` as often as :func:`mix_sources` takes them, with their columns."""
    named = docs.withColumn("__text_hash", F.xxhash64("text"))
    plan = (mix_sources(named, text_words(F.col("text")), keep=["__text_hash"], **options).where("copies > 0")
            .groupBy(F.col("doc_id").alias("__id"), F.col("__text_hash").alias("__hash")).agg(F.sum("copies").cast("int").alias("__copies")))
    # Repeated rows were counted together, so one of them stands for all.
    return (named.dropDuplicates(["doc_id", "__text_hash"])
            .join(plan, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources by the default weights takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, text_words(F.col("text"))).select("doc_id", "size", "source_size", "target", "taken")
