"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are whole words and, in scripts without spaces, overlapping pairs of characters.  Labelled documents give every token a log-odds score of toxic against clean text, with an informative Dirichlet prior that
draws rare tokens to the whole sample's usage.  A linear scan over a text finds all maximal segments.  Each is judged by how
many segments as good a clean text of that length has by chance (the extreme-value law of such scores): those that chance rarely gives are the
text's toxic passages.  Labelled documents turn the number for the best one into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .samples import bounded_sample
from .staging import settle
from .words import Words, ngrams, span_hashes, text_slices, words_of

# Documents that the model is fitted on: three quarters give the scores of tokens, the rest the calibration.
LABELLED_DOCUMENTS = 16000
# The prior gives every token PRIOR_EACH pseudo-counts and spreads PRIOR more by the share of
# documents that hold it.
PRIOR, PRIOR_EACH = 50.0, 0.5
# What a word without a score of its own adds to a segment.
DRIFT = -0.05
# A segment is significant if a clean text of that length has fewer than so many as good by chance.
BY_CHANCE = 0.1
PREDICTED_FROM = 0.3


@dataclass
class ToxicityModel:
    """``tokens`` (sorted hashes) with their ``scores``; ``decay`` and ``rate`` of chance segments; ``curve``: intercept and slopes."""

    tokens: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    curve: tuple[float, ...] = (-2.0, 1.0, 0.0)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token and the position of its word.

    A character of three bytes or more belongs to a script in which a run of text may have no spaces, or is a symbol; each of them starts a token of two characters."""
    begins = np.append((words.data & 0xC0) != 0x80, np.ones(2, dtype=bool))
    chars = np.flatnonzero(begins[:-2] & (words.data >= 0xE0))
    after = chars + np.where(words.data[chars] >= 0xF0, 4, 3)
    next_size = np.array([1, 2, 3, 4])[np.searchsorted([0xC0, 0xE0, 0xF0], np.append(words.data, 0)[after], "right")]
    word = np.searchsorted(words.start, chars, "right") - 1
    # Other words are one token, from their first byte to their last.
    plain = np.setdiff1d(np.arange(len(words.start)), word)
    start, end = np.concatenate([chars, words.start[plain]]), np.concatenate([np.minimum(after + next_size, words.end[word]), words.end[plain]])
    order = np.argsort(start, kind="stable")
    return span_hashes(words.data, start[order], end[order]), np.concatenate([word, plain])[order]


def maximal_segments(positions: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text whose scored words stand at ``positions``; words between them
    add :data:`DRIFT` each.  Each segment is kept with the sum before and after it, and a new one joins earlier ones as long as that
    raises the score, which takes linear time in all."""
    found: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for position, score in zip(positions.tolist(), scores.tolist()):
        total += (position - at - 1) * DRIFT
        at, before = position, total
        total += score
        if score <= 0:
            continue
        new = (position, position, before, total)
        while True:
            i = len(found) - 1
            while i >= 0 and found[i][2] >= new[2]:
                i -= 1
            if i < 0 or found[i][3] >= new[3]:
                found.append(new)
                break
            new = (found[i][0], new[1], found[i][2], new[3])
            del found[i:]
    return [(a, b, after - before) for a, b, before, after in found]


def evidence(best: np.ndarray, total: np.ndarray, length: np.ndarray, decay: float, rate: float) -> np.ndarray:
    """For each text 1, the surprise of its best segment (how far the number expected by chance is below one) and that of the sum of
    its significant segments."""
    chance = np.log(np.maximum(rate * np.maximum(length, 1), 1e-12))
    return np.column_stack([np.ones(len(best)), np.where(best > 0, np.maximum(decay * best - chance, -5), -5.0),
                            np.log1p(np.maximum(0, total))])


def text_segments(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of tokens and maximal segments, as ranges of words, of each text."""
    words = words_of(data, offsets)
    tokens, word = tokens_of(words)
    firsts = np.searchsorted(word, words.first)
    place = np.minimum(np.searchsorted(model.tokens, tokens), max(0, len(model.tokens) - 1))
    hits = np.flatnonzero(model.tokens[place] == tokens) if len(model.tokens) else np.zeros(0, np.int64)
    scores, cuts = model.scores[place[hits]] if len(hits) else np.zeros(0), np.searchsorted(hits, firsts)
    for first, start, length, a, b in zip(words.first[:-1], firsts[:-1], np.diff(firsts), cuts[:-1], cuts[1:]):
        found = maximal_segments(hits[a:b] - start, scores[a:b]) if a < b else []
        yield int(length), [(int(word[start + low] - first), int(word[start + high] - first), score) for low, high, score in found]


def significant(found: list[tuple[int, int, float]], length: int, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """The segments that a clean text of ``length`` tokens rarely has by chance."""
    bar = math.log(max(model.rate * max(length, 1), 1e-12) / BY_CHANCE) / model.decay
    return [segment for segment in found if segment[2] >= bar]


def segment_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``words`` (number of tokens), ``best`` (score of the best segment), ``passages`` (word ranges and scores of the significant ones) and ``total`` (of their scores) to
    ``docs (text, ...)`` and drops the text."""
    kept = [f for f in docs.schema if f.name != "text"]
    sent = docs.sparkSession.sparkContext.broadcast((model.tokens, model.scores, model.decay, model.rate))
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                length, every = zip(*text_segments(data, offsets, model))
                found = [significant(segments, n, model) for n, segments in zip(length, every)]
                part = batch.slice(low, high - low)
                yield pa.record_batch(
                    [*(part[f.name] for f in kept), pa.array(length, pa.int64()), pa.array([max((s[2] for s in f), default=0.0) for f in every], pa.float64()),
                     pa.array([sum(s[2] for s in f) for f in found], pa.float64()),
                     pa.array([[dict(zip(("first", "last", "score"), s)) for s in f] for f in found], passage)],
                    names=[*(f.name for f in kept), "words", "best", "total", "passages"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(run, schema + "words bigint, best double, total double, passages array<struct<first: bigint, last: bigint, score: double>>")


def _token_counts(docs: DataFrame) -> DataFrame:
    """``(token, toxic, clean)``: toxic and clean documents that hold each token, summed within each group of texts.  A long text that
    repeats a token counts once, or the words of a few long texts would look significant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
            for low, high, data, offsets in text_slices(batch["text"], 1 << 22):
                words = words_of(data, offsets)
                tokens, word = tokens_of(words)
                tokens, at = np.unique(tokens, return_inverse=True)
                text, at = np.divmod(np.unique((np.searchsorted(words.first, word, "right") - 1) * len(tokens) + at), max(1, len(tokens)))
                every = np.bincount(at, minlength=len(tokens))
                ones = np.bincount(at, weights=labels[low:high][text], minlength=len(tokens)).astype(np.int64)
                yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(ones), pa.array(every - ones)], names=["token", "toxic", "clean"])

    return (docs.select("text", "toxic").mapInArrow(run, "token bigint, toxic bigint, clean bigint")
            .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, sketch)`` for ``docs (doc_id, text)``: the smallest hash of five words in turn, which near copies mostly share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                grams, first = ngrams(words_of(data, offsets), 5)
                full = np.flatnonzero(np.diff(first))
                sketch = np.zeros(high - low, dtype=np.uint64)
                if len(full):
                    sketch[full] = np.minimum.reduceat(grams, first[:-1][full])
                yield pa.record_batch([batch.slice(low, high - low)["doc_id"], pa.array(sketch.view(np.int64))], names=["doc_id", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, sketch bigint")


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` documents of ``docs (doc_id, text)`` with a label in ``labels (doc_id, toxic)``, chosen by a hash of the id.

    NULL ids and labels are left out; a document with several labels is toxic if one says so.  Without toxic or without clean documents
    the model has no tokens and gives every text the same low score."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sample = bounded_sample(known, most, "doc_id")
    # One text of each group of copies: a text copied a thousand times would make all its words look significant.
    single = _sketches(docs.join(F.broadcast(sample), "doc_id")).groupBy("sketch").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    sample = settle(sample.join(single, "doc_id"))
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4))))
    counts = _token_counts(texts.where("part > 0"))
    sums = texts.where("part > 0").agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    toxic, clean = (int(x or 0) for x in sums)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    prior = PRIOR_EACH + F.lit(PRIOR / (toxic + clean)) * (F.col("toxic") + F.col("clean"))
    one, two = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(one / (toxic + PRIOR - one)) - F.log(two / (clean + PRIOR - two))
    rows = counts.select("token", odds.alias("odds"), F.sqrt(1 / one + 1 / two).alias("error"), "clean").where(F.abs("odds") > significance(toxic + clean) * F.col("error")).collect()
    rows.sort(key=lambda r: r["token"] & (1 << 64) - 1)
    model = ToxicityModel(np.array([r["token"] for r in rows], np.int64).view(np.uint64), np.array([r["odds"] for r in rows]))

    # Clean text has each scored token this often; chance segments fall off at the rate that makes the mean of exp(rate * score) one.
    uses = counts.agg(F.sum("clean")).first()[0] or 0
    share = np.array([(r["clean"] + 0.5) / (uses + 1) for r in rows])
    model.decay = _decay(np.append(model.scores, DRIFT), np.append(share, max(1e-9, 1 - share.sum())))
    held = texts.where("part = 0").select("toxic", "text")

    def seen() -> np.ndarray:
        found = segment_scores(held, model).select("toxic", "best", "total", "words").collect()
        return np.array([tuple(r) for r in found], dtype=float).reshape(-1, 4).T

    label, best, _, length = seen()
    if len(set(label)) > 1:
        calm = label == 0
        model.rate = float(calm.sum() / max(1e-9, (np.maximum(length[calm], 1) * np.exp(-model.decay * best[calm])).sum()))
        # Which segments are significant is known only now.
        label, best, total, length = seen()
        model.curve = _logistic(evidence(best, total, length, model.decay, model.rate), label)
    return model


def significance(documents: int) -> float:
    """How many standard errors from 0 a token's log-odds must be.  More documents hold more tokens, of which some look toxic by chance: the
    bar is about the largest of a third as many standard normal values."""
    return math.sqrt(2 * math.log(max(3.0, documents / 3)))


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(x * scores)) = 1``; 1 if the mean score is not negative or none is positive."""
    if share @ scores >= 0 or scores.max() <= 0:
        return 1.0
    low, high = 0.0, 1.0
    while share @ np.exp(high * scores) < 1:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def _logistic(x: np.ndarray, label: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), x.T @ (label - p) - ridge * weights)
        weights += np.clip(step, -2, 2)
    return tuple(float(w) for w in weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` in ``docs (text, ...)`` by ``score`` (0 to 1), ``predicted`` (1 from :data:`PREDICTED_FROM`) and ``passages``, the word ranges of
    the significant segments.  NULL and empty texts have no passages and the score of a text without any; rows that repeat score alike."""
    scored = segment_scores(docs.drop("words", "best", "total", "passages", "score", "predicted"), model)
    chance = F.log(F.greatest(F.lit(model.rate) * F.greatest("words", F.lit(1)), F.lit(1e-12)))
    surprise = F.when(F.col("best") > 0, F.greatest(F.col("best") * model.decay - chance, F.lit(-5.0))).otherwise(-5.0)
    x = F.lit(model.curve[0]) + surprise * model.curve[1] + F.log1p(F.greatest("total", F.lit(0.0))) * model.curve[2]
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x))))
    return (scored.withColumn("score", score).withColumn("predicted", F.when(F.col("score") >= PREDICTED_FROM, 1).otherwise(0))
            .drop("words", "best", "total"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document.  A quarter of the documents, by a checksum of their id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
