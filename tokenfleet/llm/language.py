"""Language identification with string kernels.

Two texts are as similar as the number of n-grams that both contain, over a blend of n-gram lengths.  Texts of known
language train one kernel ridge regression for each language against the rest, on the Nyström approximation from a
few landmark texts.  A text's kernel with every landmark is one product of matrices, so the regression folds into one weight
for each n-gram and language, and a batch of texts is scored by one product with its n-gram presences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .words import text_slices

SPECTRUM = (2, 3, 4)
# n-grams share this many hashed places.
PLACES = 1 << 15
# The regression is fitted on at most this many texts of each language, and as many of them are landmarks.
TEXTS_EACH, LANDMARKS_EACH, RIDGE = 400, 40, 1e-3
UNKNOWN = "und"
# A text resembles no learned language if its evidence is below MARGIN times what all but the LOWEST share of held-out texts with about as many
# n-grams reach.  Fewer held-out texts than ENOUGH say nothing; then those with fewer n-grams count.
LOWEST, MARGIN, ENOUGH = 0.01, 0.6, 50
# Beginnings of held-out texts, of these lengths in bytes, stand for short texts.
BEGINNINGS = tuple(8 << i for i in range(10))
_ROWS = 64

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def presences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text with a 1 at the place of every n-gram of its bytes; A-Z read as a-z, and all ASCII characters that
    are not letters as one blank."""
    out = np.zeros((len(offsets) - 1, PLACES), dtype=np.float32)
    folded = _FOLD[data]
    # Of repeated blanks only the first counts, so digits, markup and spacing say little.
    kept = np.ones(len(folded), dtype=bool)
    kept[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    at = np.concatenate([[0], np.cumsum(kept)])[offsets]
    folded = folded[kept]
    hashes, value = [], np.zeros(len(folded), dtype=np.uint32)
    for n in range(1, max(SPECTRUM) + 1):
        ahead = np.zeros_like(folded)
        ahead[:len(folded) - n + 1] = folded[n - 1:]
        value = value * np.uint32(0x01000193) + ahead
        if n in SPECTRUM:
            hashes.append((n, ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLACES.bit_length() + 1)).astype(np.int64)))
    for row, (low, high) in enumerate(zip(at[:-1], at[1:])):
        for n, places in hashes:
            out[row, places[low:max(low, high - n + 1)]] = 1
    return out


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a letter of any script."""
    plain = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128))])[offsets]
    out = np.diff(plain) > 0
    for i in np.flatnonzero(~out):
        text = data[offsets[i]:offsets[i + 1]]
        out[i] = bool((text > 127).any()) and any(c.isalpha() for c in text.tobytes().decode(errors="ignore"))
    return out


@dataclass
class LanguageModel:
    """``least`` is the evidence that a text needs to count as one in a learned language, by the binary logarithm of its number of n-grams."""

    languages: list[str]
    weights: np.ndarray
    least: np.ndarray = field(default_factory=lambda: np.full(PLACES.bit_length(), -np.inf))

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Regression values, near 1 for a text's language and near -1 for others."""
        return present @ self.weights[:-1] / np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True))) + self.weights[-1]

    def evidence(self, present: np.ndarray) -> np.ndarray:
        """How far a text's n-grams raise the score of any language from that of a text without known n-grams (0) to that of its own texts (1)."""
        nothing = self.weights[-1]
        return ((self.scores(present) - nothing) / np.maximum(0.1, 1 - nothing)).max(axis=1)

    def knows(self, present: np.ndarray) -> np.ndarray:
        """Which texts resemble a learned language."""
        return self.evidence(present) >= self.least[_size(present)]


def _size(present: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(1, present.sum(axis=1))).astype(np.int64)


def fit_language_model(present: np.ndarray, languages: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language against the rest on Nyström features of packed presence rows."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], dtype=np.int64)
    if not names:
        return LanguageModel([], np.zeros((PLACES + 1, 0), np.float32))
    chosen = np.concatenate([np.flatnonzero(label == i)[:LANDMARKS_EACH] for i in range(len(names))])

    def unit(rows: np.ndarray) -> np.ndarray:
        out = np.unpackbits(rows, axis=1).astype(np.float32)
        return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))

    landmarks = unit(present[chosen])
    kernel = np.concatenate([unit(present[i:i + _ROWS]) @ landmarks.T for i in range(0, len(present), _ROWS)]).astype(np.float64)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.column_stack([kernel @ root, np.ones(len(kernel))])
    # Languages with few texts weigh as much as others.
    weight = 1 / np.bincount(label)[label]
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ (features * weight[:, None]) + RIDGE * np.eye(features.shape[1]), features.T @ (target * weight[:, None]))
    folded = landmarks.T @ (root @ solved[:-1]).astype(np.float32)
    return LanguageModel(names, np.vstack([folded, solved[-1:].astype(np.float32)]))


def least_evidence(present: np.ndarray, beginnings: list[bytes], languages: list[str]) -> np.ndarray:
    """:attr:`LanguageModel.least` from texts of known language, given as packed presence rows and first bytes.  Each half of the texts is
    judged by a model of the other half."""
    found, size, half = [], [], np.arange(len(languages)) % 2
    for held_out in (0, 1):
        learned = np.flatnonzero(half != held_out)
        if not len(learned):
            continue
        model = fit_language_model(present[learned], [languages[i] for i in learned])
        rows = np.flatnonzero(half == held_out)
        cuts = [beginnings[i][:n] for i in rows for n in BEGINNINGS if n < len(beginnings[i])]
        whole = (np.unpackbits(present[rows[i:i + _ROWS]], axis=1).astype(np.float32) for i in range(0, len(rows), _ROWS))
        begun = (presences(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)]))
                 for some in (cuts[i:i + _ROWS] for i in range(0, len(cuts), _ROWS)))
        for part in chain(whole, begun):
            found.append(model.evidence(part))
            size.append(_size(part))
    out, last = np.full(PLACES.bit_length(), -np.inf), -np.inf
    for n in range(len(out) if found else 0):
        same = np.concatenate(found)[np.concatenate(size) == n]
        if len(same) >= ENOUGH:
            last = MARGIN * np.quantile(same, LOWEST)
        out[n] = last
    return out


def train_languages(texts: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``texts (text, lang)``: up to :data:`TEXTS_EACH` of each language, by a hash of the text.

    Tasks send back presence bits and the first few thousand bytes, never whole long texts.  Rows without a language or letters are left out."""
    order = Window.partitionBy("lang").orderBy("pick", "n")
    rows = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Only the hashes compete for a place; the texts follow by a join on them.
    picks = (rows.select("lang", F.xxhash64("text").alias("pick"), F.length("text").alias("n")).distinct()
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_EACH).drop("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                for i in range(0, high - low, _ROWS):
                    cut = offsets[i:i + _ROWS + 1]
                    bits = np.packbits(presences(data[cut[0]:cut[-1]], cut - cut[0]).astype(bool), axis=1)
                    part = batch.slice(low + i, len(cut) - 1)
                    begun = [data[a:min(b, a + BEGINNINGS[-1] + 1)].tobytes() for a, b in zip(cut[:-1], cut[1:])]
                    yield pa.record_batch([part["lang"], part["pick"], pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(begun, pa.binary())],
                                          names=["lang", "pick", "bits", "begun"])

    chosen = (rows.select("lang", "text", F.xxhash64("text").alias("pick")).join(F.broadcast(picks.drop("n")), ["lang", "pick"])
              .select("lang", "pick", "text").mapInArrow(run, "lang string, pick bigint, bits binary, begun binary"))
    found = {(r["lang"], r["pick"]): (r["bits"], r["begun"]) for r in chosen.dropDuplicates(["lang", "pick"]).collect()}
    keys = sorted(found)
    bits = np.frombuffer(b"".join(found[k][0] for k in keys), np.uint8).reshape(len(keys), PLACES // 8)
    languages = [k[0] for k in keys]
    model = fit_language_model(bits, languages)
    model.least = least_evidence(bits, [found[k][1] for k in keys], languages)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs (text, ...)`` and drops the text; other columns of these names are replaced.

    A NULL text and one without letters get ``und`` and 0, as do all texts if the model knows no language."""
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*sent.value)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                best, score = np.full(high - low, len(names) - 1), np.zeros(high - low)
                known = has_letter(data, offsets)
                for i in range(0, high - low if len(names) > 1 else 0, _ROWS):
                    cut = offsets[i:i + _ROWS + 1]
                    values = model.scores(presences(data[cut[0]:cut[-1]], cut - cut[0]))
                    best[i:i + _ROWS], score[i:i + _ROWS] = values.argmax(axis=1), np.clip((values.max(axis=1) + 1) / 2, 0, 1)
                best[~known], score[~known] = len(names) - 1, 0
                part = batch.slice(low, high - low)
                yield pa.record_batch([*(part[c] for c in kept), pa.array(names[best], pa.string()), pa.array(score)], names=[*kept, "lang_pred", "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.select(*kept, "text").mapInArrow(run, schema + "lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs (text, ...)`` whose text has letters and resembles a learned language as much as nearly all texts of its length
    in these languages do.

    All columns stay as they are.  Without a learned language, or with too few texts to tell, every row with a letter stays."""
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*sent.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                known = has_letter(data, offsets)
                for i in range(0, high - low if model.languages else 0, _ROWS):
                    cut = offsets[i:i + _ROWS + 1]
                    known[i:i + _ROWS] &= model.knows(presences(data[cut[0]:cut[-1]], cut - cut[0]))
                yield batch.slice(low, high - low).filter(pa.array(known))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  A third of the documents, by a checksum of their id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_languages(docs.where(~F.col("held_out")).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)
