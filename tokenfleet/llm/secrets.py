"""Secrets in texts: candidates by their form, false positives removed by a random forest.

Every long run of key characters is a candidate, also with dots inside, and so are shorter strings after the name of a secret and the user part
of a URL.  The forest judges it by its length, the transitions between its characters, how much of it common words cover, whether it is part of
a path, and the words beside it.  It is trained from labelled findings.

Runs of over :data:`LONGEST` characters are data written into a text, such as an image, and no secrets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .forest import Tree, fit_forest, forest_scores
from .secret_findings import labelled_findings

RUN = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.-]{16,}+(?:={1,2}(?![A-Za-z0-9=]))?")
PART = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
# Tokens of several parts, such as signed web tokens.  It matches strings without dots, too: were it to fail there, it would start anew at each character.
DOTTED = re.compile(r"[^.]++(?:\.[^.]++)*+")
LONGEST = 4096
SECRET_WORDS = ("token", "secret", "passw", "passphrase", "pwd", "key", "credential", "bearer")
# What is assigned to the name of a secret, in quotes or not.
NAMED = re.compile(rf"(?:{'|'.join(SECRET_WORDS)})" r"[\w-]{0,24}[\"'\]]{0,2}(?:\s{0,4}(?::=|=>|[=:：]|\bis\b)\s{0,4}|\s)"
                   r"(?:([\"'`])([!#-&(-_a-~]{4,}?)\1|[“„«‘]?([!#-&*+./0-9:=?@A-Z^_a-z~|-]{4,}))", re.I)
URL_USER = re.compile(r"://(?:[^\s/:@]{0,64}:)?([^\s/@\"'<>]{4,})@")
# A candidate is a secret from this score on; so many characters on each side are seen with it.
SECRET_FROM, AROUND = 0.55, 128
SECRET_NAMES = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|\bkey\b", re.I)
HARMLESS_NAMES = re.compile(r"\b(?:commit|sha\d*|md5|digest|checksum|hash|integrity|etag|revision|version|request|(?:uu|gu)?id\b|file|import|see|image)", re.I)
MASK = "[SECRET]"


# How keys of widely used services begin.
ISSUED = re.compile(r"AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abprs]-|SG\.|eyJ")
UUID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)


@dataclass(frozen=True)
class SecretModel:
    """The forest, and the dictionary that it knows words from."""

    forest: list[Tree]
    words: frozenset[str]


def dictionary(path: str | None = None) -> frozenset[str]:
    """The whole words of four letters or more in the vocabulary of a tokenizer file, by default the lower-casing one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return frozenset(w for w in (t.removesuffix("</w>") for t in tokens if t.endswith("</w>")) if len(w) > 3 and w.isascii() and w.isalpha())


def coverage(candidate: str, words: frozenset[str]) -> float:
    """The part of a candidate that dictionary words cover, the longest first at each place."""
    covered = 0
    for run in re.findall("[a-z]+", candidate.lower()):
        at = 0
        while at < len(run) - 3:
            size = next((n for n in range(min(14, len(run) - at), 3, -1) if run[at:at + n] in words), 0)
            covered += size
            at += size or 1
    return covered / len(candidate)


def features(candidate: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate and the text beside it."""
    n = len(candidate)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1)
    codes = np.unique(list(candidate), return_counts=True)[1] / n
    lower = candidate.lower()
    turns = sum((a in "aeiou") != (b in "aeiou") for a, b in zip(lower, lower[1:]) if a.isalpha() and b.isalpha()) / max(1, n - 1)
    beside = before[-AROUND:].split(" ")[-1]
    longest = max(map(len, re.findall(r"[a-z]+|[A-Z]+", candidate)), default=0)
    return [float(n), changes, kinds.count("d") / n, float(-(codes * np.log2(codes)).sum()), turns, coverage(candidate, words), longest / n,
            float(candidate.count("/") + before.endswith(("/", "://"))), float(all(c in "0123456789abcdefABCDEF" for c in candidate)),
            float(bool(SECRET_NAMES.search(before[-24:]) or SECRET_NAMES.search(after[:24]))), float(bool(HARMLESS_NAMES.search(before[-24:]))),
            float(bool(re.search(r"[=:：]\s*[\"'“„«]?$", before))), float(bool(re.search(r"://[^\s/@]*:$", before))), float(after.startswith("@")),
            float(candidate.count(".")), kinds.count("s") / n, float("://" in beside), float(bool(re.search(r"[?&#]\w*=$", beside))),
            float(after.startswith("(")), float(bool(UUID.fullmatch(candidate))), float(bool(ISSUED.match(candidate)))]


def candidates(text: str, words: frozenset[str]) -> Iterator[tuple[int, str, list[float]]]:
    """``(start, candidate, features)`` of every candidate in a text.  Candidates may overlap: a part of a dotted token is one too."""
    spans = {m.span() for run in RUN.finditer(text) for pattern in (PART, DOTTED) for m in pattern.finditer(text, *run.span())
             if pattern is PART or text.count(".", *m.span()) > 1}
    # The slashes of a URL are not part of what follows them.
    spans = {(a + 2 if text.startswith("//", a) else a, b) for a, b in spans}
    if "://" in text:
        spans |= {m.span(1) for m in URL_USER.finditer(text)}
    lower = text.lower()
    for m in NAMED.finditer(text) if any(word in lower for word in SECRET_WORDS) else ():
        start, end = m.span(2) if m[2] else m.span(3)
        # Without quotes, the end of a sentence is not part of the string.
        spans.add((start, end if m[2] else start + len(text[start:end].rstrip(".:?"))))
    for a, b in sorted(spans):
        if a < b <= a + LONGEST and text[a:b] != MASK:
            yield a, text[a:b], features(text[a:b], text[max(0, a - AROUND):a], text[b:b + AROUND], words)


def train_forest(findings: Iterable[tuple[str, str, int]] | None = None, words: frozenset[str] | None = None) -> SecretModel:
    """Fit the forest on ``(line, candidate, is_secret)`` findings, by default those of :mod:`.secret_findings`, and on a dictionary, by default :func:`dictionary`."""
    seen, label, words = [], [], dictionary() if words is None else words
    for line, found, secret in findings if findings is not None else labelled_findings(words):
        at = line.index(found)
        seen.append(features(found, line[max(0, at - AROUND):at], line[at + len(found):at + len(found) + AROUND], words))
        label.append(secret)
    return SecretModel(fit_forest(np.array(seen), np.array(label, dtype=float)), words)


def text_secrets(text: str | None, model: SecretModel) -> list[tuple[int, str, float]]:
    """``(start, secret, score)`` of the candidates in ``text`` that the forest takes for secrets; those that overlap are joined."""
    found = list(candidates(text, model.words)) if text else []
    if not found:
        return []
    scores = forest_scores(model.forest, np.array([seen for _, _, seen in found]))
    out: list[tuple[int, str, float]] = []
    for (start, secret, _), score in zip(found, scores.tolist()):
        if score < SECRET_FROM:
            continue
        if out and start < (end := out[-1][0] + len(out[-1][1])):
            first, _, best = out.pop()
            start, secret, score = first, text[first:max(end, start + len(secret))], max(best, score)
        out.append((start, secret, score))
    return out


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """One row for each secret in ``docs (doc_id, text)``: ``doc_id``, ``start`` and ``length`` in characters, ``sha256`` of the secret, ``score``.

    The secret itself is not returned.  NULL and empty texts have none; repeated rows give repeated findings; an empty table gives an
    empty result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, start, len(secret), hashlib.sha256(secret.encode()).hexdigest(), score)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for start, secret, score in text_secrets(text.as_py(), model)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64()])],
                                  names=["doc_id", "start", "length", "sha256", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, start bigint, length bigint, sha256 string, score double")


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``docs (text, ...)`` with every secret replaced by :data:`MASK`; all rows and other columns stay as they are."""

    def masked(text: str | None) -> str | None:
        for start, secret, _ in reversed(text_secrets(text, model)):
            text = text[:start] + MASK + text[start + len(secret):]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([masked(text.as_py()) for text in batch["text"]], batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"), train_forest())
