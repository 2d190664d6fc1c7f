"""License notices in texts by an exact set-similarity join.

A text block matches a template when it contains a given share of the template's distinct words.  Words are ordered by how many
documents hold them, rarest first.  A block that misses all of a template's first words in that order cannot reach the share, so only
blocks around those rare words are looked at; of these, blocks that are too short or have missed too many of the rare
words drop out before the full sets are compared.  Phrases are templates that must be contained wholly, and whose words must
also stand in a row, as must those of very short notices.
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
from .words import Words, text_slices, word_hash, words_of

CONTAINMENT = 0.8
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
# Notices of up to this many words say nothing when their words are scattered.
SHORT_NOTICE = 3
# Names and sentences that identify a license wherever they stand.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


@dataclass
class Template:
    """``order``: distinct words, rarest first; ``needed`` of them must be in a block; ``prefix``: how many of the first ones decide."""

    label: str
    words: np.ndarray
    order: np.ndarray
    needed: int
    phrase: bool

    @property
    def prefix(self) -> int:
        return len(self.order) - self.needed + 1


def templates(counts: dict[int, int], phrases=None, notices=None, containment: float = CONTAINMENT) -> list[Template]:
    """Templates with their words ordered by ``counts``, the documents that hold each word hash."""
    out = []
    for texts, share, phrase in ((PHRASES if phrases is None else phrases, 1.0, True), (NOTICES if notices is None else notices, containment, False)):
        for label, text in texts:
            words = [word_hash(w) for w in text.split()]
            order = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            out.append(Template(label, np.array(words, np.uint64), np.array(order, np.uint64), math.ceil(share * len(order) - 1e-9), phrase))
    return out


def word_documents(docs: DataFrame, vocabulary: list[int]) -> dict[int, int]:
    """In how many of ``docs (text)`` each hash of ``vocabulary`` occurs.  Tasks send one number for each word."""
    known = np.array(sorted(vocabulary), dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                words = words_of(data, offsets)
                at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                hit = np.flatnonzero(known[at] == words.hash)
                text = np.searchsorted(words.first, hit, "right") - 1
                held += np.bincount(np.unique(text * len(known) + at[hit]) % len(known), minlength=len(known))
        yield pa.record_batch([pa.array(known.view(np.int64)), pa.array(held)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] & (1 << 64) - 1: r["n"] for r in counted.collect()}


def matching_blocks(words: Words, template: Template) -> Iterator[tuple[int, int, int, float]]:
    """``(text, from, to, containment)`` of the text blocks that match ``template``, as word positions in the slice.

    Blocks start at every multiple of the template's length and are twice as long, so each run of as many words as
    the template has lies wholly in one."""
    length, first = len(template.words), words.first
    rare = template.order[:template.prefix]
    hits = np.flatnonzero(np.isin(words.hash, rare))
    if not len(hits):
        return
    text = np.searchsorted(first, hits, "right") - 1
    block = (hits - first[text]) // length
    # A word lies in the block that starts before it and in the one before that.
    text, block, hits = np.tile(text, 2), np.concatenate([block, block - 1]), np.tile(hits, 2)
    inside = block >= 0
    seen = np.unique(np.column_stack([text, block, np.searchsorted(np.sort(rare), words.hash[hits])])[inside], axis=0)
    groups, met = np.unique(seen[:, :2], axis=0, return_counts=True)
    low = first[groups[:, 0]] + groups[:, 1] * length
    high = np.minimum(low + 2 * length, first[groups[:, 0] + 1])
    possible = (high - low >= template.needed) & (met + len(template.order) - template.prefix >= template.needed)
    for t, a, b in zip(groups[possible, 0], low[possible], high[possible]):
        common = int(np.isin(template.order, words.hash[a:b]).sum())
        if common >= template.needed:
            yield int(t), int(a), int(b), common / len(template.order)


def phrase_places(words: Words, template: Template, low: int, high: int) -> np.ndarray:
    """Where in a block the template's words stand in a row."""
    last = high - len(template.words) + 1
    if last <= low:
        return np.zeros(0, dtype=np.int64)
    row = np.lib.stride_tricks.sliding_window_view(words.hash[low:high], len(template.words))
    return low + np.flatnonzero((row == template.words).all(axis=1))


def find_licenses(docs: DataFrame, phrases=None, notices=None, containment: float = CONTAINMENT) -> DataFrame:
    """Scan whole texts for the ``(label, text)`` pairs of ``phrases``, whose words must stand in a row, and of ``notices``, of whose distinct
    words a text block must contain the share ``containment``; notices of up to ``SHORT_NOTICE`` words must also stand in a row.

    Replaces ``text`` in ``docs`` by ``n_words``; ``places``: word positions (from 0) of the phrases with their labels; ``blocks``: matching blocks of the notices
    with word range and containment; ``score``: the largest containment of any match, 0 without one.  NULL and empty texts have no
    words and match nothing.  Other columns are kept, those with one of these names replaced."""
    chosen = templates({}, phrases, notices, containment)
    counts = word_documents(docs, sorted({int(w) for t in chosen for w in t.order})) if chosen else {}
    chosen = templates(counts, phrases, notices, containment)
    kept = [f for f in docs.schema if f.name not in ("text", "n_words", "places", "blocks", "score")]
    names = [*(f.name for f in kept), "n_words", "places", "blocks", "score"]
    place = pa.list_(pa.struct([("at", pa.int64()), ("label", pa.string())]))
    block = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("containment", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch["text"]):
                words = words_of(data, offsets)
                places, blocks, score = [set() for _ in range(high - low)], [[] for _ in range(high - low)], np.zeros(high - low)
                for template in chosen:
                    for text, a, b, part in matching_blocks(words, template):
                        start = int(words.first[text])
                        if template.phrase or len(template.words) <= SHORT_NOTICE:
                            found = phrase_places(words, template, a, b)
                            if not len(found):
                                continue
                        if template.phrase:
                            places[text].update((int(p) - start, template.label) for p in found)
                        else:
                            blocks[text].append({"first": a - start, "last": b - start - 1, "label": template.label, "containment": part})
                        score[text] = max(score[text], part)
                part = batch.slice(low, high - low)
                yield pa.record_batch([*(part[f.name] for f in kept), pa.array(np.diff(words.first)),
                                       pa.array([[{"at": p, "label": x} for p, x in sorted(found)] for found in places], place), pa.array(blocks, block), pa.array(score)], names=names)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*[f.name for f in kept], "text").mapInArrow(
        run, schema + "n_words bigint, places array<struct<at: bigint, label: string>>, "
        "blocks array<struct<first: bigint, last: bigint, label: string, containment: double>>, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = F.array_sort(F.array_distinct(F.col("places.label")))
    every = F.array_sort(F.array_distinct(F.concat("places.label", "blocks.label")))
    return found.select("doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places.at").alias("first_word"),
                        F.array_max("places.at").alias("last_word"), F.concat_ws(",", named).alias("base_labels"), F.concat_ws(",", every).alias("labels"), "score")
