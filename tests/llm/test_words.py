"""Token counts and spelling variants, against the tokenizer itself and a comparison of all words."""

import os
import random
from collections import Counter

import pytest

from tokenfleet.llm import spelling, token_counts

DOCS = "doc_id long, text string, n_tokens string, word string"


def test_token_counts_equal_the_tokenizer(spark, monkeypatch):
    from tokenizers import Tokenizer

    # Small parts, so that texts are cut in many places.
    monkeypatch.setattr(token_counts, "PART_BYTES", 7)
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    pieces = [*"abcXYZ'0129 \n\t\r\x00\x1c\x7f\x85\xa0½²Ⅳé́ÉİßΣς中文。—_-+!​﻿\U0001F600", "<|endoftext|>", "<|STARTOFTEXT|>", "<|startoftext|>", "don't", "I'LL", "hello", " the ", "Weltmeister"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2000)] + ["", None, "x" * 200_000, "hello world " * 60_000, "中" * 50_000]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(None, "hello", None, None), (3, texts[3], "a", "b")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, DOCS), path, limit=12)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    whole = Tokenizer.from_file(path)
    expected = Counter()
    for i, text, *_ in rows:
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        expected[i, len((text or "").encode()), n, n > 12] += 1
    assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), path).count() == 0


def test_texts_with_tokens_for_white_space_are_refused():
    with pytest.raises(ValueError):
        token_counts.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), frozenset())


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("trie_letters", [64, 9, 4])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, trie_letters):
    monkeypatch.setattr(spelling, "TRIE_LETTERS", trie_letters)
    rng = random.Random(trie_letters)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 11))) for _ in range(250)} | {"aaaaaaa", "aaaaaaaa", "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 149}
    counts = {w: rng.choice([1, 2, 3, 25, 400]) for w in sorted(words)}
    rows = [(w, "other") for w, n in counts.items() for _ in range(n)] + [(None, None)] * 3
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string"), least=4).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 4}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 10 * kept[w]}
    assert len(form) > 10 and found.keys() == kept.keys()
    for w, row in found.items():
        root = w
        while root in form:
            root = form[root]
        assert tuple(row) == (w, form.get(w), root, kept[w], len(near[w]), kept.get(form.get(w)))


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, "Straßen-NÄHE, naïve×÷ x1letters " + "Q" * 5000), (2, None), (3, ""), (None, "letters letters")], "doc_id long, text string")
    found = [tuple(r) for r in spelling.text_words(texts).collect()]
    assert sorted(found, key=str) == sorted([(1, "straßen"), (1, "naïve×÷"), (1, "letters"), (1, "q" * 5000), (None, "letters"), (None, "letters")], key=str)
    assert spelling.spelling_variants(spelling.text_words(texts.where("doc_id = 2"))).count() == 0
