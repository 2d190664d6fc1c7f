"""Exact token counts of texts without encoding them.

Most words of a text are one token each.  Which strings of a tokenizer's vocabulary come out whole when they stand alone is proved once, before
the job, by merging every one of them.  Tasks then count words that are such strings directly and merge only the rest, each
distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

TOKEN_LIMIT = 2048
# Texts are worked on in parts of about this many bytes.  So many distinct words, of at most so many bytes, are remembered by a task.
PART_BYTES, REMEMBERED, REMEMBERED_BYTES = 1 << 20, 1 << 19, 64
_SPACE = re.compile(rb"\s")
# Steps that this module can repeat itself for Latin text: composed, with equal white space and lower case, then cut by one pattern into bytes.
_LATIN = re.compile("[\0-\u024f]*")
_NORMALIZERS, _SPLITTERS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]


def whole_tokens(path: str) -> frozenset[str]:
    """The pre-tokens that the tokenizer file ``path`` encodes as one token each, in the tokenizer's own alphabet.

    A string being in the vocabulary is no proof: other merges may come first and never join it.  So each one is merged."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = (token.removesuffix(end) for token in tokenizer.get_vocab(with_added_tokens=False) if token.endswith(end))
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class WordTokens(dict):
    """Number of tokens of each word (UTF-8 bytes without white space), worked out when it is first asked for."""

    def __init__(self, path: str, whole: frozenset[str]):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.whole = Tokenizer.from_file(path), whole
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        steps = json.loads(self.tokenizer.to_str())
        normal, split = ((steps[k] or {}).get(v, []) for k, v in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        self.pattern = None
        if [s["type"] for s in normal] == _NORMALIZERS and [s["type"] for s in split] == _SPLITTERS and split[0]["behavior"] == "Removed" and split[0]["invert"]:
            self.pattern = regex.compile(split[0]["pattern"]["Regex"])
        # The printable character that stands for each byte in the vocabulary.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.alphabet = dict(zip(sorted(set(range(256)) - set(shown)), range(256, 512)))
        if len(self.tokenizer.encode("a \n a", add_special_tokens=False).ids) != 2:
            raise ValueError(f"{path} gives white space tokens of its own, so its texts can't be counted word by word")

    def parts(self, word: str) -> list[str]:
        """The pre-tokens of a word in the vocabulary's alphabet.  The tokenizer's own functions are several times slower, so Latin words don't need them."""
        if self.pattern and _LATIN.fullmatch(word):
            found = self.pattern.findall(word.lower())
            return found if word.isascii() and word.isprintable() else [part.encode().decode("latin-1").translate(self.alphabet) for part in found]
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        if self.added.search(text):
            count = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            count = sum(1 if part in self.whole else len(self.tokenizer.model.tokenize(part)) for part in self.parts(text))
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def count(self, text: bytes) -> int:
        """Tokens of a whole text, which is cut at white space only."""
        total = low = 0
        while low < len(text):
            space = _SPACE.search(text, low + PART_BYTES)
            high = space.start() if space else len(text)
            total += sum(map(self.__getitem__, text[low:high].split()))
            low = high
        return total


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs (doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer file that drops white space, readable by every task.  Counts equal the lengths of its encodings,
    with no special tokens put around a text; those written in a text count as one.  ``over_limit`` says that a text has more than ``limit`` tokens.
    NULL and empty texts have 0 bytes and tokens.  Texts of any length are counted whole, in parts.  Repeated rows are counted each, NULL ids are
    kept, other columns are dropped, and an empty table gives an empty result."""
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer, whole.value)
        for batch in batches:
            counts = np.zeros((2, len(batch)), dtype=np.int64)
            for i, text in enumerate(batch["text"]):
                if text.is_valid:
                    data = text.as_buffer().to_pybytes()
                    counts[:, i] = len(data), words.count(data)
            yield pa.record_batch([batch["doc_id"], pa.array(counts[0]), pa.array(counts[1]), pa.array(counts[1] > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token count of every document under the lower-casing word tokenizer in the folder TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
