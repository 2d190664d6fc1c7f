"""Packing tokenized documents into training sequences by minimum bin slack.

For each sequence a bitset subset-sum search over the piece lengths still available finds the fullest
combination that fits, which is then removed.  The search needs only how many pieces have each length, at most
one number for each length, and repeats a combination while its lengths last.  Pieces then find their places by
their rank among pieces of their length, in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import rank_within
from ..tables import read_table
from .staging import settle

SEQUENCE_TOKENS = 2048
PIECE_TYPE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, pick bigint"

_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters beyond European letters and common punctuation, on which the two encoders' Unicode tables may differ.
_UNCOMMON = re.compile(r"[^\x00-ſ‐-‧€]")
# The fast encoder takes quadratic time on longer runs without a break.
_LONG_RUN = 400


class ByteEncoder:
    """Token ids of the tokenizer file ``path``; no special tokens are put around a text, but those written in it count.

    Beside ``NAME.json`` lies the same vocabulary as ``NAME.tiktoken``; its encoder is several times faster and gives
    the same ids for plain European text, so it takes those texts and the tokenizer itself all others."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.full.get_added_tokens_decoder().values()), key=len, reverse=True)
        # Added tokens have ids of their own, which only the tokenizer itself gives.
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.fast = None
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks):
            import base64

            import tiktoken

            with open(ranks, "rb") as lines:
                vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=_WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    def _plain(self, text: str) -> bool:
        if self.added and self.added.search(text):
            return False
        runs = [len(run) for run in text.split()]
        longest_space = len(text) - sum(runs) - len(runs) + 1
        return max(runs, default=0) < _LONG_RUN and longest_space < _LONG_RUN and not _UNCOMMON.search(text)

    def encode(self, text: str) -> np.ndarray:
        if self.fast is not None and self._plain(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut_pieces(docs: DataFrame, tokenizer: str, separator: int = 0, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and one ``separator``; a NULL text has the separator alone.  A document of over
    ``limit`` tokens is cut into pieces of ``limit`` tokens, of which the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), separator).astype("<u4")
                high = len(ids) % limit or min(limit, len(ids))
                low = piece = 0
                while low < len(ids):
                    pick = ((doc_id or 0) * 0x9E3779B1 + piece * 0x85EBCA6B) & 0xFFFFFFFF
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[low:high].tobytes()), pick))
                    low, high, piece = high, high + limit, piece + 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", "pick"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECE_TYPE)


def fullest_combinations(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Minimum bin slack over ``counts`` (pieces by length): ``(pieces by length, number of sequences)`` in turn.

    Bit ``s`` of a bitset says that some of the pieces make the sum ``s``.  Lengths enter from the shortest to the longest, and
    the trace back starts at the longest, so that of equally full combinations the one with longer pieces is taken."""
    left, out, within = {n: c for n, c in counts.items() if c > 0}, [], (1 << limit + 1) - 1
    while left:
        reach, steps = 1, []
        for n in sorted(left):
            some, part = min(left[n], limit // n), 1
            while some > 0:
                part = min(part, some)
                steps.append((n, part, reach))
                reach |= reach << part * n & within
                some, part = some - part, part * 2
        at, used = reach.bit_length() - 1, {}
        for n, part, before in reversed(steps):
            if at >= part * n and (before >> at - part * n) & 1:
                used[n] = used.get(n, 0) + part
                at -= part * n
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        out.append((used, times))
    return out


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (length, pick, doc_id, piece, ...)``: each sequence holds at most ``limit``
    tokens and has no gaps.

    The driver gets one count for each length, at most ``limit`` numbers, whatever the number of pieces.  An empty table gives
    an empty result."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # For each length: from which rank on a combination takes its pieces, how many for each sequence, its first sequence and the
    # offset of the first piece in it.
    places: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    ranks, sequence = dict.fromkeys(counts, 0), 0
    for used, times in fullest_combinations(counts, limit):
        offset = 0
        for n, k in sorted(used.items(), reverse=True):
            places[n].append((ranks[n], k, sequence, offset))
            ranks[n] += k * times
            offset += k * n
        sequence += times
    tables = {n: np.array(rows, dtype=np.int64) for n, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["position"].to_numpy() - 1
            sequence_id, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                table = tables[int(n)]
                first, each, sequence, start = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1].T
                sequence_id[rows] = sequence + (ranks[rows] - first) // each
                offset[rows] = start + (ranks[rows] - first) % each * n
            yield pa.record_batch([*batch.drop_columns(["position"]).columns, pa.array(sequence_id), pa.array(offset)],
                                  names=[*(c for c in batch.schema.names if c != "position"), "sequence_id", "offset"])

    ranked = rank_within(pieces, ["length"], [F.col("pick"), F.col("doc_id"), F.col("piece")], F.floor(F.col("pick") / F.lit(1 << 26)))
    kept = [f for f in ranked.schema if f.name != "position"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id bigint, offset bigint"
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs (doc_id, text)`` and pack them into as few sequences of at most ``limit`` tokens as the method finds.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row for each piece.  A NULL or empty text is
    one piece of the separator alone; repeated rows are packed each."""
    packed = pack_pieces(settle(cut_pieces(docs, tokenizer, limit=limit)), limit)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the byte-level tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
