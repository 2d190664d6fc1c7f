"""Words and word sequences of many texts at once, as 64-bit hashes computed by numpy on Arrow buffers.

A word is a longest run of ASCII letters, ASCII digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in groups of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 .. size - 1, modulo 2^64; kept for the next call."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < size:
        table = np.full(1 << max(6, (size - 1).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        _powers[key] = np.multiply.accumulate(table)
    return _powers[key][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes: ``(from, to, bytes, offsets)``.
    A NULL text reads as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``offsets`` cuts from ``data``."""
    inside = _IS_WORD[data]
    before = np.empty_like(inside)
    before[1:], before[:1] = inside[:-1], False
    cuts = offsets[offsets < len(data)]
    before[cuts] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1], after[-1:] = inside[1:], False
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of many byte spans from one running sum of a polynomial, with A-Z read as a-z."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _power_table(_BASE, len(data) + 1)[:-1], out=total[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((total[end] - total[start]) * inverse[start])


def word_hash(word: str) -> int:
    """The hash that :func:`words_of` gives ``word``."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the first n-gram of each text (one more at the
    end).  A text of 1 to n - 1 words has one n-gram: all its words; a text without words has none."""
    count = np.diff(words.first)
    grams = np.maximum(count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], grams)
    last = np.repeat(words.first[1:], grams)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words.hash, np.zeros(n, dtype=np.uint64)])
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), first
