"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer. Word borders and 64-bit word hashes come from whole-
buffer operations, so no Python code runs per word. ASCII letters are compared in lower
case; white space and, if asked for, ASCII punctuation separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = b" \t\n\r\x0b\x0c"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values() -> np.ndarray:
    """A random-looking value per byte; upper-case ASCII letters share the lower-case value."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    table[65:91] = table[97:123]
    return table


@lru_cache(maxsize=4)
def _separators(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. n - 1`` modulo 2**64, extended as longer texts come."""
    if name not in _powers or len(_powers[name]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors)
    return _powers[name]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``max_bytes``.

    Yields the first row, the bytes of the run and the borders of its texts (one more than
    there are texts). A null text has no bytes. Long texts stay whole.
    """
    pa.default_memory_pool().release_unused()  # what the last batch of texts took
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    borders = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(borders, borders[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[borders[row]:borders[end]], borders[row:end + 1] - borders[row]
        row = end


@dataclass
class Words:
    """Words of a run of texts: byte borders, hash, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, borders: np.ndarray, separators: bytes = SPACE) -> Words:
    """Find and hash the words of a run of texts; no word crosses a text's border."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(borders), np.int64))
    inside = ~_separators(separators)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = borders[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * _power("up", _BASE, len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", _INVERSE, len(data))[start])
    return Words(start, end, hashes, np.searchsorted(start, borders))


def stems(data: np.ndarray, words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word; shorter words give their own hash."""
    total = np.full(len(words.start), length, np.uint64)
    for i in range(length):
        at = np.minimum(words.start + i, len(data) - 1)
        total = total * _BASE + _byte_values()[data[at]]
    return np.where(words.end - words.start > length, mix(total), words.hash)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words, by its first word (runs may cross text borders)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _BASE + words[i:i + n]
    return mix(total)
