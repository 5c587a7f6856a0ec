"""Whole Arrow columns of text as numpy arrays of bytes and of word hashes.

Texts of a batch lie end to end in one byte array. Working on that array keeps
Python out of the per-document and per-word path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
# Words are runs of ASCII letters, digits and all non-ASCII characters.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def byte_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 offsets between them (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, size: int = 4 * WINDOW) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, BASE, np.uint64)
    up[0] = 1
    down = np.full(n, pow(int(BASE), -1, 1 << 64), np.uint64)
    down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class WordHasher:
    """Hashes every word of a byte array, and the first bytes of every word.

    The hash of a word is a polynomial of its bytes modulo 2^64, read off
    prefix sums over the whole array, so the cost per word is a few additions.
    """

    def __init__(self, prefixes: tuple[int, ...] = ()):
        self.prefixes = prefixes
        self.up, self.down = _powers(WINDOW + 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes by word (a column for the word, then one for each prefix length), and
        the offsets of each text's words."""
        inside = IN_WORD[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes = np.zeros((len(starts), 1 + len(self.prefixes)), np.uint64)
        first = 0
        while first < len(starts):  # windows end between words; a longer word gets its own
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + WINDOW, "right")))
            self._window(data, starts[first:last], ends[first:last], hashes[first:last])
            first = last
        return hashes, np.searchsorted(starts, offsets)

    def _window(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, out: np.ndarray) -> None:
        low, size = starts[0], int(ends[-1] - starts[0])
        up, down = (self.up, self.down) if size <= WINDOW else _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low:ends[-1]].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        starts, ends = starts - low, ends - low
        scale = down[starts]
        for column, length in enumerate((None, *self.prefixes)):
            stop = ends if length is None else np.minimum(ends, starts + length)
            value = (sums[stop] - sums[starts]) * scale
            value ^= value >> np.uint64(29)
            value *= np.uint64(0xBF58476D1CE4E5B9 + 2 * column)
            out[:, column] = value ^ (value >> np.uint64(32))
