"""Words of texts in Arrow batches, split and hashed with whole-array operations.

A word is a run of bytes other than the ASCII white space ``\\x20`` and ``\\x09-\\x0D``. UTF-8 keeps
those bytes to themselves, so texts are cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken up in pieces of about this many bytes, so that the arrays over them stay small.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
#: Bytes between words: ASCII white space, or with it all ASCII punctuation and control characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept while pieces are of the usual size."""
    if n > 2 * PIECE_BYTES:
        return _powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = _powers(base, 2 * PIECE_BYTES)
    return _POWERS[base][:n]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A rolling 64-bit hash of every run of ``size`` bytes."""
    n = len(data)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(pow(_BASE, -1, 2**64), n)[: n - size + 1])


@dataclass
class Words:
    """Words of consecutive texts of a batch: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    row: int  #: row of the first text within the batch
    data: np.ndarray  #: bytes of the texts, one after the other
    offsets: np.ndarray  #: start of each text in ``data``, and the end of the last one
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, lower: bool = False, most: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z, ``most`` only so many bytes of it."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[self.data] * powers(_BASE, n), out=sums[1:])
        inverse = powers(pow(_BASE, -1, 2**64), n + 1)  # an empty word may begin at the end
        ends = np.minimum(self.ends, self.starts + most) if most else self.ends
        size = (ends - self.starts).astype(np.uint64)
        return mix((sums[ends] - sums[self.starts]) * inverse[self.starts] + size)


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text offsets of pieces of a string column; null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, between: np.ndarray = SPACE) -> Iterator[Words]:
    """Words of every text of a string column, piece by piece; ``between`` marks the bytes that part them."""
    for row, data, offsets in text_pieces(column):
        inside = ~between[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(start)
        yield Words(row, data, offsets, np.searchsorted(starts, offsets), starts, np.flatnonzero(end) + 1)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each text's runs begin.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    n = np.diff(first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    left = np.repeat(first[1:], runs) - at
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    short = left < size
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(left > k, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), begin


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, whichever text they belong to."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(pow(_BASE, -1, 2**64), n)[: n - size + 1])
