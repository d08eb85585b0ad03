"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. A word's hash comes from prefix sums of its bytes
times powers of an odd number modulo 2**64, so a slice of texts is hashed in a few
array passes, without an object for each word. Other bytes can be given as gaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lexiflow.llm.batches import text_bytes

BASE = 0x9E3779B97F4A7C55
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Splits and hashes the texts of Arrow columns; keeps its tables of powers between calls."""

    def __init__(self, lower: bool = False, gaps: np.ndarray = SPACE) -> None:
        self.lower, self.gaps = lower, gaps
        self.up = self.down = np.ones(1, np.uint64)

    def reserve(self, n: int) -> None:
        if len(self.up) <= n:
            self.up, self.down = powers(BASE, 2 * n), powers(BASE_INVERSE, 2 * n)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums from which :meth:`between` reads the hash of any range."""
        self.reserve(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self.up[:len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, byte starts and byte ends of all words, and the index of each text's
        first word (with the total at the end)."""
        data, offsets = text_bytes(texts)
        if self.lower:
            data = LOWER[data]
        inside = ~self.gaps[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edge] = inside[edge]
        ends[edge - 1] = inside[edge - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = self.between(self.sums(data), start, end)
        return hashes, start, end, np.searchsorted(start, offsets)

    def windows(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """The hash of every run of ``size`` consecutive words, by its first word."""
        start = np.arange(max(0, len(hashes) - size + 1))
        return self.between(self.sums(hashes), start, start + size)
