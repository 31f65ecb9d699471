"""Vectorised word splitting and hashing over Arrow text columns.

Texts are read as UTF-8 bytes. Every separator used here is an ASCII character, so a
word is a run of bytes outside a set of separator bytes, and whole batches can be
split and hashed with numpy instead of a Python loop over words. Hashes are 64-bit
polynomial hashes passed through a mixing step; equal words have equal hashes, and
unequal ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000
"""Texts are processed in slices of about this many bytes, at some 60 bytes of memory each; a longer text is a slice of its own."""


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and the hash weight of each byte."""

    member: np.ndarray
    weight: np.ndarray


def word_class(separators: set[int], lower: bool) -> WordClass:
    """Words are runs of bytes outside ``separators``; with ``lower``, A-Z count as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    member = np.ones(256, bool)
    member[sorted(separators)] = False
    return WordClass(member, mix(codes + np.uint64(1)))


WHITESPACE = {0x20, *range(0x09, 0x0E)}
SPACED = word_class(WHITESPACE, lower=False)
SPACED_LOWER = word_class(WHITESPACE, lower=True)
# After lower-casing, ASCII letters, digits and everything beyond ASCII belong to words.
ALPHANUMERIC_LOWER = word_class(
    {b for b in range(128) if not chr(b).isalnum()}, lower=True)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand and kept per process."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (np.full(size, b, np.uint64) for b in (self.base, self.inverse))
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_BYTES, _WINDOWS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, hashes, and the first word of each text.

    ``first`` has one entry more than there are texts; text ``i`` has words
    ``first[i]`` to ``first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words starting at each word, and whether they fit in their text."""
        n = len(self.hash)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        hashes = rolling(self.hash, size)
        last = np.repeat(self.first[1:], np.diff(self.first))[: len(hashes)]
        return hashes, np.arange(len(hashes)) + size <= last


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values."""
    up, down = _WINDOWS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(values) - size + 1] + np.uint64(size))


def split_words(data: np.ndarray, offsets: np.ndarray, kind: WordClass) -> Words:
    """Split texts lying one after the other in ``data`` into words."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = kind.member.take(data)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][offsets[:-1] < n], offsets[1:][offsets[1:] > 0] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _BYTES.get(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(kind.weight[data] * up, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, last row, bytes, offsets)`` for runs of texts; a null text is empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, raw, data = texts.buffers()
    offsets = np.frombuffer(raw, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as an Arrow column of signed integers, which Spark can hold."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
