"""Hashed words of whole texts, computed on Arrow buffers.

A word is a maximal run of characters other than the blank and the control
characters tab to carriage return; A-Z count as a-z. Every word becomes a
64-bit hash without a Python string being made, so a task reads text at
memory speed and holds one slice of a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240229)
_LETTER = np.ones(256, bool)
_LETTER[[9, 10, 11, 12, 13, 32]] = False
#: What a byte adds to a word's hash. EXACT: itself. FOLDED: A-Z as a-z. SHAPE: only whether
#: it is of a lower or upper case word letter, a digit or which other sign.
EXACT = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
SHAPE = EXACT.copy()
SHAPE[97:123] = SHAPE[128:] = EXACT[97]
SHAPE[65:91] = EXACT[65]
SHAPE[48:58] = EXACT[48]
_STEP = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (in place)."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 offsets of a string array; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


class Words:
    """Words of consecutive texts: ``hashes``, byte positions ``starts`` and
    ``ends`` in ``data``, and ``bounds``: text i has words bounds[i] to
    bounds[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, base = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        n = len(self.data)
        letter = _LETTER[self.data]
        first, last = letter.copy(), letter.copy()
        if n:
            first[1:] &= ~letter[:-1]
            last[:-1] &= ~letter[1:]
            full = base[1:] > base[:-1]
            edge = base[:-1][full]
            first[edge] = letter[edge]
            edge = base[1:][full] - 1
            last[edge] = letter[edge]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, base)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hashed(FOLDED)

    def hashed(self, values: np.ndarray) -> np.ndarray:
        """A hash of every word in which each byte counts as ``values`` says."""
        n = len(self.data)
        powers, inverse = _powers_to(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[self.data] * powers[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or one text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to


def word_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first text, end, their words) until all of ``texts`` is covered."""
    data, offsets = text_buffer(texts)
    for at, to in slices(offsets, most):
        yield at, to, Words(data, offsets[at : to + 1])


def sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]] along the first axis; empty
    ranges give zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out
