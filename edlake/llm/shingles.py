"""Word shingles of texts, their MinHash samples, bands and odd sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from edlake.llm.words import Words, mix, word_slices

WIDTH = 5
SAMPLES = 128
ROWS = 4
BITS = 512
_SEEDS = np.random.default_rng(5).integers(0, 2**32, (2, SAMPLES), dtype=np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_sets(words: Words, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted within it, and their
    bounds. A text of fewer than ``width`` words is one shingle; a text
    without words has none."""
    counts, n = words.counts, len(words.hashes)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), made)
    within = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    at = words.bounds[:-1][texts] + within
    length = np.minimum(counts, width)[texts]
    values = length.astype(np.uint64)
    for k in range(width):
        here = words.hashes[np.minimum(at + k, n - 1)] if n else values
        values = np.where(k < length, values * np.uint64(0x9DDFEA08EB382D69) + here, values)
    values = mix(values)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    values, texts = values[new], texts[new]
    return values, np.searchsorted(texts, np.arange(len(counts) + 1))


def set_slices(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(first text, end, the shingle set of each) until all ``texts`` are covered."""
    for at, to, words in word_slices(texts):
        values, bounds = shingle_sets(words, width)
        yield at, to, [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def checksums(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over every set, whatever its order; equal sets have equal ones."""
    sums = (np.zeros(len(bounds) - 1, np.uint64), np.zeros(len(bounds) - 1, np.uint64))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sums[0][full] = np.add.reduceat(values, bounds[:-1][full])
        sums[1][full] = np.add.reduceat(values * (values >> np.uint64(7) | np.uint64(1)), bounds[:-1][full])
    return sums


def min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values for every non-empty set, one row each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((SAMPLES, len(starts)), np.uint32)
    for k in range(SAMPLES):
        out[k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
    return np.ascontiguousarray(out.T)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ROWS samples."""
    rows = samples.reshape(len(samples), SAMPLES // ROWS, ROWS).astype(np.uint64)
    keys = np.arange(rows.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(ROWS):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, k]
    return mix(keys)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: every (sample number, value) flips one of BITS bits."""
    spots = mix(samples.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)
    flat = (np.arange(len(samples))[:, None] * BITS + spots.astype(np.int64)).ravel()
    parity = (np.bincount(flat, minlength=len(samples) * BITS) & 1).astype(np.uint8)
    return np.packbits(parity.reshape(len(samples), BITS), axis=1)


def most_flips(similarity: float) -> int:
    """The XOR population count that two sets of this similarity stay below
    but for about one pair in a million: for k differing samples 2k flips
    fall on BITS places, with k binomial."""
    spread = (SAMPLES * similarity * (1 - similarity)) ** 0.5
    differing = min(SAMPLES, SAMPLES * (1 - similarity) + 4.75 * spread)
    return int(np.ceil(BITS / 2 * (1 - np.exp(-4 * differing / BITS))))
