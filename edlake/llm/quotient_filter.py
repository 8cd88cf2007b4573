"""Counting quotient filters of packed n-grams of word ids.

An n-gram of up to four 32-bit ids is a 128-bit number. A permutation that can
be inverted spreads these numbers evenly; the first bits of the result are the
quotient, which tells where in which filter a number belongs, and the others the
remainder, which is kept in full. So counts are exact, and the n-grams can be
read back from a filter. Entries are sorted: filters of the same range of
quotients are merged by adding the counts of equal entries.
"""

from __future__ import annotations

import numpy as np

from edlake.llm.words import mix

LONGEST = 4
#: Entries that a slot has, about.
SLOT_SIZE = 16
_ROUNDS = 4


def pack(ids: np.ndarray) -> np.ndarray:
    """Rows of LONGEST ids below 2**32 as rows of two 64-bit halves."""
    ids = ids.astype(np.uint64)
    return np.stack([ids[:, 0] << np.uint64(32) | ids[:, 1], ids[:, 2] << np.uint64(32) | ids[:, 3]], axis=1)


def unpack(packed: np.ndarray) -> np.ndarray:
    low = np.uint64(0xFFFFFFFF)
    return np.stack([packed[:, 0] >> np.uint64(32), packed[:, 0] & low, packed[:, 1] >> np.uint64(32), packed[:, 1] & low], axis=1)


def permute(packed: np.ndarray) -> np.ndarray:
    """Each half in turn is changed by a hash of the other, so that the steps
    can be taken back."""
    x, y = packed[:, 0].copy(), packed[:, 1].copy()
    for k in range(_ROUNDS):
        x, y = y, x ^ mix(y + np.uint64(k + 1))
    return np.stack([x, y], axis=1)


def restore(permuted: np.ndarray) -> np.ndarray:
    x, y = permuted[:, 0].copy(), permuted[:, 1].copy()
    for k in reversed(range(_ROUNDS)):
        x, y = y ^ mix(x + np.uint64(k + 1)), x
    return np.stack([x, y], axis=1)


def counted(entries: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries in order, with the sums of their counts."""
    order = np.argsort(entries[:, 0], kind="stable")
    first = entries[order, 0]
    if np.any((first[1:] == first[:-1]) & (entries[order[1:], 1] < entries[order[:-1], 1])):
        order = np.lexsort((entries[:, 1], entries[:, 0]))
    entries = entries[order]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:] != entries[:-1]).any(axis=1)
    at = np.flatnonzero(new)
    if counts is None:
        return entries[at], np.diff(np.append(at, len(entries)))
    return entries[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def shard_of(entries: np.ndarray, bits: int) -> np.ndarray:
    """The filter that an entry belongs to: the first bits of its quotient."""
    return (entries[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(entries), np.int64)


def write_filter(entries: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """Sorted entries of one filter, whose number is the first ``bits`` bits of
    their quotient. The bits after those are given by the number of entries in
    each slot; the remainder follows in full. Counts take a byte each, larger
    ones stand at the end."""
    slots = min(32, max(1, len(entries) // SLOT_SIZE).bit_length() - 1)
    quotient = bits + slots
    at = (entries[:, 0] << np.uint64(bits)) >> np.uint64(64 - slots) if slots else np.zeros(len(entries), np.uint64)
    runs = np.bincount(at.astype(np.int64), minlength=1 << slots).astype(np.uint32)
    rest = np.ascontiguousarray((entries[:, 0] << np.uint64(quotient)).byteswap()).view(np.uint8).reshape(-1, 8)
    large = counts > 254
    return b"".join([bytes([slots]), runs.tobytes(), rest[:, :_bytes_after(quotient)].tobytes(), entries[:, 1].tobytes(),
                     np.where(large, 255, counts).astype(np.uint8).tobytes(), counts[large].astype(np.int64).tobytes()])


def _bytes_after(quotient: int) -> int:
    return -(-(64 - quotient) // 8)


def read_filter(data: bytes, shard: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries and counts of ``write_filter``."""
    slots = data[0]
    runs = np.frombuffer(data, np.uint32, 1 << slots, 1)
    n, quotient, at = int(runs.sum()), bits + slots, 1 + runs.nbytes
    kept = _bytes_after(quotient)
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :kept] = np.frombuffer(data, np.uint8, n * kept, at).reshape(n, kept)
    first = rest.view(np.uint64).ravel().byteswap() >> np.uint64(quotient)
    if quotient:
        start = (shard << slots) + np.repeat(np.arange(1 << slots, dtype=np.uint64), runs)
        first |= start << np.uint64(64 - quotient)
    second = np.frombuffer(data, np.uint64, n, at + n * kept)
    counts = np.frombuffer(data, np.uint8, n, at + n * (kept + 8)).astype(np.int64)
    large = counts == 255
    counts[large] = np.frombuffer(data, np.int64, int(large.sum()), at + n * (kept + 9))
    return np.stack([first, second], axis=1), counts
