"""Vectorised words, shingles and MinHash values of whole Arrow columns of texts.

A word is a run of characters other than space, tab and line breaks. Nothing here
loops over words in Python: hashes are computed over the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are worked on in slices of about so many bytes, so that arrays stay small whatever a batch holds.
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_POWERS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of the result may serve as a hash."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one text that is longer."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; the last offset is the end. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray, kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of marked bytes; runs end where a text ends and where ``kind`` changes."""
    n = len(inside)
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    if kind is not None:
        fresh[1:n] |= kind[1:] != kind[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | fresh[1:n]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    size = ends - begins
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
    value = data[np.repeat(begins, size) + place].astype(np.uint64) + np.uint64(1)
    # Words beyond 256 bytes reuse the factors in another mixture, so that order still counts.
    value *= _POWERS[place & 255] + (place >> 8).astype(np.uint64) * _MIX
    return mix(np.add.reduceat(value, first) + size.astype(np.uint64))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; where each text's words begin among them; each word's first and last byte in its text."""
    data, offsets = buffers(column)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = runs(inside, offsets)
    first = np.searchsorted(begins, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return run_hashes(data, begins, ends), first, begins - base, ends - base


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``size`` words in a row, and where each text's shingles begin.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    n = np.diff(first)
    many = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], many)
    end = np.repeat(first[1:], many)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < end
        total += np.where(there, hashes[np.minimum(at + k, max(len(hashes) - 1, 0))], np.uint64(0)) * _PLACES[k] if len(at) else total
    return mix(total), starts


class MinHash:
    """Smallest values of a text's shingles under many universal hash permutations of 32-bit numbers."""

    def __init__(self, permutations: int = 128, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 1 << 32, permutations, dtype=np.uint32) | np.uint32(1)
        self.b = rng.integers(0, 1 << 32, permutations, dtype=np.uint32)

    def __call__(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row for each text, one column for each permutation; texts without shingles get the largest value."""
        out = np.full((len(starts) - 1, len(self.a)), np.uint32(0xFFFFFFFF), np.uint32)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            small = (values >> np.uint64(32)).astype(np.uint32)
            for k, (a, b) in enumerate(zip(self.a, self.b)):
                out[full, k] = np.minimum.reduceat(small * a + b, starts[full])
        return out
