"""A range coder for token ids that predicts each id from the ids before it.

Ids are cut into blocks that start from an empty model and carry a checksum, so each
can be decoded alone. Three predictions are mixed for every id: the id that last
followed the same two ids (order 2), the id that last followed the same one id (order 1),
and the shares of all ids in the segment (order 0). How much of the range each gets
adapts in every block to how often it has been right.

All blocks of a segment advance together, one id a step, as numpy vectors.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOKSEG01"
BLOCK_IDS = 1024
_U = np.uint64
_WORD, _LOW = _U(32), _U(0xFFFFFFFF)
#: The range is dealt out in 2**32 parts: 2**12 for the predictions, times 2**20 for the shares of ids.
_SHARES = _U(20)
_SLOTS1, _SLOTS2 = 1024, 2048
_NONE = np.uint32(0xFFFFFFFF)


class _Blocks:
    """The coder's range and the model of each of ``n`` blocks."""

    def __init__(self, n: int):
        self.low, self.span = np.zeros(n, np.uint64), np.full(n, _U(0xFFFFFFFFFFFFFFFF))
        self.row1, self.row2 = np.arange(n) * _SLOTS1, np.arange(n) * _SLOTS2
        self.next1 = np.full(n * _SLOTS1, _NONE, np.uint32)
        self.next2 = np.full(n * _SLOTS2, _NONE, np.uint32)
        self.right2, self.right1 = np.full(n, _U(200)), np.full(n, _U(200))  # of 4096
        self.last, self.before = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect; sets the width of both and of order 0."""
        self.at1 = self.row1 + (self.last & (_SLOTS1 - 1))
        self.at2 = self.row2 + ((self.last * 40503 + self.before * 30011 >> 5) & (_SLOTS2 - 1))
        rest = _U(4096) - self.right2
        self.wide2, self.wide1 = self.right2.copy(), (rest * self.right1) >> _U(12)
        self.wide0 = rest - self.wide1
        return self.next2.take(self.at2), self.next1.take(self.at1)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep this part of the range. Returns the blocks whose range gets too narrow, and their leading words."""
        unit = self.span >> _WORD
        self.low += unit * start
        self.span = unit * width
        short = np.flatnonzero(self.span <= _LOW)
        low = self.low.take(short)
        span = np.minimum(self.span.take(short), _U(1 << 32) - (low & _LOW))  # stay within one leading word
        self.low[short], self.span[short] = low << _WORD, span << _WORD
        return short, low >> _WORD

    def learn(self, ids: np.ndarray, from2: np.ndarray, from1: np.ndarray) -> None:
        """Remember what followed, and trust what was right more: from 1 to 95 % of the range.

        ``from2``, ``from1``: the blocks where that order was right; order 1 counts where both were.
        """
        self.next1[self.at1] = ids
        self.next2[self.at2] = ids
        for right, blocks in ((self.right2, from2), (self.right1, from1)):
            right -= right >> _U(3)
            right += _U(6)
            right[blocks] += _U(480)
        self.before, self.last = self.last, ids.astype(np.int64)


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their whole-number shares, at least 1 each, of ``1 << 20``."""
    if ids.size and ids.max() < 1 << 22:
        count = np.bincount(ids.reshape(-1))
        known = np.flatnonzero(count)
        count = count[known]
    else:
        known, count = np.unique(ids, return_counts=True)
    room = (1 << 20) - len(known)
    if room < 0:
        raise ValueError("more than 1,048,576 different ids in a segment")
    share = 1 + (count * (room / max(count.sum(), 1))).astype(np.int64)
    if len(known):
        share[np.argmax(count)] += (1 << 20) - share.sum()
    return known.astype(np.uint32), share.astype(np.uint64)


def encode(ids: np.ndarray) -> bytes:
    """All ids as one segment of blocks."""
    n = max(1, -(-len(ids) // BLOCK_IDS))
    size = -(-len(ids) // n)
    blocks = np.zeros((n, size), np.uint32)
    blocks.reshape(-1)[:len(ids)] = ids
    known, share = _shares(blocks)
    begins = np.cumsum(share) - share
    columns = np.ascontiguousarray(blocks.T)
    if len(known) and known[-1] < 1 << 22:
        place_of = np.zeros(int(known[-1]) + 1, np.int32)
        place_of[known] = np.arange(len(known))
        place = place_of[columns]
    else:
        place = np.searchsorted(known, columns)

    state = _Blocks(n)
    words, used = np.zeros((n, size + 2), np.uint32), np.zeros(n, np.int64)
    flat, row = words.reshape(-1), np.arange(n) * (size + 2)
    for now, at in zip(columns, place):
        by2, by1 = state.predict()
        from2, from1 = np.flatnonzero(now == by2), np.flatnonzero(now == by1)
        start = state.wide2 + state.wide1 << _SHARES
        start += begins.take(at) * state.wide0
        width = share.take(at) * state.wide0
        start[from1], width[from1] = state.wide2[from1] << _SHARES, state.wide1[from1] << _SHARES
        start[from2], width[from2] = 0, state.wide2[from2] << _SHARES
        short, word = state.narrow(start, width)
        flat[row[short] + used[short]] = word
        used[short] += 1
        state.learn(now, from2, from1)
    flat[row + used], flat[row + used + 1] = state.low >> _WORD, state.low & _LOW
    used += 2

    sums = np.array([zlib.crc32(b) for b in blocks.astype("<u4")], "<u4")
    table = zlib.compress(np.diff(known, prepend=np.uint32(0)).astype("<u4").tobytes() + share.astype("<u4").tobytes(), 1)
    payload = words[np.arange(size + 2) < used[:, None]].astype("<u4").tobytes()
    return (MAGIC + struct.pack("<QIIII", len(ids), n, size, len(known), len(table)) + table
            + used.astype("<u4").tobytes() + sums.tobytes() + payload)


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` if a block's checksum doesn't hold."""
    if data[:8] != MAGIC:
        raise ValueError("not a segment of token ids")
    total, n, size, n_known, n_table = struct.unpack_from("<QIIII", data, 8)
    at = 32 + n_table
    table = np.frombuffer(zlib.decompress(data[32:at]), "<u4")
    known, share = np.cumsum(table[:n_known], dtype=np.uint32), table[n_known:].astype(np.uint64)
    begins = np.cumsum(share) - share
    used = np.frombuffer(data, "<u4", n, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", n, at + 4 * n)
    words = np.append(np.frombuffer(data, "<u4", -1, at + 8 * n), np.uint32(0)).astype(np.uint64)
    read = np.cumsum(used) - used
    code = (words[read] << _WORD) | words[read + 1]
    read += 2

    state = _Blocks(n)
    owner = np.repeat(np.arange(n_known, dtype=np.int32), share.astype(np.int64))
    out = np.zeros((size, n), np.uint32)
    for t in range(size):
        by2, by1 = state.predict()
        value = np.minimum((code - state.low) // (state.span >> _WORD), _LOW)
        base = state.wide2 + state.wide1 << _SHARES
        place = owner.take(((np.maximum(value, base) - base) // state.wide0).astype(np.int64))
        now = known.take(place)
        start, width = base + begins.take(place) * state.wide0, share.take(place) * state.wide0
        from1 = np.flatnonzero(value < base)
        now[from1], start[from1], width[from1] = by1[from1], state.wide2[from1] << _SHARES, state.wide1[from1] << _SHARES
        from2 = np.flatnonzero(value < state.wide2 << _SHARES)
        now[from2], start[from2], width[from2] = by2[from2], 0, state.wide2[from2] << _SHARES
        short, _ = state.narrow(start, width)
        code[short] = (code[short] << _WORD) | words.take(read[short], mode="clip")
        read[short] += 1
        state.learn(now, from2, np.flatnonzero(now == by1))
        out[t] = now
    blocks = np.ascontiguousarray(out.T).astype("<u4")
    bad = [k for k, b in enumerate(blocks) if zlib.crc32(b) != sums[k]]
    if bad:
        raise ValueError(f"blocks {bad[:5]} are damaged")
    return blocks.reshape(-1)[:total]
