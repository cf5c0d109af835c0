"""Adaptive context-mixing range coder for token ids.

A block holds up to some million ids, cut into equally long lanes that are coded
side by side with array operations.  All lanes share one model, which both sides
learn from the ids coded so far; every block starts from an empty model and
carries a checksum, so blocks can be read alone and in any order.

The next id is predicted from the two ids before it (order 2), from the one
before it (order 1), and from the frequencies of all ids so far (order 0).  The
contexts of orders 1 and 2 remember the last two different ids that followed, and
how often each came back.  How much of the range each of these guesses gets follows
from how often guesses with the same history have been right in this block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID2"
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, id limit, checksum of the rest
MOST_LANES, LANE_IDS = 4096, 256
PAIR_BITS = 18
#: Steps between updates of the frequencies, after the first few.
REFRESH = 16
#: Guesses: two of order 2, then two of order 1.  Each has a confidence of 0 (nothing seen) to 3.
GUESSES = 4
CONFIDENCE = np.arange(4 ** GUESSES)[:, None] >> 2 * np.arange(GUESSES) & 3
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)


class Predictor:
    """What a block's coder has learned; both directions call the same two methods in the same order."""

    def __init__(self, lanes: int, id_limit: int):
        self.counts = np.ones(id_limit, np.int64)
        # Two followers per context, the latest in the lower half: id + confidence << 16
        self.after_one = np.zeros(1 << 16, np.uint64)
        self.after_two = np.zeros(1 << PAIR_BITS, np.uint64)
        self.right = np.ones((4 ** GUESSES, 1 + GUESSES))  # by the confidences: how often no guess was right, or which
        self.last = np.zeros(lanes, np.uint32)
        self.before = np.zeros(lanes, np.uint32)
        self.upto = np.zeros(id_limit + 1, np.int64)
        self.step, self.learned, self.used = 0, [], []
        self.refresh()

    def refresh(self) -> None:
        """Bring frequencies and shares up to date with the ids learned since the last time."""
        if self.learned:
            self.counts += 8 * np.bincount(np.concatenate(self.learned), minlength=len(self.counts))
            self.right += np.bincount(np.concatenate(self.used), minlength=self.right.size).reshape(self.right.shape)
            self.learned, self.used = [], []
        np.cumsum(self.counts, out=self.upto[1:])
        total = int(self.upto[-1])
        odds = np.minimum(self.right[:, 1:] / self.right[:, :1], 7.0)
        shares = np.where(CONFIDENCE > 0, np.maximum((total * odds).astype(np.int64), 1), 0)
        self.share_ends = np.cumsum(np.insert(shares, 0, total, axis=1), axis=1).T.copy()

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The guesses (id + confidence << 16), and per lane the end of each share: order 0, then the guesses."""
        self.pair = (self.before * np.uint32(0x9E3779B1) + self.last * np.uint32(0x85EBCA6B)) >> np.uint32(32 - PAIR_BITS)
        two, one = self.after_two[self.pair], self.after_one[self.last]
        self.guesses = np.array([two & LOW_WORD, two >> WORD, one & LOW_WORD, one >> WORD], np.uint32)
        sure = self.guesses >> 16
        self.state = sure[0] | sure[1] << 2 | sure[2] << 4 | sure[3] << 6
        return self.guesses, self.share_ends.take(self.state, axis=1)

    def interval(self, ids: np.ndarray, used: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start and width of each lane's part of the range, as unsigned numbers."""
        start, width = self.upto[ids], self.counts[ids]
        at = np.flatnonzero(used)
        start[at] = ends[used[at] - 1, at]
        width[at] = ends[used[at], at] - start[at]
        return start.view(np.uint64), width.view(np.uint64)

    def learn(self, ids: np.ndarray, used: np.ndarray) -> None:
        """Take in the ids that were coded, and which guess coded them (0: none)."""
        for table, at, (latest, other) in ((self.after_two, self.pair, self.guesses[:2]), (self.after_one, self.last, self.guesses[2:])):
            again = (latest & 0xFFFF) == ids
            came = np.where(again, latest >> 16, np.where((other & 0xFFFF) == ids, other >> 16, 0))
            kept = np.where(again, other, latest).astype(np.uint64)
            table[at] = kept << WORD | (ids | np.minimum(came + 1, 3).astype(np.uint32) << 16)
        self.before, self.last = self.last, ids
        self.learned.append(ids)
        self.used.append(self.state * (1 + GUESSES) + used)
        self.step += 1
        if self.step < REFRESH or self.step % REFRESH == 0:
            self.refresh()


def encode(ids: np.ndarray, id_limit: int = 1 << 16) -> bytes:
    """One self-contained block of ``ids``, each below ``id_limit`` (65,536 at most)."""
    n = len(ids)
    if n and (id_limit > 1 << 16 or int(ids.max()) >= id_limit):
        raise ValueError("ids must be below id_limit, and id_limit at most 65536")
    lanes = min(MOST_LANES, -(-n // LANE_IDS))
    steps = -(-n // lanes) if n else 0
    grid = np.zeros(lanes * steps, np.uint32)
    grid[:n] = ids
    grid = grid.reshape(lanes, steps).T.copy()
    model = Predictor(lanes, id_limit)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, filled = np.zeros((lanes, steps + 2), np.uint64), np.zeros(lanes, np.int64)
    for row in grid:
        guesses, ends = model.predict()
        right = ((guesses & 0xFFFF) == row) & (guesses > 0xFFFF)
        used = np.zeros(lanes, np.int64)
        for guess in range(GUESSES, 0, -1):
            used[right[guess - 1]] = guess
        start, width = model.interval(row, used, ends)
        unit = size // ends[-1].view(np.uint64)
        moved = low + unit * start
        over = np.flatnonzero(moved < low)  # carries into the last word written; settled at the end
        words[over, filled[over] - 1] += np.uint64(1)
        low, size = moved, unit * width
        out = np.flatnonzero(size <= LOW_WORD)
        words[out, filled[out]] = low[out] >> WORD
        filled[out] += 1
        low[out] <<= WORD
        size[out] <<= WORD
        model.learn(row, used)
    # One more word names a point inside the range, as that is wider than a word; zeros follow it.
    words[np.arange(lanes), filled] = (low >> WORD) + ((low & LOW_WORD) > 0)
    filled += 1
    for at in range(words.shape[1] - 1, 0, -1):
        words[:, at - 1] += words[:, at] >> WORD
    body = filled.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < filled[:, None]].astype("<u4").tobytes()
    return HEADER.pack(MAGIC, n, lanes, id_limit, zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block written by :func:`encode`; raises ValueError when it is damaged."""
    if len(block) < HEADER.size:
        raise ValueError("the block is cut short")
    magic, n, lanes, id_limit, check = HEADER.unpack_from(block)
    body = memoryview(block)[HEADER.size:]
    if magic != MAGIC or zlib.crc32(body) != check:
        raise ValueError("the block is damaged")
    if not n:
        return np.zeros(0, np.uint32)
    steps = -(-n // lanes)
    filled = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.zeros((lanes, steps + 3), np.uint64)
    words[np.arange(words.shape[1]) < filled[:, None]] = np.frombuffer(body, "<u4", offset=4 * lanes)
    model = Predictor(lanes, id_limit)
    code, size = (words[:, 0] << WORD) | words[:, 1], np.full(lanes, 2**64 - 1, np.uint64)
    taken, grid = np.full(lanes, 2), np.zeros((steps, lanes), np.uint32)
    for row in grid:
        guesses, ends = model.predict()
        unit = size // ends[-1].view(np.uint64)
        point = np.minimum((code // unit).view(np.int64), ends[-1] - 1)
        used = (point >= ends[:-1]).sum(axis=0)
        row[:] = guesses[used - 1, np.arange(lanes)] & 0xFFFF
        plain = np.flatnonzero(used == 0)
        row[plain] = np.searchsorted(model.upto, point[plain], "right") - 1
        start, width = model.interval(row, used, ends)
        code, size = code - unit * start, unit * width
        more = np.flatnonzero(size <= LOW_WORD)
        code[more] = (code[more] << WORD) | words[more, taken[more]]
        taken[more] += 1
        size[more] <<= WORD
        model.learn(row, used)
    return grid.T.reshape(-1)[:n]
