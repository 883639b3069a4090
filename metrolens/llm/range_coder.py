"""Range coding of token ids with adaptively mixed predictions.

A frame holds up to FRAME_BLOCKS blocks of BLOCK_IDS ids and the counts of all
their ids.  Each block is coded on its own, from an empty model, and has its
own checksum.  Before each id, three models state what they expect:

- order 2: the id that last followed the two ids before it in the block
- order 1: the id that last followed the id before it in the block
- order 0: any id, by its count in the frame

How much the first two weigh follows from how often such predictions were right
so far in the block.  The three together give each id its share of the coder's
range.  The blocks of a frame are coded side by side: one numpy operation does
the same step for all of them.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
FRAME_BLOCKS = 2048
# Followed contexts are filed by hash, in so many places per block and order.
CONTEXT_BITS = 9
STREAK = 7  # longest run of right predictions that is told apart
SURE_BITS = 12  # hit rates are kept in steps of 1 / 2**SURE_BITS
SURE = 1 << SURE_BITS
LEARNING = 4  # a rate moves by 1 / 2**LEARNING of the way
# Odds of a prediction by its hit rate, in steps of 1 / SURE and at most 64.
ODDS = np.minimum(np.arange(SURE) * SURE // (SURE - np.arange(SURE)), 64 * SURE)
WORD = np.uint64(32)


def shares(counts: np.ndarray) -> np.ndarray:
    """Order-0 shares for ids with the given counts: at least 1 for each id that
    occurs, and a power of 2 in total."""
    total = 1 << max(int(len(counts)).bit_length() + 2, 12)
    used = counts > 0
    if not used.any():
        used[:1] = True
    spare = total - int(used.sum())
    share = used + counts * spare // max(int(counts.sum()), 1)
    share[np.argmax(share)] += total - int(share.sum())
    return share


class _Models:
    """The three models of the blocks of a frame."""

    def __init__(self, blocks: int, counts: np.ndarray):
        self.share = shares(counts)
        self.below = np.cumsum(self.share) - self.share
        self.total = int(self.share.sum())
        self.blocks = np.arange(blocks)
        # What last followed a context, times 8, plus the length of its run of hits.
        self.follower = np.zeros((2, blocks << CONTEXT_BITS), np.int32)
        self.rate = np.full((2, blocks * (STREAK + 1)), SURE // 8, np.int32)
        self.last, self.older = np.zeros((2, blocks), np.int64)
        self.predict()

    def predict(self) -> None:
        """Work out the guesses for the next ids and their shares.

        The range starts with the order-2 guess, then the order-1 guess, then
        all other ids in their order.
        """
        base, mask = self.blocks << CONTEXT_BITS, (1 << CONTEXT_BITS) - 1
        one = self.last * 0x9E3779B1
        two = (one ^ self.older) * 0x85EBCA6B
        self.at = base + (one >> 16 & mask), base + (two >> 16 & mask)
        held = self.follower[0].take(self.at[0]), self.follower[1].take(self.at[1])
        self.run = held[0] & STREAK, held[1] & STREAK
        g1, g2 = self.guess = held[0] >> 3, held[1] >> 3
        level = self.blocks * (STREAK + 1)
        self.level = level + self.run[0], level + self.run[1]
        self.hits = self.rate[0].take(self.level[0]), self.rate[1].take(self.level[1])
        first = self.total * ODDS.take(self.hits[0]) >> SURE_BITS
        second = (self.total + first) * ODDS.take(self.hits[1]) >> SURE_BITS
        alike = g1 == g2
        self.own2 = self.share.take(g2)
        self.own1 = self.share.take(g1) * ~alike
        self.all = self.total + first + second
        self.end2 = second + self.own2 + first * alike
        self.end1 = second + self.own2 + first + self.own1

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each block's id in the range."""
        g1, g2 = self.guess
        start = self.end1 + self.below.take(ids) - self.own1 * (g1 < ids) - self.own2 * (g2 < ids)
        width = self.share.take(ids)
        hit = ids == g1
        np.copyto(start, self.end2, where=hit)
        np.copyto(width, self.end1 - self.end2, where=hit)
        hit = ids == g2
        np.copyto(start, 0, where=hit)
        np.copyto(width, self.end2, where=hit)
        return start, width

    def find(self, point: np.ndarray, holder: np.ndarray) -> np.ndarray:
        """The id of each block whose interval holds the point."""
        g1, g2 = self.guess
        rest = point - self.end1
        # Put back the shares of the guesses that lie below the id, the lower guess first.
        swap = g1 > g2
        low, high = np.where(swap, g2, g1), np.where(swap, g1, g2)
        own_low, own_high = np.where(swap, self.own2, self.own1), np.where(swap, self.own1, self.own2)
        rest += own_low * (rest >= self.below.take(low))
        rest += own_high * (rest >= self.below.take(high))
        ids = holder.take(rest, mode="clip")
        np.copyto(ids, g1, where=point < self.end1)
        np.copyto(ids, g2, where=point < self.end2)
        return ids

    def update(self, ids: np.ndarray) -> None:
        for k in range(2):
            hit = ids == self.guess[k]
            self.rate[k][self.level[k]] = self.hits[k] + ((hit * (SURE - 1) - self.hits[k]) >> LEARNING)
            self.follower[k][self.at[k]] = (ids << 3) + np.minimum(self.run[k] + 1, STREAK) * hit
        self.older, self.last = self.last, ids


def encode(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """One code for each row of ``ids``; ``counts`` has how often each id occurs."""
    blocks, length = ids.shape
    models = _Models(blocks, counts)
    low = np.zeros(blocks, np.uint64)
    span = np.full(blocks, 2 ** 64 - 1, np.uint64)
    words = np.zeros((blocks, length + 2), np.uint32)
    used = np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(ids.T, np.int64):
        start, width = models.interval(column)
        unit = span // models.all.view(np.uint64)
        moved = low + unit * start.view(np.uint64)
        over = np.flatnonzero(moved < low)
        place = used[over] - 1
        while len(over):  # carry into the words already written
            words[over, place] += np.uint32(1)
            more = words[over, place] == 0
            over, place = over[more], place[more] - 1
        low, span = moved, unit * width.view(np.uint64)
        full = np.flatnonzero(span >> WORD == 0)
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        span[full] <<= WORD
        models.update(column)
        models.predict()
    words[models.blocks, used] = low >> WORD
    words[models.blocks, used + 1] = low & np.uint64(0xFFFFFFFF)
    return [row[:n + 2].astype("<u4").tobytes() for row, n in zip(words, used, strict=True)]


def decode(codes: list[bytes], counts: np.ndarray, length: int = BLOCK_IDS) -> np.ndarray:
    """The rows that ``encode`` was given, each of ``length`` ids."""
    blocks = len(codes)
    models = _Models(blocks, counts)
    holder = np.repeat(np.arange(len(counts)), models.share)
    words = np.frombuffer(b"".join(codes) + bytes(4), "<u4").astype(np.uint64)
    sizes = np.array([len(c) // 4 for c in codes], np.int64)
    at = np.cumsum(sizes) - sizes
    value = (words[at] << WORD) | words[at + 1]
    at += 2
    span = np.full(blocks, 2 ** 64 - 1, np.uint64)
    ids = np.zeros((length, blocks), np.int64)
    for t in range(length):
        unit = span // models.all.view(np.uint64)
        ids[t] = column = models.find((value // unit).view(np.int64), holder)
        start, width = models.interval(column)
        value -= unit * start.view(np.uint64)
        span = unit * width.view(np.uint64)
        full = np.flatnonzero(span >> WORD == 0)
        value[full] = (value[full] << WORD) | words[np.minimum(at[full], len(words) - 1)]
        at[full] += 1
        span[full] <<= WORD
        models.update(column)
        models.predict()
    return np.ascontiguousarray(ids.T)
