"""Adaptive range coder for token ids, many blocks at a time.

The ids of a segment are cut into blocks.  Each block is coded on its own from
a fresh state, so any block can be read alone; all blocks advance together, one
id per step, with NumPy.  Three predictions are added up to one distribution
over all ids for each step:

* order 2: the id that last followed the two ids before, in this block;
* order 1: the id that last followed the id before;
* order 0: every id by its frequency in the segment.

The weights of the first two follow how often each has been right in this block
after the same two outcomes, hits or misses, as just now.
All arithmetic is on whole numbers, so every machine decodes alike.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

U = np.uint64
#: The range of a step is cut into 2 ** 8 shares of 2 ** ORDER0 parts.
ORDER0, SHARES = 20, 256
SLOTS = 4096
LEAST, WORD = U(1 << 32), U(32)


class Segment(NamedTuple):
    """Coded ids: how many, the block length, the packed frequencies, words and CRC-32 of each block, and the words."""

    n_tokens: int
    block: int
    frequencies: bytes
    sizes: bytes
    checksums: bytes
    words: bytes


class _Predictor:
    """What order 1 and 2 expect next in each block, and their shares; arrays of both hold order 1 in their first row."""

    def __init__(self, blocks: int):
        self.at = np.arange(2 * blocks).reshape(2, blocks) * SLOTS
        self.after = np.zeros(2 * blocks * SLOTS, np.int32)
        self.context, self.last = np.zeros((2, blocks), np.int64), np.zeros(blocks, np.int64)
        self.row = np.arange(2 * blocks).reshape(2, blocks) * 4
        self.right = np.full(2 * blocks * 4, 1 << 13, np.int64)  # out of 2 ** 16, by the last two outcomes
        self.past, self.weight = np.zeros((2, 2, blocks), np.int64)

    def expect(self) -> None:
        """Set the ids that order 1 and 2 expect, their weights as parts of the range, and what is left for order 0."""
        self.slot, self.odds = self.at + self.context, self.row + self.past
        self.guess, self.was_right = self.after.take(self.slot), self.right.take(self.odds)
        share_two = self.was_right[1] >> 8
        share_one = self.was_right[0] * (SHARES - 1 - share_two) >> 16
        self.rest = SHARES - share_two - share_one
        self.weight[0], self.weight[1] = share_one, share_two
        self.weight <<= ORDER0

    def place(self, ids: np.ndarray, start0: np.ndarray, size0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the range, in the order of the ids, from all three predictions."""
        below, own = (ids > self.guess) * self.weight, (ids == self.guess) * self.weight
        return start0.take(ids) * self.rest + below[0] + below[1], size0.take(ids) * self.rest + own[0] + own[1]

    def find(self, value: np.ndarray, start0: np.ndarray, size0: np.ndarray, id_at: np.ndarray) -> tuple[np.ndarray, ...]:
        """The id whose part of the range holds ``value``, with the start and size of that part."""
        other = self.guess[::-1]
        starts = start0.take(self.guess) * self.rest + (self.guess > other) * self.weight[::-1]
        sizes = size0.take(self.guess) * self.rest + self.weight
        sizes[0] += (self.guess[0] == self.guess[1]) * self.weight[1]
        past = value - starts
        after = past >= sizes
        below = after * self.weight
        below = below[0] + below[1]
        ids = id_at.take((value - below) // self.rest, mode="clip")
        start, size = start0.take(ids) * self.rest + below, size0.take(ids) * self.rest
        among = (past >= 0) > after
        for order in (1, 0):  # where both expect the same id, the part of order 1 is the whole one
            for found, guessed in ((ids, self.guess), (start, starts), (size, sizes)):
                np.copyto(found, guessed[order], where=among[order])
        return ids, start, size

    def learn(self, ids: np.ndarray) -> None:
        hit = ids == self.guess
        self.right[self.odds] = self.was_right + ((hit * 65_000 - self.was_right) >> 4)
        self.past = self.past << 1 & 2 | hit
        self.after[self.slot] = ids
        self.context[0], self.context[1] = ids, self.last * 7919 + ids * 31 >> 2
        self.context &= SLOTS - 1
        self.last = ids.astype(np.int64)


class _Range:
    """Lower end and width of each block's range; ``move`` shifts settled words out."""

    def __init__(self, blocks: int):
        self.low, self.width = np.zeros(blocks, U), np.full(blocks, (1 << 64) - 1, U)

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.low += part * start.astype(U)
        self.width = part * size.astype(U)

    def move(self, shift) -> None:
        """Call ``shift(blocks, words)`` for the ranges that are too narrow for a step, and widen them.

        A range that spans a word's boundary is cut there, so its upper word is settled.
        """
        due = np.flatnonzero(self.width < LEAST)
        if len(due):
            low = self.low[due]
            width = np.minimum(self.width[due], LEAST - (low & (LEAST - U(1))))
            shift(due, low >> WORD)
            self.low[due], self.width[due] = low << WORD, width << WORD


def _order0(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return frequencies, np.concatenate(([0], np.cumsum(frequencies)[:-1]))


def encode(ids: np.ndarray, block: int = 4096) -> Segment:
    """Code a non-empty array of ids."""
    counts = np.bincount(ids)
    seen = counts > 0
    frequencies = np.where(seen, 1 + counts * ((1 << ORDER0) - int(seen.sum())) // len(ids), 0)
    frequencies[counts.argmax()] += (1 << ORDER0) - frequencies.sum()
    size0, start0 = _order0(frequencies)
    blocks = -(-len(ids) // block)
    steps = np.ascontiguousarray(np.pad(ids.astype(np.int64), (0, blocks * block - len(ids)), mode="edge").reshape(blocks, block).T)
    words, used = np.zeros((blocks, block + 2), np.uint32), np.zeros(blocks, np.int64)

    def write(among, word):
        words[among, used[among]] = word
        used[among] += 1

    predictor, span = _Predictor(blocks), _Range(blocks)
    for x in steps:
        predictor.expect()
        span.narrow(span.width >> U(ORDER0 + 8), *predictor.place(x, start0, size0))
        span.move(write)
        predictor.learn(x)
    write(np.arange(blocks), span.low >> WORD)
    write(np.arange(blocks), span.low & (LEAST - U(1)))
    checksums = [zlib.crc32(ids[i : i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)]
    data = words[np.arange(words.shape[1]) < used[:, None]].astype("<u4").tobytes()
    return Segment(len(ids), block, zlib.compress(frequencies.astype("<u4").tobytes(), 1), used.astype("<u4").tobytes(), np.array(checksums, "<u4").tobytes(), data)


def decode(segment: Segment) -> np.ndarray:
    """The ids, as unsigned 32-bit numbers; raises ValueError if a block's checksum does not fit."""
    size0, start0 = _order0(np.frombuffer(zlib.decompress(segment.frequencies), "<u4").astype(np.int64))
    id_at = np.repeat(np.arange(len(size0), dtype=np.int32), size0)
    sizes = np.frombuffer(segment.sizes, "<u4").astype(np.int64)
    words = np.frombuffer(segment.words, "<u4").astype(U)
    blocks, at = len(sizes), np.cumsum(sizes) - sizes
    code = words[at] << WORD | words[at + 1]
    at += 2

    def read(among, _):
        code[among] = code[among] << WORD | words[np.minimum(at[among], len(words) - 1)]
        at[among] += 1

    predictor, span, steps = _Predictor(blocks), _Range(blocks), np.zeros((segment.block, blocks), "<u4")
    for place in range(segment.block):
        predictor.expect()
        part = span.width >> U(ORDER0 + 8)
        value = np.minimum((code - span.low) // part, U((SHARES << ORDER0) - 1)).astype(np.int64)
        x, start, size = predictor.find(value, start0, size0, id_at)
        span.narrow(part, start, size)
        span.move(read)
        predictor.learn(x)
        steps[place] = x
    ids = np.ascontiguousarray(steps.T).ravel()[: segment.n_tokens]
    for i, checksum in enumerate(np.frombuffer(segment.checksums, "<u4")):
        if zlib.crc32(ids[i * segment.block : (i + 1) * segment.block].tobytes()) != checksum:
            raise ValueError(f"block {i} is damaged")
    return ids
