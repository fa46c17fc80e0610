"""A minimal perfect hash over 64-bit keys, built and asked with array operations.

Level by level, every key that has a bit of the level to itself is settled
there; the rest go on to the next level.  A key's number is how many bits are
set before its own, so n keys get the numbers 0 to n - 1 in about four bits a
key.  A key outside the set gets some number or -1; callers compare a
fingerprint stored under the number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemark.llm.buffers import mixed

_WORD = np.uint64(63)


class PerfectHash(NamedTuple):
    """``bits`` of all levels in a row, set bits before each word, and each level's words."""

    bits: np.ndarray
    before: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        """``keys`` must be distinct."""
        levels, words = [], []
        while len(keys):
            size = max(1, -(-int(len(keys) * room) // 64))
            place = _place(keys, len(levels), size)
            alone = np.bincount(place.astype(np.int64), minlength=size * 64) == 1
            levels.append(size)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place.astype(np.int64)]]
        bits = np.concatenate(words) if words else np.empty(0, np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(bits, np.cumsum(counts) - counts, np.array(levels, np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        base = 0
        for level, size in enumerate(self.levels.tolist()):
            place = _place(keys[open_], level, size)
            word = base + (place >> np.uint64(6)).astype(np.int64)
            bit = np.uint64(1) << (place & _WORD)
            hit = (self.bits[word] & bit) != 0
            rank = self.before[word] + np.bitwise_count(self.bits[word] & (bit - np.uint64(1)))
            found[open_[hit]] = rank[hit]
            open_ = open_[~hit]
            base += size
        return found


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size * 64)
