"""Minimal perfect hashing of 64-bit keys: n distinct keys get the numbers 0 to n - 1.

Keys try one bit table after another. Those that meet no other key in a table are placed
there; the rest go on to the next, smaller one. A key's number is the count of set bits
before its own. The tables take about four bits a key, and as many for the counts.
"""

from __future__ import annotations

import numpy as np

from textclf.llm.words import mix


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    salt = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    return (mix(keys.astype(np.uint64) + salt) % np.uint64(bits)).astype(np.int64)


class PerfectHash:
    """Numbers for a set of distinct keys."""

    def __init__(self, keys: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []  # bits as words, set bits before each word
        placed = 0
        while len(keys):
            bits = 64 * (len(keys) // 32 + 1)
            place = _places(keys, len(self.tables), bits)
            alone = np.bincount(place, minlength=bits) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) + placed
            self.tables.append((words, np.concatenate([[placed], before[:-1]])))
            placed = int(before[-1])
            keys = keys[~alone[place]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key outside the set gets -1 or the number of another one,
        so callers compare with the key that they keep under that number."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(self.tables):
            place = _places(keys[left], level, 64 * len(words))
            at, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (words[at] >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(words[at] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (before[at] + lower)[hit]
            left = left[~hit]
        return found
