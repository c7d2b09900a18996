"""Minimal perfect hashing of a set of integers, in numpy.

Level by level, keys that fall alone into a slot are done, the others go on to
the next, smaller level.  A key's number is the count of taken slots before its
own, so ``n`` keys get the numbers 0 to ``n`` - 1 at a few bits a key.
"""

from __future__ import annotations

import numpy as np

from tavern.llm.wordhash import mix

SLOTS_PER_KEY = 2


class PerfectHash:
    def __init__(self, keys: np.ndarray) -> None:
        """``keys`` are distinct and not negative."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys.astype(np.uint64), 0
        while len(left):
            size = -(-len(left) * SLOTS_PER_KEY // 64) * 64
            slot = self.slots(left, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = taken + np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((words, np.concatenate([[taken], before[:-1]])))
            left, taken = left[~alone[slot]], int(before[-1])
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self.numbers(keys)] = keys

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) << 40)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number.  One that was never added gets any number."""
        found, at, left = np.zeros(len(keys), np.int64), np.arange(len(keys)), keys.astype(np.uint64)
        for level, (words, before) in enumerate(self.levels):
            slot = self.slots(left, level, len(words) * 64)
            word, bit = words[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[at[here]] = (before[slot >> 6] + np.bitwise_count(lower))[here]
            at, left = at[~here], left[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 for one that was never added."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        found = self.numbers(keys)
        return np.where(self.keys[found] == keys, found, -1)
