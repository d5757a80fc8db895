"""A minimal perfect hash: every key of a fixed set gets its own index from 0, without gaps."""

from __future__ import annotations

import numpy as np

from recordweave.llm.rolling import mixed

_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Maps each distinct 64-bit key to its own array index.

    Keys that land alone in a level's slots stay there; the others move on to the
    next, smaller level. Only one bit per slot and a few counts are kept, not the
    keys. A key outside the set gets some index or -1, so callers compare a
    fingerprint stored at the index.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = 64 * (len(keys) // 48 + 1)
            slots = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = placed + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before))
            placed += int(alone.sum())
            keys = keys[~alone[slots]]
        self.size = placed

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * _STEP % 2**64)
        return (mixed(keys ^ salt) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, size)
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[slots >> 6] + np.bitwise_count(below))[here]
            left = left[~here]
        return found
