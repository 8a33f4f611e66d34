"""A minimal perfect hash over 64-bit hashes with a count for each.

Keys are placed level by level: a key that is alone in its slot of a level's
bit array stays there, the others go on to the next level.  A key's index is
the number of set bits before its own, so the fingerprint and count arrays have
no gaps.  48-bit fingerprints tell other keys apart.
"""

from __future__ import annotations

import numpy as np

from gridmart.llm.texts import mix

_U64 = np.uint64


class HashCounts:
    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys``: distinct 64-bit hashes."""
        self.levels: list[tuple[int, int]] = []  # first slot, slots
        slots, waiting = [], keys
        while len(waiting):
            size = 64 * (len(waiting) // 40 + 1)
            at = self._slot(waiting, len(slots), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((sum(map(len, slots)), size))
            slots.append(alone)
            waiting = waiting[~alone[at]]
        bits = np.concatenate(slots) if slots else np.zeros(64, bool)
        self.bits = np.packbits(bits, bitorder="little").view(_U64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)[:-1]])
        self.prints = np.zeros((len(keys), 3), np.uint16)
        self.counts = np.zeros(len(keys), np.int64)
        index = self._index(keys)
        self.prints[index] = self._print(keys)
        self.counts[index] = counts

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + _U64(level)) % _U64(size)).astype(np.int64)

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(keys).view(np.uint16).reshape(-1, 4)[:, :3]

    def _index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for one that no level holds."""
        index, waiting = np.full(len(keys), -1), np.arange(len(keys))
        for level, (first, size) in enumerate(self.levels):
            at = first + self._slot(keys[waiting], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(_U64)
            here = (word >> bit) & _U64(1) == 1
            below = np.bitwise_count(word & ((_U64(1) << bit) - _U64(1)))
            index[waiting[here]] = (self.before[at >> 6] + below)[here]
            waiting = waiting[~here]
            if not len(waiting):
                break
        return index

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys that aren't in the index."""
        if not len(self.counts) or not len(keys):
            return np.zeros(len(keys), np.int64)
        index = self._index(keys)
        known = (index >= 0) & (self.prints[index] == self._print(keys)).all(axis=1)
        return np.where(known, self.counts[index], 0)
