"""A hash table held in NumPy arrays, read and filled many keys at a time."""

from __future__ import annotations

import numpy as np

from serieswatch.llm.hashing import U64


class HashTable:
    """Maps non-zero 64-bit hashes to rows of the caller's arrays.

    Holds up to ``room`` keys in twice that many slots or more; a key sits in
    the first free slot after its own.
    """

    def __init__(self, room: int):
        self.bits = max(4, int(2 * room - 1).bit_length())
        self.room = room
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, U64)
        self.rows = np.zeros(1 << self.bits, np.int32)
        self.size = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> U64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        slot = self._home(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.rows[slot], -1)
        left = np.flatnonzero((there != keys) & (there != 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & (1 << self.bits) - 1
            there, wanted = self.keys[slot], keys[left]
            hit = there == wanted
            out[left[hit]] = self.rows[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], slot[on]
        return out

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Give each new, distinct key the next row number."""
        rows = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        left, slot = np.arange(len(keys)), self._home(keys)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.rows[slot[placed]] = rows[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & (1 << self.bits) - 1
        return rows
