"""Looks up many integer keys at once."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Open-addressing hash table over int64 keys (not -1) with int32 values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.missing = np.int32(missing)
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, missing, np.int32)
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]  # of those that want one slot, one gets it
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], self._next(at[~placed])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & ((1 << self.bits) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, ``missing`` where it isn't in the table."""
        at = self._slot(keys)
        there = self.keys[at]
        out = np.where(there == keys, self.values[at], self.missing)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        at = at[open_]
        while len(open_):
            at = self._next(at)
            there = self.keys[at]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            going = ~hit & (there != -1)
            open_, at = open_[going], at[going]
        return out
