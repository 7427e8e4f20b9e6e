"""Hashes of words and of windows of consecutive words, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers, one for each place in a window.
_STEP = 0x9E3779B97F4A7C15


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space, in UTF-8; ``lower`` affects A to Z only."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words, by its first word; none if there are fewer."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    factor = 1
    for place in range(size):
        factor = factor * _STEP % 2**64 | 1
        total += hashes[place : place + count] * np.uint64(factor)
    return total ^ (total >> np.uint64(29))
