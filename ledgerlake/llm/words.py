"""Words and word shingles as 64-bit hashes, shared by the text operators."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x100000001B3)


class WordHashes(dict):
    """64-bit hash of every word looked up, remembered until `limit` words are held."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others (splitmix64)."""
    values = values + _STEP
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words in order; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for offset in range(size):
        runs = runs * _BASE + hashes[offset : len(hashes) - size + 1 + offset]
    return mix(runs)


def numbered(values: np.ndarray) -> np.ndarray:
    """A multiset as a set: the n-th copy of a value becomes a value of its own."""
    ordered = np.sort(values)
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    starts = np.flatnonzero(first)
    copy = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    return np.sort(np.where(copy > 0, mix(ordered + copy.astype(np.uint64)), ordered))


def overlap(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets in `numbered` form; two empty ones are equal."""
    if not len(left) and not len(right):
        return 1.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared / (len(left) + len(right) - shared)
