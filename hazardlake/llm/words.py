"""Words of whole texts, their hashes, and hashes of word windows.

Texts are handled as UTF-8 bytes. Words are separated by space, tab, line
feed, vertical tab, form feed and carriage return, and by nothing else.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit constants with well-spread bits, used as polynomial base and mixer.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


class WordHashes(dict):
    """Word -> 64-bit hash, computed once per word; starts over beyond ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``values``."""
    values = (values ^ (values >> HALF)) * MIXER
    return values ^ (values >> HALF)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of ``size`` consecutive words, by its start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[k:k + count]
    return mixed(total)
