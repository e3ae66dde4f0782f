"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from marquee.llm.word_table import WordTable

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd 64-bit constants


class WordHashes(WordTable):
    """Hashes of words, each computed once per worker while there is room for it."""

    def __init__(self, normal=None):
        super().__init__(lambda word: xxhash.xxh3_64_intdigest(normal(word) if normal else word), 48 << 20)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = WordHashes()


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in text order; shorter texts give one for the whole sequence."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    out = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:n - size + 1 + k]) * MIX[k % 3]
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of a whole text, sorted.

    Words are what ASCII white space separates, with A-Z lower-cased; a text
    without words, or null, has an empty set.
    """
    return np.unique(windows(WORDS.of((text or "").encode().lower().split()), size))
