"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word -> 64-bit hash, remembered for the words of up to 64 bytes seen lately."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= 400_000:
                self.clear()
            self[word] = value
        return value


class Shingler:
    """Turns text into the set of its distinct runs of ``width`` words.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in
    lower case.  A text with fewer words gives its whole sequence as one shingle; a
    text without words (or a null) gives the empty set.
    """

    def __init__(self, width: int):
        self.width = width
        self._hashes = WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = text.translate(_LOWER).split() if text else []
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for at in range(width):
            total = (total ^ hashes[at:at + count]) * _MIX
            total ^= total >> np.uint64(29)
        return np.unique(total)
