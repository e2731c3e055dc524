"""Word-shingle sets of texts as 64-bit hashes, for use inside Spark tasks.

A text is lower-cased (A-Z only) and cut into words at ASCII white space.  Its
set holds one hash per distinct run of five words; a text with one to four
words has its whole word sequence as the only shingle, and a text without
words, or NULL, has the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Odd multipliers that make the hash of a run depend on the order of its words.
POSITION_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                             0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
WORD_CACHE_LIMIT = 1_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, computed once per task and dropped when the cache is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes (uint64) of a UTF-8 text."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(len(words), SHINGLE_WORDS)
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total += values[i:i + count] * POSITION_FACTORS[i]
    return np.unique(mix(total))
