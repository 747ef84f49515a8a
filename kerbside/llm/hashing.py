"""Hashes that numpy computes over whole arrays: words, word shingles, mixing."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from kerbside._shipping import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5

# Odd multipliers: the word at each place of a shingle counts differently.
PLACE = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)

WORD = re.compile(r"\w+")


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all 64 bits, one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``most`` words."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words: lower case, punctuation left out."""
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for every run of five words; a shorter text is one run, an empty text has none."""
    n = len(words)
    if n == 0:
        return words
    if n < SHINGLE_WORDS:
        return mixed((words * PLACE[:n]).sum(keepdims=True, dtype=np.uint64))
    runs = n - SHINGLE_WORDS + 1
    total = words[:runs] * PLACE[0]
    for i in range(1, SHINGLE_WORDS):
        total += words[i : i + runs] * PLACE[i]
    return mixed(total)
