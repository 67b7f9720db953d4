"""Word and character n-gram features shared by the trained text classifiers.

A word is a run of characters without white space.  Work that depends on a
word's spelling is done once per distinct word of a block of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

#: Words that are looked at together. Blocks bound the memory of a task, whatever the length of its texts.
BLOCK_WORDS = 200_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(1_000_003)


class Vocabulary(dict):
    """Numbers distinct words as they come and keeps a row of values for each.

    ``describe`` makes the rows of new words.  Once there are more than ``most``
    words, the next block starts an empty vocabulary, which bounds the memory.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], most: int = 400_000) -> None:
        super().__init__()
        self.describe, self.most = describe, most
        self.fresh: list[str] = []
        self.rows = describe([])

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number

    def number(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Each text as an array of row numbers of its words."""
        if len(self) > self.most:
            self.clear()
            self.rows = self.rows[:0]
        found = []
        for text in texts:
            words = (text or "").split()
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.fresh:
            self.rows = np.concatenate([self.rows, self.describe(self.fresh)])
            self.fresh = []
        return found


class Features(NamedTuple):
    """Hashed features of distinct words: ``word[i]`` has the feature ``bucket[i]``."""

    bucket: np.ndarray
    word: np.ndarray


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about BLOCK_WORDS words; a longer text is a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        more = len(text or "") // 6
        if i > start and size + more > BLOCK_WORDS:
            yield start, i
            start, size = i, 0
        size += more
    if start < len(texts):
        yield start, len(texts)


def subwords(words: Sequence[str], sizes: Sequence[int], bits: int) -> Features:
    """Buckets of the character n-grams of each word, a blank on either side of it included."""
    if not words:
        return Features(*np.zeros((2, 0), np.int64))
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    after = np.repeat(np.cumsum(lengths + 1) + 1, lengths + 1)
    place = np.arange(len(owner))
    buckets, owners, rolling = [], [], codes
    for n in range(2, max(sizes) + 1):
        rolling = rolling[:-1] * _STEP + codes[n - 1 :]
        if n in sizes:
            whole = np.flatnonzero(place + n <= after)
            buckets.append(((rolling[whole] + np.uint64(n)) * _SPREAD) >> np.uint64(64 - bits))
            owners.append(owner[whole])
    return Features(np.concatenate(buckets).astype(np.int64), np.concatenate(owners))


def whole_words(words: Sequence[str], bits: int) -> np.ndarray:
    """The bucket of each whole word."""
    hashes = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    return ((hashes * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


def sums_by_word(features: Features, table: np.ndarray, words: int) -> np.ndarray:
    """For each word, the sum of the table rows of its features."""
    rows = table[features.bucket]
    return np.stack([np.bincount(features.word, rows[:, k], words) for k in range(table.shape[1])], 1)
