"""Finding many word sequences at once by block shifts and suffix buckets.

The Wu-Manber scheme over word hashes: a shift table tells, from the last two
words under a cursor, how far the cursor may jump without passing a pattern's
end. Where it may not jump, a bucket keyed by the pattern's last and first two
words names the patterns that could end here, and comparing all words confirms
them. Long texts are walked by many cursors side by side.
"""

from __future__ import annotations

import numpy as np

from cinerank.llm.words import combine

STRETCH = 2048  # words per cursor
_TABLE_BITS = 18


class PhraseSearcher:
    """Searches for distinct patterns of equal ``length``, given as begins within ``words``."""

    def __init__(self, words: np.ndarray, begins: np.ndarray, length: int):
        self.length, self.block = length, min(2, length)
        rows = np.stack([words[begins + k] for k in range(length)], axis=1)
        self.patterns, self.which = np.unique(rows, axis=0, return_inverse=True)
        self.which = self.which.reshape(-1)
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(self._blocks(self.patterns, end)), length - 1 - end)
        key = self._key(self._blocks(self.patterns, length - 1), self._blocks(self.patterns, self.block - 1))
        order = np.argsort(key, kind="stable")
        self.bucket, self.in_bucket = key[order], order

    def _blocks(self, rows: np.ndarray, end: int) -> np.ndarray:
        return combine(rows[:, end - 1], rows[:, end]) if self.block == 2 else rows[:, end]

    def _key(self, last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return combine(last, first)

    def _slot(self, block: np.ndarray) -> np.ndarray:
        return (block >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begins of all occurrences in ``text`` and the number of the pattern at each."""
        n, length = len(text), self.length
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        block = text if self.block == 1 else np.concatenate([text[:1], combine(text[:-1], text[1:])])
        shifts = self.shift[self._slot(block)]
        cursor = np.arange(length - 1, n, STRETCH)
        stop = np.minimum(cursor + STRETCH, n)
        stops_at = []
        while len(cursor):
            jump = shifts[cursor]
            stops_at.append(cursor[jump == 0])
            cursor = cursor + np.maximum(jump, 1)
            going = cursor < stop
            cursor, stop = cursor[going], stop[going]
        end = np.concatenate(stops_at)
        begin = end - length + 1
        key = self._key(block[end], block[begin + self.block - 1])
        low = np.searchsorted(self.bucket, key, side="left")
        size = np.searchsorted(self.bucket, key, side="right") - low
        begin = np.repeat(begin, size)
        place = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(len(begin))
        pattern = self.in_bucket[place]
        same = np.ones(len(begin), bool)
        for k in range(length):
            same &= text[begin + k] == self.patterns[pattern, k]
        return begin[same], pattern[same]
