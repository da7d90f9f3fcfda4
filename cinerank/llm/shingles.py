"""Sets of word shingles, and their min-hash signatures, for whole texts."""

from __future__ import annotations

import math

import numpy as np

from cinerank.llm.words import NON_SPACE, Words, combine, mix

HASH_BITS = 48  # of a shingle's hash; the other 16 hold the text's number while sorting


def word_shingles(column, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: sorted hashes and the offsets of the texts' sets.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    words = Words(column, NON_SPACE)
    h, row = words.hashes, words.row
    rows, hashes = [], []
    window = h
    for length in range(1, n + 1):
        if length > 1:
            window = combine(window[:-1], h[length - 1:])
        if length < n:
            text = np.flatnonzero(words.counts == length)
            rows.append(text)
            hashes.append(window[words.starts[text]])
        elif len(window):
            whole = row[:len(window)] == row[length - 1:]
            rows.append(row[:len(window)][whole])
            hashes.append(window[whole])
    shift = np.uint64(HASH_BITS)
    keys = (np.concatenate(rows).astype(np.uint64) << shift) | (mix(np.concatenate(hashes)) >> (np.uint64(64) - shift))
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    offsets = np.searchsorted(keys, np.arange(len(words.counts), dtype=np.uint64) << shift)
    return keys & np.uint64((1 << HASH_BITS) - 1), np.append(offsets, len(keys))


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set; equal sets have equal hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def bands_needed(threshold: float, rows: int, miss_rate: float) -> int:
    """Bands of ``rows`` min-hashes with which two sets at the threshold share none at ``miss_rate``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-threshold ** rows))


def min_hash_bands(hashes: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes, one row of ``bands`` for each non-empty set."""
    values = (hashes >> np.uint64(HASH_BITS - 32)).astype(np.uint32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        joined = np.full(len(starts), np.uint64(band + 1))
        for k in range(band * rows, (band + 1) * rows):
            a, b = seeds[2 * k].astype(np.uint32) | np.uint32(1), seeds[2 * k + 1].astype(np.uint32)
            scrambled = values * a
            scrambled ^= scrambled >> np.uint32(15)
            scrambled *= b | np.uint32(1)
            joined = combine(joined, np.minimum.reduceat(scrambled, starts).astype(np.uint64)) if len(starts) else joined
        out[:, band] = joined
    return out
