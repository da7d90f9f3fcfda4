"""Which places of a text start a string that occurs elsewhere, by suffix intervals.

The suffixes are sorted and the Burrows-Wheeler transform taken. Intervals of
suffixes that share a prefix are then extended backwards by one symbol at a time,
breadth first: an interval's end tells the common prefix of two neighbouring
suffixes, found in increasing order. The search stops at the wanted length;
neighbours without a value by then share at least that much.
"""

from __future__ import annotations

import numpy as np

_FIRST = 7  # symbols of nine bits that one 64-bit key holds


def _ranks(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    ordered = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
    return order, rank


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` from ``by`` places on, one more each, and zeros behind the end."""
    out = np.zeros(len(values), np.int64)
    out[:max(0, len(values) - by)] = values[by:] + 1
    return out


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``symbols`` (0 to 256), whether its ``length`` symbols also start elsewhere.

    ``length`` is at least 7. Strings that reach over the end never count.
    """
    size = len(symbols)
    if size <= length:
        return np.zeros(size, bool)
    n = size + 1  # with an end mark, which sorts before all symbols
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(_FIRST + 1, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(_FIRST):
        key = (key << 9) | text[k:k + n]
    order, rank = _ranks(key)
    first, depth = rank[order], _FIRST
    while depth < length and rank[order[-1]] < n - 1:
        order, rank = _ranks(rank * (n + 1) + _shifted(rank, depth))
        depth *= 2
    front = text[order]
    transform = np.where(order > 0, text[order - 1], 0)
    # Equal symbols keep their order from the transform to the sorted suffixes, so the
    # place of the suffix one symbol longer follows from counting symbols.
    longer_at = np.empty(n, np.int64)
    longer_at[np.argsort(transform, kind="stable")] = np.arange(n)

    # Start from the intervals of all strings of seven symbols.
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    edge = np.flatnonzero(np.r_[True, first[1:] != first[:-1], True])
    low, high = edge[:-1], edge[1:] - 1
    known[edge] = True
    owner = np.full(n + 2, -1, np.int64)
    seen = 0
    for _ in range(_FIRST, length):
        if not len(low):
            break
        width = high - low + 1
        number = np.repeat(np.arange(seen, seen + len(low)), width)
        seen += len(low)
        row = np.repeat(low - (np.cumsum(width) - width), width) + np.arange(len(number))
        inside = transform[row] > 0
        row, number = row[inside], number[inside]
        longer = longer_at[row]
        owner[longer] = number
        last = (owner[longer + 1] != number) | (front[np.minimum(longer + 1, n - 1)] != front[longer])
        begin = (owner[longer - 1] != number) | (front[longer - 1] != front[longer])
        low, high = np.sort(longer[begin]), np.sort(longer[last])
        fresh = ~known[high + 1]
        low, high = low[fresh], high[fresh]
        known[high + 1] = True
    same = np.flatnonzero(~known[:n])
    out = np.zeros(n, bool)
    out[order[same]] = True
    out[order[same - 1]] = True
    return out[:size]
