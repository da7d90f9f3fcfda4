"""Word-aligned coding of integers: Simple-8b with lanes for vectorised coding.

A 64-bit word holds a 4-bit selector and 60 payload bits; the selector tells how
many integers of how many bits share the payload. Integers are coded in lanes of
LANE, each starting at a word of its own, whose numbers are kept beside the
words: lanes are coded and decoded side by side, and any lane can be read alone.
Integers of more than 60 bits are escapes: the payload is then an index into a
list of raw values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 256
# Integers per word, and bits of each, by selector; the last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = 14


@dataclass
class CodedWords:
    """Words of some integers, the first word of each lane, and the escaped values."""
    size: int
    words: np.ndarray
    lanes: np.ndarray
    escapes: np.ndarray


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    limits = np.array([1 << b for b in range(64)], np.uint64)
    return np.searchsorted(limits, values, side="right").astype(np.uint8)


def encode_words(values: np.ndarray) -> CodedWords:
    """Code unsigned integers below 2^64."""
    values = values.astype(np.uint64)
    n_lanes = -(-len(values) // LANE)
    wide = np.zeros((n_lanes, LANE + 60), np.uint64)
    flat = np.zeros(n_lanes * LANE, np.uint64)
    flat[:len(values)] = values
    wide[:, :LANE] = flat.reshape(n_lanes, LANE)
    need = _bit_lengths(wide)
    # Largest need among the next n integers, from overlapping windows of powers of two.
    spans = {1: need}
    for n in (2, 4, 8, 16, 32):
        half = spans[n // 2]
        spans[n] = np.maximum(half[:, :half.shape[1] - n // 2], half[:, n // 2:])
    choice = np.full((n_lanes, LANE), ESCAPE, np.uint8)
    for s in range(ESCAPE - 1, -1, -1):
        n = int(COUNTS[s])
        power = 1 << (n.bit_length() - 1)
        part = spans[power]
        choice[np.maximum(part[:, :LANE], part[:, n - power:n - power + LANE]) <= BITS[s]] = s
    lane, place = np.arange(n_lanes), np.zeros(n_lanes, np.int64)
    size = np.minimum(LANE, len(values) - lane * LANE)
    steps = []
    while len(lane):
        s = choice[lane, place]
        steps.append((lane, place, s))
        place = place + COUNTS[s]
        going = place < size[lane]
        lane, place = lane[going], place[going]
    if not steps:
        return CodedWords(0, np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64))
    lane, place, select = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(lane, kind="stable")
    lane, place, select = lane[order], place[order], select[order]
    words = select.astype(np.uint64) << np.uint64(60)
    for s in np.unique(select):
        at = np.flatnonzero(select == s)
        if s == ESCAPE:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[at] |= wide[lane[at], place[at] + k] << np.uint64(k * BITS[s])
    escaped = select == ESCAPE
    return CodedWords(len(values), words, np.searchsorted(lane, np.arange(n_lanes)).astype(np.uint32),
                 wide[lane[escaped], place[escaped]])


def decode_words(coded: CodedWords) -> np.ndarray:
    """The integers that were coded."""
    words, lanes = coded.words, coded.lanes.astype(np.int64)
    out = np.zeros(len(lanes) * LANE + 60, np.uint64)
    select = (words >> np.uint64(60)).astype(np.int64)
    taken = np.concatenate([[0], np.cumsum(COUNTS[select])])
    lane = np.repeat(np.arange(len(lanes)), np.diff(np.append(lanes, len(words))))
    place = taken[:-1] - taken[lanes][lane]
    for s in np.unique(select):
        at = np.flatnonzero(select == s)
        payload = words[at] & np.uint64((1 << 60) - 1)
        if s == ESCAPE:
            out[lane[at] * LANE + place[at]] = coded.escapes[payload.astype(np.int64)]
            continue
        for k in range(COUNTS[s]):
            inside = place[at] + k < LANE  # a lane's last word may hold fewer integers
            value = (payload >> np.uint64(k * BITS[s])) & np.uint64((1 << int(BITS[s])) - 1)
            out[(lane[at] * LANE + place[at] + k)[inside]] = value[inside]
    return out[:coded.size]
