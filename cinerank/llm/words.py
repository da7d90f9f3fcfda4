"""Vectorised word splitting and hashing over UTF-8 text columns.

Texts arrive as Arrow string columns; everything here works on the column's
byte buffer with NumPy, never on one Python string at a time. Words are runs
of bytes of a :class:`WordClass`, with A-Z folded to a-z. Each word becomes a
64-bit hash, so later steps compare, count and join integers.

Null texts count as empty. A word never spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds the
# working arrays of a task whatever the batch size (one text is never cut).
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mask(excluded) -> np.ndarray:
    keep = np.ones(256, dtype=bool)
    keep[list(excluded)] = False
    return keep


# Runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
NON_SPACE = _mask([0x20, *range(0x09, 0x0E)])
# Runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _mask([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers (xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(base & ((1 << 64) - 1)))
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def row_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding about ``limit`` text bytes each: from 1 to SLICE_ROWS rows."""
    n = batch.num_rows
    if n == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // limit
    cuts = np.union1d(np.flatnonzero(np.diff(block)) + 1, np.r_[np.arange(0, n, SLICE_ROWS), n])
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(lo, hi - lo)


def hash_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range [begin, end); ranges ascend and do not overlap.

    ``codes`` gives each byte's value, so bytes with equal codes count as equal.
    """
    out = np.empty(len(begin), np.uint64)
    lo = 0
    while lo < len(out):
        base = begin[lo]
        hi = max(lo + 1, int(np.searchsorted(end, base + _CHUNK, side="right")))
        size = int(end[hi - 1] - base)
        powers, inverse = _cached_powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * powers[:size], out=sums[1:])
        b, e = begin[lo:hi] - base, end[lo:hi] - base
        out[lo:hi] = mix((sums[e] - sums[b]) * inverse[b] + (e - b).astype(np.uint64))
        lo = hi
    return out


_CHUNK = 1 << 15
_POWERS: list = []


def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, _CHUNK + 64)
        _POWERS[:] = [_powers(_BASE, size), _powers(_INVERSE, size)]
    return _POWERS[0], _POWERS[1]


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold_case`` A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of the ``n`` bytes from each place on, as long as they fit."""
    codes = byte_codes(fold_case=False)
    out = np.empty(max(0, len(data) - n + 1), np.uint64)
    chunk = max(_CHUNK, 4 * n)
    powers, inverse = _cached_powers(chunk + n)
    for lo in range(0, len(out), chunk):
        part = data[lo:lo + chunk + n - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[:len(part)], out=sums[1:])
        k = len(part) - n + 1
        out[lo:lo + k] = mix((sums[n:] - sums[:k]) * inverse[:k])
    return out


def find_runs(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of kept bytes; a run ends where its text ends."""
    inside = keep[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of some texts: ``hashes`` in order, and ``starts`` of each text's words.

    ``begin`` and ``end`` are byte positions in the joined texts, ``row`` the
    number of the text a word belongs to, ``counts`` each text's number of words.
    """

    def __init__(self, column, keep: np.ndarray = NON_SPACE):
        self.data, self.offsets = text_bytes(column)
        self.begin, self.end = find_runs(self.data, self.offsets, keep)
        self.starts = np.searchsorted(self.begin, self.offsets)
        self.hashes = hash_ranges(self.data, self.begin, self.end, byte_codes())
        self.counts = np.diff(self.starts)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)
