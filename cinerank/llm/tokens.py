"""Token ids of whole texts, encoded word by word with a per-task cache.

Sub-word tokenizers never merge across the gap between two words, so the ids of
a text are the ids of its units joined. A unit is a word or, where a word is a
run of Latin letters with ASCII punctuation behind it, each of these two. Units
are found and compared as hashes with NumPy; each distinct one is encoded once.

Latin letters and punctuation go straight to the vocabulary's BPE model.
Anything else, and any text with unusual white space, takes the tokenizer's full
path. Both give the ids that encoding the whole text gives.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd

from cinerank.llm.words import NON_SPACE, byte_codes, find_runs, hash_ranges, mix, text_bytes

# Distinct units kept per task; the cache starts afresh beyond it, results stay the same.
CACHE_UNITS = 600_000

_OTHER, _LETTER, _PUNCTUATION = 0, 1, 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _classes(data: np.ndarray) -> np.ndarray:
    """Per byte: part of a letter of ASCII or U+00C0 to U+00FF, ASCII punctuation but the apostrophe, or other."""
    table = np.zeros(256, np.uint8)
    for b in range(33, 127):
        table[b] = _LETTER if chr(b).isalpha() else _PUNCTUATION if not chr(b).isdigit() and b != 39 else _OTHER
    out = table[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs for times and division
    out[lead] = out[lead + 1] = _LETTER
    return out


class UnitEncoder:
    """Encodes texts with the vocabulary in ``definition`` (a tokenizers JSON text).

    ``keeps_space``: the vocabulary codes a space with the word after it and a
    newline on its own. Otherwise white space is dropped and letters are lower-cased.
    """

    def __init__(self, definition: str, keeps_space: bool, cache_units: int = CACHE_UNITS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Texts that hold the name of a special token take the full path, in any letter case.
        self.names = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bpe = self.tokenizer.model
        self.letters = _byte_letters()
        self.keeps_space = keeps_space
        self.cache_units = cache_units
        self.newline = self.whole("\n")
        self._reset()

    def whole(self, text: str) -> list[int]:
        """Ids of a text by the tokenizer's own full path."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _reset(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 18, np.int64)
        self.unusual = np.zeros(1 << 18, bool)

    def _plain(self, text: str) -> list[int]:
        if not self.keeps_space:
            text = text.lower()
        return [t.id for t in self.bpe.tokenize(text.encode().decode("latin-1").translate(self.letters))]

    def _add(self, keys: list[int], texts: list[str], plain: list[bool], lead: list[int]) -> None:
        coded = []
        for text, simple, before in zip(texts, plain, lead):
            text = " " + text if before == 1 else text
            ids = self._plain(text) if simple else self.whole(text)
            coded.append(self.newline + ids if before == 2 else ids)
        known = len(self.index)
        while known + len(keys) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
            self.unusual = np.concatenate([self.unusual, np.zeros_like(self.unusual)])
        ends = self.bounds[known] + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.bounds[known]:ends[-1]] = list(chain.from_iterable(coded))
        self.bounds[known + 1:known + 1 + len(keys)] = ends
        # Other scripts' white space at a unit's edge could join up with the gap beside it.
        self.unusual[known:known + len(keys)] = [t[0].isspace() or t[-1].isspace() for t in texts]
        self.index.update(zip(keys, range(known, known + len(keys))))

    def _units(self, data: np.ndarray, offsets: np.ndarray):
        """Begin, end, plainness and white space before each unit, and the texts with unusual white space."""
        begin, end = find_runs(data, offsets, NON_SPACE)
        kind = _classes(data)
        letters = np.concatenate([[0], np.cumsum(kind == _LETTER)])
        other = np.concatenate([[0], np.cumsum(kind == _OTHER)])
        cut = begin + letters[end] - letters[begin]
        plain = (cut > begin) & (letters[cut] - letters[begin] == cut - begin) & (other[end] == other[begin])
        lead = np.zeros(len(begin), np.int64)
        odd = np.zeros(len(offsets) - 1, bool)
        if self.keeps_space:
            row = np.searchsorted(offsets, begin, side="right") - 1
            before = np.maximum(np.where(np.r_[-1, row[:-1]] == row, np.r_[0, end[:-1]], offsets[row]), 0)
            gap = begin - before
            last = data[np.maximum(begin - 1, 0)]
            lead = np.where(gap == 0, 0, np.where(last == 32, 1, 2))
            odd[row[(gap > 1) | ((gap == 1) & (last != 32) & (last != 10))]] = True
            final = np.full(len(odd), -1)
            final[row] = end  # words ascend, so each text keeps its last one
            odd |= np.where(final < 0, offsets[1:] > offsets[:-1], final != offsets[1:])
        split = plain & (cut < end)
        copies = 1 + split
        at = np.cumsum(copies) - copies
        tail = at[split] + 1
        b, e, p, w = (np.repeat(x, copies) for x in (begin, end, plain, lead))
        e[at[split]] = cut[split]
        b[tail], w[tail] = cut[split], 0
        return b, e, p, w, odd

    def _with_special_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """The texts that hold the name of a special token."""
        raw, found = data.tobytes().lower(), []
        for name in self.names:
            at = raw.find(name)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                found.append(text)
                at = raw.find(name, int(offsets[text + 1]))
        return found

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column joined, and the n + 1 offsets of the texts' ids."""
        if len(self.index) > self.cache_units:
            self._reset()
        data, offsets = text_bytes(column)
        b, e, plain, lead, odd = self._units(data, offsets)
        keys = mix(hash_ranges(data, b, e, byte_codes(fold_case=False)) + lead.astype(np.uint64))
        code, distinct = pd.factorize(keys)
        distinct = distinct.tolist()
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        new = [i for i, k in enumerate(distinct) if k not in self.index]
        if new:
            raw, at = data.tobytes(), first[new]
            texts = [raw[x:y].decode() for x, y in zip(b[at].tolist(), e[at].tolist())]
            self._add([distinct[i] for i in new], texts, plain[at].tolist(), lead[at].tolist())
        where = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[code]
        begin = self.bounds[where]
        size = self.bounds[where + 1] - begin
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        first_unit = np.searchsorted(b, offsets)
        out = ends[first_unit]
        if self.keeps_space:
            odd[np.searchsorted(first_unit, np.flatnonzero(self.unusual[where]), side="right") - 1] = True
        odd[self._with_special_tokens(data, offsets)] = True
        if not odd.any():
            return ids, out
        parts = [ids[out[i]:out[i + 1]] for i in range(len(odd))]
        for i in np.flatnonzero(odd):
            parts[i] = np.array(self.whole(data[offsets[i]:offsets[i + 1]].tobytes().decode()), np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
