"""Plain, slow versions of the text operators to compare with, and small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def benchmark_hits(docs, items, n=13):
    """(doc_id, words, hit words, sorted matching items) of each document."""
    windows: dict = {}
    for name, text in items:
        words = LETTERS.findall(fold(text))
        for k in range(max(1, len(words) - n + 1)) if words else []:
            windows.setdefault(tuple(words[k:k + n]), set()).add(str(name))
    out = []
    for doc_id, text in docs:
        words, hit, found = LETTERS.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out)


def near_duplicates(docs, n, percent):
    """(doc_id, shingles, least doc_id reachable) of each document."""
    sets = []
    for _, text in docs:
        words = WORD.findall(fold(text))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least: dict = {}
    for (doc_id, _), r in zip(docs, root):
        least[r] = min(least.get(r, doc_id), doc_id)
    return sorted((doc_id, len(s), least[r]) for (doc_id, _), s, r in zip(docs, sets, root))


def without_repeats(docs, length):
    """(doc_id, bytes, removed bytes, what is kept) of each document."""
    raw = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    seen = Counter(b[i:i + length] for _, b in raw for i in range(len(b) - length + 1))
    out = []
    for doc_id, b in raw:
        gone = {k for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1 for k in range(i, i + length)}
        out.append((doc_id, len(b), len(gone), bytes(x for i, x in enumerate(b) if i not in gone)))
    return sorted(out)


def copied_texts(seed: int, groups: int, copies: int):
    """Made-up documents in groups of copies with some words changed, and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    docs = []
    for _ in range(groups):
        base = [pick.choice(words) for _ in range(pick.choice([3, 8, 25, 60, 200]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randrange(4)):
                text[pick.randrange(len(text))] = pick.choice(words)
            docs.append((len(docs), " ".join(text)))
    return docs + [(9000, None), (9001, ""), (9002, " \n"), (9003, "a"), (9004, "A "), (9005, "a b"), (9005, "a b")]
