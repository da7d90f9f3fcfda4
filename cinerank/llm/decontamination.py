"""Marking documents that hold passages of benchmark items.

A window is ``n`` consecutive words of an item; an item with fewer words is one
window. A document's words inside any occurrence of a window are hit. Matching
is on words with A-Z folded, so punctuation and white space do not matter.

The benchmark is held in blocks of bounded size, and documents pass each block
in turn; nothing is shuffled, and documents are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.phrase_search import PhraseSearcher
from cinerank.llm.words import ALPHANUMERIC, Words, row_slices
from cinerank.llm.workers import text_column

WINDOW_WORDS = 13
# Benchmark text sent to the tasks at once; more is handled in further passes.
BLOCK_BYTES = 4 << 20

_FOUND = "n_words bigint, hits array<struct<begin:bigint,end:bigint>>, items array<string>"


class BenchmarkBlock:
    """Searchers for the windows of some benchmark items, by window length."""

    def __init__(self, names: list[str], texts: list[str], n: int):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        distinct = {name: k for k, name in enumerate(dict.fromkeys(names))}
        self.names = np.array(list(distinct), dtype=object)
        self.name = np.array([distinct[name] for name in names], np.int64)  # several texts can have one id
        self.searchers = []
        sizes = np.minimum(words.counts, n)
        for length in np.unique(sizes[sizes > 0]):
            items = np.flatnonzero(sizes == length)
            per_item = words.counts[items] - length + 1
            item = np.repeat(items, per_item)
            step = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
            searcher = PhraseSearcher(words.hashes, words.starts[item] + step, int(length))
            order = np.argsort(searcher.which, kind="stable")
            owners = np.searchsorted(searcher.which[order], np.arange(len(searcher.patterns) + 1))
            self.searchers.append((searcher, item[order], owners))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and pairs of a document and the place of an item id in ``names``."""
        change = np.zeros(len(words.hashes) + 1, np.int64)
        row, pairs = words.row, []
        for searcher, items, owners in self.searchers:
            begin, pattern = searcher.find(words.hashes)
            inside = row[begin] == row[begin + searcher.length - 1]
            begin, pattern = begin[inside], pattern[inside]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + searcher.length, -1)
            seen = np.unique(np.stack([row[begin], pattern], axis=1), axis=0)
            size = owners[seen[:, 1] + 1] - owners[seen[:, 1]]
            place = np.repeat(owners[seen[:, 1]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            pairs.append(np.stack([np.repeat(seen[:, 0], size), self.name[items[place]]], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        return np.cumsum(change[:-1]) > 0, pairs[:, 0], pairs[:, 1]


def _benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    """Benchmark rows in groups of about ``limit`` text bytes, fetched one Spark partition at a time."""
    rows = benchmark.select(F.col("item_id").cast("string"), text_column(benchmark)).distinct()
    names, texts, size = [], [], 0
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text.encode())
        if size >= limit:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def _lists(kind: pa.DataType, rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """One list per row number below ``n``; ``rows`` ascend."""
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), values.cast(kind))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, hits (runs of hit words, [begin, end)) and items (names of matching items).

    ``docs`` needs ``text`` and keeps its other columns, but for any named like the
    new ones; ``benchmark`` has item_id and text. Null texts have no words. An item
    without id still hits words but is not named. Repeated items count once. An
    empty benchmark hits nothing.
    """
    kept = docs.drop("n_words", "hits", "items")
    out = kept
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def search(block: BenchmarkBlock):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in row_slices(batch):
                    words = Words(rows.column("text"), ALPHANUMERIC)
                    hit, document, item = block.find(words)
                    if "hits" in rows.schema.names:  # what earlier blocks found
                        old = rows.column("hits")
                        first = words.starts[np.repeat(np.arange(rows.num_rows), old.value_lengths().to_numpy())]
                        change = np.zeros(len(hit) + 1, np.int64)
                        np.add.at(change, first + old.flatten().field("begin").to_numpy(), 1)
                        np.add.at(change, first + old.flatten().field("end").to_numpy(), -1)
                        hit |= np.cumsum(change[:-1]) > 0
                    row = words.row
                    edge = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
                    begin = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]][:len(hit)]))
                    end = np.flatnonzero(hit & np.r_[edge[1:] | ~hit[1:], True][:len(hit)]) + 1
                    owner = row[begin]
                    spans = pa.StructArray.from_arrays(
                        [pa.array(begin - words.starts[owner]), pa.array(end - words.starts[owner])], ["begin", "end"])
                    names = pa.array(block.names[item].tolist(), pa.string())
                    named = names.is_valid().to_numpy(zero_copy_only=False)
                    items = _lists(pa.string(), document[named], rows.num_rows, names.drop_null())
                    if "items" in rows.schema.names:
                        merged = [sorted({*a, *b}) for a, b in zip(rows.column("items").to_pylist(), items.to_pylist())]
                        items = pa.array(merged, pa.list_(pa.string()))
                    found = {"n_words": pa.array(words.counts), "hits": _lists(span, owner, rows.num_rows, spans),
                             "items": items}
                    names = [c for c in rows.schema.names if c not in found]
                    yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *found.values()],
                                                     names=[*names, *found])
        return run

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    for names, texts in _benchmark_blocks(benchmark, block_bytes) if benchmark.take(1) else [([], [])]:
        out = out.mapInArrow(search(BenchmarkBlock(names, texts, n)), f"{schema}, {_FOUND}")
    return out


def hit_words():
    """Number of hit words, from the ``hits`` column."""
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["begin"])


def is_contaminated():
    """At least a twentieth of the document's words are hit."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))
