"""Ranked lexical search: the best documents for each query, by weighted term counts.

The index is a table with one row for each block of documents: the documents, their
lengths and, for every term, where it occurs and how often. Queries are answered in
groups of bounded size, each in three steps:

1. count the documents that hold each of the group's terms, which gives the weights;
2. pair the terms of each query, rare with rare. The list of a pair tells for every
   block in which the two meet the greatest score that they reach in one document. It is
   written with the block's postings of the group's terms;
3. score the blocks. For one document a pair adds no more than its joint maximum or, if
   the terms do not meet, the greater of their own. Pairs whose bounds together stay
   below the worst of the results so far need not be looked at, but for documents that
   other pairs bring up; blocks in which that holds for all pairs are passed over.

All scores are 64-bit integers, so the bounds are exact and nothing is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.words import ALPHANUMERIC, Words, row_slices
from cinerank.llm.workers import text_column
from cinerank.session import scratch_dir

# Text bytes in one block of documents.
BLOCK_BYTES = 4 << 20
# Terms of a group of queries, on average; a query is never split.
GROUP_TERMS = 1 << 17
# Documents without an id come last among equal scores.
NO_ID = (1 << 63) - 1
SCALE = 1_000_000_000

INDEX = ("documents bigint, tokens bigint, ids binary, lengths binary, terms binary, ends binary, places binary, "
         "counts binary")


def _column(batch: pa.RecordBatch, name: str, row: int, kind) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)


def build_index(docs: DataFrame, path: str) -> None:
    """Write the index of all documents to the folder ``path``.

    ``docs`` has an integer doc_id and text; other columns are ignored. Terms are runs of
    ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z. Null texts
    have no terms. Repeated rows are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, limit=BLOCK_BYTES):
                words = Words(rows.column("text"), ALPHANUMERIC)
                terms, code = np.unique(words.hashes, return_inverse=True)
                keys, counts = np.unique(code * rows.num_rows + words.row, return_counts=True)
                ends = np.searchsorted(keys, np.arange(1, len(terms) + 1) * rows.num_rows)
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8")
                values = [ids, words.counts.astype("<i8"), terms.astype("<u8"), ends.astype("<i4"),
                          (keys % rows.num_rows).astype("<i4"), counts.astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((words.counts > 0).sum())]), pa.array([int(words.counts.sum())]),
                     *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                    names=["documents", "tokens", "ids", "lengths", "terms", "ends", "places", "counts"])

    ids = F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    docs.select(ids, text_column(docs).alias("text")).mapInArrow(run, INDEX).write.parquet(path)


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id and term (a hash) of each query, once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.row)),
                                              pa.array(words.hashes.view(np.int64))], names=["item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    texts = queries.select("item_id", text_column(queries).alias("text"))
    return texts.mapInArrow(run, f"item_id {kind}, term bigint").distinct()


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the (sorted) terms occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                known, ends = _column(batch, "terms", row, "<u8"), _column(batch, "ends", row, "<i4")
                _, here, there = np.intersect1d(terms, known, assume_unique=True, return_indices=True)
                total[here] += np.diff(ends, prepend=0)[there]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "documents"])

    counts = index.select("terms", "ends").mapInArrow(run, "term bigint, documents bigint")
    found = counts.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return out


class QueryGroup:
    """Some queries, as pairs of terms: ``pairs`` holds places in ``terms``, -1 for no partner."""

    def __init__(self, names: list, owner: np.ndarray, term: np.ndarray):
        self.names = names
        self.terms, place = np.unique(term, return_inverse=True)
        self.owner, self.place = owner, place

    def weigh(self, containing: np.ndarray, documents: int) -> None:
        """Set the weights of the terms and pair the terms of each query, the heaviest first."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                 for n in containing.tolist()], np.int64)
        order = np.lexsort((self.place, -self.weights[self.place], self.owner))
        owner, place = self.owner[order], self.place[order]
        number = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = np.flatnonzero(number % 2 == 0)
        after = np.minimum(first + 1, len(owner) - 1)
        partner = np.where((after > first) & (owner[after] == owner[first]), place[after], -1)
        self.pairs, used = np.unique(np.stack([place[first], partner], axis=1), axis=0, return_inverse=True)
        bounds = np.searchsorted(owner[first], np.arange(len(self.names) + 1))
        self.items = [used.reshape(-1)[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class Block:
    """The postings of a group's terms in one block: ``scores`` by term, in order of ``places``."""

    def __init__(self, group: QueryGroup, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, scores: np.ndarray):
        begin = np.zeros(len(group.terms), np.int64)
        end = np.zeros(len(group.terms), np.int64)
        begin[terms], end[terms] = np.concatenate([[0], ends[:-1]]), ends
        self.spans = list(zip(begin.tolist(), end.tolist()))
        self.places, self.scores = places, scores
        # The last entry stands for a missing partner.
        self.greatest = np.zeros(len(group.terms) + 1, np.int64)
        if len(terms):
            self.greatest[terms] = np.maximum.reduceat(scores, begin[terms])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        begin, end = self.spans[term]
        return self.places[begin:end], self.scores[begin:end]


def _joint_maxima(group: QueryGroup, block: Block, documents: int) -> np.ndarray:
    """For each pair the greatest sum of both scores in one document, 0 if the terms never meet."""
    out, scratch = np.zeros(len(group.pairs), np.int64), np.zeros(documents, np.int64)
    meet = np.flatnonzero((block.greatest[group.pairs] > 0).all(axis=1))
    for k in meet.tolist():
        (left, left_scores), (right, right_scores) = map(block.postings, group.pairs[k])
        scratch[left] = left_scores
        both = scratch[right]
        out[k] = np.where(both > 0, both + right_scores, 0).max()
        scratch[left] = 0
    return out


def _pair_lists(index: DataFrame, group: QueryGroup, documents: int, tokens: int) -> DataFrame:
    """The blocks with the scores of the group's terms and the joint maxima of its pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                known, ends = _column(batch, "terms", row, "<u8"), _column(batch, "ends", row, "<i4").astype(np.int64)
                lengths = _column(batch, "lengths", row, "<i8")
                _, here, there = np.intersect1d(group.terms, known, assume_unique=True, return_indices=True)
                sizes = np.diff(ends, prepend=0)[there]
                stop = np.cumsum(sizes)
                if not len(here):
                    continue
                taken = np.arange(stop[-1]) + np.repeat(ends[there] - stop, sizes)
                places = _column(batch, "places", row, "<i4")[taken]
                counts = _column(batch, "counts", row, "<i4")[taken].astype(np.int64)
                damping = 50 + (50 * lengths * documents) // max(tokens, 1)
                scores = (SCALE * counts) // (1000 * counts + 20 * damping[places])
                scores *= np.repeat(group.weights[here], sizes)
                joint = _joint_maxima(group, Block(group, here, stop, places, scores), len(lengths))
                values = [here.astype("<i4"), stop.astype("<i8"), places, scores, joint]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(row, 1), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                    names=["ids", "terms", "ends", "places", "scores", "joint"])

    return index.select("ids", "lengths", "terms", "ends", "places", "counts").mapInArrow(
        run, "ids binary, terms binary, ends binary, places binary, scores binary, joint binary")


class Results:
    """The best documents found so far for one query."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


def search_block(group: QueryGroup, block: Block, joint: np.ndarray, ids: np.ndarray, results: list[Results]) -> None:
    """Add the block's documents that can be among the best of each query."""
    bounds = np.maximum(joint, block.greatest[group.pairs].max(axis=1))
    for item, found in zip(group.items, results):
        order = item[np.argsort(bounds[item])]
        order = order[np.searchsorted(bounds[order], 1):]
        total = np.cumsum(bounds[order])
        # Documents that hold terms of the first pairs alone stay below the least result.
        first = int(np.searchsorted(total, found.least))
        if first == len(order):
            continue
        scores = np.zeros(len(ids), np.int64)
        for term in group.pairs[order[first:]].reshape(-1).tolist():
            if term >= 0:
                places, values = block.postings(term)
                scores[places] += values
        rest = int(total[first - 1]) if first else 0
        alive = np.flatnonzero((scores > 0) & (scores + rest >= found.least))
        for k in order[:first][::-1].tolist():
            if not len(alive):
                break
            rest -= int(bounds[k])
            for term in group.pairs[k].tolist():
                places, values = block.postings(term) if term >= 0 else (alive[:0], alive[:0])
                if len(places):
                    at = np.minimum(np.searchsorted(places, alive), len(places) - 1)
                    scores[alive] += np.where(places[at] == alive, values[at], 0)
            alive = alive[scores[alive] + rest >= found.least]
        if len(alive):
            found.add(scores[alive], ids[alive])


def _search(lists: DataFrame, group: QueryGroup, k: int) -> DataFrame:
    """item, doc_id and score of the best documents of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [Results(k) for _ in group.names]
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind: _column(batch, name, row, kind)
                block = Block(group, get("terms", "<i4"), get("ends", "<i8"), get("places", "<i4"), get("scores", "<i8"))
                search_block(group, block, get("joint", "<i8"), get("ids", "<i8"), results)
        sizes = [len(found.ids) for found in results]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(results)), sizes)), pa.array(np.concatenate([r.ids for r in results])),
             pa.array(np.concatenate([r.scores for r in results]))], names=["item", "doc_id", "score"])

    return lists.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def search_index(index: DataFrame, queries: DataFrame, k: int = 50, group_terms: int = GROUP_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each query.

    ``index`` is read from the folder that :func:`build_index` wrote; ``queries`` has
    item_id and text, other columns are ignored. Texts of one item_id, repeated rows
    included, are one query; each of its terms counts once. Scores are above 0; equal
    ones come by ascending doc_id. Queries without terms, and all on an empty index, have
    no rows. The groups' results are written to the shared scratch folder.
    """
    spark = index.sparkSession
    path = scratch_dir(spark, "ranked-search")
    terms = _query_terms(queries)
    terms.withColumn("hash", F.xxhash64("item_id")).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).first()
    name = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {name}, doc_id bigint, score bigint"
    groups = max(1, math.ceil(terms.count() / group_terms))
    folders = []
    for number in range(groups):
        rows = terms.where(F.pmod("hash", F.lit(groups)) == number).select("item_id", "term").toArrow()
        if not rows.num_rows or not totals["documents"]:
            continue
        owner = rows.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        group = QueryGroup(owner.dictionary.to_pylist(), owner.indices.to_numpy(),
                           rows.column("term").to_numpy().view(np.uint64))
        group.weigh(_document_counts(index, group.terms), totals["documents"])
        _pair_lists(index, group, totals["documents"], totals["tokens"]).write.parquet(f"{path}/lists-{number}")
        found = _search(spark.read.parquet(f"{path}/lists-{number}"), group, k)
        names = spark.createDataFrame(list(enumerate(group.names)), f"item bigint, item_id {name}")
        found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score").write.parquet(f"{path}/found-{number}")
        folders.append(f"{path}/found-{number}")
    found = spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
