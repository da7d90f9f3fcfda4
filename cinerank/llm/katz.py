"""Katz backoff language model: counting, discounting and scoring whole corpora.

A text is its words and one end mark; the model gives log10 P(word | word before).
Counts are discounted after Good and Turing; what that frees for a history goes to
the words never seen after it, in proportion to their probability without history.
Backoff weights make each history's chances add up to one exactly.

All words and all pairs keep their own counts. The most frequent words, VOCABULARY
at most, have short numbers, and their figures are sent to all tasks, which has a fixed
bound. The tables of words and pairs grow with the corpus and are written in buckets:
pairs of numbered words by their history, but a very frequent history spread over all
buckets by the second word.

A pair with a rare word is a link. P(word) times the history's backoff weight is its
chance if it was never seen; for those seen, a table holds what their chance differs by.
So a text's score is a sum of values that are each looked up by one key: the links',
the weights of rare histories and the chances of rare words.

Scoring deals each text's pairs, links and rare words over the buckets, looks them up
there, and returns one partial sum for each text and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.words import NON_SPACE, Words, combine, mix, row_slices
from cinerank.llm.workers import text_column
from cinerank.session import free_shuffles, scratch_dir

VOCABULARY = 1 << 19
SPREAD = 256  # most frequent words whose pairs are spread over all buckets
BUCKET_TOKENS = 2_000_000
HELD_TOKENS = 1_000_000  # tokens that a task holds to count equal ones together
SLICE_BYTES = 2 << 20  # text that a task splits into words at a time
DISCOUNTED = 5  # counts above are taken as they are

END = np.uint64(1)  # stands for a text's end among word hashes
BEFORE = np.uint64(0)  # stands for what is before a text among word hashes
START, RARE, FIRST = 0, 1, 2  # classes: before a text, all rare words, the most frequent word
_SHIFT, _OWN = np.uint64(20), np.uint64((1 << 20) - 1)
_PAIRS, _WORDS, _TEXTS, _LINKS = 0, 1, 2, 3

_LINK_VALUES = "bucket bigint, links binary, link_values binary"
_PACKED = "bucket bigint, block bigint, kind int, keys binary, rows binary, doc_ids array<{0}>, figures binary"


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, from how many events occur once, twice and so on.

    Where these numbers are too irregular, as in small corpora, half an event is taken off.
    """
    n = [0, *(of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    out = np.array([1.0] + [(r - 0.5) / r for r in range(1, DISCOUNTED + 1)])
    if all(n[1:]):
        rest = (DISCOUNTED + 1) * n[-1] / n[1]
        turing = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest != 1 else 0
                  for r in range(1, DISCOUNTED + 1)]
        if all(0 < d < 1 for d in turing):
            out[1:] = turing
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text with its end mark, and the text of each token."""
    words = Words(column, NON_SPACE)
    ends = words.starts[1:]
    return np.insert(words.hashes, ends, END), np.repeat(np.arange(len(ends)), words.counts + 1)


def _pack(keys: np.ndarray) -> bytes:
    """Ascending 40-bit keys, byte plane by byte plane, which compresses well."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpack(raw) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(5, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :5] = planes.T
    return out.reshape(-1).view("<u8")


@dataclass
class Vocabulary:
    """The most frequent words: hashes in ascending order, and their classes."""
    hashes: np.ndarray
    classes: np.ndarray

    def classify(self, tokens: np.ndarray) -> np.ndarray:
        code, distinct = pd.factorize(tokens)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where(self.hashes[at] == distinct, self.classes[at], RARE)[code]

    def pairs(self, tokens: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and the key of the pair it ends."""
        own = self.classify(tokens)
        before = np.r_[START, own[:-1]]
        before[np.r_[True, row[1:] != row[:-1]]] = START
        return own, (before.astype(np.uint64) << _SHIFT) | own.astype(np.uint64)


def _linked(pairs: np.ndarray) -> np.ndarray:
    """Whether a pair holds a rare word."""
    return ((pairs >> _SHIFT) == RARE) | ((pairs & _OWN) == RARE)


def _links(tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens that end a link, and the word hashes before them."""
    at = np.flatnonzero(_linked(pairs))
    return at, np.where((pairs[at] >> _SHIFT) == START, BEFORE, tokens[at - 1])


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    history = pairs >> _SHIFT
    spread = np.where(history < SPREAD, pairs, history)
    return (mix(spread) % np.uint64(buckets)).astype(np.int64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Begins of runs of equal values, and the end."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, np.int64)


@dataclass
class KatzModel:
    """Vocabulary, figures per class, and the folder of the bucketed tables.

    The class of rare words has no history figures: each rare word has its own in the table of links.
    """
    vocabulary: Vocabulary
    counts: np.ndarray  # of each class's word; 0 for the class of rare words
    chance: np.ndarray  # of each class without history, all rare and unseen words together
    history: np.ndarray  # log10 factor from a pair's discounted count to its chance
    backoff: np.ndarray  # log10 weight for what was not seen after a history
    tokens: int
    words: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    unseen: float  # chance of all unseen words together
    events: int  # what word counts are divided by
    buckets: int
    path: str


def _counted(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values that ``read`` finds in the texts, in ascending order, and their counts, for HELD_TOKENS at a time."""
    def count() -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate(held)
        values.sort()
        edge = _runs(values)
        return values[edge[:-1]], np.diff(edge)

    held, size = [], 0
    for batch in batches:
        for rows in row_slices(batch, limit=SLICE_BYTES):
            held.append(read(rows))
            size += len(held[-1])
            if size >= HELD_TOKENS:
                yield count()
                held, size = [], 0
    if size:
        yield count()


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _counted(batches, lambda rows: _tokens(rows.column("text"))[0]):
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, vocabulary: Vocabulary, buckets: int) -> DataFrame:
    """One row per bucket: its pairs of numbered words in ascending order, and their counts."""
    def read(rows: pa.RecordBatch) -> np.ndarray:
        pairs = vocabulary.pairs(*_tokens(rows.column("text")))[1]
        return pairs[~_linked(pairs)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(batches, read):
            yield _by_bucket(keys, counts)

    def _by_bucket(keys, counts) -> pa.RecordBatch:
        bucket = _bucket(keys, buckets)
        order = np.argsort(bucket, kind="stable")
        edge = _runs(bucket[order])
        parts = [order[a:b] for a, b in zip(edge[:-1], edge[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[order][edge[:-1]], pa.int64()), pa.array([_pack(keys[p]) for p in parts], pa.binary()),
             pa.array([counts[p].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for p in parts], pa.binary())],
            names=["bucket", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack(k.as_buffer()) for k in table.column("keys")])
        counts = np.concatenate([_planes(c.as_buffer()) for c in table.column("counts")])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        edge = _runs(keys)
        return pa.table({"bucket": table.column("bucket")[:1], "keys": [_pack(keys[edge[:-1]])],
                         "counts": [np.add.reduceat(counts, edge[:-1]).astype("<u8").tobytes()]})

    schema = "bucket bigint, keys binary, counts binary"
    return texts.mapInArrow(count, schema).groupBy("bucket").applyInArrow(merge, schema)


def _planes(raw) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().reshape(-1).view("<u4").astype(np.int64)


def _history_sums(pairs: DataFrame, chance: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Per class as a history: discounted count of all that follows it, count, and chance of it without history."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                keys, counts = _unpack(keys.as_buffer()), np.frombuffer(counts.as_buffer(), "<i8")
                history = (keys >> _SHIFT).astype(np.int64)
                edge = _runs(history)[:-1]
                own = chance[(keys & _OWN).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(history[edge]), *(pa.array(np.add.reduceat(x.astype(float), edge))
                                                for x in (_discounted(counts, factors), counts, own))],
                    names=["history", "kept", "total", "lower"])

    sums = pairs.mapInArrow(run, "history bigint, kept double, total double, lower double").groupBy("history").agg(
        F.sum("kept").alias("kept"), F.sum("total").alias("total"), F.sum("lower").alias("lower")).toArrow().to_pandas()
    out = np.zeros((3, len(chance)))
    out[:, sums["history"]] = sums[["kept", "total", "lower"]].to_numpy().T
    return out


def _counts_of_counts(pairs: DataFrame) -> dict[int, int]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts"):
                n = np.bincount(np.minimum(np.frombuffer(counts.as_buffer(), "<i8"), DISCOUNTED + 2))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["r", "n"])

    return {r["r"]: r["n"] for r in pairs.mapInArrow(run, "r bigint, n bigint").groupBy("r").agg(F.sum("n").alias("n")).collect()}


def _weights(kept: np.ndarray, total: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 factors from discounted counts after histories to chances, and log10 weights for what was not seen after them."""
    left = np.maximum(1 - lower, 0)
    # A history without any discount still leaves room for one more event.
    scale = np.where(kept < total, 1 / total, 1 / (total + 1))
    free = 1 - kept * scale
    full = left < 1e-12  # everything was seen after it
    scale = np.where(full, 1 / kept, scale)
    return np.log10(scale), np.where(full, 0, np.log10(np.where(full, 1, free / np.where(full, 1, left))))


def _discounted_column(n: str, factors: np.ndarray) -> Column:
    return F.col(n) * F.coalesce(F.get(F.array(*map(F.lit, factors.tolist())), F.col(n).cast("int")), F.lit(1.0))


def _link_counts(texts: DataFrame, vocabulary: Vocabulary, chance: np.ndarray) -> DataFrame:
    """Hashes of each link's words, the first one's class, the second one's chance (null if it is rare), and the link's count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, limit=SLICE_BYTES):
                tokens, row = _tokens(rows.column("text"))
                own, pairs = vocabulary.pairs(tokens, row)
                at, before = _links(tokens, pairs)
                _, first, n = np.unique(combine(before, tokens[at]), return_index=True, return_counts=True)
                at, before = at[first], before[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before.view(np.int64)), pa.array(tokens[at].view(np.int64)),
                     pa.array((pairs[at] >> _SHIFT).astype(np.int64)), pa.array(chance[own[at]], mask=own[at] == RARE), pa.array(n)],
                    names=["before", "word", "history", "lower", "n"])

    keys = ["before", "word", "history", "lower"]
    return texts.mapInArrow(run, "before bigint, word bigint, history bigint, lower double, n bigint").groupBy(keys).agg(
        F.sum("n").alias("n"))


def _link_values(links: DataFrame, history: np.ndarray, backoff: np.ndarray, factors: np.ndarray, buckets: int) -> DataFrame:
    """One row per bucket: ascending keys of links and rare histories, and what each adds to a score.

    A link adds what its chance differs by from that of an unseen one, a rare history its backoff weight.
    """
    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word, own, lower, n, *figures, first = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            before, factor, weight, rare = before.view(np.uint64), history[own], backoff[own], own == RARE
            factor[rare], weight[rare] = _weights(*(x[rare].astype(float) for x in figures))
            first = first.astype(bool)
            keys = np.concatenate([combine(before, word.view(np.uint64)), before[first]])
            values = np.concatenate([np.log10(_discounted(n, factors)) + factor - np.log10(lower) - weight, weight[first]])
            yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(buckets)).astype(np.int64)), pa.array(keys.view(np.int64)),
                                              pa.array(values)], names=["bucket", "link", "value"])

    def pack(table: pa.Table) -> pa.Table:
        keys = table.column("link").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return pa.table({"bucket": table.column("bucket")[:1], "links": [keys[order].tobytes()],
                         "link_values": [table.column("value").to_numpy()[order].tobytes()]})

    links = links.select("before", "word", "history", "lower", "n")
    same = Window.partitionBy("before")
    after_rare = links.where(F.col("history") == RARE).withColumns({
        "kept": F.sum(_discounted_column("n", factors)).over(same), "total": F.sum("n").over(same).cast("double"),
        "all_lower": F.sum("lower").over(same), "first": F.col("word") == F.min("word").over(same)})
    others = links.where(F.col("history") != RARE).withColumns({
        **{name: F.lit(0.0) for name in ("kept", "total", "all_lower")}, "first": F.lit(False)})
    return others.unionByName(after_rare).mapInArrow(value, "bucket bigint, link bigint, value double").groupBy(
        "bucket").applyInArrow(pack, _LINK_VALUES)


def train_katz(docs: DataFrame, vocabulary_size: int = VOCABULARY) -> KatzModel:
    """Count and discount words and pairs of all texts in ``docs`` (column ``text``, null as empty).

    ``vocabulary_size`` is at most 2^20 - 3; it bounds what tasks hold and does not change
    the model's chances. The tables go to a new folder under the
    shared checkpoint folder. Without any text the model knows no word.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "katz")
    texts = docs.select(text_column(docs).alias("text"))
    _word_counts(texts).write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("n").alias("words")).first()
    n_tokens, n_words = total["tokens"] or 0, total["words"]
    few = counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    word_factors = discounts({r["n"]: r["count"] for r in few})
    seen = sum(r["count"] * float(_discounted(np.array([r["n"]]), word_factors)[0]) for r in few)
    seen += float(counts.where(F.col("n") > DISCOUNTED + 1).agg(F.sum("n")).first()[0] or 0)
    # Without any discount, one more event makes room for unseen words.
    events = n_tokens if seen < n_tokens else n_tokens + 1
    unseen = 1 - seen / events
    # All words above the least count with which they are few enough: no sorting of the whole table.
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(vocabulary_size).toArrow().to_pandas()
    fits = sizes["n"][sizes["count"].cumsum() <= vocabulary_size]
    top = counts.where(F.col("n") >= (int(fits.min()) if len(fits) else 1 << 62)).toArrow().to_pandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(np.append(hashes[order], np.uint64(2 ** 64 - 1)), np.append(order + FIRST, RARE))
    own = np.concatenate([[0, 0], top["n"].to_numpy(np.int64)])
    chance = _discounted(own, word_factors) / events
    chance[RARE] = max(1 - chance.sum(), unseen)

    buckets = max(16, -(-n_tokens // BUCKET_TOKENS))
    _pair_counts(texts, vocabulary, buckets).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    of_counts, links = _counts_of_counts(pairs), None
    if len(top) < n_words:
        # Links that end in a numbered word have its chance already; their own keys spread them over all tasks.
        word = F.when(F.col("lower").isNull(), F.col("word")).otherwise(F.xxhash64("before", "word"))
        times = counts.select(F.col("word").alias("ending"), F.col("n").alias("times"))
        links = _link_counts(texts, vocabulary, chance).withColumn("ending", word).join(times, "ending", "left")
        lower = F.coalesce("lower", _discounted_column("times", word_factors) / events)
        links.withColumn("lower", lower).drop("ending", "times").write.parquet(f"{path}/links")
        free_shuffles(spark)  # the tables are written, and the next steps need the disk
        links = spark.read.parquet(f"{path}/links")
        for r in links.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect():
            of_counts[r["n"]] = of_counts.get(r["n"], 0) + r["count"]
    pair_factors = discounts(of_counts)
    sums = _history_sums(pairs, chance, pair_factors)
    if links is not None:
        more = links.where(F.col("history") != RARE).groupBy("history").agg(
            F.sum(_discounted_column("n", pair_factors)).alias("kept"), F.sum("n").alias("total"), F.sum("lower").alias("lower"))
        more = more.toArrow().to_pandas()
        sums[:, more["history"]] += more[["kept", "total", "lower"]].to_numpy().T
    history, backoff = np.zeros(len(own)), np.zeros(len(own))
    known = sums[1] > 0
    history[known], backoff[known] = _weights(*sums[:, known])
    values = spark.createDataFrame([], _LINK_VALUES) if links is None else _link_values(links, history, backoff, pair_factors, buckets)
    values.write.parquet(f"{path}/link_values")
    free_shuffles(spark)
    return KatzModel(vocabulary, own, chance, history, backoff, n_tokens, n_words, word_factors, pair_factors, unseen,
                     events, buckets, path)


def _deal(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Packed rows for each block of texts: its pairs, links and rare words by bucket, and its texts' own figures."""
    buckets, base = model.buckets, model.tokens * 1.0 + model.words + 1
    with np.errstate(divide="ignore"):
        chance = np.log10(model.chance)
    chance[RARE] = 0  # rare words are looked up

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in row_slices(batch, limit=SLICE_BYTES):
                tokens, row = _tokens(rows.column("text"))
                own, pairs = model.vocabulary.pairs(tokens, row)
                out = []
                rare = np.flatnonzero(own == RARE)
                numbered = ~_linked(pairs)
                at, before = _links(tokens, pairs)
                history = (pairs[at] >> _SHIFT).astype(np.int64)
                for kind, keys, text in ((_PAIRS, pairs[numbered], row[numbered]), (_WORDS, tokens[rare], row[rare]),
                                         (_LINKS, combine(before, tokens[at]), row[at])):
                    bucket = _bucket(keys, buckets) if kind == _PAIRS else (keys % np.uint64(buckets)).astype(np.int64)
                    order = np.lexsort([keys, bucket])
                    edge = _runs(bucket[order])
                    for a, b in zip(edge[:-1], edge[1:]):
                        part = order[a:b]
                        raw = _pack(keys[part]) if kind == _PAIRS else keys[part].tobytes()
                        out.append((int(bucket[part[0]]), block, kind, raw, text[part].astype("<u2").tobytes(), None, None))
                common = own != RARE
                n = rows.num_rows
                logs = np.log10((model.counts[own[common]] + 1) / base)
                figures = np.stack([np.bincount(row, minlength=n), np.bincount(row[common], minlength=n),
                                    np.bincount(row[common], logs, minlength=n),
                                    np.bincount(row[at], model.backoff[history] + chance[own[at]], minlength=n)]).astype("<f8")
                out.append((block % buckets, block, _TEXTS, None, None, rows.column("doc_id").to_pylist(), figures.tobytes()))
                block += 1
                columns = list(zip(*out))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(rows.column("doc_id").type), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["bucket", "block", "kind", "keys", "rows", "doc_ids", "figures"])

    return docs.mapInArrow(run, _PACKED.format(docs.schema["doc_id"].dataType.simpleString()))


def _rare_words(model: KatzModel, counts: DataFrame) -> DataFrame:
    """One row per bucket: the words outside the vocabulary, in ascending order, and their counts."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy().view(np.uint64)
            rare = np.flatnonzero(model.vocabulary.classify(word) == RARE) if len(word) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((word[rare] % np.uint64(model.buckets)).astype(np.int64)), *(c.take(pa.array(rare)) for c in batch.columns)],
                names=["bucket", "word", "n"])

    def pack(table: pa.Table) -> pa.Table:
        word = table.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        return pa.table({"bucket": table.column("bucket")[:1], "words": [word[order].tobytes()],
                         "n": [table.column("n").to_numpy()[order].tobytes()]})

    return counts.select("word", "n").mapInArrow(keep, "bucket bigint, word bigint, n bigint").groupBy(
        "bucket").applyInArrow(pack, "bucket bigint, words binary, n binary")


def _find(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Value of each key in an ascending table, 0 if it is not there."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], 0)


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of ``docs`` (doc_id, text).

    ``score`` is the text's log10 probability; an unseen word has the chance of all
    unseen words together. ``base_score`` takes each word on its own with one added to
    its count; ``n_known`` counts the tokens seen in training. A null or empty text is
    its end mark alone; repeated rows are scored each for itself.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", text_column(docs).alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    pairs = spark.read.parquet(f"{model.path}/pairs").select("bucket", F.lit(_PAIRS).alias("kind"), "keys", F.col("counts").alias("values"))
    rare_words = _rare_words(model, spark.read.parquet(f"{model.path}/words")).select("bucket", F.lit(_WORDS), "words", "n")
    links = spark.read.schema(_LINK_VALUES).parquet(f"{model.path}/link_values").select("bucket", F.lit(_LINKS), "links", "link_values")
    stored = pairs.union(rare_words).union(links)
    base = model.tokens * 1.0 + model.words + 1
    with np.errstate(divide="ignore"):
        chance = np.log10(model.chance)

    def look_up(dealt: pa.Table, stored: pa.Table) -> pa.Table:
        at = {kind: i for i, kind in enumerate(stored.column("kind").to_pylist())}
        read = lambda kind, name, dtype: (np.frombuffer(stored.column(name)[at[kind]].as_buffer(), dtype)
                                          if kind in at else np.zeros(0, dtype))
        pairs = _unpack(read(_PAIRS, "keys", np.uint8))
        pair_counts = read(_PAIRS, "values", "<i8")
        words, word_counts = read(_WORDS, "keys", "<u8"), read(_WORDS, "values", "<i8")
        links, link_values = read(_LINKS, "keys", "<u8"), read(_LINKS, "values", "<f8")
        rows, figures = [], []
        for kind, keys, row, own in zip(dealt.column("kind").to_pylist(), dealt.column("keys"), dealt.column("rows"),
                                        dealt.column("figures")):
            if kind == _TEXTS:
                rows.append(None)
                figures.append(own.as_py())
                continue
            row = np.frombuffer(row.as_buffer(), "<u2")
            text, number = np.unique(row, return_inverse=True)
            total = lambda x: np.bincount(number, x, minlength=len(text))
            if kind == _PAIRS:
                keys = _unpack(keys.as_buffer())
                count = _find(pairs, pair_counts, keys)
                before = (keys >> _SHIFT).astype(np.int64)
                kept = _discounted(count, model.pair_factors)
                seen = np.log10(np.where(count > 0, kept, 1)) + model.history[before]
                value = np.where(count > 0, seen, model.backoff[before] + chance[(keys & _OWN).astype(np.int64)])
                part = np.stack([total(value)])
            elif kind == _LINKS:
                part = np.stack([total(_find(links, link_values, np.frombuffer(keys.as_buffer(), "<u8")))])
            else:
                keys = np.frombuffer(keys.as_buffer(), "<u8")
                count = _find(words, word_counts, keys)
                own = np.where(count > 0, _discounted(count, model.word_factors) / model.events, model.unseen)
                # Every word is also the history of what comes after it, if only the text's end.
                weight = _find(links, link_values, keys)
                part = np.stack([total(np.log10(own) + weight), total(count > 0), total(np.log10((count + 1) / base))])
            rows.append(text.astype("<u2").tobytes())
            figures.append(part.astype("<f8" if kind == _WORDS else "<f4").tobytes())
        return pa.table({"block": dealt.column("block"), "kind": dealt.column("kind"), "rows": pa.array(rows, pa.binary()),
                         "doc_ids": dealt.column("doc_ids"), "figures": pa.array(figures, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        kinds = table.column("kind").to_pylist()
        texts = kinds.index(_TEXTS)
        ids = table.column("doc_ids")[texts].values
        n_tokens, known, base_score, score = np.frombuffer(table.column("figures")[texts].as_buffer(), "<f8").reshape(4, -1).copy()
        for kind, rows, figures in zip(kinds, table.column("rows"), table.column("figures")):
            if kind == _TEXTS:
                continue
            row = np.frombuffer(rows.as_buffer(), "<u2")
            part = np.frombuffer(figures.as_buffer(), "<f8" if kind == _WORDS else "<f4").reshape(-1, len(row))
            score[row] += part[0]
            if kind == _WORDS:
                known[row] += part[1]
                base_score[row] += part[2]
        return pa.table({"doc_id": ids, "n_tokens": n_tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "base_score": base_score, "score": score})

    dealt = _deal(docs, model)
    sums = dealt.groupBy("bucket").cogroup(stored.groupBy("bucket")).applyInArrow(
        look_up, f"block bigint, kind int, rows binary, doc_ids array<{doc_type}>, figures binary")
    return sums.groupBy("block").applyInArrow(
        add_up, f"doc_id {doc_type}, n_tokens bigint, n_known bigint, base_score double, score double")
