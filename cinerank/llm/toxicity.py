"""Toxicity scores by a support vector machine over a gapped-subsequence string kernel.

The kernel compares two terms by the letter triples they share in order, where
letters may be skipped: a triple over a longer stretch counts less. So an insult is
still known with letters put in between, and so are new words built on its stem.
Terms are words reduced to their letters, with the beginning marked; letters that
are spelled out one by one ("i d i o t") are one term.

Training takes a bounded sample of labelled texts. The fewest terms that account for
its toxic texts and that are far rarer in clean ones, and terms that are about as
common in clean ones, are the examples; some of them are the Nystroem landmarks. A
wrong label or a quotation so takes no insult away. Clean terms that a first machine
takes for toxic join the examples of the next. The kernel being a product of triple counts, the fitted machine
is one weight per triple, so scoring needs no landmark. A text is judged by its worst
term and by how many it has, on texts whose terms were not examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.logistic import fit_logistic, fit_squared_hinge
from cinerank.llm.words import NON_SPACE, Words, row_slices
from cinerank.llm.workers import labelled_sample, text_column
from cinerank.session import cut_lineage

SAMPLE_TEXTS = 8000  # labelled texts in the training sample, at most half of each class
SAMPLE_TERMS = 3000  # example terms of each class, and clean ones added in each round
ROUNDS = 3
LANDMARKS = 400
DECAY = 0.6
EXPLAIN = 4  # terms that together account for one toxic text
SPAN = 5  # letters from a triple's first to its last, at most
TOXIC_RATIO, CLEAN_RATIO = 5, 2  # share of toxic texts with a term to that of clean ones: at least, at most
BEGINNING = 127  # marks the beginning of a term
CODE_BITS = 7
TRIPLES = 1 << 3 * CODE_BITS

_GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _letter_codes() -> np.ndarray:
    """1 to 26 for the letters A to Z, 27 to 90 for the later bytes of others, 0 for what is left out.

    The first byte of another letter mostly tells its script alone.
    """
    codes = np.zeros(256, np.int64)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    codes[0x80:0xC0] = 27 + np.arange(64)
    return codes


@dataclass
class Terms:
    """Distinct terms of some texts: their letters joined, where each begins, and who has them."""
    letters: np.ndarray
    begin: np.ndarray
    text: np.ndarray
    term: np.ndarray


def find_terms(column) -> Terms:
    """The terms of each text, as (text, term) pairs, every occurrence."""
    words = Words(column, NON_SPACE)
    codes = _letter_codes()[words.data]
    before = np.concatenate([[0], np.cumsum(codes > 0)])
    size = before[words.end] - before[words.begin]
    row = words.row
    # A letter on its own continues the term of a letter on its own before it.
    single = size == 1
    new = np.ones(len(size), bool)
    new[1:] = ~(single[1:] & single[:-1] & (row[1:] == row[:-1]))
    at = np.flatnonzero(new)
    merged = np.diff(np.append(at, len(size))) > 1
    hashes = words.hashes[at].copy()
    hashes[merged] = at[merged].astype(np.uint64) * np.uint64(2) + np.uint64(1)
    term, distinct = pd.factorize(hashes)
    first = np.zeros(len(distinct), np.int64)
    first[term[::-1]] = np.arange(len(term))[::-1]
    begin = words.begin[at[first]]
    end = words.end[np.append(at[1:], len(size))[first] - 1]
    length = before[end] - before[begin]
    kept = codes[codes > 0]
    starts = np.cumsum(length + 1) - length - 1
    letters = np.full(int(length.sum()) + len(length), BEGINNING)
    inside = np.ones(len(letters), bool)
    inside[starts] = False
    letters[inside] = kept[np.repeat(before[begin] - (np.cumsum(length) - length), length) + np.arange(length.sum())]
    return Terms(letters, starts, row[at], term)


def triples(letters: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term number, triple and kernel weight; weights are scaled so that a term matches itself at 1."""
    owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(letters))))
    keys, weights = [], []
    for a, b in _GAPS:
        n = max(0, len(letters) - b)
        same = owner[:n] == owner[b:]
        key = (letters[:n] << 2 * CODE_BITS) | (letters[a:a + n] << CODE_BITS) | letters[b:]
        keys.append(((owner[:n] << 3 * CODE_BITS) | key)[same])
        weights.append(np.full(len(keys[-1]), DECAY ** b))
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    weights = np.add.reduceat(weights, first) if len(first) else weights
    term, triple = keys[first] >> 3 * CODE_BITS, keys[first] & (TRIPLES - 1)
    norm = np.sqrt(np.bincount(term, weights ** 2, minlength=len(begin)))
    return term, triple, weights / norm[term]


@dataclass
class ToxicityModel:
    """A weight per letter triple with an intercept, and the weights of a text's two figures."""
    weights: np.ndarray
    intercept: float
    text_weights: np.ndarray

    def figures(self, column) -> np.ndarray:
        """Per text: its worst term's margin (-1 without terms), and the log of how many are toxic."""
        found = find_terms(column)
        term, triple, weight = triples(found.letters, found.begin)
        margin = np.bincount(term, weight * self.weights[triple], minlength=len(found.begin)) + self.intercept
        worst, count = np.full(len(column), -1.0), np.zeros(len(column))
        value = margin[found.term]
        np.maximum.at(worst, found.text, value)
        np.add.at(count, found.text, value > 0)
        return np.column_stack([np.clip(worst, -1, 2), np.log1p(count)])

    def score(self, column) -> np.ndarray:
        """Probability that each text is toxic."""
        z = self.figures(column) @ self.text_weights[:-1] + self.text_weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _term_counts(sample: DataFrame) -> DataFrame:
    """Terms (as bytes of letter codes), the numbers of toxic and clean texts that hold them, and the toxic texts.

    The empty term counts all texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                found = find_terms(rows.column("text"))
                pairs = np.unique(found.text << 32 | found.term)
                text, term = pairs >> 32, pairs & 0xFFFFFFFF
                raw = found.letters.astype(np.uint8).tobytes()
                ends = np.append(found.begin[1:], len(found.letters))
                terms = pa.array([raw[a:b] for a, b in zip(found.begin.tolist(), ends.tolist())], pa.binary())
                text = pa.array(np.concatenate([text, np.arange(rows.num_rows)]))
                held = pa.concat_arrays([terms.take(pa.array(term)), pa.array([b""] * rows.num_rows, pa.binary())])
                yield pa.RecordBatch.from_arrays([held, rows.column("toxic").take(text), rows.column("id").take(text)],
                                                 names=["term", "toxic", "id"])

    toxic = sample.schema["toxic"].dataType.simpleString()
    # Copies of one text say no more than the text itself.
    texts = sample.select("toxic", "text", F.xxhash64("text").alias("id")).dropDuplicates(["id"])
    pairs = texts.mapInArrow(run, f"term binary, toxic {toxic}, id bigint")
    return pairs.where((F.octet_length("term") > 3) | (F.octet_length("term") == 0)).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"),
        F.collect_list(F.when(F.col("toxic") == 1, F.col("id"))).alias("ids"))


def _terms(rows: DataFrame) -> list[bytes]:
    return [bytes(r["term"]) for r in rows.select("term").collect()]


def _worst_terms(clean: DataFrame, weights: np.ndarray, limit: int) -> list[bytes]:
    """The clean terms that come out most toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("term")
            raw, size = terms.cast(pa.large_binary()), np.array([len(t.as_buffer()) for t in terms], np.int64)
            letters = np.frombuffer(b"".join(raw.to_pylist()), np.uint8).astype(np.int64)
            term, triple, weight = triples(letters, np.cumsum(size) - size)
            margin = np.bincount(term, weight * weights[triple], minlength=len(size))
            yield pa.RecordBatch.from_arrays([terms, pa.array(margin)], names=["term", "margin"])

    scored = clean.select("term").mapInArrow(run, "term binary, margin double")
    return _terms(scored.orderBy(F.desc("margin"), "term").limit(limit))


def _accounting_terms(terms: pd.DataFrame) -> list[bytes]:
    """Of terms found mostly in toxic texts, those that account for the most texts not yet accounted for.

    Random words of a text and its near copies are left out that way: the texts'
    insults, which other texts share, account for them first.
    """
    if terms.empty:
        return []
    text, known = pd.factorize(np.concatenate([np.asarray(x, np.int64) for x in terms["ids"]]))
    members = np.split(text, np.cumsum([len(x) for x in terms["ids"]])[:-1])
    left = np.full(len(known), EXPLAIN)
    least = max(2, len(known) // 100)
    chosen = []
    for i in np.argsort(-terms["toxic"].to_numpy(), kind="stable"):  # most frequent first
        if (left[members[i]] > 0).sum() >= max(least, len(members[i]) // 3):
            left[members[i]] -= 1
            chosen.append(i)
    return [bytes(t) for t in terms["term"].iloc[chosen]]


def _term_triples(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(t) for t in terms])
    return triples(np.frombuffer(b"".join(terms), np.uint8).astype(np.int64), np.cumsum(size) - size)


def _dense(terms: list[bytes], known: np.ndarray) -> np.ndarray:
    """A row for each term, with its weights of the ``known`` triples."""
    term, triple, weight = _term_triples(terms)
    at = np.minimum(np.searchsorted(known, triple), len(known) - 1)
    found = known[at] == triple
    out = np.zeros((len(terms), len(known)), np.float32)
    out[term[found], at[found]] = weight[found]
    return out


def _fit_terms(bad: list[bytes], good: list[bytes]) -> tuple[np.ndarray, float]:
    """Triple weights and intercept of a machine that tells toxic terms from clean ones."""
    chosen = [x[i] for x in (bad, good) for i in np.linspace(0, len(x) - 1, min(len(x), LANDMARKS // 2)).astype(int)]
    known = np.unique(_term_triples(chosen)[1])  # others share nothing with a landmark
    landmarks = _dense(chosen, known).astype(float)
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    kept = values > 1e-6 * values[-1]
    project = landmarks.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    names = bad + good
    x = np.concatenate([_dense(names[i:i + 250], known) @ project for i in range(0, len(names), 250)])
    toxic = np.arange(len(names)) < len(bad)
    # Both classes weigh the same.
    fitted = fit_squared_hinge(x, np.where(toxic, 1.0, -1.0), 500 / np.where(toxic, len(bad), len(good)), ridge=0.1)
    weights = np.zeros(TRIPLES, np.float32)
    weights[known] = project @ fitted[:-1]
    return weights, float(fitted[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1, others ignored).

    Without texts of both classes, all texts score the share of toxic ones, or 0.
    """
    # ``half`` tells what a text is for: example terms, or the weights of a text's figures.
    sample = labelled_sample(docs, labels, "toxic", [0, 1], sample_texts).withColumn(
        "half", F.pmod(F.xxhash64("text"), F.lit(2)))
    counts = cut_lineage(_term_counts(sample.where("half = 0")))
    total = counts.where(F.octet_length("term") == 0).first()
    counts = counts.where(F.octet_length("term") > 0)
    all_toxic, all_clean = (total["toxic"], total["clean"]) if total else (0, 0)
    # Shares are compared without dividing by 0. Of few texts, chance alone can make
    # several toxic: two standard deviations do not count for a toxic term.
    in_toxic, in_clean = F.col("toxic") * all_clean, F.col("clean") * all_toxic
    surely = F.greatest(F.col("toxic") - 2 * F.sqrt("toxic"), F.lit(0.0)) * all_clean
    marked = counts.where((F.col("toxic") > 1) & (surely >= TOXIC_RATIO * in_clean)).orderBy(
        F.desc("toxic"), "term").limit(SAMPLE_TERMS)
    bad = _accounting_terms(marked.toPandas())
    clean = counts.where((F.col("clean") > 0) & (in_toxic <= CLEAN_RATIO * in_clean))
    good = _terms(clean.orderBy(F.xxhash64("term"), "term").limit(SAMPLE_TERMS))
    good += _terms(clean.orderBy(F.desc("clean"), "term").limit(SAMPLE_TERMS // 4))
    weights, intercept = np.zeros(TRIPLES, np.float32), -1.0
    for _ in range(ROUNDS if bad and good else 0):
        weights, intercept = _fit_terms(bad, good)
        good = list(dict.fromkeys(good + _worst_terms(clean, weights, SAMPLE_TERMS)))
    model = ToxicityModel(weights, intercept, np.zeros(3))
    return _calibrate(model, sample.where("half = 1"))


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Weights of the two figures, from texts that gave no example terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                worst, count = model.figures(rows.column("text")).T
                yield pa.RecordBatch.from_arrays([pa.array(worst), pa.array(count), rows.column("toxic").cast(pa.int32())],
                                                 names=["worst", "count", "toxic"])

    seen = sample.select("toxic", "text").mapInArrow(run, "worst double, count double, toxic int").toPandas()
    y = seen["toxic"].to_numpy(float)
    if len(y) == 0 or y.min() == y.max():
        share = y.mean() if len(y) else 0.0
        fitted = np.array([0, 0, np.log((share + 1e-6) / (1 - share + 1e-6))])
    else:
        fitted = fit_logistic(seen[["worst", "count"]].to_numpy(), y, ridge=0.1)
    return ToxicityModel(model.weights, model.intercept, fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic.

    ``docs`` needs ``text`` and keeps its other columns, but for any named toxicity.
    Null and empty texts score as texts without terms; equal texts score alike.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(rows.column("text")))],
                                                 names=[*rows.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, toxicity double")
