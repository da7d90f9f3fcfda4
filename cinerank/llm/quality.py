"""Quality grades by ordinal regression with cumulative links.

Grades are ordered. One weight vector over hashed features of the text gives a
document's standing, and one threshold between each two neighbouring grades turns it
into chances: P(grade > k) = logistic(standing - threshold k). The chances add up to
the expected grade, and each is a tail probability to select by.

Features are about form, not topic, so they carry over to new texts: how words are
cased, what they end in, how often they repeat the word before or an earlier one.
Each is a share of the text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank.llm.words import NON_SPACE, Words, mix, row_slices
from cinerank.llm.workers import labelled_sample

SAMPLE_TEXTS = 6000  # labelled texts used for fitting, as many of each grade
FEATURES = 1024


def form_features(column) -> np.ndarray:
    """Shares of hashed word forms, one row per text; a text without words has zeros and its own mark."""
    words = Words(column, NON_SPACE)
    data, begin, end, row = words.data, words.begin, words.end, words.row
    n = len(words.counts)
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    lower = np.concatenate([[0], np.cumsum(((data >= 97) & (data <= 122)) | (data >= 128))])
    size = end - begin
    capitals = upper[end] - upper[begin]
    small = lower[end] - lower[begin]
    case = np.select([small + capitals == 0, capitals == 0, small == 0], [0, 1, 2], 3)
    last = data[np.maximum(end - 1, 0)].astype(np.int64)
    # Which letter a word ends in says little; what sign it ends in says much.
    sign = np.where((last >= 128) | ((last | 32) >= 97) & ((last | 32) <= 122), 0, last)
    run = np.where((size > 1) & (sign > 0) & (data[np.maximum(end - 2, 0)] == last), 1, 0)
    same = np.zeros(len(size), np.int64)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    key = (row.astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16))
    seen = pd.Series(key).duplicated().to_numpy().astype(np.int64)
    form = case + 4 * run + 8 * sign
    pairs = np.zeros(len(form), np.int64)
    pairs[1:] = np.where(row[1:] == row[:-1], 1 + form[:-1], 0)
    out = np.zeros(n * FEATURES)
    length = np.minimum(size.astype(np.int64), 20)
    for i, value in enumerate([form, pairs * 4096 + form, length, same, seen, case * 2 + same]):
        slot = mix(value.astype(np.uint64) * np.uint64(8) + np.uint64(i + 1)) % np.uint64(FEATURES - 8)
        out += np.bincount(row * FEATURES + slot.astype(np.int64), minlength=len(out))
    out = out.reshape(n, FEATURES) / np.maximum(words.counts, 1)[:, None]
    size_class = np.minimum(np.log2(words.counts + 1).astype(np.int64) // 2, 7)
    out[np.arange(n), FEATURES - 8 + size_class] = 1
    return np.sqrt(out)


@dataclass
class QualityModel:
    """Grades in order, feature weights, and the thresholds between neighbouring grades."""
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, features: np.ndarray) -> np.ndarray:
        """Chance of a grade above each but the last."""
        z = (features @ self.weights)[:, None] - self.thresholds
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_ordinal(x: np.ndarray, level: np.ndarray, levels: int, ridge: float = 0.05,
                steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds with the highest penalised likelihood.

    ``level`` counts grades from 0. Newton steps for the weights alternate with
    steps for the thresholds.
    """
    share = np.cumsum(np.bincount(level, minlength=levels)[:-1]) / len(level)
    limits = np.log(np.clip(share, 1e-3, 1 - 1e-3) / (1 - np.clip(share, 1e-3, 1 - 1e-3)))
    w = np.zeros(x.shape[1])
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(steps):
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        z = x @ w
        above, below = logistic(edges[level + 1] - z), logistic(edges[level] - z)
        above[level == levels - 1], below[level == 0] = 1, 0
        slope = above + below - 1
        bend = above * (1 - above) + below * (1 - below) + 1e-6
        step = np.linalg.solve((x * bend[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ slope - ridge * w)
        w = w + step
        z = x @ w
        for _ in range(3):
            for k in range(levels - 1):
                # With the other thresholds fixed, each one solves for equal chances seen and expected.
                p = logistic(limits[k] - z)
                limits[k] += np.clip(((level <= k).sum() - p.sum()) / max((p * (1 - p)).sum(), 1e-3), -1, 1)
            limits = np.maximum.accumulate(limits)
        if np.abs(step).max() < 1e-6:
            break
    return w, limits


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) with graded ``labels`` (doc_id and whole numbers in ``label``).

    Rows without a grade are ignored. With fewer than two grades, all texts get that grade, or 0.
    """
    grades = sorted(r[0] for r in labels.where(f"{label} is not null").select(label).distinct().collect())
    if len(grades) < 2:
        return QualityModel(grades or [0], np.zeros(FEATURES), np.zeros(0))
    sample = labelled_sample(docs, labels, label, grades, sample_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                raw = [x.tobytes() for x in form_features(rows.column("text")).astype("<f4")]
                yield pa.RecordBatch.from_arrays([rows.column(label), pa.array(raw, pa.binary())], names=["grade", "form"])

    seen = sample.select(label, "text").mapInArrow(run, "grade int, form binary").toPandas()
    x = np.frombuffer(b"".join(map(bytes, seen["form"])), "<f4").reshape(len(seen), FEATURES).astype(float)
    present = sorted(seen["grade"].unique().tolist())
    if len(present) < 2:
        return QualityModel(present or [0], np.zeros(FEATURES), np.zeros(0))
    return QualityModel(present, *fit_ordinal(x, np.searchsorted(present, seen["grade"]), len(present)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with expected_grade and tail, the chances of a grade above each but the last.

    ``docs`` needs ``text`` and keeps its other columns, but for any named like the
    new ones. Null and empty texts score as texts without words; equal texts score alike.
    """
    docs = docs.drop("expected_grade", "tail")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, limit=1 << 20):
                tail = np.concatenate([model.tail(form_features(rows.column("text")[i:i + 2000]))
                                       for i in range(0, rows.num_rows, 2000)])
                expected = model.grades[0] + tail @ np.diff(model.grades)
                bounds = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * tail.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(expected), pa.ListArray.from_arrays(bounds, pa.array(tail.reshape(-1)))],
                    names=[*rows.schema.names, "expected_grade", "tail"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, expected_grade double, tail array<double>")
