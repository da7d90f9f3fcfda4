"""Nearest neighbours from several shifted Hilbert orderings.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, several
times with other projections and shifts. Each ordering is cut into cells of about
equal numbers; a query is compared with all vectors in its own cell and those around
it, in every ordering, and the nearest found by true distance are merged.

The orderings are fitted on a bounded sample; every vector is indexed. Cells are
split into blocks of bounded size, so neither a large table nor a crowd of equal
vectors makes a large task. Windows are a share of the table, as vectors without
structure, all about equally far from each other, need: see SPAN for the trade-off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.hilbert import hilbert_keys

CURVES = 16
CELLS = 64
SPAN = 5  # cells searched at least on either side of the query's own: fewer are faster and find less
SAMPLE_VECTORS = 20_000
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 10_000
DIMENSIONS, BITS = 6, 10


@dataclass
class Curve:
    """One ordering: projection, lower bounds and scale, and the keys that part the cells."""
    projection: np.ndarray
    low: np.ndarray
    scale: np.ndarray
    cuts: np.ndarray

    def keys(self, x: np.ndarray) -> np.ndarray:
        cells = np.clip((x @ self.projection - self.low) * self.scale, 0, (1 << BITS) - 1)
        return hilbert_keys(cells.astype(np.int64), BITS)


def fit_curves(sample: np.ndarray, curves: int = CURVES, cells: int = CELLS, seed: int = 0) -> list[Curve]:
    """Orderings whose cells hold about equal shares of the sample's rows."""
    random = np.random.default_rng(seed)
    out = []
    for _ in range(curves):
        projection = random.normal(size=(sample.shape[1], DIMENSIONS)) / np.sqrt(sample.shape[1])
        points = sample @ projection
        size = np.maximum(np.ptp(points, axis=0), 1e-12)
        # The curve covers twice the points' extent, so that a random shift always fits.
        low = points.min(axis=0) - size * random.random(DIMENSIONS)
        curve = Curve(projection, low, ((1 << BITS) - 1) / (2 * size), np.zeros(0))
        keys = np.sort(curve.keys(sample))
        # Equal vectors can take several cuts; each counts once, and none leaves an empty cell.
        cuts = np.unique(keys[np.arange(1, cells) * len(keys) // cells])
        curve.cuts = cuts[cuts > keys[0]]
        out.append(curve)
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (array of doubles) of the rows that can be compared.

    Null and zero vectors, vectors with null or non-finite components, and vectors
    of another length than most are left out.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _cells(rows: DataFrame, curves: list[Curve]) -> DataFrame:
    """Each vector once per ordering: the ordering's number, its cell, vec_id, and the vector's bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            raw = pa.array([v.tobytes() for v in x], pa.binary())
            for i, curve in enumerate(curves):
                cell = np.searchsorted(curve.cuts, curve.keys(x), side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), i)), pa.array(cell), batch.column("vec_id").cast(pa.int64()), raw],
                    names=["curve", "cell", "vec_id", "raw"])

    return rows.mapInArrow(run, "curve bigint, cell bigint, vec_id bigint, raw binary")


def _windows(counts: dict[tuple[int, int], int], k: int, span: int) -> list[tuple[int, int, int, int]]:
    """Curve, cell, and the first and last cell searched from there.

    These are ``span`` cells on either side, and more until they hold ``k`` other vectors or all.
    """
    out = []
    last = {curve: max(c for i, c in counts if i == curve) for curve in {i for i, _ in counts}}
    for curve, cell in counts:
        width = span
        held = lambda: sum(counts.get((curve, c), 0) for c in range(cell - width, cell + width + 1))
        while held() <= k and (cell > width or cell + width < last[curve]):
            width += 1
        out.append((curve, cell, max(cell - width, 0), min(cell + width, last[curve])))
    return out


def _nearest(k: int):
    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        names, found, scores = [], [], []
        if queries.num_rows and block.num_rows:
            read = lambda t: np.frombuffer(b"".join(t.column("raw").to_pylist())).reshape(t.num_rows, -1)
            ids, x = block.column("vec_id").to_numpy(), read(block)
            for query, vector in zip(queries.column("vec_id").to_pylist(), read(queries)):
                distance = np.sqrt(((x - vector) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, k - 1)[k - 1] if len(ids) > k else np.inf
                near = np.flatnonzero((distance <= limit) & (distance < np.inf))
                near = near[np.lexsort([ids[near], distance[near]])][:k]
                names += [query] * len(near)
                found.append(ids[near])
                scores.append(distance[near])
        return pa.table({"query_id": pa.array(names, pa.int64()),
                         "vec_id": pa.array(np.concatenate(found) if found else [], pa.int64()),
                         "score": pa.array(np.concatenate(scores) if scores else [], pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, curves: int = CURVES, cells: int = CELLS,
                       span: int = SPAN) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's ``k`` nearest.

    ``vectors`` has vec_id (whole numbers) and embedding; other columns are ignored.
    Queries are the rows that meet the condition ``is_query``; a row is never its own
    neighbour. Ties go to the smaller vec_id. Rows that cannot be compared take no part,
    see :func:`usable_vectors`; an empty table gives no rows.
    """
    rows = usable_vectors(vectors).where("vec_id is not null").dropDuplicates(["vec_id"])
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("vector").toArrow().column("vector")
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    fitted = fit_curves(_matrix(sample.combine_chunks()), curves, cells)
    indexed = _cells(rows, fitted)
    counts = indexed.groupBy("curve", "cell").count().collect()  # one number for each of curves x cells
    sizes = [(r["curve"], r["cell"], -(-r["count"] // BLOCK_VECTORS)) for r in counts]
    blocks = lambda: F.broadcast(vectors.sparkSession.createDataFrame(sizes, "curve bigint, cell bigint, blocks bigint"))
    windows = F.broadcast(vectors.sparkSession.createDataFrame(
        _windows({(r["curve"], r["cell"]): r["count"] for r in counts}, k, span),
        "curve bigint, cell bigint, first bigint, last bigint"))
    asked = rows.where(is_query)
    shares = max(1, -(-asked.count() // BLOCK_QUERIES))
    share = lambda: F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share")
    queries = _cells(asked, fitted).join(windows, ["curve", "cell"]).select(
        "curve", F.explode(F.sequence("first", "last")).alias("cell"), "vec_id", "raw", share())
    queries = queries.join(blocks(), ["curve", "cell"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    stored = indexed.join(blocks(), ["curve", "cell"]).withColumn(
        "block", F.pmod(F.hash("vec_id"), F.col("blocks"))).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))))
    key = ["curve", "cell", "block", "share"]
    found = queries.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(
        _nearest(k), "query_id bigint, vec_id bigint, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
