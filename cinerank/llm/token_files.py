"""Token-id files: documents in id order, coded in 64-bit words, written by Spark.

The files are Parquet, so Spark's committer makes them whole or absent on any
shared store. Each row is a block of documents: their ids and lengths, and the
token ids in the word-aligned coding of :mod:`cinerank.llm.simple8b`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.simple8b import CodedWords, decode_words, encode_words
from cinerank.llm.words import row_slices
from cinerank.llm.workers import text_column, unit_encoder

BLOCKS = ("part int, ids_before bigint, n_ids bigint, doc_ids array<{0}>, lengths array<bigint>, "
          "words binary, lanes binary, escapes binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all texts with the word-end vocabulary in ``tokenizer_file`` and write them to ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents are
    written in ascending doc_id order (null first, rows of one id by text), each
    with ``end_id`` behind its ids. A null or empty text is its end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select("doc_id", text_column(docs).alias("text"))
    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(definition, keeps_space=False)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in row_slices(batch):
                ids, offsets = encoder.encode(rows.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                coded = encode_words(ids)
                lists = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([before]), pa.array([len(ids)]),
                     pa.ListArray.from_arrays(lists, rows.column("doc_id")),
                     pa.ListArray.from_arrays(lists, pa.array(np.diff(offsets) + 1)),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (coded.words, coded.lanes, coded.escapes))],
                    names=["part", "ids_before", "n_ids", "doc_ids", "lengths", "words", "lanes", "escapes"])
                before += len(ids)

    blocks = ordered.mapInArrow(run, BLOCKS.format(docs.schema["doc_id"].dataType.simpleString()))
    blocks.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from ``path``: doc_id, start (ids before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. Starts need each written
    partition's total, one small row for each, which the driver sums up.
    """
    blocks = spark.read.parquet(path)
    totals = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = dict(zip([p for p, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))
    doc_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                as_array = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                ids = decode_words(CodedWords(row["n_ids"].as_py(), as_array("words", "<u8"),
                                                     as_array("lanes", "<u4"), as_array("escapes", "<u8")))
                lengths = row["lengths"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                raw = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                first = starts[row["part"].as_py()] + row["ids_before"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(first + bounds[:-1]), pa.array(lengths), raw],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, f"doc_id {doc_type}, start bigint, n_tokens bigint, ids binary")
