"""Removing long byte strings that occur more than once in a corpus, exactly.

A string of ``length`` bytes belongs to its anchor: the least hash among its
GRAM-byte pieces. Equal strings have equal anchors, so they meet wherever they are,
and consecutive places of a text mostly share one: a segment is a run of such
places with the bytes their strings cover.

* Segments that occur twice are repeats as a whole; hashes settle these.
* Other segments with a common anchor may share part of their strings. Their bytes
  go through :func:`cinerank.llm.suffix_intervals.repeated_starts`, many anchors at
  a time, never one anchor in two places.
* An anchor with very many different segments is settled by counting the hashes of
  its strings, which Spark sums up before it shuffles them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.suffix_intervals import repeated_starts
from cinerank.llm.words import gram_hashes, row_slices, text_bytes
from cinerank.llm.workers import text_column
from cinerank.session import cut_lineage

LENGTH = 400
GRAM = 100
# Different segments of one anchor that are compared in one task.
ANCHOR_SEGMENTS = 1000
# Segments compared together, of about ``length`` times one and a half bytes each.
BUCKET_SEGMENTS = 2000
# Text that a task handles at a time; its working arrays take some 40 times as much.
SLICE_BYTES = 1 << 20

_SPAN = "id bigint, begin bigint, end bigint"


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """Least of each ``n`` consecutive values."""
    blocks = -(-len(values) // n)
    square = np.full((blocks, n), np.iinfo(np.uint64).max, np.uint64)
    square.reshape(-1)[:len(values)] = values
    to_left = np.minimum.accumulate(square, axis=1).reshape(-1)
    to_right = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(to_right[:len(values) - n + 1], to_left[n - 1:len(values)])


def _find_segments(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, limit=SLICE_BYTES):
            data, offsets = text_bytes(rows.column("text"))
            if len(data) < length:
                continue
            grams = gram_hashes(data, gram)
            anchor = _least_ahead(grams, length - gram + 1)
            inside = np.zeros(len(data) + 1, np.int64)
            long = np.diff(offsets) >= length
            np.add.at(inside, offsets[:-1][long], 1)
            np.add.at(inside, offsets[1:][long] - length + 1, -1)
            inside = np.cumsum(inside[:len(anchor)]) > 0
            change = np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]] & inside
            low = np.flatnonzero(change)
            high = np.flatnonzero(inside & np.r_[change[1:] | ~inside[1:], True]) + 1
            raw, hashes, twice = data.tobytes(), [], []
            for a, b, value in zip(low.tolist(), high.tolist(), anchor[low]):
                hashes.append(hashlib.blake2b(raw[a:b + length - 1], digest_size=8).digest())
                twice.append(np.count_nonzero(grams[a:b + length - gram] == value) > 1)
            text = np.searchsorted(offsets, low, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(text)), pa.array(low - offsets[text]), pa.array(high - offsets[text]),
                 pa.array(anchor[low].view(np.int64)), pa.array(np.frombuffer(b"".join(hashes), np.int64)),
                 pa.array(twice, pa.bool_())], names=["id", "low", "high", "anchor", "segment", "twice"])


def _segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """id, low and high (places that start a string, high excluded), anchor, segment hash, and
    whether the anchor occurs twice within the segment, which lets it repeat itself."""
    return texts.mapInArrow(lambda batches: _find_segments(batches, length, gram),
                            "id bigint, low bigint, high bigint, anchor bigint, segment bigint, twice boolean")


def _cut_out(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` segments with their bytes, one row for each anchor and segment."""
    parts = wanted.groupBy("id").agg(F.collect_list(F.struct("low", "high", "anchor", "segment", "alone", "many")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, limit=SLICE_BYTES):
                data, offsets = text_bytes(rows.column("text"))
                parts = rows.column("parts")
                row = np.repeat(np.arange(rows.num_rows), parts.value_lengths().to_numpy())
                fields = parts.flatten()
                low, high = fields.field("low").to_numpy(), fields.field("high").to_numpy()
                raw, begin = data.tobytes(), offsets[row]
                cut = [raw[a:b] for a, b in zip((begin + low).tolist(), (begin + high + length - 1).tolist())]
                names = ["low", "anchor", "segment", "alone", "many"]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("__text_id").take(pa.array(row)), *(fields.field(x) for x in names), pa.array(cut, pa.binary())],
                    names=["id", *names, "bytes"])

    # All columns are kept, so that this join and the last one share one shuffle of the texts.
    found = keyed.join(parts.withColumnRenamed("id", "__text_id"), "__text_id").mapInArrow(
        run, "id bigint, low bigint, anchor bigint, segment bigint, alone boolean, many boolean, bytes binary")
    return found.dropDuplicates(["anchor", "segment"])


def _compare(segments: DataFrame, length: int) -> DataFrame:
    """Repeated spans of segments that occur once, found among all segments of a bucket."""
    def run(table: pa.Table) -> pa.Table:
        raw = [np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("bytes")]
        mark = np.array([256])
        found = repeated_starts(np.concatenate([x for r in raw for x in (r, mark)]), length)
        starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
        size = np.array([len(r) for r in raw])
        hit = np.flatnonzero(found)
        owner = np.searchsorted(starts, hit, side="right") - 1
        alone = table.column("alone").to_numpy()
        inside = (hit - starts[owner] <= size[owner] - length) & alone[owner]
        hit, owner = hit[inside], owner[inside]
        first = np.flatnonzero(np.r_[True, (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1])][:len(hit)])
        last = np.r_[first[1:] - 1, len(hit) - 1][:len(first)]
        shift = table.column("low").to_numpy()[owner[first]] - starts[owner[first]]
        return pa.table({"id": table.column("id").to_numpy()[owner[first]], "begin": hit[first] + shift,
                         "end": hit[last] + shift + length})

    return segments.groupBy("bucket").applyInArrow(run, _SPAN)


def _count(segments: DataFrame, length: int) -> DataFrame:
    """Repeated spans among segments of anchors with very many of them, by counting string hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column("bytes")[i].as_buffer(), np.uint8)
                hashes = gram_hashes(data, length)
                begin = np.arange(len(hashes)) + batch.column("low")[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(np.full(len(hashes), i))),
                     pa.array(begin)], names=["string", "id", "begin"])

    strings = segments.mapInArrow(run, "string bigint, id bigint, begin bigint")
    repeated = strings.groupBy("string").agg(F.count("id").alias("n")).where("n > 1")
    return strings.join(repeated, "string", "left_semi").select("id", "begin", (F.col("begin") + length).alias("end"))


def _repeated_spans(keyed: DataFrame, length: int, gram: int) -> DataFrame:
    """id, begin and end of repeated strings; spans of one text may overlap and recur."""
    texts = keyed.select(F.col("__text_id").alias("id"), text_column(keyed).alias("text"))
    segments = cut_lineage(_segments(texts.where(F.octet_length("text") >= length), length, gram))
    kinds = segments.groupBy("anchor", "segment").agg(
        F.count("id").alias("n"), F.max("twice").alias("twice"), F.min(F.struct("id", "low", "high")).alias("at"))
    kinds = cut_lineage(kinds)
    whole = segments.join(kinds.where("n > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi")
    anchors = kinds.groupBy("anchor").agg(F.count("n").alias("kinds"), F.min("n").alias("least"), F.max("twice").alias("any"))
    open_anchors = anchors.where("least = 1 and (kinds > 1 or any)").select("anchor", "kinds")
    wanted = kinds.join(open_anchors, "anchor").select(
        "at.*", "anchor", "segment", (F.col("n") == 1).alias("alone"), (F.col("kinds") > ANCHOR_SEGMENTS).alias("many"))
    wanted = cut_lineage(wanted)
    cut = _cut_out(keyed, wanted, length)
    buckets = max(1, wanted.where("not many").count() // BUCKET_SEGMENTS)
    few = cut.where("not many").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    spans = whole.select("id", F.col("low").alias("begin"), (F.col("high") + length - 1).alias("end"))
    return spans.unionByName(_compare(few, length)).unionByName(_count(cut.where("many"), length))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` with n_bytes, removed (spans of removed bytes, in order) and kept (the other bytes).

    Every byte covered by a ``length``-byte string that also starts anywhere else
    goes, in the same text or another, all occurrences alike. Texts are UTF-8;
    strings never span two rows. ``docs`` needs ``text`` and keeps its other columns,
    but for any named like the new ones. A null text counts as empty, repeated rows
    repeat each other, an empty table gives no rows.
    """
    docs = docs.drop("n_bytes", "removed", "kept", "__text_id", "__spans", "parts")
    keyed = docs.withColumn("__text_id", F.xxhash64(text_column(docs)))
    spans = _repeated_spans(keyed, length, gram).distinct()
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("__spans"))
    joined = keyed.join(spans.withColumnRenamed("id", "__text_id"), "__text_id", "left").drop("__text_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, limit=SLICE_BYTES):
                data, offsets = text_bytes(rows.column("text"))
                spans = rows.column("__spans").fill_null([])
                row = np.repeat(np.arange(rows.num_rows), spans.value_lengths().to_numpy())
                fields = spans.flatten()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, offsets[row] + fields.field("begin").to_numpy(), 1)
                np.add.at(change, offsets[row] + fields.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begin = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]][:len(gone)]))
                end = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False][:len(gone)])) + 1
                text = np.searchsorted(offsets, begin, side="right") - 1
                bounds = pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32))
                removed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                    [pa.array(begin - offsets[text]), pa.array(end - offsets[text])], ["begin", "end"]))
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
                names = [c for c in rows.schema.names if c != "__spans"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in names), pa.array(np.diff(offsets)), removed, kept],
                    names=[*names, "n_bytes", "removed", "kept"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(run, f"{schema}, n_bytes bigint, removed array<struct<begin:bigint,end:bigint>>, kept binary")
