"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one node from the start. Nodes that share a
band of min-hashes form families, and only within a family are sets compared:

1. a family's sets, in order of size, are cut into blocks, and blocks whose sizes
   allow a link are paired into tiles, so no task holds a whole large family;
2. in a tile, hashed bitmaps of two sets bound their difference from below, which
   settles most pairs with a few bit counts;
3. what is left and not yet connected is decided by intersecting the sorted sets.

A pair at the threshold shares no band with probability ``miss_rate``, by default
one in a billion; pairs above it are safer still. No pair list is ever written: a
tile returns at most one link per set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.graph import connected_components
from cinerank.llm.id_filter import KeyFilter
from cinerank.llm.shingles import bands_needed, min_hash_bands, set_hashes, word_shingles
from cinerank.llm.words import row_slices
from cinerank.llm.workers import text_column
from cinerank.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
BAND_ROWS = 5
MISS_RATE = 1e-9
BLOCK_SETS = 512


def _signatures(docs: DataFrame, n: int, bands: int) -> DataFrame:
    """doc_id, text_id, n_shingles, set_id (null without words) and the set's band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                hashes, offsets = word_shingles(rows.column("text"), n)
                size = np.diff(offsets)
                ids = set_hashes(hashes, offsets).view(np.int64)
                found = min_hash_bands(hashes, offsets, bands, BAND_ROWS).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum((size > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_id"), pa.array(size), pa.array(ids, mask=size == 0),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                    names=["doc_id", "text_id", "n_shingles", "set_id", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>")


def _families(nodes: DataFrame) -> DataFrame:
    """(id, family) of the sets that share a band with another set."""
    banded = nodes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("top")).where("b < top")
    links = banded.join(shared, "band").select(F.col("set_id").alias("a"), "b")
    return connected_components(links).select("id", F.col("component").alias("family"))


def _tiles(members: DataFrame, percent: int, block: int) -> DataFrame:
    """The tiles to compare, as rows of id, tile and block.

    Small families are dealt over tiles of about ``block`` sets. A large one is cut
    into blocks by size, and each pair of blocks whose sizes allow a link is a tile.
    """
    members = members.join(members.groupBy("family").agg(F.count("id").alias("sets")), "family")
    shared = max(1, 2 * members.count() // block)
    small = members.where(F.col("sets") <= block).select(
        "id", F.concat(F.lit("shared-"), F.pmod(F.xxhash64("family"), F.lit(shared))).alias("tile"),
        F.lit(0).cast("bigint").alias("block"))
    order = Window.partitionBy("family").orderBy("n_shingles", "id")
    large = members.where(F.col("sets") > block).withColumn("block", F.floor((F.row_number().over(order) - 1) / block))
    ranges = large.groupBy("family", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = ranges.select("family", F.col("block").alias("right"), F.col("low").alias("right_low"))
    pairs = ranges.join(other, "family").where((F.col("block") <= F.col("right"))
                                               & (100 * F.col("high") >= percent * F.col("right_low")))
    tiles = pairs.select("family", F.concat_ws("-", "family", "block", "right").alias("tile"),
                         F.explode(F.array_distinct(F.array("block", "right"))).alias("block"))
    return small.unionByName(large.join(tiles, ["family", "block"]).select("id", "tile", "block"))


class LinkedSets:
    """Sets of one tile, smallest first, and the components found among them."""

    def __init__(self, sets: list[np.ndarray], block: np.ndarray, percent: int):
        self.size = np.array([len(s) for s in sets])
        self.order = np.argsort(self.size, kind="stable")
        self.size, self.block, self.percent = self.size[self.order], block[self.order], percent
        self.sets = [sets[i] for i in self.order]
        self.ends = np.concatenate([[0], np.cumsum(self.size)])
        self.joined = np.concatenate(self.sets)
        bits = 1 << int(np.clip(int(self.size.max()) * 4, 256, 1 << 14) - 1).bit_length()
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        slot = (self.joined % np.uint64(bits)).astype(np.int64)
        owner = np.repeat(np.arange(len(sets)), self.size)
        np.bitwise_or.at(self.maps, (owner, slot >> 6), np.uint64(1) << (slot & 63).astype(np.uint64))

    def components(self) -> np.ndarray:
        """For each set, as given, the number of a set that stands for its component."""
        label = np.arange(len(self.sets))
        two_blocks = self.block.min() != self.block.max()
        for i in range(len(label)):
            stop = np.searchsorted(self.size, 100 * self.size[i] // self.percent, side="right")
            near = np.arange(i + 1, stop)
            near = near[label[near] != label[i]]
            if two_blocks:  # pairs within one block are another tile's
                near = near[self.block[near] != self.block[i]]
            if not len(near):
                continue
            # Bits set in one map only stand for at least as many elements in one set only.
            differ = np.bitwise_count(self.maps[near] ^ self.maps[i]).sum(axis=1)
            total = self.size[near] + self.size[i]
            near = near[(100 + self.percent) * differ <= (100 - self.percent) * total]
            if not len(near):
                continue
            size = self.size[near]
            ends = np.cumsum(size)
            mine = self.sets[i]
            others = self.joined[np.repeat(self.ends[near] - (ends - size), size) + np.arange(ends[-1])]
            place = np.minimum(np.searchsorted(mine, others), len(mine) - 1)
            common = np.add.reduceat((mine[place] == others).astype(np.int64), ends - size)
            linked = near[100 * common >= self.percent * (size + self.size[i] - common)]
            if len(linked):
                label[np.isin(label, label[linked])] = label[i]
        out = np.empty(len(label), np.int64)
        out[self.order] = self.order[label]
        return out


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each tile, at most one per set."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("shingles")]
        root = LinkedSets(sets, table.column("block").to_numpy(), percent).components()
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return members.groupBy("tile").applyInArrow(run, "a bigint, b bigint")


def _shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """id and sorted shingle hashes of each distinct set among the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                hashes, offsets = word_shingles(rows.column("text"), n)
                raw = pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                    None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(hashes.astype("<u8"))])
                ids = pa.array(set_hashes(hashes, offsets).view(np.int64))
                yield pa.RecordBatch.from_arrays([ids, raw], names=["id", "shingles"])

    return docs.select("text").mapInArrow(run, "id bigint, shingles binary").dropDuplicates(["id"])


def near_duplicate_groups(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT,
                          miss_rate: float = MISS_RATE, block: int = BLOCK_SETS) -> DataFrame:
    """doc_id, n_shingles, component_id, group_id and text_id (a hash of the text) of every document.

    Two documents are linked when the Jaccard similarity of their ``n``-word
    shingle sets is at least ``percent`` hundredths; ``component_id`` is the least
    doc_id reachable by links. ``docs`` has doc_id and text; other columns are
    ignored. Null and empty texts have no shingles, no group_id and their own doc_id
    as component. Repeated rows are copies of each other. A null doc_id names a
    component only if it has no other.
    """
    docs = docs.select("doc_id", text_column(docs).alias("text")).withColumn("text_id", F.xxhash64("text"))
    found = cut_lineage(_signatures(docs, n, bands_needed(percent / 100, BAND_ROWS, miss_rate)))
    nodes = found.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least_doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sizes = nodes.select(F.col("set_id").alias("id"), "n_shingles", "least_doc")
    members = cut_lineage(_families(nodes).join(sizes, "id"))
    wanted = members.select(F.col("least_doc").alias("wanted")).distinct()
    # Only texts that may be in a family are shuffled.
    near = docs.where(KeyFilter(wanted, F.xxhash64("wanted")).passes(F.xxhash64("doc_id")))
    texts = near.join(wanted, near["doc_id"].eqNullSafe(wanted["wanted"]), "left_semi")
    tiles = _tiles(members, percent, block).join(_shingle_sets(texts, n), "id")
    components = connected_components(_compare(tiles, percent))
    rooted = nodes.select("set_id", "least_doc").join(components.withColumnRenamed("id", "set_id"), "set_id", "left")
    rooted = rooted.select("set_id", "least_doc", F.coalesce("component", "set_id").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least_doc").alias("component_id"))
    named = rooted.join(names, "root").select("set_id", "component_id", F.col("root").alias("group_id"))
    return found.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id", "text_id")


def keep_one_of_each_group(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least doc_id.

    All columns stay. Texts without words belong to no group and all stay; of
    repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, n, percent).where("group_id is not null")
    rows = cut_lineage(groups.groupBy("group_id", "doc_id", "text_id").agg(F.count(F.lit(1)).alias("copies")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    chosen = rows.groupBy("group_id").agg(first)
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    marked = rows.join(chosen, "group_id").select(F.col("doc_id").alias("__doc"), F.col("text_id").alias("__text"),
                                                  stays.alias("__stays"), "copies")
    # Rows that go, and repeated ones that stay once. All others stay without a look at the rest.
    doubtful = cut_lineage(marked.where(~F.col("__stays") | (F.col("copies") > 1)).drop("copies"))
    keyed = docs.withColumn("__text_id", F.xxhash64(text_column(docs)))
    key = F.xxhash64("doc_id", "__text_id")
    keyed = keyed.withColumn("__near", KeyFilter(doubtful, F.xxhash64("__doc", "__text")).passes(key))
    near = keyed.where("__near")
    same = near["doc_id"].eqNullSafe(F.col("__doc")) & (near["__text_id"] == F.col("__text"))
    alone = near.join(doubtful, same, "left_anti")
    repeated = near.join(doubtful.where("__stays"), same, "left_semi").dropDuplicates(["doc_id", "__text_id"])
    kept = keyed.where("not __near").unionByName(alone).unionByName(repeated)
    return kept.select(docs.columns)
