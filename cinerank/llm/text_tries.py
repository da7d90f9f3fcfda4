"""Exact duplicates: texts that are equal without their white space.

Texts are compared byte by byte in compressed radix tries, whose terminal nodes keep
the row that stays and the number of rows seen:

1. each task puts the texts it reads into a trie, so the copies among them are one
   entry from the start. When the trie outgrows its memory, its heaviest subtree is
   spilled: its entries go on to the shuffle and leave the trie;
2. entries are dealt out by length and content hash, and the tasks that receive them
   put them into tries again. They arrive in order of their hash, so a full trie can be
   closed as soon as the next hash begins;
3. every row looks its group up. Groups holding more than a thousandth of all rows, of
   which there are at most a thousand, are broadcast, so no task gets a hot group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.arrow_rows import batches_of, id_type, rows_of
from cinerank.llm.workers import text_column
from cinerank.session import cut_lineage

# Space, tab, newline, vertical tab, form feed and carriage return do not count.
BLANKS = b" \t\n\v\f\r"
# Bytes that a trie holds before it spills.
TRIE_BYTES = 16 << 20
# Groups of more than one in so many rows are broadcast.
HOT_SHARE = 1000


class Node:
    """The end of a label: what follows it, and the entry of the text that ends here."""

    __slots__ = ("label", "children", "owner", "rows")

    def __init__(self, label: bytes, owner=None, rows: int = 0):
        self.label, self.children, self.owner, self.rows = label, {}, owner, rows


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of ``a`` and ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings with, for each, its best owner (the least tuple) and its number of rows."""

    def __init__(self):
        self.root = Node(b"")
        self.size = 0  # bytes held
        self.sizes: dict[int, int] = {}  # of them, below each first byte

    def add(self, text: bytes, owner: tuple, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                held = len(text) - at + 200  # with what objects take
                self.size += held
                self.sizes[text[0]] = self.sizes.get(text[0], 0) + held
            elif not text.startswith(child.label, at):
                same = _shared(child.label, text, at)
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = node.children[text[at]] = upper
            at += len(child.label)
            node = child
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.rows += rows

    def _entries(self, top: Node) -> Iterator[tuple[bytes, tuple, int]]:
        stack = [(top, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.rows:
                yield text, node.owner, node.rows
            stack.extend((child, text) for child in node.children.values())

    def spill_heaviest(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Take the heaviest subtree out and return its entries."""
        first = max(self.sizes, key=self.sizes.get)
        self.size -= self.sizes.pop(first)
        return self._entries(self.root.children.pop(first))

    def close(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Take everything out."""
        root, self.root, self.size, self.sizes = self.root, Node(b""), 0, {}
        return self._entries(root)


def _squeezed(column: pa.Array) -> list[bytes]:
    return [text.translate(None, BLANKS) for text in column.cast(pa.binary()).to_pylist()]


def _owner(chars: int, doc_id) -> tuple:
    """Sorts the row that stays first: most characters, then the smallest doc_id, null last."""
    return -chars, doc_id is None, doc_id


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """text_sha256, keep_id, keep_chars and group_size of each different text.

    ``docs`` has doc_id and text; null texts count as empty. Texts are equal when they
    are without white space. The row with the most characters stays, of those the one
    with the smallest doc_id; a null doc_id comes last.
    """
    name, kind = id_type(docs)
    columns = [("keep_chars", pa.int64()), ("keep_id", kind), ("group_size", pa.int64())]
    entry = pa.schema([("text", pa.binary()), ("hash", pa.binary()), *columns])
    group = pa.schema([("text_sha256", pa.string()), *columns])

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        trie = Trie()
        for batch in batches:
            chars = pc.utf8_length(batch.column("text")).to_pylist()
            for text, n, doc_id in zip(_squeezed(batch.column("text")), chars, batch.column("doc_id").to_pylist()):
                trie.add(text, _owner(n, doc_id))
                while trie.size > TRIE_BYTES:
                    yield from trie.spill_heaviest()
        yield from trie.close()

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for text, (chars, _, doc_id), rows in collect(batches):
            yield text, hashlib.sha256(text).digest(), -chars, doc_id, rows

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        trie, last = Trie(), None
        for text, key, chars, doc_id, rows in rows_of(batches):
            if key != last and trie.size > TRIE_BYTES:
                yield from trie.close()
            trie.add(text, _owner(chars, doc_id), rows)
            last = key
        yield from trie.close()

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for text, (chars, _, doc_id), rows in merge(batches):
            yield hashlib.sha256(text).hexdigest(), -chars, doc_id, rows

    texts = docs.select("doc_id", text_column(docs).alias("text"))
    found = texts.mapInArrow(lambda batches: batches_of(entries(batches), entry, 0),
                             f"text binary, hash binary, keep_chars bigint, keep_id {name}, group_size bigint")
    dealt = found.repartition(F.octet_length("text"), "hash").sortWithinPartitions("hash")
    return dealt.mapInArrow(lambda batches: batches_of(groups(batches), group, 0),
                            f"text_sha256 string, keep_chars bigint, keep_id {name}, group_size bigint")


def _text_keys(docs: DataFrame) -> DataFrame:
    """doc_id, chars and text_sha256 of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hashlib.sha256(text).hexdigest() for text in _squeezed(batch.column("text"))]
            chars = pc.cast(pc.utf8_length(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), chars, pa.array(keys, pa.string())],
                                             names=["doc_id", "chars", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_column(docs).alias("text")).mapInArrow(
        run, f"doc_id {kind}, chars bigint, text_sha256 string")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``.

    ``keep_id`` names the row that stays of those with an equal text, see
    :func:`equal_text_groups`. If that row is repeated, one of its copies is kept.
    ``docs`` has doc_id and text; other columns are ignored. An empty table gives no rows.
    """
    groups = cut_lineage(equal_text_groups(docs))
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = F.col("group_size") * HOT_SHARE > total
    rows = _text_keys(docs).groupBy("text_sha256", "doc_id", "chars").agg(F.count(F.lit(1)).alias("copies"))
    columns = ["doc_id", "keep_id", "group_size", "chars", "keep_chars", "copies", "text_sha256"]
    # At most HOT_SHARE groups can each hold more than that share of the rows.
    crowded = rows.join(F.broadcast(groups.where(hot)), "text_sha256").select(columns)
    common = rows.join(F.broadcast(groups.where(hot).select("text_sha256")), "text_sha256", "left_anti").join(
        groups.where(~hot), "text_sha256").select(columns)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    found = crowded.unionByName(common).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return found.select("doc_id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "text_sha256")
