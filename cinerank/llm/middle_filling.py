"""Fill-in-the-middle examples: texts whose middle part is moved behind a mark at the end.

A text is cut into units (lines) and the units into prefix, middle and suffix at two
places that depend on its doc_id alone. The parts travel as pieces of bounded size,
keyed by document and place in the output. One shuffle brings a document's pieces
together, and Spark's sort within partitions puts them in order, so tasks stream over
them and never hold a whole text. Restoring reads the output's marks, gives each piece
its first place back and sorts again where the pieces lie, without another shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.arrow_rows import batches_of, id_type, rows_of
from cinerank.llm.workers import text_column

# What stands before each part in the output, and the orders in which parts come.
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"
UNIT = re.compile(r"[^\n]*\n|[^\n]+")
PIECE_CHARS = 1 << 14

KEY = ["doc_id", "text_id"]


def arrangement(text: str, name: str, seed: int, percent: int, suffix_first_percent: int) -> tuple[int, str, int, int]:
    """(units, form, prefix end, middle end) of a text whose doc_id reads ``name``.

    The ends count characters. Texts that are empty or hold a mark stay plain.
    """
    ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in MARKS.values()) or h[2] % 100 >= percent:
        return n, PLAIN, 0, 0
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    return n, "spm" if h[3] % 100 < suffix_first_percent else "psm", ends[low], ends[high]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """The rearranged documents, as pieces in the order in which they are to be written.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those begin
    with the suffix. ``docs`` has doc_id and text; other columns are ignored. Returns
    doc_id, text_id (a hash of the text), place, piece (UTF-8) and, at place 0 only,
    n_units, form, prefix_chars and middle_chars (null for plain texts). All pieces of
    a document lie in one partition, in order. Null and empty texts have one empty
    piece. A null doc_id counts as the empty name. Repeated rows repeat each piece.
    """
    kind, arrow_kind = id_type(docs)
    schema = pa.schema([("doc_id", arrow_kind), ("text_id", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()),
                        ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64())])

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text_id, name, text in rows_of(batches):
            n, form, low, high = arrangement(text, name, seed, percent, suffix_first_percent)
            if form == PLAIN:
                parts, head = [("", 0, len(text))], (n, form, None, None)
            else:
                spans = {"prefix": (0, low), "middle": (low, high), "suffix": (high, len(text))}
                parts = [(MARKS[part], *spans[part]) for part in ORDERS[form]]
                head = (n, form, low, high - low)
            place = 0
            for mark, begin, end in parts:
                for at in range(begin, max(end, begin + 1), PIECE_CHARS):
                    piece = (mark if at == begin else "") + text[at:min(at + PIECE_CHARS, end)]
                    yield doc_id, text_id, place, piece.encode(), *(head if place == 0 else (None,) * 4)
                    place += 1

    table = docs.select("doc_id", text_column(docs).alias("text"))
    table = table.select("doc_id", F.xxhash64("text").alias("text_id"),
                         F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
    made = table.mapInArrow(lambda batches: batches_of(pieces(batches), schema, 3),
                            f"doc_id {kind}, text_id bigint, place bigint, piece binary, n_units bigint, form string, "
                            "prefix_chars bigint, middle_chars bigint")
    return made.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def digest_and_restore(pieces: DataFrame) -> DataFrame:
    """Digests of the rearranged texts and of the texts restored from them; one row per document.

    ``pieces`` is the result of :func:`fill_in_middle`. Returns doc_id, n_units, form,
    prefix_chars, middle_chars, output_sha256 and restored_sha256 (lowercase hex).
    Restoring uses only the output and its form: a mark opens a part, and the part says
    where its pieces go. Repeated documents are digested once and returned as often as
    they came.
    """
    kind, arrow_kind = id_type(pieces)
    summary = [("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
               ("output_sha256", pa.string())]
    placed = pa.schema([("doc_id", arrow_kind), ("text_id", pa.int64()), ("part", pa.int64()), ("place", pa.int64()),
                        ("piece", pa.binary()), *summary, ("copies", pa.int64())])
    result = pa.schema([("doc_id", arrow_kind), *summary, ("restored_sha256", pa.string())])
    part_of = {mark.encode(): k for k, mark in enumerate(MARKS[p] for p in ("prefix", "middle", "suffix"))}

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (doc_id, text_id), rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            digest, copies, last, part, head = hashlib.sha256(), 0, -1, 0, None
            for _, _, place, piece, *about in rows:
                if place == 0:
                    copies, head = copies + 1, about
                if place == last:  # the same piece of a repeated row
                    continue
                last = place
                digest.update(piece)
                if head[1] != PLAIN and piece[:3] in part_of:
                    part, piece = part_of[piece[:3]], piece[3:]
                yield doc_id, text_id, part, place, piece, *(None,) * 6
            # The summary comes before all pieces in the next order.
            yield doc_id, text_id, -1, 0, None, *head, digest.hexdigest(), copies

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (doc_id, _), rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            *about, copies = next(rows)[5:]
            digest = hashlib.sha256()
            for row in rows:
                digest.update(row[4])
            for _ in range(copies):
                yield doc_id, *about, digest.hexdigest()

    about = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string"
    restored = pieces.mapInArrow(
        lambda batches: batches_of(restore(batches), placed, 4),
        f"doc_id {kind}, text_id bigint, part bigint, place bigint, piece binary, {about}, copies bigint")
    return restored.sortWithinPartitions(*KEY, "part", "place").mapInArrow(
        lambda batches: batches_of(digests(batches), result, 2), f"doc_id {kind}, {about}, restored_sha256 string")


def rearranged_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and text of the rearranged documents, joined from their pieces.

    Repeated documents come once for each time they were given.
    """
    kind, arrow_kind = id_type(pieces)
    schema = pa.schema([("doc_id", arrow_kind), ("form", pa.string()), ("text", pa.string())])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (doc_id, _), rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            parts, forms = {}, []
            for row in rows:
                parts[row[2]] = row[3]
                forms += [row[5]] if row[2] == 0 else []
            text = b"".join(parts.values()).decode()
            yield from ((doc_id, form, text) for form in forms)

    return pieces.mapInArrow(lambda batches: batches_of(join(batches), schema, 2), f"doc_id {kind}, form string, text string")
