"""Rows in and out of Arrow batches, for tasks that stream over texts of any length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

BATCH_BYTES = 4 << 20


def id_type(docs: DataFrame, name: str = "doc_id") -> tuple[str, pa.DataType]:
    """The type of an id column, as Spark writes it and in Arrow."""
    kind = docs.schema[name].dataType
    return kind.simpleString(), to_arrow_type(kind)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, large: int) -> Iterator[pa.RecordBatch]:
    """The rows as batches of about BATCH_BYTES; ``large`` is the place of the column that may be long."""
    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[large] or b"") + 100
        if size >= BATCH_BYTES:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)
