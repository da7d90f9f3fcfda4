"""The versioned table store: overwrite keeps the old version readable, batches commit once."""

from __future__ import annotations

import tempfile

from cinerank.sources.tables import TableStore


def test_versions_and_batches(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert not store.exists("t")
    store.overwrite("t", spark.range(3), metadata={"rank": 4})
    first = store.current_path("t")
    store.overwrite("t", spark.range(5))
    assert store.read("t").count() == 5 and store.current_path("t") != first
    assert spark.read.parquet(first).count() == 3
    assert store.metadata("t") is None
    store.append("t", spark.range(2))
    assert store.read("t").count() == 7
    assert store.commit_batch("b", 0, spark.range(4)) is True
    # A replayed batch id (as after a restart) is skipped, so rows are never doubled.
    assert store.commit_batch("b", 0, spark.range(4)) is False
    assert store.commit_batch("b", 1, spark.range(1)) is True
    assert store.read_batches("b").count() == 5
