"""Helpers shared by the text operators: per-worker objects and Arrow batches."""

from __future__ import annotations

import hashlib
import sys
import types
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokens import UnitEncoder


def per_worker(name: str, build: Callable[[], object]) -> object:
    """An object built once in each Python worker; Spark reuses workers for later tasks."""
    store = sys.modules.setdefault("cinerank_worker_objects", types.ModuleType("cinerank_worker_objects"))
    if not hasattr(store, name):
        setattr(store, name, build())
    return getattr(store, name)


def unit_encoder(definition: str, keeps_space: bool):
    """The worker's encoder for a tokenizer definition, with what it has cached so far."""
    key = hashlib.md5(definition.encode()).hexdigest()
    return per_worker(f"encoder_{key}_{keeps_space}", lambda: UnitEncoder(definition, keeps_space))


def text_column(docs: DataFrame, text: str = "text") -> Column:
    """The text as a string, null taken as empty."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, values: list[int], limit: int) -> DataFrame:
    """doc_id, text and label of at most ``limit`` labelled rows, as many for each value of the label.

    Which rows are taken depends on their doc_id alone. Other labels are ignored.
    """
    known = labels.where(F.col(label).isin(values)).select("doc_id", F.col(label).cast("int").alias(label)).distinct()
    # A sort with a limit keeps no more than the limit in any task, however many labels there are.
    first = [known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // len(values))
             for value in values]
    chosen = reduce(DataFrame.unionByName, first)
    texts = docs.select("doc_id", text_column(docs).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")  # at most ``limit`` pairs of numbers
