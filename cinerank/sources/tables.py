"""The ratings store: typed input tables and a versioned table store for outputs.

Input tables are Parquet folders or files named after the table
(``<folder>/<name>.parquet``). Job outputs go to a :class:`TableStore`, where
every overwrite is written as a new version folder and becomes visible only
once Spark has committed it, so readers keep seeing the previous version
until the new one is complete.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources import fs

RATINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.StringType()),
])

NEWCOMER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("entered_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "tags": TAGS_SCHEMA,
    "newcomer_ratings": NEWCOMER_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; columns are selected by name, never by position."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class TableStore:
    """Parquet tables under one root, each overwrite committed as a new version.

    Layout: ``<root>/<name>/v000001/`` ... Spark's ``_SUCCESS`` marker, written
    at job commit, marks a version as complete; readers take the newest
    complete version. Appends add files to the newest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[int]:
        out = []
        for child, is_dir in fs.list_children(self.spark, f"{self.root}/{name}"):
            if is_dir and child.startswith("v") and child[1:].isdigit():
                out.append(int(child[1:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            path = f"{self.root}/{name}/v{version:06d}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def create_if_absent(self, name: str, schema: T.StructType) -> DataFrame:
        """Return the table, creating it empty with ``schema`` if it has no version."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], schema))
        return self.read(name)

    def overwrite(self, name: str, df: DataFrame, metadata: dict | None = None) -> str:
        """Write ``df`` as a new version; the previous one stays readable meanwhile."""
        versions = self._versions(name)
        path = f"{self.root}/{name}/v{(versions[-1] + 1 if versions else 1):06d}"
        df.write.mode("errorifexists").parquet(path)
        if metadata is not None:
            fs.write_text(self.spark, f"{path}.json",
                          json.dumps({**metadata, "written_at": time.time()}, sort_keys=True))
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to the newest version (creating one if needed)."""
        path = self.current_path(name)
        if path is None:
            return self.overwrite(name, df)
        df.write.mode("append").parquet(path)
        return path

    def commit_batch(self, name: str, batch_id: int, df: DataFrame) -> bool:
        """Write one micro-batch's rows exactly once; returns False if it was already committed.

        Each attempt writes to its own folder; a batch counts as committed
        once one attempt has Spark's ``_SUCCESS`` marker. A replayed batch
        (same id after a restart) finds that marker and is skipped, and a
        crashed attempt's partial files are simply never read.
        """
        if self._committed_attempt(name, batch_id) is not None:
            return False
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batches/{batch_id:012d}/{uuid.uuid4().hex}")
        return True

    def _committed_attempt(self, name: str, batch_id: int) -> str | None:
        folder = f"{self.root}/{name}/batches/{batch_id:012d}"
        for attempt, is_dir in sorted(fs.list_children(self.spark, folder)):
            if is_dir and fs.exists(self.spark, f"{folder}/{attempt}/_SUCCESS"):
                return f"{folder}/{attempt}"
        return None

    def read_batches(self, name: str, schema: T.StructType | None = None, after: int = -1) -> DataFrame:
        """Committed micro-batches of a table with batch id above ``after`` (one attempt per batch)."""
        paths = []
        for batch, is_dir in sorted(fs.list_children(self.spark, f"{self.root}/{name}/batches")):
            if is_dir and batch.isdigit() and int(batch) > after:
                attempt = self._committed_attempt(name, int(batch))
                if attempt is not None:
                    paths.append(attempt)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed batch under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def metadata(self, name: str) -> dict | None:
        path = self.current_path(name)
        if path is None:
            return None
        text = fs.read_text(self.spark, f"{path}.json")
        return json.loads(text) if text else None


def job_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The output store for jobs over the tables in ``tables_dir``.

    It lives in Spark's warehouse folder, in a namespace keyed by the input
    folder so that runs over different inputs never mix.
    """
    from cinerank.session import dataset_key, warehouse_root
    return TableStore(spark, f"{warehouse_root(spark).rstrip('/')}/cinerank/{dataset_key(tables_dir)}")
