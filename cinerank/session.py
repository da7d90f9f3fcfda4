"""Session helpers: building a session and locating shared folders.

On a cluster the shared folders come from the session: ``spark.checkpoint.dir``
for checkpoints and scratch data, ``spark.sql.warehouse.dir`` for job output
tables. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import gc
import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# File streams skip files much older than the newest one seen; late deliveries must load all the same.
MAX_FILE_AGE = "36500d"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cinerank",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    If the setting is absent, a ``_checkpoints`` folder inside the warehouse
    folder is used; that folder is shared storage on a cluster as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Spark's warehouse folder, where managed job outputs live."""
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/cinerank-scratch/{purpose}-{uuid.uuid4().hex[:12]}"


class ScratchFolder:
    """A new folder for one run's scratch data, which the run can remove before it ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = scratch_dir(spark, purpose)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def dataset_key(path: str) -> str:
    """Short stable key for an input folder, used to namespace outputs."""
    absolute = os.path.abspath(_strip_scheme(path)) if "://" not in path else path
    return hashlib.md5(absolute.encode("utf-8")).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    Used where later steps read the same rows several times, or where values
    such as scan-time row positions must stay fixed if a task is retried.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Python tells the JVM about once a second which objects it no longer refers to.
RELEASE_SECONDS = 2


def free_shuffles(spark: SparkSession, wait: bool = False) -> None:
    """Have Spark delete the shuffle files of plans that are no longer in use.

    It does so when the driver's memory is collected, which a short loop over small tables
    would not bring about for long while its files pile up. Python's references to plans lie in
    cycles, so they have to be collected first. With ``wait``, plans that were given up just
    before the call are freed too; otherwise they may be left for the next call.
    """
    gc.collect()
    if wait:
        time.sleep(RELEASE_SECONDS)
    spark.sparkContext._jvm.System.gc()
