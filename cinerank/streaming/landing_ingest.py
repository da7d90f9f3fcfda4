"""Incremental ingest of landing rating files with a file-stream source.

New files under ``<landing>/<batch>/ratings*.csv`` are picked up as they
land. The stream's checkpoint records which files were processed, so after a
stop or crash the job resumes with the files not yet done. Each micro-batch
numbers its files' lines, validates them, and commits the valid rows and the
quarantined lines once per batch id, so every valid line is loaded exactly
once, keyed by (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinerank.session import MAX_FILE_AGE
from cinerank.plans.ingest import parse_rating_lines, rejected
from cinerank.sources.landing import number_lines, qualified
from cinerank.sources.tables import TableStore

INGESTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])


def ingest_rating_files_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                               table: str = "ratings_ingested", quarantine: str = "ratings_ingest_quarantine",
                               max_files_per_trigger: int = 1) -> StreamingQuery:
    """Load rating files as they land, resuming from ``checkpoint`` after a stop."""
    read_base, base = qualified(spark, landing_dir)
    lines = (spark.readStream.format("text").option("lineSep", "\n")
             .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
             .load(f"{read_base}/*/ratings*.csv")
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block")))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(number_lines(batch, base, ".csv")).persist()
        store.commit_batch(table, batch_id, parsed.where(F.col("reason").isNull()).select(
            *[f.name for f in INGESTED_SCHEMA.fields]))
        store.commit_batch(quarantine, batch_id, rejected(parsed))
        parsed.unpersist()

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingested_ratings(store: TableStore, table: str = "ratings_ingested") -> DataFrame:
    """Everything the incremental ingest has loaded so far."""
    return store.read_batches(table, INGESTED_SCHEMA)
