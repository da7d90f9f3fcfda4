"""Structured Streaming jobs over ratings arriving as Parquet files.

Every job reads a folder that new rating files land in, keeps its progress
(and aggregation state) in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes what has arrived, then stops. Run it
again with the same checkpoint and it resumes where it stopped, never reading
a file twice. Outputs go to a :class:`TableStore`: stateful jobs commit only the keys a
micro-batch changed, once per batch id, and readers merge those deltas with a
periodically compacted base; appended outputs are committed once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.session import MAX_FILE_AGE
from cinerank.functions.times import utc_hour_start
from cinerank.operators.ratings import usable
from cinerank.sources.tables import RATINGS_SCHEMA, TableStore


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ratings_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The rating files of ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
            .parquet(source_dir))


def start_available_now(writer, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` (a DataStreamWriter) on what has arrived, then stop.

    ``state_partitions`` sets how many state-store partitions a stateful query
    gets the first time it starts with ``checkpoint`` (later restarts keep the
    number recorded there). State is kept in RocksDB, on disk, as it grows with the keys
    ever seen. The session's settings are restored right after.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark = SparkSession.getActiveSession()
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _start(df: DataFrame, mode: str, checkpoint: str, write, state_partitions: int | None = None) -> StreamingQuery:
    return start_available_now(df.writeStream.outputMode(mode).foreachBatch(write), checkpoint, state_partitions)


def read_updates(store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """A table kept as a compacted base plus per-batch deltas; the newest update per key wins.

    Every delta row carries the running value of its key as of its batch
    (update output mode), so the row from the highest batch id is current.
    """
    meta = store.metadata(table) or {}
    through = meta.get("through_batch", -1)
    deltas = store.read_batches(f"{table}_deltas", after=through) if _has_batches(store, table) else None
    parts = [d for d in (store.read(table) if store.exists(table) else None, deltas) if d is not None]
    if not parts:
        raise FileNotFoundError(f"table {table!r} has no rows yet")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    value_cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    newest = F.max(F.struct("_batch", *value_cols)).alias("_n")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in value_cols])


def _has_batches(store: TableStore, table: str) -> bool:
    from cinerank.sources import fs
    return bool(fs.list_children(store.spark, f"{store.root}/{table}_deltas/batches"))


def _updates_writer(store: TableStore, table: str, keys: list[str], compact_every: int):
    """foreachBatch writer: commit the changed keys once per batch id, compact every few batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.commit_batch(f"{table}_deltas", batch_id, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")))
        if (batch_id + 1) % compact_every == 0:
            merged = read_updates(store, table, keys).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            store.overwrite(table, merged, metadata={"through_batch": batch_id})
    return write


def item_stats_stream(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                      table: str = "item_stats", compact_every: int = 8,
                      max_files_per_trigger: int = 1,
        state_partitions: int | None = None) -> StreamingQuery:
    """Per-item usable rating count and mean, kept current as files arrive.

    State is one (count, sum) per item in the checkpointed state store. Each
    micro-batch commits only the items it changed (update mode); read the
    table with :func:`read_item_stats`.
    """
    agg = (usable(ratings_stream(spark, source_dir, max_files_per_trigger)).groupBy("item_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")))
    return _start(agg, "update", checkpoint, _updates_writer(store, table, ["item_id"], compact_every),
                  state_partitions)


def read_item_stats(store: TableStore, table: str = "item_stats") -> DataFrame:
    rows = read_updates(store, table, ["item_id"])
    return rows.select("item_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))


def hourly_item_counts_stream(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                              table: str = "hourly_item_counts", compact_every: int = 8,
                              max_files_per_trigger: int = 1,
        state_partitions: int | None = None) -> StreamingQuery:
    """Usable ratings per item per UTC hour; late rows still count in their own hour.

    Without a watermark every (item, hour) stays in state, which is what
    counting arbitrarily late rows requires; each micro-batch commits only
    the (item, hour) counts it changed. Read with :func:`read_updates`.
    """
    rows = usable(ratings_stream(spark, source_dir, max_files_per_trigger)).where(F.col("rated_at").isNotNull())
    agg = (rows.groupBy("item_id", utc_hour_start(F.col("rated_at")).alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("n_ratings")))
    return _start(agg, "update", checkpoint,
                  _updates_writer(store, table, ["item_id", "hour_start"], compact_every), state_partitions)


def _newest_per_pair(rows: DataFrame) -> DataFrame:
    key = F.struct(F.col("rated_at").isNotNull().alias("has_time"), "rated_at", "row_id", "rating")
    return (rows.groupBy("user_id", "item_id").agg(F.max(key).alias("_w"))
            .select("user_id", "item_id", F.col("_w.row_id").alias("row_id"),
                    F.col("_w.rating").alias("rating"), F.col("_w.rated_at").alias("rated_at")))


def latest_rating_stream(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                         table: str = "latest_ratings", compact_every: int = 8,
                         max_files_per_trigger: int = 1,
        state_partitions: int | None = None) -> StreamingQuery:
    """Upsert the stream into a table of the current rating per (user, item).

    The state keeps the winning row per pair (latest time, NULL oldest, then
    larger row_id). Each micro-batch commits only its changed pairs, once per
    batch id, so a batch costs work in proportion to its own size; every
    ``compact_every`` batches the merged table is written as a new base
    version. Read with :func:`read_latest_ratings`.
    """
    agg = _newest_per_pair(usable(ratings_stream(spark, source_dir, max_files_per_trigger)))
    return _start(agg, "update", checkpoint,
                  _updates_writer(store, table, ["user_id", "item_id"], compact_every), state_partitions)


def read_latest_ratings(store: TableStore, table: str = "latest_ratings") -> DataFrame:
    return read_updates(store, table, ["user_id", "item_id"]).select(
        "user_id", "item_id", "row_id", "rating", "rated_at")


def watermarked_counts_stream(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                              table: str = "hourly_counts_closed", delay: str = "2 hours",
                              max_files_per_trigger: int = 1,
        state_partitions: int | None = None) -> StreamingQuery:
    """Hourly per-item counts that are emitted once the watermark passes the hour.

    Rows older than the watermark (newest time seen minus ``delay``) are
    dropped, and state for closed hours is released, so state stays bounded.
    Each closed hour is appended exactly once.
    """
    rows = (usable(ratings_stream(spark, source_dir, max_files_per_trigger))
            .where(F.col("rated_at").isNotNull()).withWatermark("rated_at", delay))
    agg = (rows.groupBy(F.window("rated_at", "1 hour").alias("w"), "item_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"))
           .select("item_id", F.col("w.start").alias("hour_start"), "n_ratings"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.commit_batch(table, batch_id, batch)
    return _start(agg, "append", checkpoint, write, state_partitions)
