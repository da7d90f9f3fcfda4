"""The state of streams is kept on disk, not in the executors' memory."""

from __future__ import annotations

import datetime as dt

from cinerank.sources.tables import RATINGS_SCHEMA, TableStore
from cinerank.streaming import ratings_stream


def test_state_lies_in_rocksdb_and_settings_are_restored(spark, tmp_path):
    values = {"row_id": 1, "user_id": 2, "item_id": 3, "rating": 4.0, "rated_at": dt.datetime(2024, 1, 1)}
    row = tuple(values[name] for name in RATINGS_SCHEMA.fieldNames())
    spark.createDataFrame([row], RATINGS_SCHEMA).write.parquet(f"{tmp_path}/source")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before, store = spark.conf.get(setting), TableStore(spark, f"{tmp_path}/store")
    ratings_stream.item_stats_stream(spark, f"{tmp_path}/source", store, f"{tmp_path}/checkpoint",
                                     state_partitions=1).awaitTermination()
    assert [tuple(r) for r in ratings_stream.read_item_stats(store).collect()] == [(3, 1, 4.0)]
    assert spark.conf.get(setting) == before
    assert list((tmp_path / "checkpoint" / "state").rglob("*.zip"))
