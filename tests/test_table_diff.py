"""Differences between table versions: planted changes, odd values, and trees kept from before."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinerank.operators.table_diff import differing_ranges, digest_tree, table_diff

COLUMNS = "k long, a double, b double, c string"


def test_planted_changes_are_found(spark):
    old = spark.range(-2000, 60000, 7).select(F.col("id").alias("k"), (F.col("id") % 5).cast("double").alias("a"),
                                              F.lit(None).cast("double").alias("b"), F.lit("x").alias("c"))
    fresh = spark.createDataFrame([(1, 1.0, None, "new")], COLUMNS)
    changed = F.when(F.col("k") == 6302, F.lit(9.0)).otherwise(F.col("a"))
    new = old.where("k != -1993").withColumn("a", changed).unionByName(fresh)
    found = sorted(map(tuple, table_diff(old, new, "k").collect()))
    assert found == [(-1993, "removed", old.where("k = -1993").first()["a"], None, "x"), (1, "added", 1.0, None, "new"),
                     (6302, "changed", 9.0, None, "x")]
    back = {(row["k"], row["change"]) for row in table_diff(new, old, "k").collect()}
    assert back == {(-1993, "added"), (1, "removed"), (6302, "changed")}
    trees = [digest_tree(version, "k") for version in (old, new)]
    assert sorted(row["range"] for row in differing_ranges(*trees).collect()) == [-8, 0, 24]
    assert table_diff(old, new, "k", *trees).count() == 3
    assert table_diff(new, new.select("c", "b", "a", "k").select(*new.columns), "k").count() == 0


def test_null_and_nan_equal_themselves_only(spark):
    rows = [(1, None, 5.0, "x"), (2, math.nan, 0.0, None), (3, None, None, None)]
    moved = [(1, 5.0, None, "x"), (2, math.nan, 0.0, None), (3, None, None, "")]
    old, new = (spark.createDataFrame(r, COLUMNS) for r in (rows, moved))
    assert table_diff(old, old, "k").count() == 0
    assert sorted(row["k"] for row in table_diff(old, new, "k").collect()) == [1, 3]
    assert {row["change"] for row in table_diff(old.limit(0), new, "k").collect()} == {"added"}
