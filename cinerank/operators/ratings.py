"""Row-level operators over ratings: usable rows, filters, unions, splits, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.hashing import sample_key, split_bucket, split_name


def usable(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is neither NULL nor NaN; repeats and off-scale values stay."""
    return ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


def project_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, rating) training triples."""
    return ratings.select("user_id", "item_id", "rating")


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one id column (partially aggregated before the shuffle)."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def filter_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``ratings`` whose user_id is in ``users`` (a semi join; repeats in ``users`` are harmless)."""
    return ratings.join(distinct_ids(users, "user_id"), "user_id", "left_semi").select(*ratings.columns)


def union_ratings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL of stored usable ratings and new starter ratings, tagged by source."""
    cols = ["user_id", "item_id", "rating"]
    return (usable(stored).select(*cols, F.lit("stored").alias("source"))
            .unionByName(new.select(*cols, F.lit("newcomer").alias("source"))))


def with_split(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``split`` ('train', 'validation', 'test') from the hash bucket of (user, item).

    The split depends only on the pair, so repeats of a pair stay together and
    the result does not depend on partitioning or row order.
    """
    return ratings.withColumn("split", split_name(split_bucket(F.col("user_id"), F.col("item_id"), seed)))


def split_part(ratings: DataFrame, name: str, seed: int = 0) -> DataFrame:
    return with_split(ratings, seed).where(F.col("split") == name).drop("split")


def random_split(ratings: DataFrame, seed: int = 0) -> list[DataFrame]:
    """Spark's row-level 6:2:2 random split; membership depends on partitioning."""
    return ratings.randomSplit([6.0, 2.0, 2.0], seed)


def top_user_ids(ratings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest user ids, once with repeats ('all') and once distinct ('distinct')."""
    w = Window.partitionBy("mode").orderBy(F.col("user_id").desc())
    everyone = ratings.select("user_id").orderBy(F.col("user_id").desc()).limit(n)
    distinct = distinct_ids(ratings, "user_id").orderBy(F.col("user_id").desc()).limit(n)
    both = (everyone.select(F.lit("all").alias("mode"), "user_id")
            .unionByName(distinct.select(F.lit("distinct").alias("mode"), "user_id")))
    return both.select("mode", F.row_number().over(w).cast("int").alias("pos"), "user_id")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    pos_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols`` (a total order).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    name = pos_col or "_pos"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    if pos_col is None:
        return ranked.drop(name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def sample_per_user(ratings: DataFrame, m: int = 20) -> DataFrame:
    """At most ``m`` usable rows per user, chosen by the md5 order of row_id (ties by row_id)."""
    keyed = usable(ratings).withColumn("_key", sample_key(F.col("row_id")))
    top = top_k_per_group(keyed, ["user_id"], [F.col("_key"), F.col("row_id")], m)
    return top.select("row_id", "user_id", "item_id", "rating")
