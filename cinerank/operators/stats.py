"""Aggregates over ratings and the catalog.

Every aggregate is a ``groupBy`` with partial (map-side) aggregation, so a hot
item or user reaches the shuffle as one partial row per map task. Joins with
the catalog happen after aggregation, on per-item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import normal_form
from cinerank.functions.times import utc_day
from cinerank.operators.ratings import distinct_ids, top_k_per_group, usable

ON_SCALE_VALUES = [0.5 * i for i in range(1, 11)]  # 0.5, 1.0, ..., 5.0


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """n_ratings and avg_rating of usable rows per item (repeats and off-scale values count)."""
    return (usable(ratings).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """n_ratings of usable rows per item."""
    return usable(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def supported_items(ratings: DataFrame, movies: DataFrame, min_support: int = 25) -> DataFrame:
    """Catalog items with strictly more than ``min_support`` usable ratings: (item_id, n_ratings)."""
    counts = item_rating_counts(ratings).where(F.col("n_ratings") > min_support)
    return counts.join(distinct_ids(movies, "item_id"), "item_id", "left_semi")


def user_rated_items(ratings: DataFrame) -> DataFrame:
    """Each user's usable rated items as one ascending list, repeats kept."""
    return (usable(ratings).groupBy("user_id")
            .agg(F.sort_array(F.collect_list("item_id")).alias("items")))


def popular_items(ratings: DataFrame, movies: DataFrame, min_support: int = 25, k: int = 20) -> DataFrame:
    """Top ``k`` catalog items by avg_rating among those with n_ratings > min_support.

    Ties go to more ratings, then the smaller item_id. A top-k sort
    (TakeOrderedAndProject) keeps only k rows per task.
    """
    stats = item_rating_stats(ratings).where(F.col("n_ratings") > min_support)
    titled = stats.join(movies.select("item_id", "title"), "item_id")
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()]
    top = titled.orderBy(*order).limit(k)
    return top.select(F.lit(1).alias("_g"), "*").transform(
        lambda d: top_k_per_group(d, ["_g"], order, k, pos_col="pos")
    ).select("pos", "item_id", "title", "n_ratings", "avg_rating")


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: n_ratings, avg_rating, distinct items, first and last rating time."""
    return (usable(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg("rating").alias("avg_rating"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.min("rated_at").alias("first_at"),
                 F.max("rated_at").alias("last_at")))


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct usable rating value, flagging the ten on-scale values."""
    return (usable(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("on_scale", F.col("rating").isin(ON_SCALE_VALUES)))


def item_genres(movies: DataFrame) -> DataFrame:
    """Distinct (item_id, genre): genres split on '|', trimmed, lower-cased, empties dropped."""
    parts = F.transform(F.split(F.col("genres"), r"\|", -1), lambda g: F.lower(F.trim(g)))
    return (movies.where(F.col("genres").isNotNull())
            .select("item_id", F.explode(parts).alias("genre"))
            .where(F.col("genre") != "").distinct())


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: movies with it, and count and mean of their usable ratings.

    Ratings are first reduced to one (count, sum) row per item, so the join
    with the genre lists is per item and a hot item costs nothing extra.
    """
    per_item = (usable(ratings).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    joined = item_genres(movies).join(per_item, "item_id", "left")
    return (joined.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("avg_rating")))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day: usable ratings, distinct users and distinct items (NULL times left out)."""
    rows = usable(ratings).where(F.col("rated_at").isNotNull()).withColumn("day", utc_day(F.col("rated_at")))
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("item_id").alias("n_items")))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per item_id missing from the catalog: rows and distinct users (all rows, usable or not)."""
    orphans = ratings.join(distinct_ids(movies, "item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def unrated_catalog_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog items without any usable rating, with their titles."""
    rated = distinct_ids(usable(ratings), "item_id")
    return movies.select("item_id", "title").join(rated, "item_id", "left_anti")


def tag_counts_per_item(tags: DataFrame) -> DataFrame:
    """Per (item, normal tag): tag rows (repeats included) and distinct users."""
    normal = tags.withColumn("tag", normal_form(F.col("tag"))).where(F.col("tag").isNotNull())
    return (normal.groupBy("item_id", "tag")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))


def tag_vocabulary(tags: DataFrame) -> DataFrame:
    """Per normal tag: rows, distinct items and distinct users."""
    normal = tags.withColumn("tag", normal_form(F.col("tag"))).where(F.col("tag").isNotNull())
    return (normal.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.count_distinct("user_id").alias("n_users")))


def item_profile(ratings: DataFrame, movies: DataFrame, tags: DataFrame, n_tags: int = 3) -> DataFrame:
    """One row per catalog item: title, rating support and mean, and its most used tags."""
    stats = item_rating_stats(ratings)
    per_tag = tag_counts_per_item(tags)
    top = top_k_per_group(per_tag, ["item_id"], [F.col("n_rows").desc(), F.col("tag").asc()], n_tags)
    top_lists = (top.groupBy("item_id")
                 .agg(F.sort_array(F.collect_list(F.struct((-F.col("n_rows")).alias("k"), "tag"))).alias("_t"))
                 .select("item_id", F.transform("_t", lambda s: s["tag"]).alias("top_tags")))
    return (movies.select("item_id", "title")
            .join(stats, "item_id", "left")
            .join(top_lists, "item_id", "left")
            .select("item_id", "title",
                    F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
                    "avg_rating",
                    F.coalesce(F.col("top_tags"), F.array().cast("array<string>")).alias("top_tags")))
