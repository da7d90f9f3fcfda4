"""Reasons for recommendations: the liked movies that speak most for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.als import DEFAULT_REG_PARAM
from cinerank.operators.ratings import distinct_ids, project_ratings, top_k_per_group, usable
from cinerank.operators.reasons import rating_weights
from cinerank.operators.recommend import top_k_unrated
from cinerank.plans.inputs import tables
from cinerank.plans.recommend import fit_with_support
from cinerank.session import cut_lineage


def explain_recommendations(spark: SparkSession, tables_dir: str, k: int = 5, n_reasons: int = 3, liked_from: float = 4.0,
                            min_support: int = 25, rank: int = 4) -> DataFrame:
    """For each requested user's ``k`` recommendations, up to ``n_reasons`` liked movies with the greatest weight.

    A movie is liked if one of the user's ratings of it is ``liked_from`` or more. Only
    positive weights are reasons; the smaller id comes first among equal ones.
    """
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    users = distinct_ids(requests.select(F.col("user_id").cast("bigint").alias("user_id")), "user_id")
    good = project_ratings(usable(ratings))
    model, support = fit_with_support(good, ratings, movies, rank, min_support)
    mine = good.join(users, "user_id", "left_semi")
    top = cut_lineage(top_k_unrated(model, support, mine, k, users=users).select("user_id", "item_id", "prediction"))
    weights = rating_weights(mine, top, model.items, rank, DEFAULT_REG_PARAM)
    titles = movies.select(F.col("item_id").alias("reason_item_id"), F.col("title").alias("reason_title"))
    reasons = (weights.where((F.col("weight") > 0) & (F.col("best_rating") >= liked_from))
               .withColumnRenamed("rated_item_id", "reason_item_id").join(titles, "reason_item_id"))
    order = [F.col("weight").desc(), F.col("reason_item_id")]
    return top_k_per_group(reasons, ["user_id", "item_id"], order, n_reasons, pos_col="reason_pos").select(
        "user_id", "item_id", "prediction", "reason_pos", "reason_item_id", "reason_title", "weight")
