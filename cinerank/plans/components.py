"""Single building blocks as jobs over the stored tables.

These expose the pieces the pipelines are made of (projections, support
filters, joins of scores with titles and counts, table scans and writes,
RMSE, model choice, top-k) on their own, so each can be run and checked
against the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import evaluate
from cinerank.operators.factors import predict_pairs as score_pairs
from cinerank.operators.factors import stand_in_model
from cinerank.operators.ratings import project_ratings as triples
from cinerank.operators.ratings import split_part, usable
from cinerank.operators.recommend import top_k_unrated
from cinerank.operators.stats import item_rating_counts as counts_per_item
from cinerank.operators.stats import supported_items
from cinerank.plans.inputs import DEFAULT_NEWCOMER_SQL, USABLE_SQL, default_newcomer, tables
from cinerank.plans.scoring import ITEM_FACTORS_SQL, USER_FACTORS_SQL
from cinerank.plans.training import chosen_model
from cinerank.sources.tables import job_store

PROJECT_RATINGS_SQL = f"SELECT user_id, item_id, rating FROM ratings WHERE {USABLE_SQL}"


def project_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed training triples (user_id, item_id, rating) of the usable ratings."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return triples(usable(ratings))


PROJECT_ITEM_TITLES_SQL = "SELECT item_id, title FROM movies"


def project_item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id-to-title lookup of the catalog."""
    (movies,) = tables(spark, tables_dir, "movies")
    return movies.select("item_id", "title")


PROJECT_IDS_SQL = """
SELECT 'user' AS kind, user_id AS id FROM ratings
UNION ALL SELECT 'item' AS kind, item_id AS id FROM movies
"""


def project_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids of every rating row and item ids of the catalog, repeats kept."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return (ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
            .unionByName(movies.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"))))


ITEM_RATING_COUNTS_SQL = f"SELECT item_id, count(*) AS n_ratings FROM ratings WHERE {USABLE_SQL} GROUP BY item_id"


def item_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rating count per item (the mean is pruned away by the optimizer)."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return counts_per_item(ratings)


FILTER_MIN_SUPPORT_SQL = f"""
SELECT item_id, title, n_ratings
FROM (SELECT item_id, count(*) AS n_ratings FROM ratings WHERE {USABLE_SQL} GROUP BY item_id HAVING count(*) > 25)
JOIN movies USING (item_id)
"""


def filter_min_support(spark: SparkSession, tables_dir: str, min_support: int = 25) -> DataFrame:
    """Catalog items with strictly more than ``min_support`` usable ratings, with titles."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return (supported_items(ratings, movies, min_support).join(movies.select("item_id", "title"), "item_id")
            .select("item_id", "title", "n_ratings"))


SCAN_TABLE_SQL = "SELECT row_id, user_id, item_id, rating, rated_at FROM ratings"


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ratings table, columns by name."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return ratings


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ratings as a new version of the store's ``ratings_copy`` table and read it back."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    store = job_store(spark, tables_dir)
    store.overwrite("ratings_copy", ratings)
    return store.read("ratings_copy")


def create_table_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's ``ratings_base`` table; created with the ratings schema and rows if missing."""
    store = job_store(spark, tables_dir)
    if not store.exists("ratings_base"):
        # One write: a stop leaves no table, never an empty one.
        (ratings,) = tables(spark, tables_dir, "ratings")
        store.overwrite("ratings_base", ratings)
    return store.read("ratings_base")


PREVIEW_ROWS_SQL = "SELECT * FROM ratings ORDER BY row_id LIMIT 10"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` ratings in arrival order (a top-n, not a full sort)."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return ratings.orderBy("row_id").limit(n)


_STAND_IN_PAIRS_SQL = f"""
WITH uf AS (SELECT user_id, {USER_FACTORS_SQL} AS uf FROM (SELECT DISTINCT user_id FROM ratings WHERE {USABLE_SQL})),
itf AS (SELECT item_id, {ITEM_FACTORS_SQL} AS itf FROM (SELECT DISTINCT item_id FROM movies)),
p AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE {USABLE_SQL}),
s AS (SELECT user_id, item_id, list_dot_product(uf, itf) AS prediction
      FROM p JOIN uf USING (user_id) JOIN itf USING (item_id))
"""

JOIN_TITLES_SQL = f"{_STAND_IN_PAIRS_SQL} SELECT user_id, item_id, prediction, title FROM s JOIN movies USING (item_id)"


def _stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    pairs = usable(ratings).select("user_id", "item_id").distinct()
    return score_pairs(pairs, stand_in_model(ratings, movies)).select("user_id", "item_id", "prediction")


def join_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores (stand-in factors, rated pairs) joined to titles; items outside the catalog vanish."""
    (movies,) = tables(spark, tables_dir, "movies")
    return _stand_in_scores(spark, tables_dir).join(movies.select("item_id", "title"), "item_id").select(
        "user_id", "item_id", "prediction", "title")


JOIN_RATING_COUNTS_SQL = f"""{_STAND_IN_PAIRS_SQL},
c AS (SELECT item_id, count(*) AS n_ratings FROM ratings WHERE {USABLE_SQL} GROUP BY item_id)
SELECT user_id, item_id, prediction, n_ratings FROM s JOIN c USING (item_id)
"""


def join_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores joined to usable rating counts; items never rated usably vanish."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return _stand_in_scores(spark, tables_dir).join(counts_per_item(ratings), "item_id").select(
        "user_id", "item_id", "prediction", "n_ratings")


def join_actual_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation ratings with the chosen model's prediction of their pair, each rating once."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    model = chosen_model(spark, tables_dir).model
    rows = split_part(usable(ratings), "validation")
    return evaluate.join_actual_predicted(rows, model).select("row_id", "user_id", "item_id", "rating", "prediction")


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the chosen model with scored and dropped counts."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    model = chosen_model(spark, tables_dir).model
    return evaluate.rmse_report(split_part(usable(ratings), "validation"), model)


def best_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen rank and its validation RMSE (least finite RMSE, earliest rank on ties)."""
    selection = chosen_model(spark, tables_dir)
    best = selection.metrics[selection.best]
    return spark.createDataFrame([(best["rank"], best["validation_rmse"])], "rank int, validation_rmse double")


def predict_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen model's scores of the distinct rated pairs; pairs without factors are dropped."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    model = chosen_model(spark, tables_dir).model
    pairs = usable(ratings).select("user_id", "item_id").distinct()
    return score_pairs(pairs, model).select("user_id", "item_id", "prediction")


def top_k_predictions(spark: SparkSession, tables_dir: str, k: int = 5, min_support: int = 25) -> DataFrame:
    """Top ``k`` unrated, well-supported movies per requested user under the chosen model."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    model = chosen_model(spark, tables_dir).model
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    support = supported_items(ratings, movies, min_support)
    rated = usable(ratings).select("user_id", "item_id")
    return top_k_unrated(model, support, rated, k, users=requests.select(F.col("user_id").cast("bigint")))


INLINE_RATINGS_SQL = f"""
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating FROM newcomer_ratings
WHERE user_id = {DEFAULT_NEWCOMER_SQL}
"""


def inline_ratings(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """One new user's starter ratings as training triples, ratings widened to double."""
    ratings, newcomers = tables(spark, tables_dir, "ratings", "newcomer_ratings")
    u = user_id if user_id is not None else default_newcomer(ratings, newcomers)
    return newcomers.where(F.col("user_id") == F.lit(u)).select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"))
