"""Reporting jobs over the stored ratings and catalog.

Each job takes ``(spark, tables_dir)``, reads the tables it needs and returns
a DataFrame. Beside each job, an ``*_SQL`` constant states the same result in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import quality, sketches, stats
from cinerank.operators.candidates import candidate_pairs as pair_users_with_items
from cinerank.operators.candidates import unrated_items_for_user as unrated_for_one
from cinerank.operators.candidates import unrated_items_per_user as unrated_for_many
from cinerank.operators.ratings import filter_users as filter_rows_by_user
from cinerank.operators.ratings import sample_per_user, top_user_ids as largest_user_ids
from cinerank.operators.ratings import union_ratings as union_stored_and_new
from cinerank.operators.ratings import usable, with_split
from cinerank.operators.sequence import late_rows, number_rows
from cinerank.plans.inputs import DEFAULT_NEWCOMER_SQL, USABLE_SQL, default_newcomer, tables
from cinerank.sources.tables import job_store

ON_SCALE_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
SPLIT_BUCKET_SQL = "CAST('0x' || substr(md5(concat_ws(':', 0, user_id, item_id)), 1, 8) AS BIGINT) % 10"


# --- per-item and per-user summaries -------------------------------------------------

ITEM_RATING_STATS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE {USABLE_SQL} GROUP BY item_id
"""


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support figures: usable rating count and mean per item, repeats counted."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return stats.item_rating_stats(ratings)


USER_RATED_ITEMS_SQL = f"""
SELECT user_id, list_sort(list(item_id)) AS items
FROM ratings WHERE {USABLE_SQL} GROUP BY user_id
"""


def user_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's usable rated items as one ascending list, repeats kept."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return stats.user_rated_items(ratings)


POPULAR_ITEMS_SQL = f"""
WITH s AS (
  SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM ratings WHERE {USABLE_SQL} GROUP BY item_id HAVING count(*) > 25)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, item_id) AS INTEGER) AS pos,
       item_id, title, n_ratings, avg_rating
FROM s JOIN movies USING (item_id)
ORDER BY pos LIMIT 20
"""


def popular_items_min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-personal top 20: best mean rating among catalog items with more than 25 ratings."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return stats.popular_items(ratings, movies, min_support=25, k=20)


TOP_USER_IDS_SQL = """
SELECT * FROM (
  SELECT 'all' AS mode, CAST(row_number() OVER (ORDER BY user_id DESC) AS INTEGER) AS pos, user_id
  FROM ratings) WHERE pos <= 3
UNION ALL
SELECT * FROM (
  SELECT 'distinct' AS mode, CAST(row_number() OVER (ORDER BY user_id DESC) AS INTEGER) AS pos, user_id
  FROM (SELECT DISTINCT user_id FROM ratings)) WHERE pos <= 3
"""


def top_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest user ids over all rows, with repeats ('all') and distinct."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return largest_user_ids(ratings, 3)


USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT item_id) AS n_items,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE {USABLE_SQL} GROUP BY user_id
"""


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity: count, mean, distinct items, first and last rating time."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return stats.user_rating_stats(ratings)


RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n_rows, rating IN {ON_SCALE_SQL} AS on_scale
FROM ratings WHERE {USABLE_SQL} GROUP BY rating
"""


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each usable rating value occurs, off-scale values as they are."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return stats.rating_value_histogram(ratings)


GENRE_RATING_STATS_SQL = f"""
WITH parts AS (
  SELECT item_id, lower(trim(unnest(string_split(genres, '|')))) AS genre
  FROM movies WHERE genres IS NOT NULL),
g AS (SELECT DISTINCT item_id, genre FROM parts WHERE genre <> ''),
r AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM ratings WHERE {USABLE_SQL} GROUP BY item_id)
SELECT genre, count(*) AS n_items, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       sum(s) / sum(n) AS avg_rating
FROM g LEFT JOIN r USING (item_id) GROUP BY genre
"""


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings summarised per genre, each movie counted under each of its genres."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return stats.genre_rating_stats(ratings, movies)


DAILY_RATING_COUNTS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch(rated_at) / 86400) AS INTEGER) AS day,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ratings WHERE {USABLE_SQL} AND rated_at IS NOT NULL GROUP BY 1
"""


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings per UTC day with distinct raters and movies."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return stats.daily_rating_counts(ratings)


ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
GROUP BY item_id
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings naming a movie missing from the catalog, per missing id."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return stats.orphan_ratings(ratings, movies)


UNRATED_CATALOG_ITEMS_SQL = f"""
SELECT item_id, title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.item_id = m.item_id AND {USABLE_SQL})
"""


def unrated_catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies nobody has rated usably."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return stats.unrated_catalog_items(ratings, movies)


# --- data quality ------------------------------------------------------------------

_EARLIER_PAIR = "EXISTS (SELECT 1 FROM ratings b WHERE b.row_id < a.row_id AND b.user_id = a.user_id AND b.item_id = a.item_id)"
_EARLIER_COPY = ("EXISTS (SELECT 1 FROM ratings b WHERE b.row_id < a.row_id AND b.user_id = a.user_id "
                 "AND b.item_id = a.item_id AND b.rating IS NOT DISTINCT FROM a.rating "
                 "AND b.rated_at IS NOT DISTINCT FROM a.rated_at)")

RATING_QUALITY_REPORT_SQL = f"""
WITH row_checks AS (
  SELECT count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
         count(*) FILTER (WHERE {USABLE_SQL} AND rating NOT IN {ON_SCALE_SQL}) AS off_scale,
         count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at
  FROM ratings)
SELECT 'null_rating' AS "check", (SELECT null_rating FROM row_checks) AS n_rows
UNION ALL SELECT 'nan_rating', (SELECT nan_rating FROM row_checks)
UNION ALL SELECT 'off_scale', (SELECT off_scale FROM row_checks)
UNION ALL SELECT 'null_rated_at', (SELECT null_rated_at FROM row_checks)
UNION ALL SELECT 'orphan_item', (SELECT count(*) FROM ratings r WHERE NOT EXISTS
                                 (SELECT 1 FROM movies m WHERE m.item_id = r.item_id))
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM ratings a WHERE {_EARLIER_COPY})
UNION ALL SELECT 'rerated', (SELECT count(*) FROM ratings a WHERE {_EARLIER_PAIR} AND NOT {_EARLIER_COPY})
"""


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each data problem in the stored ratings, zero counts included."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return quality.rating_quality_report(ratings, movies)


EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, min(row_id) AS first_row_id, count(*) AS n_copies
FROM ratings GROUP BY user_id, item_id, rating, rated_at HAVING count(*) >= 2
"""


def exact_duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rating rows repeated exactly under different row keys."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return quality.exact_duplicate_groups(ratings)


LATEST_RATING_PER_PAIR_SQL = f"""
SELECT user_id, item_id, row_id, rating, rated_at, n_versions FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
  FROM ratings WHERE {USABLE_SQL}
  WINDOW w AS (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, row_id DESC))
WHERE rn = 1
"""


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated snapshot: the latest usable rating of each pair, written as a table."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    store = job_store(spark, tables_dir)
    store.overwrite("latest_ratings", quality.latest_per_pair(ratings))
    return store.read("latest_ratings")


NEW_USER_ID_CONFLICTS_SQL = """
SELECT n.user_id, e.n_existing, n.n_new
FROM (SELECT user_id, count(*) AS n_new FROM newcomer_ratings GROUP BY user_id) n
JOIN (SELECT user_id, count(*) AS n_existing FROM ratings GROUP BY user_id) e USING (user_id)
"""


def new_user_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newcomer ids that already belong to existing raters."""
    ratings, newcomers = tables(spark, tables_dir, "ratings", "newcomer_ratings")
    return quality.new_user_id_conflicts(ratings, newcomers)


CLEAN_NEWCOMER_RATINGS_SQL = """
SELECT user_id, item_id, rating, entered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY entered_at DESC, rating DESC) AS rn
  FROM newcomer_ratings n
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = n.user_id)
    AND EXISTS (SELECT 1 FROM movies m WHERE m.item_id = n.item_id))
WHERE rn = 1
"""


def clean_newcomer_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newcomer starter ratings ready for a refit: valid users, catalog items, one row per pair."""
    ratings, newcomers, movies = tables(spark, tables_dir, "ratings", "newcomer_ratings", "movies")
    return quality.clean_newcomer_ratings(ratings, newcomers, movies)


DUPLICATE_TITLES_SQL = r"""
WITH k AS (
  SELECT item_id,
         nullif(lower(regexp_replace(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g'),
                                     '\s+', ' ', 'g')), '') AS title_key
  FROM movies)
SELECT title_key, count(DISTINCT item_id) AS n_items, list_sort(list(DISTINCT item_id)) AS item_ids
FROM k WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(DISTINCT item_id) >= 2
"""


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several item ids once case, spacing and Unicode form are ignored."""
    (movies,) = tables(spark, tables_dir, "movies")
    return quality.duplicate_titles(movies)


# --- selections, unions and candidate sets -----------------------------------------

UNION_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, 'stored' AS source FROM ratings WHERE {USABLE_SQL}
UNION ALL
SELECT user_id, item_id, rating, 'newcomer' AS source FROM newcomer_ratings
"""


def union_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored usable ratings plus every newcomer starter rating, tagged by source."""
    ratings, newcomers = tables(spark, tables_dir, "ratings", "newcomer_ratings")
    return union_stored_and_new(ratings, newcomers)


FILTER_USERS_SQL = """
SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM score_requests)
"""


def filter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ratings row of the users named in the score requests."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    return filter_rows_by_user(ratings, requests)


CANDIDATE_PAIRS_SQL = """
SELECT u.user_id, m.item_id
FROM (SELECT DISTINCT user_id FROM score_requests) u CROSS JOIN (SELECT DISTINCT item_id FROM movies) m
"""


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested user paired with every catalog movie."""
    (movies,) = tables(spark, tables_dir, "movies")
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    return pair_users_with_items(requests, movies)


UNRATED_ITEMS_FOR_USER_SQL = f"""
SELECT DISTINCT item_id FROM movies
WHERE item_id NOT IN (SELECT item_id FROM newcomer_ratings WHERE user_id = {DEFAULT_NEWCOMER_SQL})
"""


def unrated_items_for_user(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """Catalog movies a newcomer has not rated yet (default: the smallest new newcomer id)."""
    ratings, newcomers, movies = tables(spark, tables_dir, "ratings", "newcomer_ratings", "movies")
    u = user_id if user_id is not None else default_newcomer(ratings, newcomers)
    return unrated_for_one(u, newcomers, movies)


UNRATED_ITEMS_PER_USER_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM score_requests
           WHERE user_id IN (SELECT user_id FROM ratings WHERE {USABLE_SQL}))
SELECT u.user_id, m.item_id FROM u CROSS JOIN (SELECT DISTINCT item_id FROM movies) m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = m.item_id
                  AND r.rating IS NOT NULL AND NOT isnan(r.rating))
"""


def unrated_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested user with a usable rating, every catalog movie not rated usably."""
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    return unrated_for_many(requests, ratings, movies)


SPLIT_RATINGS_SQL = f"""
SELECT row_id, user_id, item_id,
       CASE WHEN b < 6 THEN 'train' WHEN b < 8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, {SPLIT_BUCKET_SQL} AS b FROM ratings WHERE {USABLE_SQL})
"""


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 60/20/20 train, validation and test assignment by hashed pair."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return with_split(usable(ratings)).select("row_id", "user_id", "item_id", "split")


SAMPLE_RATINGS_PER_USER_SQL = f"""
SELECT row_id, user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY CAST('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8) AS BIGINT), row_id) AS rn
  FROM ratings WHERE {USABLE_SQL})
WHERE rn <= 20
"""


def sample_ratings_per_user(spark: SparkSession, tables_dir: str, m: int = 20) -> DataFrame:
    """A reproducible sample of at most ``m`` usable ratings per user."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sample_per_user(ratings, m)


ASSIGN_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq, row_id, user_id, item_id, rating, rated_at FROM ratings
"""


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the ratings 1..n in arrival (row_id) order without a single-task pass."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return number_rows(ratings, ["row_id"]).select("seq", "row_id", "user_id", "item_id", "rating", "rated_at")


LATE_RATING_DETECTION_SQL = """
SELECT row_id, item_id, rated_at, lag_seconds FROM (
  SELECT row_id, item_id, rated_at,
         CAST(epoch(max(rated_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch(rated_at) AS BIGINT) AS lag_seconds
  FROM ratings)
WHERE rated_at IS NOT NULL AND lag_seconds > 3600
"""


def late_rating_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings arriving more than an hour behind the newest time already seen."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    late = late_rows(ratings, "row_id", "rated_at", tolerance_seconds=3600)
    return late.select("row_id", "item_id", "rated_at", "lag_seconds")


# --- approximate aggregates (checked against exact values by tests, no SQL) ----------

def approx_distinct_raters_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie in one pass with mergeable sketches."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sketches.approx_distinct_raters_per_item(ratings)


def approx_rating_median_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating per movie within 1% rank error."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sketches.approx_median_per_item(ratings)


def approx_item_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each movie's ratings within 1% rank error."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sketches.approx_item_rating_quartiles(ratings)


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies receiving at least 1% of all usable ratings, found with bounded memory."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sketches.heavy_hitter_items(ratings, share=0.01)


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct rated (user, movie) pairs."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return sketches.approx_distinct_pairs(ratings)
