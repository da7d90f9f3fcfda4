"""Tag jobs: normalised tag counts, the tag vocabulary, tag times and item profiles.

Normal tags use Unicode NFC, which DuckDB provides as ``nfc_normalize``; the
``*_SQL`` constants restate each job for the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.times import parse_time_text
from cinerank.operators import stats
from cinerank.plans.inputs import USABLE_SQL, tables

log = logging.getLogger(__name__)

NORMAL_TAG_SQL = (r"nullif(lower(regexp_replace(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g'), "
                  r"'\s+', ' ', 'g')), '')")

TAG_COUNTS_PER_ITEM_SQL = f"""
SELECT item_id, tag, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT item_id, user_id, {NORMAL_TAG_SQL} AS tag FROM tags) WHERE tag IS NOT NULL
GROUP BY item_id, tag
"""


def tag_counts_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each normal tag is applied to each movie, and by how many users."""
    (tags,) = tables(spark, tables_dir, "tags")
    return stats.tag_counts_per_item(tags)


TAG_VOCABULARY_SQL = f"""
SELECT tag, count(*) AS n_rows, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
FROM (SELECT item_id, user_id, {NORMAL_TAG_SQL} AS tag FROM tags) WHERE tag IS NOT NULL
GROUP BY tag
"""


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct normal tags with their reach over movies and users."""
    (tags,) = tables(spark, tables_dir, "tags")
    return stats.tag_vocabulary(tags)


PARSE_TAG_TIMES_SQL = r"""
SELECT user_id, item_id, tag, tagged_at,
  CASE WHEN regexp_full_match(tagged_at, '[0-9]{1,10}') THEN to_timestamp(CAST(tagged_at AS BIGINT))
       WHEN regexp_full_match(tagged_at, '[0-9]{13}') THEN make_timestamp(CAST(tagged_at AS BIGINT) * 1000)
       WHEN regexp_full_match(tagged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(tagged_at || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) END AS parsed_at,
  CASE WHEN regexp_full_match(tagged_at, '[0-9]{1,10}') THEN 'seconds'
       WHEN regexp_full_match(tagged_at, '[0-9]{13}') THEN 'millis'
       WHEN regexp_full_match(tagged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(tagged_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'text'
       ELSE 'unparsed' END AS status
FROM tags
"""


def parse_tag_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag row with its time text parsed to a timestamp and how it was read.

    The number of rows per status is logged, as a quick check of how much of
    the time text could be read.
    """
    (tags,) = tables(spark, tables_dir, "tags")
    parsed, status = parse_time_text(F.col("tagged_at"))
    out = tags.select("user_id", "item_id", "tag", "tagged_at", parsed.alias("parsed_at"), status.alias("status"))
    counts = {r["status"]: r["n_rows"] for r in tag_time_status_counts(out).collect()}
    log.warning("tag times per status: %s", counts)
    return out


def tag_time_status_counts(parsed: DataFrame) -> DataFrame:
    """Rows per parse status of a :func:`parse_tag_times` result."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


ITEM_PROFILE_SQL = f"""
WITH s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
           FROM ratings WHERE {USABLE_SQL} GROUP BY item_id),
t AS (SELECT item_id, tag, count(*) AS n FROM (SELECT item_id, {NORMAL_TAG_SQL} AS tag FROM tags)
      WHERE tag IS NOT NULL GROUP BY item_id, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, tag) AS rn FROM t),
top AS (SELECT item_id, list(tag ORDER BY rn) AS top_tags FROM r WHERE rn <= 3 GROUP BY item_id)
SELECT m.item_id, m.title, coalesce(s.n_ratings, 0) AS n_ratings, s.avg_rating,
       coalesce(top.top_tags, []::VARCHAR[]) AS top_tags
FROM movies m LEFT JOIN s USING (item_id) LEFT JOIN top USING (item_id)
"""


def item_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalog movie: title, rating support and mean, three most used tags."""
    ratings, movies, tags = tables(spark, tables_dir, "ratings", "movies", "tags")
    return stats.item_profile(ratings, movies, tags)
