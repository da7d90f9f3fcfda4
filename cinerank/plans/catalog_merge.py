"""Giving films that the catalog holds under several ids one id in all tables.

Ratings, tags and movies change in one commit, so no reader sees ratings with new ids
beside a catalog with the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.films import merged_ids, with_new_ids
from cinerank.plans.inputs import tables
from cinerank.session import cut_lineage
from cinerank.sources.table_set import TableSet
from cinerank.sources.tables import job_store

MERGED = "merged_movies"

MERGE_DUPLICATE_MOVIES_SQL = r"""
WITH k AS (SELECT item_id, lower(regexp_replace(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                  AS film FROM movies),
m AS (SELECT item_id, min(item_id) OVER (PARTITION BY film) AS new_id FROM k WHERE regexp_matches(film, '\([0-9]{4}\)$'))
SELECT row_id, user_id, coalesce(new_id, item_id) AS item_id, rating, rated_at FROM ratings LEFT JOIN m USING (item_id)
"""


def merge_films(ratings: DataFrame, movies: DataFrame, tags: DataFrame, target: TableSet) -> None:
    """Write the three tables to ``target`` with one id per film.

    The movie row of the id that stands is kept. ``merged_movies`` tells where each id went,
    (old_id, new_id), ids merged by earlier runs included. The tables may come from ``target`` itself.
    """
    merged = cut_lineage(merged_ids(movies))
    record = merged
    if MERGED in target.folders():
        earlier = target.read(MERGED).join(merged.select("old_id"), "old_id", "left_anti")
        moved = merged.select(F.col("old_id").alias("new_id"), F.col("new_id").alias("now"))
        record = merged.unionByName(earlier.join(moved, "new_id", "left").select(
            "old_id", F.coalesce("now", "new_id").alias("new_id")))
    kept = movies.join(merged.select(F.col("old_id").alias("item_id")), "item_id", "left_anti").select(*movies.columns)
    target.commit(replace={"ratings": target.stage("ratings", with_new_ids(ratings, merged)),
                           "tags": target.stage("tags", with_new_ids(tags, merged)),
                           "movies": target.stage("movies", kept), MERGED: target.stage(MERGED, record)})


def merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ratings, with one id for each film; the changed tables are written beside the job store's others."""
    target = TableSet(spark, f"{job_store(spark, tables_dir).root}/one_id_per_film")
    merge_films(*tables(spark, tables_dir, "ratings", "movies", "tags"), target)
    return target.read("ratings")
