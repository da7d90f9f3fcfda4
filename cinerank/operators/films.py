"""Films that a catalog holds under several ids.

Titles repeat between different films, so only titles that end in their year tell that
two movies are the same film. The smallest id of a film stands for all its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import normal_form

YEAR_AT_END = r"\([0-9]{4}\)\z"


def merged_ids(movies: DataFrame) -> DataFrame:
    """(old_id, new_id) of every movie whose film has a smaller id.

    Titles are compared without regard to case, outer and repeated white space and
    Unicode form. Movies without a title, or whose title has no year, are left out.
    """
    titled = movies.select("item_id", normal_form(F.col("title")).alias("film")).where(F.col("film").rlike(YEAR_AT_END))
    standing = titled.groupBy("film").agg(F.min("item_id").alias("new_id"))
    return titled.join(standing, "film").where("item_id != new_id").select(F.col("item_id").alias("old_id"), "new_id")


def with_new_ids(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each item_id replaced by the id that stands for it; all else, order of columns too, is unchanged."""
    found = rows.join(merged.select(F.col("old_id").alias("item_id"), "new_id"), "item_id", "left")
    return found.withColumn("item_id", F.coalesce("new_id", "item_id")).select(*rows.columns)
