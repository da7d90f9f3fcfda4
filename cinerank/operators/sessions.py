"""Sessions of users, and which item follows which within them.

Two ratings are neighbours in a session if no more than a day lies between them, so the
one before a user's first rating of a day can only be the last of the day before. Days
are therefore put in order on their own and joined at their ends: a bulk account with
years of ratings is spread over as many keys as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def neighbouring_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, next_item_id) of every two successive ratings at most 24 hours apart.

    ``ratings`` has row_id, user_id, item_id and rated_at (not NULL). Of rows equal but
    for row_id only the first counts. A user's order is that of rated_at, then row_id.
    """
    day = F.floor(F.unix_seconds("rated_at") / DAY_SECONDS)
    keyed = ratings.select("user_id", day.alias("day"), "item_id", "rated_at", "row_id").repartition("user_id", "day")
    rows = keyed.groupBy("user_id", "day", "item_id", "rated_at").agg(F.min("row_id").alias("row_id"))
    order = Window.partitionBy("user_id", "day").orderBy("rated_at", "row_id")
    within = rows.select("user_id", "item_id", F.lead("item_id").over(order).alias("next_item_id"))
    entry = F.struct("rated_at", "row_id", "item_id")
    ends = rows.groupBy("user_id", "day").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    before = ends.select("user_id", (F.col("day") + 1).alias("day"), "last")
    apart = F.unix_micros("first.rated_at") - F.unix_micros("last.rated_at")
    across = ends.select("user_id", "day", "first").join(before, ["user_id", "day"]).where(apart <= DAY_SECONDS * 1_000_000)
    return within.where("next_item_id is not null").unionByName(
        across.select("user_id", F.col("last.item_id").alias("item_id"), F.col("first.item_id").alias("next_item_id")))


def item_transitions(ratings: DataFrame) -> DataFrame:
    """How often each item is followed by another in a session: n_times, n_users and the share of all that follow."""
    moves = neighbouring_ratings(ratings).where("item_id != next_item_id")
    by_user = moves.groupBy("item_id", "next_item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = by_user.groupBy("item_id", "next_item_id").agg(F.sum("n").alias("n_times"), F.count("user_id").alias("n_users"))
    totals = counts.groupBy("item_id").agg(F.sum("n_times").alias("total"))
    return counts.join(totals, "item_id").select("item_id", "next_item_id", "n_times", "n_users",
                                                 (F.col("n_times") / F.col("total")).alias("share"))
