"""The day on which an item's ratings changed most, found from daily sums.

Ratings are reduced to one row per item and day, with counts and sums in whole half
stars, which add up to the same totals in any order and grouping. Running sums over the
days then compare all that lies before each day with all from that day on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Strengths within this share of the greatest count as equal to it.
TOLERANCE = 1e-9


def mean_shifts(ratings: DataFrame, min_side: int = 25) -> DataFrame:
    """The strongest split of each item: (item_id, shift_day, n_before, avg_before, n_after, avg_after).

    ``ratings`` has item_id, day and half_stars (whole numbers). A split needs more than
    ``min_side`` ratings on either side; its strength is n_before * n_after / (n_before +
    n_after) times the squared difference of the means. The earliest of equally strong
    days wins. Items whose ratings are all equal have no row.
    """
    days = ratings.groupBy("item_id", "day").agg(
        F.count("half_stars").alias("n"), F.sum("half_stars").alias("total"),
        F.min("half_stars").alias("low"), F.max("half_stars").alias("high"))
    item = Window.partitionBy("item_id")
    before = item.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select(
        "item_id", "day", F.sum("n").over(before).alias("n_before"), F.sum("total").over(before).alias("t_before"),
        F.sum("n").over(item).alias("n_all"), F.sum("total").over(item).alias("t_all"),
        (F.min("low").over(item) < F.max("high").over(item)).alias("varied"))
    sides = sides.withColumn("n_after", F.col("n_all") - F.col("n_before")).where(
        F.col("varied") & (F.col("n_before") > min_side) & (F.col("n_after") > min_side))
    means = sides.select("item_id", "day", "n_before", "n_after",
                         (F.col("t_before") / F.col("n_before") / 2).alias("avg_before"),
                         ((F.col("t_all") - F.col("t_before")) / F.col("n_after") / 2).alias("avg_after"))
    weight = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
    scored = means.withColumn("strength", weight * F.pow(F.col("avg_before") - F.col("avg_after"), 2))
    best = scored.withColumn("greatest", F.max("strength").over(item)).where(
        F.col("strength") >= F.col("greatest") * (1 - TOLERANCE))
    first = F.min(F.struct("day", "n_before", "avg_before", "n_after", "avg_after")).alias("s")
    return best.groupBy("item_id").agg(first).select(
        "item_id", F.col("s.day").alias("shift_day"), "s.n_before", "s.avg_before", "s.n_after", "s.avg_after")
