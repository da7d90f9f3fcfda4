"""Sums over any date range from nested blocks of days.

Days are summed into blocks of 1, 2, 4, 8 ... days that start at multiples of their
length. A range of d days is made up of at most two blocks of each length up to d, so a
range costs a few joined rows however many ratings fall into it, and overlapping ranges
share their blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_number(day: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(day).cast("bigint")


def block_sums(ratings: DataFrame, levels: int) -> DataFrame:
    """(item_id, level, block, n, total): count and sum of ratings in blocks of 2^level days, for ``levels`` levels.

    ``ratings`` has item_id, day (a date) and rating.
    """
    rated = ratings.where("rating is not null")
    days = rated.groupBy("item_id", day_number(F.col("day")).alias("day")).agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    blocks = days.select("item_id", "day", "n", "total", level).withColumn("block", F.expr("shiftright(day, level)"))
    return blocks.groupBy("item_id", "level", "block").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _at_level(level: int):
    return lambda block: F.struct(F.lit(level).alias("level"), block.alias("block"))


def _blocks_of_range(levels: int) -> Column:
    """The blocks that make up the days from ``first`` to before ``stop``, as structs of level and block.

    At each level the range may have one odd block at its start and one at its end that
    no larger block covers. The last level takes all that is left.
    """
    found = []
    for level in range(levels):
        size = 1 << level
        low, high = F.ceil(F.col("first") / size), F.floor(F.col("stop") / size)
        if level == levels - 1:
            rest = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        else:
            start = F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), low)
            end = F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), high - 1)
            rest = F.array_compact(F.array(start, end))
        found.append(F.transform(rest, _at_level(level)))
    return F.concat(*found)


def range_stats(ratings: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with n and avg of the item's ratings from ``first_day`` to ``last_day``, both included.

    ``ratings`` has item_id, day and rating; ``ranges`` has a unique range_id, item_id,
    first_day and last_day. Without ratings, or if the range ends before it starts, n is
    0 and avg NULL.
    """
    days = ranges.select("range_id", "item_id", day_number(F.col("first_day")).alias("first"),
                         (day_number(F.col("last_day")) + 1).alias("stop"))
    longest = days.agg(F.max(F.col("stop") - F.col("first"))).first()[0] or 1
    levels = max(1, int(longest).bit_length())
    needed = days.select("range_id", "item_id", F.inline(_blocks_of_range(levels)))
    # Items without a range are left out before their days are summed.
    # Merge joins, as Spark's size estimates miss the rows that a range is turned into: it
    # would send them all through the driver.
    wanted = ratings.join(ranges.select("item_id").distinct().hint("merge"), "item_id", "left_semi")
    sums = needed.hint("merge").join(block_sums(wanted, levels), ["item_id", "level", "block"]).groupBy("range_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    return ranges.join(sums.hint("merge"), "range_id", "left").select(
        *ranges.columns, F.coalesce("n", F.lit(0)).alias("n"), (F.col("total") / F.col("n")).alias("avg"))
