"""Differences between two versions of a table, found through a tree of digests.

The key is cut into ranges, each range is summed up in a digest of its rows, and ranges
are summed up in wider ranges. Two versions are compared from the widest ranges down,
looking only into ranges that differ, and rows are only matched in the narrowest
differing ones. A version's digests can be kept and compared again without its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import cut_lineage

# Keys in one range of each level, the narrowest first.
RANGE_BITS = (8, 14, 20)


def _row_digest(columns: list[str], seed: int) -> Column:
    # Hashing passes over nulls, so they are hashed as values of their own.
    return F.xxhash64(F.lit(seed), *[part for name in sorted(columns) for part in (F.isnull(name), F.col(name))])


def digest_tree(table: DataFrame, key: str, bits: tuple[int, ...] = RANGE_BITS) -> DataFrame:
    """(level, range, n, a, b): rows and digests of each key range, for every level.

    The digest does not depend on the order of rows or columns. ``key`` is a unique,
    non-null integer.
    """
    level = cut_lineage(table.groupBy(F.expr(f"shiftright(`{key}`, {bits[0]})").alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(_row_digest(table.columns, 1)).alias("a"),
        F.bit_xor(_row_digest(table.columns, 2)).alias("b")))
    levels = [level.select(F.lit(0).alias("level"), "*")]
    for number, (lower, upper) in enumerate(zip(bits, bits[1:]), 1):
        level = level.groupBy(F.expr(f"shiftright(range, {upper - lower})").alias("range")).agg(
            F.sum("n").alias("n"), F.bit_xor(F.xxhash64("range", "n", "a")).alias("a"),
            F.bit_xor(F.xxhash64("range", "n", "b")).alias("b"))
        levels.append(level.select(F.lit(number).alias("level"), "*"))
    return reduce(DataFrame.unionByName, levels)


def differing_ranges(old: DataFrame, new: DataFrame, bits: tuple[int, ...] = RANGE_BITS) -> DataFrame:
    """The narrowest ranges in which two digest trees differ."""
    wanted = None
    for number in reversed(range(len(bits))):
        sides = []
        for tree in (old, new):
            level = tree.where(F.col("level") == number).drop("level")
            if wanted is not None:
                within = F.expr(f"shiftright(range, {bits[number + 1] - bits[number]})")
                level = level.withColumn("within", within).join(wanted, "within", "left_semi").drop("within")
            sides.append(level)
        # Equal digests of a range come twice, others once.
        wanted = sides[0].unionByName(sides[1]).groupBy("range", "n", "a", "b").agg(F.count(F.lit(1)).alias("times"))
        wanted = cut_lineage(wanted.where("times = 1").select(F.col("range").alias("within")).distinct())
    return wanted.withColumnRenamed("within", "range")


def table_diff(old: DataFrame, new: DataFrame, key: str, old_tree: DataFrame | None = None,
               new_tree: DataFrame | None = None, bits: tuple[int, ...] = RANGE_BITS) -> DataFrame:
    """Every row that differs between two versions with the same columns, as (key, change, other columns).

    ``change`` is 'added', 'removed' or 'changed'; the values are the new version's, for
    removed rows the old one's. NULL equals NULL and NaN equals NaN. Trees made by
    :func:`digest_tree` earlier can be passed in; otherwise they are made here.
    """
    ranges = differing_ranges(digest_tree(old, key, bits) if old_tree is None else old_tree,
                              digest_tree(new, key, bits) if new_tree is None else new_tree, bits)
    values = [name for name in old.columns if name != key]

    def suspects(table: DataFrame, side: str) -> DataFrame:
        ranged = table.withColumn("range", F.expr(f"shiftright(`{key}`, {bits[0]})"))
        return ranged.join(ranges, "range", "left_semi").select(key, F.struct(*values).alias(side))

    both = suspects(old, "old").join(suspects(new, "new"), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("new", "old")
    return both.select(key, change.alias("change"), *[shown[name].alias(name) for name in values])
