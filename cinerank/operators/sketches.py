"""Approximate aggregates with bounded memory per group.

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which are
  exact while a group is small and mergeable across tasks;
* quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose rank
  error is at most ``1 / accuracy`` of the group size;
* heavy hitters use the Karp-Papadimitriou-Shenker counter set behind
  ``freqItems`` (at most ``1 / support`` counters per task), followed by an
  exact count of the few candidates it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ratings import usable


def approx_distinct_raters_per_item(ratings: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct raters per item (relative standard error about 1.6% at lg_k 12)."""
    return (usable(ratings).groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("est_users")))


def approx_distinct_pairs(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct (user, item) pairs (relative standard error about 0.4% at lg_k 16)."""
    # A 64-bit hash of the pair: far cheaper than building a string per row, and
    # collisions among 2^64 values are negligible next to the sketch's own error.
    pair = F.xxhash64("user_id", "item_id")
    return usable(ratings).agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).cast("bigint").alias("est_pairs"))


def approx_rating_quantiles(ratings: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Approximate per-item quantiles; each result is a rating value of that item."""
    q = F.percentile_approx("rating", list(quantiles), accuracy)
    return usable(ratings).groupBy("item_id").agg(q.alias("_q"))


def approx_item_rating_quartiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    q = approx_rating_quantiles(ratings, (0.25, 0.5, 0.75), accuracy)
    return q.select("item_id", *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def approx_median_per_item(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    return (usable(ratings).groupBy("item_id")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


def heavy_hitter_items(ratings: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Items with at least ``share`` of all usable rows, with their row counts.

    ``freqItems`` at support ``share - slack`` returns every item above that
    support and at most ``1 / (share - slack)`` candidates; they are then
    counted exactly over the rows and kept if at or above ``share * N``.
    """
    rows = usable(ratings).select("item_id")
    support = share - slack
    candidates = (rows.stat.freqItems(["item_id"], support)
                  .select(F.explode("item_id_freqItems").alias("item_id")))
    # At most 1/support rows by construction, so a broadcast is bounded.
    counted = (rows.join(F.broadcast(candidates), "item_id")
               .groupBy("item_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (counted.crossJoin(total)
            .where(F.col("est_rows") >= F.col("_n") * F.lit(share))
            .select("item_id", "est_rows"))
