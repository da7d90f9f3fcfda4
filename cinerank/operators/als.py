"""Alternating least squares with Spark ML.

The loss is Σ (r − xᵤ·yᵢ)² + λ (Σ nᵤ‖xᵤ‖² + Σ nᵢ‖yᵢ‖²) with n the rating
counts (ALS-WR), explicit feedback, no biases, no non-negativity. The seed and
both block counts are always pinned, so the same input gives the same factors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.factors import FactorModel
from cinerank.session import checkpoint_root, free_shuffles

DEFAULT_RANK = 4
DEFAULT_MAX_ITER = 10
DEFAULT_REG_PARAM = 0.01
DEFAULT_SEED = 0

# Fewest blocks of users and of items. The factors depend on the number of blocks, so it
# follows from this setting and the number of ratings, never from the cluster's cores or memory.
DEFAULT_BLOCKS = 10
# A task reads the ratings of one block; larger inputs get more blocks, not larger ones.
RATINGS_PER_BLOCK = 10_000_000


def block_count(n_ratings: int, num_blocks: int = DEFAULT_BLOCKS) -> int:
    """Blocks for ``n_ratings`` rows: at least ``num_blocks``, of ``RATINGS_PER_BLOCK`` ratings on average at most."""
    return max(num_blocks, -(-n_ratings // RATINGS_PER_BLOCK))


def fit_als(ratings: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
            reg_param: float = DEFAULT_REG_PARAM, seed: int = DEFAULT_SEED,
            num_blocks: int = DEFAULT_BLOCKS) -> FactorModel:
    """Fit user and item factors of length ``rank`` to (user_id, item_id, rating) rows.

    Ids must fit in 32 bits; factor tables come back with 64-bit ids. The item factors
    are checkpointed in every iteration, upon which Spark deletes the iteration's shuffle
    files: the disk holds those of one iteration, not of all. The same input, seed and
    ``num_blocks`` give the same factors on any cluster. All ratings of one id meet in
    one block, so a task needs memory for the largest id's ratings.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    free_shuffles(spark)  # those of earlier fits, which jobs with several would pile up
    data = ratings.select(F.col("user_id").cast("int").alias("user"),
                          F.col("item_id").cast("int").alias("item"),
                          F.col("rating").cast("float").alias("rating"))
    blocks = block_count(ratings.count(), num_blocks)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1)
    model = als.fit(data)
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    return FactorModel(users, items, rank)
