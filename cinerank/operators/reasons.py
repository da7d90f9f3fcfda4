"""How much each rating of a user speaks for a recommended item.

Least squares against fixed item vectors y makes a user's vector the sum of one term per
rating: x = A⁻¹ Σ r·y, with A = Σ y yᵀ + λ·n·I over the user's n ratings. A prediction x·y_j
is therefore the sum of r·(y·A⁻¹y_j) over the ratings, and each term is that rating's weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.vectors import dot


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve(matrix: pd.Series, vector: pd.Series) -> pd.Series:
    if matrix.empty:
        return pd.Series([], dtype=object)
    b = np.stack(vector.to_numpy()).astype(np.float64)
    a = np.stack(matrix.to_numpy()).astype(np.float64).reshape(len(b), b.shape[1], b.shape[1])
    return pd.Series(list(np.linalg.solve(a, b[:, :, None])[:, :, 0]))


def rating_weights(ratings: DataFrame, recommended: DataFrame, item_factors: DataFrame, rank: int,
                   reg_param: float) -> DataFrame:
    """One row per recommendation and item its user rated, with the ``weight`` of all ratings of that item.

    ``ratings`` holds usable (user_id, item_id, rating) rows, repeats counting each, and
    ``recommended`` (user_id, item_id, ...), whose columns are kept. Adds rated_item_id,
    best_rating (the highest the user gave it) and weight. Items without factors have no rows.
    """
    y = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_y"))
    rated = ratings.join(recommended.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("_total"), F.max("rating").alias("best_rating"), F.count("*").alias("_n")).join(y, "item_id")
    part = lambda i, j: F.sum(F.col("_n") * F.col("_y")[i].cast("double") * F.col("_y")[j].cast("double"))
    ridge = F.sum("_n") * F.lit(float(reg_param))
    matrix = F.array(*[part(i, j) + ridge if i == j else part(i, j) for i in range(rank) for j in range(rank)])
    solved = (recommended.join(rated.groupBy("user_id").agg(matrix.alias("_a")), "user_id").join(y, "item_id")
              .withColumn("_z", _solve("_a", "_y")).drop("_a", "_y"))
    return solved.join(rated.withColumnRenamed("item_id", "rated_item_id"), "user_id").withColumn(
        "weight", F.col("_total") * dot(F.col("_y"), F.col("_z"), rank)).drop("_z", "_y", "_total", "_n")
