"""Factor models as two DataFrames, and scoring by dot products.

A model is a pair of tables ``(id bigint, features array)`` for users and
items. Fitted ALS models and stand-in models built from hashes share this
shape, so every scoring, evaluation and recommendation operator works on both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.hashing import stand_in_features
from cinerank.functions.vectors import dot, truncate
from cinerank.operators.ratings import distinct_ids, usable


@dataclass
class FactorModel:
    users: DataFrame  # id bigint, features array<float or double>
    items: DataFrame
    rank: int

    def truncated(self, length: int) -> "FactorModel":
        """The model cut to its first ``length`` components."""
        cut = lambda d: d.select("id", truncate(F.col("features"), length).alias("features"))
        return FactorModel(cut(self.users), cut(self.items), length)

    def to_table(self) -> DataFrame:
        """Both sides as one table ``(side, id, features)``."""
        return (self.users.select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.items.select(F.lit("item").alias("side"), "id", "features")))

    @staticmethod
    def from_table(table: DataFrame, rank: int) -> "FactorModel":
        side = lambda s: table.where(F.col("side") == s).select("id", "features")
        return FactorModel(side("user"), side("item"), rank)


def stand_in_model(ratings: DataFrame, movies: DataFrame, rank: int = 4) -> FactorModel:
    """Hash-derived factors: users with a usable rating and all catalog items get one."""
    users = distinct_ids(usable(ratings), "user_id").select(
        F.col("user_id").alias("id"), stand_in_features("u", F.col("user_id"), rank).alias("features"))
    items = distinct_ids(movies, "item_id").select(
        F.col("item_id").alias("id"), stand_in_features("i", F.col("item_id"), rank).alias("features"))
    return FactorModel(users, items, rank)


def with_user_factor(model: FactorModel, user_id: int) -> FactorModel:
    """Adds a stand-in factor row for one more user (a newcomer)."""
    extra = model.users.sparkSession.range(1).select(
        F.lit(user_id).cast("bigint").alias("id"),
        stand_in_features("u", F.lit(user_id).cast("bigint"), model.rank).alias("features"))
    return FactorModel(model.users.unionByName(extra), model.items, model.rank)


def predict_pairs(pairs: DataFrame, model: FactorModel, user_col: str = "user_id",
                  item_col: str = "item_id") -> DataFrame:
    """Adds ``prediction`` = user factors · item factors; pairs lacking either side are dropped.

    Scores are not clipped to the rating scale.
    """
    u = model.users.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    i = model.items.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    return (pairs.join(u, user_col).join(i, item_col)
            .withColumn("prediction", dot(F.col("_uf"), F.col("_if"), model.rank))
            .drop("_uf", "_if"))


def predict_pairs_left(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Adds ``prediction`` to every row, NULL where the user or the item has no factors."""
    u = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = model.items.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    return (rows.join(u, "user_id", "left").join(i, "item_id", "left")
            .withColumn("prediction", F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(),
                                             dot(F.col("_uf"), F.col("_if"), model.rank)))
            .drop("_uf", "_if"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve_normal_equations(gram: pd.Series, rhs: pd.Series, ridge: pd.Series) -> pd.Series:
    out = []
    for g, b, lam in zip(gram, rhs, ridge):
        r = len(b)
        a = np.asarray(g, dtype=np.float64).reshape(r, r) + lam * np.eye(r)
        out.append(np.linalg.solve(a, np.asarray(b, dtype=np.float64)).tolist())
    return pd.Series(out)


def fold_in_users(rows: DataFrame, item_factors: DataFrame, rank: int, reg_param: float = 0.01) -> DataFrame:
    """User vectors from their ratings against fixed item factors, without refitting.

    For each user, x solves (Σ y yᵀ + reg_param · n · I) x = Σ r y over the
    user's rows with item factors. The sums are built with ordinary grouped
    aggregation (one partial row per task and user); only the final r×r solve
    runs in a vectorized pandas UDF. Output: (user_id, features, n_used).
    """
    y = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("y"))
    joined = rows.select("user_id", "item_id", "rating").join(y, "item_id")
    outer = F.flatten(F.transform(F.col("y"), lambda a: F.transform(F.col("y"), lambda b: a * b)))
    scaled = F.transform(F.col("y"), lambda a: a * F.col("rating"))
    terms = joined.select("user_id", F.concat(outer, scaled).alias("g"))
    per_pos = (terms.select("user_id", F.posexplode("g").alias("pos", "v"))
               .groupBy("user_id", "pos").agg(F.sum("v").alias("v")))
    n_used = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_used"))
    sums = (per_pos.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("_s"))
            .select("user_id", F.transform("_s", lambda s: s["v"]).alias("_v")))
    sums = sums.join(n_used, "user_id")
    gram = F.slice(F.col("_v"), 1, rank * rank)
    rhs = F.slice(F.col("_v"), rank * rank + 1, rank)
    ridge = (F.lit(reg_param) * F.col("n_used")).cast("double")
    return sums.select("user_id", _solve_normal_equations(gram, rhs, ridge).alias("features"), "n_used")
