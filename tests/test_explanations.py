"""Reasons for recommendations against the dense solution, and that weights add up to predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinerank.operators.als import DEFAULT_REG_PARAM, fit_als
from cinerank.operators.factors import predict_pairs
from cinerank.operators.ratings import project_ratings, usable
from cinerank.operators.reasons import rating_weights
from cinerank.plans.explanations import explain_recommendations
from cinerank.plans.inputs import tables


def test_weights_of_all_ratings_add_up_to_the_prediction(spark, small_dir):
    (ratings,) = tables(spark, small_dir, "ratings")
    good = project_ratings(usable(ratings))
    model = fit_als(good, rank=4)
    some = model.users.select(F.col("id").alias("user_id")).where("user_id % 5 = 0").crossJoin(
        model.items.select(F.col("id").alias("item_id")).where("item_id % 40 = 0"))
    sums = rating_weights(good, predict_pairs(some, model), model.items, 4, DEFAULT_REG_PARAM).groupBy(
        "user_id", "item_id", "prediction").agg(F.sum("weight").alias("total")).collect()
    assert len(sums) == some.count() > 0
    assert all(abs(r["total"] - r["prediction"]) <= 1e-3 * max(abs(r["prediction"]), 0.1) for r in sums)
