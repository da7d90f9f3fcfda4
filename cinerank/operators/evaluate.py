"""Model evaluation: actual versus predicted, RMSE with drop counts, model choice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.factors import FactorModel, predict_pairs, predict_pairs_left
from cinerank.operators.ratings import distinct_ids


def join_actual_predicted(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Each rating row with the prediction of its pair; unscored rows are dropped.

    Rows are joined to the factor tables directly, so a pair rated k times
    yields k rows (each rating counted once).
    """
    return predict_pairs(rows, model)


def rmse_report(rows: DataFrame, model: FactorModel) -> DataFrame:
    """One row: rmse over rows with a prediction, n_scored and n_dropped (NULL rmse if none scored)."""
    scored = predict_pairs_left(rows, model)
    err2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.agg(
        F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), err2))).alias("rmse"),
        F.count("prediction").alias("n_scored"),
        F.count(F.when(F.col("prediction").isNull(), F.lit(1))).alias("n_dropped"))


def per_user_rmse(rows: DataFrame, model: FactorModel) -> DataFrame:
    """RMSE and scored rows per user with at least one scored row."""
    scored = join_actual_predicted(rows, model)
    return (scored.groupBy("user_id")
            .agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                 F.count(F.lit(1)).alias("n_scored")))


def choose_best(errors: list[float | None]) -> int:
    """Index of the least finite error, the earliest winning ties; NaN and NULL never win.

    Raises if no candidate has a finite error.
    """
    best = None
    for i, e in enumerate(errors):
        if e is None or not math.isfinite(e):
            continue
        if best is None or e < errors[best]:
            best = i
    if best is None:
        raise ValueError("no candidate model has a finite error")
    return best
