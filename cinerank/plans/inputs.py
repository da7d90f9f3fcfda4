"""Loading the store's tables for a job, and choosing default parameters from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.quality import accepted_newcomers
from cinerank.sources.tables import read_table

# DuckDB text shared by the oracle queries: the usable-rating predicate.
USABLE_SQL = "rating IS NOT NULL AND NOT isnan(rating)"
# DuckDB text: the default newcomer, the smallest newcomer id without ratings rows.
DEFAULT_NEWCOMER_SQL = ("(SELECT min(n.user_id) FROM newcomer_ratings n WHERE NOT EXISTS "
                        "(SELECT 1 FROM ratings r WHERE r.user_id = n.user_id))")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def default_newcomer(ratings: DataFrame, newcomers: DataFrame) -> int | None:
    """The smallest newcomer user id that has no ratings row (a single scalar)."""
    row = accepted_newcomers(ratings, newcomers).agg(F.min("user_id").alias("u")).first()
    return None if row is None or row["u"] is None else int(row["u"])


def has_ratings(ratings: DataFrame, user_id: int) -> bool:
    return ratings.where(F.col("user_id") == F.lit(user_id)).limit(1).count() > 0
