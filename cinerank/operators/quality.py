"""Data-quality operators: repeats, re-ratings, conflicts and deduplicated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import normal_form
from cinerank.operators.ratings import distinct_ids, usable
from cinerank.operators.stats import ON_SCALE_VALUES

CONTENT_COLS = ["user_id", "item_id", "rating", "rated_at"]
QUALITY_CHECKS = ("null_rating", "nan_rating", "off_scale", "null_rated_at",
                  "orphan_item", "exact_repeat", "rerated")


def exact_duplicate_groups(ratings: DataFrame) -> DataFrame:
    """Groups of rows equal in user, item, rating and time (NULL = NULL, NaN = NaN).

    Spark's grouping already treats NULLs as one key and normalizes NaN, so a
    plain ``groupBy`` gives these semantics.
    """
    return (ratings.groupBy(*CONTENT_COLS)
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows (zero counts included).

    Rows are grouped by full content and the contents then by pair, both
    partially before they are shuffled, so a pair rated very often is spread
    over the tasks and reaches its own as one row from each. An exact repeat is
    a row beyond the first of its content group; a re-rating is a row beyond
    the first of its pair that is not an exact repeat, i.e. one per extra
    distinct content of the pair. Row-level checks are a plain global
    aggregate, and orphans come from per-item counts (partially aggregated,
    so a hot item is one row per task) anti-joined with the catalog.
    """
    r = F.col("rating")
    row_checks = ratings.agg(
        F.count(F.when(r.isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.isnan(r), 1)).alias("nan_rating"),
        F.count(F.when(r.isNotNull() & ~F.isnan(r) & ~r.isin(ON_SCALE_VALUES), 1)).alias("off_scale"),
        F.count(F.when(F.col("rated_at").isNull(), 1)).alias("null_rated_at"))
    contents = ratings.groupBy(*CONTENT_COLS).agg(F.count(F.lit(1)).alias("n"))
    repeats = (contents.groupBy("user_id", "item_id")
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_contents"))
               .agg(F.sum(F.col("n") - F.col("n_contents")).alias("exact_repeat"),
                    F.sum(F.col("n_contents") - 1).alias("rerated")))
    orphans = (ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
               .join(distinct_ids(movies, "item_id"), "item_id", "left_anti")
               .agg(F.sum("n").alias("orphan_item")))
    summary = row_checks.crossJoin(repeats).crossJoin(orphans).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n_rows"))
                                  for c in QUALITY_CHECKS]))
    return summary.select(stacked.alias("s")).select("s.check", "s.n_rows")


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating of each (user, item): the usable row with the latest time wins.

    NULL times count as oldest; equal times go to the larger row_id. One
    ``max`` over a struct per pair, with partial aggregation.
    """
    rows = usable(ratings)
    key = F.struct(F.col("rated_at").isNotNull().alias("has_time"), F.col("rated_at"), F.col("row_id"),
                   F.col("rating"))
    return (rows.groupBy("user_id", "item_id")
            .agg(F.max(key).alias("_w"), F.count(F.lit(1)).alias("n_versions"))
            .select("user_id", "item_id", F.col("_w.row_id").alias("row_id"), F.col("_w.rating").alias("rating"),
                    F.col("_w.rated_at").alias("rated_at"), "n_versions"))


def new_user_id_conflicts(ratings: DataFrame, newcomers: DataFrame) -> DataFrame:
    """Newcomer ids that already have ratings rows: existing rows and newcomer rows per id."""
    new_counts = newcomers.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_new"))
    existing = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_existing"))
    return new_counts.join(existing, "user_id").select("user_id", "n_existing", "n_new")


def accepted_newcomers(ratings: DataFrame, newcomers: DataFrame) -> DataFrame:
    """Newcomer rows whose user_id has no ratings row at all."""
    return newcomers.join(distinct_ids(ratings, "user_id"), "user_id", "left_anti")


def clean_newcomer_ratings(ratings: DataFrame, newcomers: DataFrame, movies: DataFrame) -> DataFrame:
    """Newcomer rows of valid users on catalog items, one per pair (latest entry, then larger rating)."""
    rows = (accepted_newcomers(ratings, newcomers)
            .join(distinct_ids(movies, "item_id"), "item_id", "left_semi"))
    best = F.max(F.struct("entered_at", "rating")).alias("_b")
    return (rows.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", F.col("_b.rating").alias("rating"),
                    F.col("_b.entered_at").alias("entered_at")))


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Normal titles held by two or more item ids, with the ids ascending."""
    keyed = movies.select("item_id", normal_form(F.col("title")).alias("title_key")).where(
        F.col("title_key").isNotNull())
    return (keyed.groupBy("title_key")
            .agg(F.count_distinct("item_id").alias("n_items"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .where(F.col("n_items") >= 2))
