"""Model training jobs: ALS fits, rank search with a held-out test, model export.

The selection pipeline splits the usable ratings by hashed pair (60/20/20),
caches the splits, fits one model per candidate rank on the training part,
scores the validation part, keeps the best model (not the last one fitted),
scores the test part with it and saves its factor tables with the settings
that produced them. Jobs that score with "the chosen model" read those saved
tables when they were made from the same ratings, and run the selection
otherwise.
"""

from __future__ import annotations

import json
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import evaluate
from cinerank.operators.als import DEFAULT_BLOCKS, DEFAULT_MAX_ITER, DEFAULT_REG_PARAM, DEFAULT_SEED, RATINGS_PER_BLOCK, fit_als
from cinerank.operators.factors import FactorModel, predict_pairs, predict_pairs_left
from cinerank.operators.ratings import distinct_ids, project_ratings, usable, with_split
from cinerank.plans.inputs import default_newcomer, has_ratings, tables
from cinerank.session import ScratchFolder, free_shuffles
from cinerank.sources.tables import TableStore, job_store, table_path

log = logging.getLogger(__name__)

CANDIDATE_RANKS = (4, 8, 12)
FACTOR_TABLES = ("user_factors", "item_factors")
# Models are fitted at the same time while their ratings are no more than this together; beyond,
# the fits keep the cluster busy one by one, and the disk holds the shuffle files of one of them.
RATINGS_AT_ONCE = 10_000_000


@dataclass
class WrittenModel(FactorModel):
    """A model read from scratch files, so that nothing of its fit is needed any more."""
    folder: ScratchFolder


def _written(model: FactorModel) -> WrittenModel:
    spark = model.users.sparkSession
    folder = ScratchFolder(spark, "model")
    for side, factors in (("users", model.users), ("items", model.items)):
        factors.write.parquet(f"{folder.path}/{side}")
    read = lambda side: spark.read.parquet(f"{folder.path}/{side}")
    return WrittenModel(read("users"), read("items"), model.rank, folder)


@dataclass
class Selection:
    """Outcome of a rank search: per-rank metrics, the chosen model and its test score."""
    metrics: list[dict]
    best: int
    model: FactorModel
    test: dict
    settings: dict = field(default_factory=dict)

    @property
    def rank(self) -> int:
        return self.metrics[self.best]["rank"]

    def discard_model(self) -> None:
        """Remove the model's scratch files, if it has any, once it is saved or no longer needed."""
        if isinstance(self.model, WrittenModel):
            self.model.folder.remove()


def table_fingerprint(spark: SparkSession, tables_dir: str, name: str = "ratings", **settings) -> str:
    """Fingerprint of a stored table and of the settings of what is made from it.

    It covers the path, size and modification time of every data file, summed up by
    Spark, so files replaced under the same name count as new.
    """
    meta = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(table_path(tables_dir, name)).select(meta.alias("file")).groupBy("file").count()
    row = files.agg(F.count("file").alias("n"), F.sum(F.xxhash64("file", "count") % (1 << 40)).alias("sum")).first()
    return f"{row['n']}:{row['sum']}:{json.dumps(settings, sort_keys=True)}"


FIT_SETTINGS = {"ranks": list(CANDIDATE_RANKS), "reg_param": DEFAULT_REG_PARAM, "seed": DEFAULT_SEED,
                "max_iter": DEFAULT_MAX_ITER, "num_blocks": DEFAULT_BLOCKS, "ratings_per_block": RATINGS_PER_BLOCK}


def select_model(ratings: DataFrame, ranks=CANDIDATE_RANKS, seed: int = DEFAULT_SEED,
                 split_seed: int = 0, reg_param: float = DEFAULT_REG_PARAM,
                 max_iter: int = DEFAULT_MAX_ITER) -> Selection:
    """Fit each rank on the training split and choose by validation RMSE.

    The usable rows are labelled with their split and persisted once; every
    fit and every evaluation reads the cached rows. The least
    finite validation RMSE wins, the earliest rank on ties; the chosen model
    is then scored on the test split. Large inputs are fitted one rank at a time, the
    largest first, and only the best model so far is kept.
    """
    spark = ratings.sparkSession
    labelled = with_split(project_ratings(usable(ratings)), split_seed).persist(StorageLevel.MEMORY_AND_DISK)
    parts = {name: labelled.where(F.col("split") == name).drop("split")
             for name in ("train", "validation", "test")}

    def fit(rank: int) -> FactorModel:
        return fit_als(parts["train"], rank=rank, max_iter=max_iter, reg_param=reg_param, seed=seed)

    def score(model: FactorModel) -> dict:
        report = evaluate.rmse_report(parts["validation"], model).first()
        log.info("rank %s validation RMSE %s", model.rank, report["rmse"])
        return {"rank": model.rank, "validation_rmse": report["rmse"],
                "validation_scored": report["n_scored"], "validation_dropped": report["n_dropped"]}

    def fit_and_score(rank: int) -> tuple[FactorModel, dict]:
        model = fit(rank)
        return model, score(model)

    def one_by_one() -> list[tuple[FactorModel | None, dict]]:
        scores, kept = {}, None
        for rank in sorted(set(ranks), reverse=True):
            loser = _written(fit(rank))
            free_shuffles(spark, wait=True)
            scores[rank] = score(loser)
            if kept is None or place(scores[rank]) < place(scores[kept.rank]):
                kept, loser = loser, kept
            if loser is not None:
                loser.folder.remove()
            free_shuffles(spark, wait=True)
        return [(kept if rank == kept.rank else None, scores[rank]) for rank in ranks]

    def place(scored: dict) -> tuple[float, int]:
        error = scored["validation_rmse"]
        return error if error is not None and math.isfinite(error) else math.inf, ranks.index(scored["rank"])

    try:
        if len(ranks) * labelled.count() <= RATINGS_AT_ONCE:
            # The fits are independent Spark jobs with fixed seeds; running them from
            # separate threads lets the scheduler overlap them without changing results.
            with ThreadPoolExecutor(max_workers=len(ranks)) as pool:
                results = list(pool.map(fit_and_score, ranks))
        else:
            results = one_by_one()
        models = [m for m, _ in results]
        metrics = [r for _, r in results]
        best = evaluate.choose_best([m["validation_rmse"] for m in metrics])
        test = evaluate.rmse_report(parts["test"], models[best]).first().asDict()
    finally:
        labelled.unpersist()
    settings = {"reg_param": reg_param, "seed": seed, "split_seed": split_seed, "max_iter": max_iter,
                "ranks": list(ranks), "num_blocks": DEFAULT_BLOCKS}
    return Selection(metrics, best, models[best], test, settings)


def save_selection(store: TableStore, selection: Selection, fingerprint: str) -> None:
    """Write the chosen model's user and item factor tables, with its settings beside them."""
    meta = {**selection.settings, "rank": selection.rank, "fingerprint": fingerprint,
            "metrics": selection.metrics, "best": selection.best, "test": selection.test}
    store.overwrite("user_factors", selection.model.users, metadata=meta)
    store.overwrite("item_factors", selection.model.items, metadata=meta)


def load_selection(store: TableStore, fingerprint: str) -> Selection | None:
    """The saved selection if it was made from ratings with this fingerprint."""
    metas = [store.metadata(name) for name in FACTOR_TABLES]
    if any(m is None or m.get("fingerprint") != fingerprint for m in metas):
        return None
    meta = metas[0]
    if meta.get("rank") != metas[1].get("rank"):
        return None
    model = FactorModel(store.read("user_factors"), store.read("item_factors"), meta["rank"])
    settings = {k: meta.get(k) for k in ("reg_param", "seed", "split_seed", "max_iter", "ranks", "num_blocks")}
    return Selection(meta["metrics"], meta["best"], model, meta["test"], settings)


def chosen_model(spark: SparkSession, tables_dir: str) -> Selection:
    """The chosen model for these ratings: saved factors if current, else a new selection."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    store = job_store(spark, tables_dir)
    fingerprint = table_fingerprint(spark, tables_dir, **FIT_SETTINGS)
    saved = load_selection(store, fingerprint)
    if saved is not None:
        return saved
    selection = select_model(ratings)
    save_selection(store, selection, fingerprint)
    selection.discard_model()
    return load_selection(store, fingerprint)


# --- jobs --------------------------------------------------------------------------

def train_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, fit ranks 4, 8 and 12, pick the lowest validation RMSE, report its test RMSE.

    The chosen model's factor tables are written to the job store.
    """
    (ratings,) = tables(spark, tables_dir, "ratings")
    # Taken before the fit: ratings replaced meanwhile make the saved model count as old.
    fingerprint = table_fingerprint(spark, tables_dir, **FIT_SETTINGS)
    selection = select_model(ratings)
    save_selection(job_store(spark, tables_dir), selection, fingerprint)
    selection.discard_model()
    rows = [(m["rank"], m["validation_rmse"], m["validation_scored"], m["validation_dropped"],
             i == selection.best, selection.test["rmse"] if i == selection.best else None)
            for i, m in enumerate(selection.metrics)]
    return spark.createDataFrame(rows, "rank int, validation_rmse double, validation_scored bigint, "
                                       "validation_dropped bigint, is_best boolean, test_rmse double")


def rank_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE and scored rows per candidate rank, marking the chosen one."""
    selection = chosen_model(spark, tables_dir)
    rows = [(m["rank"], m["validation_rmse"], m["validation_scored"], i == selection.best)
            for i, m in enumerate(selection.metrics)]
    return spark.createDataFrame(rows, "rank int, validation_rmse double, validation_scored bigint, chosen boolean")


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the chosen model with scored and dropped test rows."""
    selection = chosen_model(spark, tables_dir)
    t = selection.test
    return spark.createDataFrame([(selection.rank, t["rmse"], t["n_scored"], t["n_dropped"])],
                                 "rank int, test_rmse double, n_scored bigint, n_dropped bigint")


def model_factor_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen model's factors as saved in the store, read back as one table."""
    selection = chosen_model(spark, tables_dir)
    return selection.model.to_table()


def als_fit(spark: SparkSession, tables_dir: str, rank: int = 4) -> DataFrame:
    """User and item factors fitted to all usable ratings at ``rank``."""
    (ratings,) = tables(spark, tables_dir, "ratings")
    return fit_als(project_ratings(usable(ratings)), rank=rank).to_table()


def refit_with_new_user(spark: SparkSession, tables_dir: str, user_id: int | None = None,
                        rank: int = 4) -> DataFrame:
    """Refit from scratch on all usable ratings plus one new user's starter ratings."""
    ratings, newcomers = tables(spark, tables_dir, "ratings", "newcomer_ratings")
    u = user_id if user_id is not None else default_newcomer(ratings, newcomers)
    if u is None or has_ratings(ratings, u):
        raise ValueError(f"user {u} already has ratings and cannot be added as new")
    mine = newcomers.where(F.col("user_id") == F.lit(u))
    data = project_ratings(usable(ratings)).unionByName(project_ratings(mine))
    return fit_als(data, rank=rank).to_table()


def score_unrated_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unrated catalog movie scored by the chosen model for the requested users."""
    from cinerank.operators.candidates import model_for_users, unrated_items_per_user
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/score_requests.parquet")
    model = chosen_model(spark, tables_dir).model
    users = requests.select(F.col("user_id").cast("bigint"))
    pairs = unrated_items_per_user(users, ratings, movies)
    return predict_pairs(pairs, model_for_users(model, users)).select("user_id", "item_id", "prediction")


def score_catalog_for_top_users(spark: SparkSession, tables_dir: str, n_users: int = 3) -> DataFrame:
    """The whole catalog scored for the largest distinct user ids, rated movies included."""
    from cinerank.operators.candidates import candidate_pairs
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    model = chosen_model(spark, tables_dir).model
    top = distinct_ids(usable(ratings), "user_id").orderBy(F.col("user_id").desc()).limit(n_users)
    return predict_pairs(candidate_pairs(top, movies), model).select("user_id", "item_id", "prediction")


def rank_grid_cross_check(spark: SparkSession, tables_dir: str,
                          settings=((0, 0), (1, 0), (2, 0), (0, 1))) -> DataFrame:
    """Rank search repeated under other splits and ALS seeds, to judge how stable the choice is.

    ``settings`` lists (split_seed, als_seed) pairs: three splits with the
    default ALS seed, and the default split with another ALS seed. One row per
    (split_seed, als_seed, rank) with validation RMSE and whether that rank
    won its search; ``stable`` tells whether every search chose the same rank.
    """
    (ratings,) = tables(spark, tables_dir, "ratings")
    rows = []
    for split_seed, als_seed in settings:
        sel = select_model(ratings, seed=als_seed, split_seed=split_seed)
        for i, m in enumerate(sel.metrics):
            rows.append((split_seed, als_seed, m["rank"], m["validation_rmse"], i == sel.best))
        sel.discard_model()
        del sel  # its model would keep the shuffle files of its fit
    chosen = {r[2] for r in rows if r[4]}
    rows = [r + (len(chosen) == 1 and r[4],) for r in rows]
    return spark.createDataFrame(rows, "split_seed int, als_seed int, rank int, validation_rmse double, "
                                       "chosen boolean, stable boolean")


def landing_batch_rmse(spark: SparkSession, tables_dir: str, batch: DataFrame) -> DataFrame:
    """Check the chosen model against freshly landed ratings.

    ``batch`` holds the accepted landing rows (user_id, item_id, rating); rows
    with a NULL or NaN rating are not usable and are left out. One row: RMSE
    over rows with a prediction, scored rows, and cold rows (user or item
    without factors in the model, i.e. absent from its training part).
    """
    model = chosen_model(spark, tables_dir).model
    scored = predict_pairs_left(usable(batch).select("user_id", "item_id", "rating"), model)
    err2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.agg(
        F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), err2))).alias("rmse"),
        F.count("prediction").alias("n_scored"),
        F.count(F.when(F.col("prediction").isNull(), 1)).alias("n_cold"))
