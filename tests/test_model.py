"""Model fitting, selection and recommendation invariants."""

from __future__ import annotations

import hashlib
import inspect

import numpy as np
import pandas as pd
import pytest

from cinerank.operators.als import DEFAULT_BLOCKS, block_count, fit_als
from cinerank.operators.evaluate import choose_best
from cinerank.operators.ratings import project_ratings, usable
from cinerank.plans import training
from cinerank.plans.inputs import tables
from cinerank.sources import fs


def _factors(model):
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.users.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.items.collect()}
    return users, items


def test_user_vectors_solve_their_normal_equations(spark, small_dir):
    (ratings,) = tables(spark, small_dir, "ratings")
    data = project_ratings(usable(ratings))
    model = fit_als(data, rank=4)
    users, items = _factors(model)
    by_user: dict[int, list] = {}
    for r in data.collect():
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["rating"]))
    assert set(users) == set(by_user)
    worst = 0.0
    for user, obs in by_user.items():
        ys = np.stack([items[i] for i, _ in obs])
        rs = np.array([v for _, v in obs])
        a = ys.T @ ys + 0.01 * len(obs) * np.eye(4)
        x = np.linalg.solve(a, ys.T @ rs)
        worst = max(worst, np.linalg.norm(users[user] - x) / max(np.linalg.norm(x), 1e-12))
    assert worst < 1e-4


def test_same_input_and_seed_give_same_factors(spark, small_dir):
    (ratings,) = tables(spark, small_dir, "ratings")
    data = project_ratings(usable(ratings))
    a, b = fit_als(data, rank=4), fit_als(data.repartition(3), rank=4)
    ua, _ = _factors(a)
    ub, _ = _factors(b)
    assert all(np.allclose(ua[k], ub[k], atol=1e-5) for k in ua)


def test_a_fit_keeps_the_shuffle_files_of_one_iteration(spark, small_dir):
    (ratings,) = tables(spark, small_dir, "ratings")
    data = project_ratings(usable(ratings))
    shuffles = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = {shuffles.keys().toSeq().apply(i) for i in range(shuffles.size())}
    model = fit_als(data, max_iter=10)
    kept = {shuffles.keys().toSeq().apply(i) for i in range(shuffles.size())} - before
    assert model.users.count() and len(kept) < 10


def test_large_inputs_get_more_blocks_not_larger_ones():
    assert block_count(700_000) == block_count(100_000_000) == DEFAULT_BLOCKS
    assert block_count(420_000_000) == 42


def _md5_byte(text: str, j: int = 0) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[2 * j:2 * j + 2], 16)


def planted_ratings(spark):
    """Made-up ratings for the test: rating = 3 + (u - 1)·(v - 1) + small noise, a rank-5 signal."""
    rows = []
    for user in range(200):
        u = np.array([_md5_byte(f"u:{user}:{j}") / 128 for j in range(4)]) - 1
        for item in range(100):
            v = np.array([_md5_byte(f"i:{item}:{j}") / 128 for j in range(4)]) - 1
            noise = (_md5_byte(f"n:{user}:{item}") / 128 - 1) / 4
            rows.append((user * 100 + item + 1, user, item, float(3 + u @ v + noise)))
    return spark.createDataFrame(rows, "row_id bigint, user_id bigint, item_id bigint, rating double")


def test_rank_search_returns_the_best_model_not_the_last(spark):
    selection = training.select_model(planted_ratings(spark))
    errors = [m["validation_rmse"] for m in selection.metrics]
    assert [m["rank"] for m in selection.metrics] == [4, 8, 12]
    assert selection.rank == 8
    assert errors[1] < 0.2
    assert selection.model.rank == 8
    assert len(selection.model.users.first()["features"]) == 8


def test_large_inputs_are_fitted_one_rank_at_a_time(spark, monkeypatch):
    """The same outcome as with all fits at once, and no fit's shuffle files are kept for the next."""
    ratings = planted_ratings(spark)
    together = training.select_model(ratings)
    shuffles = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    kept, fit = [], training.fit_als

    def counted(*args, **settings):
        model = fit(*args, **settings)
        kept.append(shuffles.size())
        return model

    monkeypatch.setattr(training, "fit_als", counted)
    monkeypatch.setattr(training, "RATINGS_AT_ONCE", 1)
    alone = training.select_model(ratings)
    assert [m["rank"] for m in alone.metrics] == [4, 8, 12] and alone.rank == together.rank
    assert [m["validation_rmse"] for m in alone.metrics] == pytest.approx(
        [m["validation_rmse"] for m in together.metrics], rel=1e-6)
    assert kept[2] <= kept[0] + 3


def test_only_the_best_model_so_far_is_kept_on_disk(spark, monkeypatch):
    """Large inputs: the files of a model that lost are removed, those of the chosen one when it is no longer needed."""
    made = []

    class Noted(training.ScratchFolder):
        def __init__(self, *args):
            super().__init__(*args)
            made.append(self.path)

    monkeypatch.setattr(training, "ScratchFolder", Noted)
    monkeypatch.setattr(training, "RATINGS_AT_ONCE", 1)
    selection = training.select_model(planted_ratings(spark))
    assert len(made) == 3 and selection.rank == 8
    assert [path for path in made if fs.exists(spark, path)] == [selection.model.folder.path]
    assert selection.model.users.count() > 0
    selection.discard_model()
    assert not any(fs.exists(spark, path) for path in made)


def test_choose_best_rules():
    assert choose_best([2.0, 1.0, 1.0]) == 1
    assert choose_best([float("nan"), 3.0, None]) == 1
    with pytest.raises(ValueError):
        choose_best([float("nan"), None])


def test_fit_settings_do_not_depend_on_the_cluster():
    blocks = inspect.signature(fit_als).parameters["num_blocks"].default
    assert blocks == DEFAULT_BLOCKS == 10


def test_replaced_file_or_changed_setting_gives_a_new_fingerprint(spark, small_dir, tmp_path):
    target = tmp_path / "ratings.parquet"
    ratings = pd.read_parquet(f"{small_dir}/ratings.parquet")
    ratings.to_parquet(target)
    first = training.table_fingerprint(spark, str(tmp_path), seed=0)
    assert first == training.table_fingerprint(spark, str(tmp_path), seed=0)
    assert first != training.table_fingerprint(spark, str(tmp_path), seed=1)
    ratings.head(500).to_parquet(target)
    assert first != training.table_fingerprint(spark, str(tmp_path), seed=0)
