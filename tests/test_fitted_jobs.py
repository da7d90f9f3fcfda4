"""Fitted-model jobs checked by brute force (numpy over the saved factors) and invariants."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.plans import components, training
from cinerank.plans.inputs import tables


@pytest.fixture(scope="module")
def chosen(spark, mid_dir):
    return training.chosen_model(spark, mid_dir)


@pytest.fixture(scope="module")
def factors(chosen):
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in chosen.model.users.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in chosen.model.items.collect()}
    return users, items


def _usable(spark, folder):
    (ratings,) = tables(spark, folder, "ratings")
    return ratings.where("rating IS NOT NULL AND NOT isnan(rating)")


def test_top_k_predictions_by_brute_force(spark, mid_dir, factors):
    users, items = factors
    ratings = _usable(spark, mid_dir)
    counts = {r["item_id"]: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    catalog = {r["item_id"] for r in spark.read.parquet(f"{mid_dir}/movies.parquet").collect()}
    rated = {(r["user_id"], r["item_id"]) for r in ratings.select("user_id", "item_id").collect()}
    requested = {r["user_id"] for r in spark.read.parquet(f"{mid_dir}/score_requests.parquet").collect()}
    got = {(r["user_id"], r["pos"], r["item_id"]): r["prediction"]
           for r in components.top_k_predictions(spark, mid_dir).collect()}
    expect = {}
    for u in requested & set(users):
        cands = sorted((-(users[u] @ items[i]), i) for i in catalog & set(items)
                       if counts.get(i, 0) > 25 and (u, i) not in rated)
        for pos, (s, i) in enumerate(cands[:5]):
            expect[(u, pos + 1, i)] = -s
    assert set(got) == set(expect)
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in got)


def test_rmse_and_best_rank_agree_with_selection(spark, mid_dir, chosen):
    row = components.rmse(spark, mid_dir).first()
    best = chosen.metrics[chosen.best]
    assert abs(row["rmse"] - best["validation_rmse"]) < 1e-12
    assert row["n_scored"] == best["validation_scored"] and row["n_dropped"] == best["validation_dropped"]
    assert components.best_rank(spark, mid_dir).first()["rank"] == chosen.rank
    pairs = components.join_actual_predicted(spark, mid_dir)
    assert pairs.count() == best["validation_scored"]
    assert pairs.select("row_id").distinct().count() == pairs.count()


def test_predict_pairs_match_factors(spark, mid_dir, factors):
    users, items = factors
    rows = components.predict_pairs_job(spark, mid_dir).collect()
    assert rows and all(abs(r["prediction"] - users[r["user_id"]] @ items[r["item_id"]]) < 1e-5 for r in rows)
    assert len({(r["user_id"], r["item_id"]) for r in rows}) == len(rows)


def test_rank_grid_marks_one_choice_per_search(spark, small_dir):
    rows = training.rank_grid_cross_check(spark, small_dir, settings=((0, 0), (1, 0))).collect()
    assert len(rows) == 6
    for setting in ((0, 0), (1, 0)):
        mine = [r for r in rows if (r["split_seed"], r["als_seed"]) == setting]
        assert sum(r["chosen"] for r in mine) == 1
    chosen = {r["rank"] for r in rows if r["chosen"]}
    assert all(r["stable"] == (len(chosen) == 1 and r["chosen"]) for r in rows)
