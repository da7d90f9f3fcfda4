"""A small hand-checked case: four catalog items, three users with fixed factors.

All rows here are made up for the test.
"""

from __future__ import annotations

import math

import pytest

from cinerank.operators import evaluate, stats
from cinerank.operators.factors import FactorModel
from cinerank.operators.ratings import top_user_ids


@pytest.fixture(scope="module")
def case(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 10, 4.0), (2, 1, 20, 3.0), (3, 2, 10, 5.0), (4, 2, 30, 2.0),
         (5, 3, 10, 3.0), (6, 3, 20, 1.0), (7, 3, 20, 2.0), (8, 4, 99, 4.0)],
        "row_id bigint, user_id bigint, item_id bigint, rating double")
    movies = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C"), (40, "D")], "item_id bigint, title string")
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0, 0.0])], "id bigint, features array<double>")
    items = spark.createDataFrame([(10, [2.0, 1.0]), (20, [1.0, 0.5]), (30, [0.0, 1.0])], "id bigint, features array<double>")
    return ratings, movies, FactorModel(users, items, 2)


def test_item_stats(case):
    ratings, _, _ = case
    got = {(r["item_id"], r["n_ratings"], r["avg_rating"]) for r in stats.item_rating_stats(ratings).collect()}
    assert got == {(10, 3, 4.0), (20, 3, 2.0), (30, 1, 2.0), (99, 1, 4.0)}


def test_user_lists_keep_repeats(case):
    ratings, _, _ = case
    lists = {r["user_id"]: r["items"] for r in stats.user_rated_items(ratings).collect()}
    assert lists[3] == [10, 20, 20]


def test_rmse_counts_each_row_once(case):
    ratings, _, model = case
    r = evaluate.rmse_report(ratings, model).first()
    assert r["n_scored"] == 7 and r["n_dropped"] == 1
    assert math.isclose(r["rmse"], math.sqrt(4 / 7), rel_tol=1e-12)


def test_support_threshold_is_strict(case, spark):
    ratings, movies, _ = case
    got = {r["item_id"] for r in stats.supported_items(ratings, movies, 1).collect()}
    assert got == {10, 20}


def test_top_user_ids_with_and_without_repeats(case):
    ratings, _, _ = case
    rows = top_user_ids(ratings, 3).collect()
    by_mode = {m: [r["user_id"] for r in sorted(rows, key=lambda r: r["pos"]) if r["mode"] == m]
               for m in ("all", "distinct")}
    assert by_mode == {"all": [4, 3, 3], "distinct": [4, 3, 2]}
