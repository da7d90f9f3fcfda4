"""Facts about fitted-model outputs that SQL can state without the fit.

Which ids have factors, and therefore which pairs get scored, follows from
the training split alone; these are compared with DuckDB.
"""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.plans import reports, training
from tests.oracle import duckdb_rows

TRAIN_SQL = f"""
WITH t AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
           AND {reports.SPLIT_BUCKET_SQL} < 6)
"""


@pytest.fixture(scope="module")
def chosen(spark, mid_dir):
    return training.chosen_model(spark, mid_dir)


def test_factor_export_covers_training_ids(spark, mid_dir, chosen):
    table = training.model_factor_export(spark, mid_dir).collect()
    users = {r["id"] for r in table if r["side"] == "user"}
    items = {r["id"] for r in table if r["side"] == "item"}
    _, u = duckdb_rows(mid_dir, TRAIN_SQL + "SELECT DISTINCT user_id FROM t")
    _, i = duckdb_rows(mid_dir, TRAIN_SQL + "SELECT DISTINCT item_id FROM t")
    assert users == {r[0] for r in u} and items == {r[0] for r in i}
    assert all(len(r["features"]) == chosen.rank for r in table)


def test_catalog_scores_for_top_users(spark, mid_dir, chosen):
    got = {(r["user_id"], r["item_id"]) for r in training.score_catalog_for_top_users(spark, mid_dir).collect()}
    _, rows = duckdb_rows(mid_dir, TRAIN_SQL + """
        , top AS (SELECT DISTINCT user_id FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
                  ORDER BY user_id DESC LIMIT 3)
        SELECT top.user_id, m.item_id FROM top CROSS JOIN movies m
        WHERE top.user_id IN (SELECT user_id FROM t) AND m.item_id IN (SELECT item_id FROM t)""")
    assert got == {tuple(r) for r in rows}


def test_unrated_scores_for_requested_users(spark, mid_dir, chosen):
    out = training.score_unrated_for_users(spark, mid_dir).collect()
    got = {(r["user_id"], r["item_id"]) for r in out}
    _, rows = duckdb_rows(mid_dir, TRAIN_SQL + """
        SELECT u.user_id, m.item_id FROM (SELECT DISTINCT user_id FROM score_requests) u CROSS JOIN movies m
        WHERE u.user_id IN (SELECT user_id FROM t) AND m.item_id IN (SELECT item_id FROM t)
          AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = m.item_id
                          AND r.rating IS NOT NULL AND NOT isnan(r.rating))""")
    assert got == {tuple(r) for r in rows}
    users = {r["id"]: np.array(r["features"]) for r in chosen.model.users.collect()}
    items = {r["id"]: np.array(r["features"]) for r in chosen.model.items.collect()}
    assert all(abs(r["prediction"] - float(users[r["user_id"]] @ items[r["item_id"]])) < 1e-5 for r in out)


def test_holdout_counts_add_up(spark, mid_dir, chosen):
    row = training.holdout_rmse(spark, mid_dir).first()
    _, n = duckdb_rows(mid_dir, f"""SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
                                    AND {reports.SPLIT_BUCKET_SQL} >= 8""")
    assert row["n_scored"] + row["n_dropped"] == n[0][0]
    assert row["rank"] == chosen.rank
