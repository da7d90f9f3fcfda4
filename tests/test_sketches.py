"""Approximate aggregates checked against exact values computed by brute force."""

from __future__ import annotations

import numpy as np

from cinerank.plans import reports


def _usable_rows(spark, folder):
    df = spark.read.parquet(f"{folder}/ratings.parquet").where("rating IS NOT NULL AND NOT isnan(rating)")
    return df.select("user_id", "item_id", "rating").toPandas()


def test_distinct_raters_within_bounds(spark, mid_dir):
    pdf = _usable_rows(spark, mid_dir)
    exact = pdf.groupby("item_id")["user_id"].nunique()
    est = reports.approx_distinct_raters_per_item(spark, mid_dir).toPandas().set_index("item_id")["est_users"]
    assert set(est.index) == set(exact.index)
    rel = (est.reindex(exact.index) - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95
    assert (rel <= 0.15).all()
    assert (est.reindex(exact.index)[exact == 1] == 1).all()


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    n = len(values)
    return (values < v).sum() <= (q + 0.01) * n and (values <= v).sum() >= (q - 0.01) * n and v in values


def test_quartiles_and_median_within_rank_error(spark, mid_dir):
    pdf = _usable_rows(spark, mid_dir)
    groups = {k: g["rating"].to_numpy() for k, g in pdf.groupby("item_id")}
    quart = reports.approx_item_rating_quantiles(spark, mid_dir).collect()
    med = reports.approx_rating_median_per_item(spark, mid_dir).collect()
    assert len(quart) == len(groups) == len(med)
    for r in quart:
        vals = groups[r["item_id"]]
        assert all(_rank_ok(vals, r[c], q) for c, q in (("q25", .25), ("q50", .5), ("q75", .75)))
    assert all(_rank_ok(groups[r["item_id"]], r["median_rating"], 0.5) for r in med)


def test_heavy_hitters_exact_membership(spark, mid_dir):
    pdf = _usable_rows(spark, mid_dir)
    n = len(pdf)
    counts = pdf.groupby("item_id").size()
    got = {r["item_id"]: r["est_rows"] for r in reports.approx_heavy_hitter_items(spark, mid_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[i] >= 0.009 * n and abs(got[i] - counts[i]) <= 0.001 * n for i in got)


def test_distinct_pairs_within_two_percent(spark, mid_dir):
    pdf = _usable_rows(spark, mid_dir)
    exact = len(pdf[["user_id", "item_id"]].drop_duplicates())
    est = reports.approx_distinct_pairs(spark, mid_dir).first()["est_pairs"]
    assert abs(est - exact) <= 0.02 * exact
