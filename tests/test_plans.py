"""Physical-plan checks: filters reach the scan, no Python in JVM-only jobs, map-side top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from cinerank.operators import quality, stats
from cinerank.operators.ratings import sample_per_user, usable, with_split
from cinerank.plans.inputs import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, mid_dir):
    return tables(spark, mid_dir, "ratings", "movies")


def test_usable_filter_and_pruning_reach_the_scan(inputs):
    ratings, _ = inputs
    text = plan_text(stats.item_rating_stats(ratings))
    assert "IsNotNull(rating)" in text
    assert "ReadSchema: struct<item_id:bigint,rating:double>" in text


def test_split_is_a_narrow_jvm_projection(inputs):
    ratings, _ = inputs
    text = plan_text(with_split(usable(ratings)).select("row_id", "split"))
    assert "Exchange" not in text and "EvalPython" not in text


@pytest.mark.parametrize("build", [
    lambda r, m: stats.item_rating_stats(r),
    lambda r, m: stats.genre_rating_stats(r, m),
    lambda r, m: quality.rating_quality_report(r, m),
    lambda r, m: quality.latest_per_pair(r),
])
def test_jvm_only_jobs_have_no_python(inputs, build):
    ratings, movies = inputs
    assert "EvalPython" not in plan_text(build(ratings, movies))


def test_per_user_sample_limits_before_the_shuffle(inputs):
    ratings, _ = inputs
    text = plan_text(sample_per_user(ratings, 20))
    first_limit = text.index("WindowGroupLimit")
    first_exchange = text.index("Exchange")
    assert first_limit < first_exchange or text.count("WindowGroupLimit") >= 2


def test_per_item_aggregates_are_partial_before_the_shuffle(inputs):
    ratings, _ = inputs
    text = plan_text(stats.item_rating_stats(ratings))
    assert text.count("HashAggregate") >= 2
