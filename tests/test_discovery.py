"""Similar and following items, date ranges, shifts and walks: against SQL, plain versions and hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerank.operators.sessions import item_transitions
from cinerank.operators.shifts import mean_shifts
from cinerank.operators.time_blocks import range_stats


def test_sessions_go_on_over_midnight_and_end_after_a_day(spark):
    at = lambda day, hour, second=0: dt.datetime(2024, 5, day, hour, 0, second, tzinfo=dt.timezone.utc)
    rows = [(1, 7, 10, at(1, 22)), (2, 7, 11, at(2, 22)), (3, 7, 12, at(3, 22, 1)), (4, 7, 12, at(4, 1)),
            (5, 7, 13, at(4, 2)), (6, 7, 13, at(4, 2)), (7, 7, 10, at(4, 3)), (8, 8, 10, at(1, 1)), (9, 8, 11, at(1, 1))]
    # Spread over files in no order: a session may lie in several.
    table = spark.createDataFrame(rows[::-1], "row_id long, user_id long, item_id long, rated_at timestamp").repartition(5)
    found = sorted(map(tuple, item_transitions(table).collect()))
    assert found == [(10, 11, 2, 2, 1.0), (12, 13, 1, 1, 1.0), (13, 10, 1, 1, 1.0)]


def test_date_ranges_equal_direct_sums(spark):
    r = random.Random(2)
    first = dt.date(1969, 11, 1)
    ratings = [(r.randint(1, 3), first + dt.timedelta(r.randint(0, 400)), r.randint(1, 10) / 2) for _ in range(600)]
    starts = [(k, r.randint(1, 4), r.randint(-30, 420), r.choice([-3, 0, 1, 2, 17, 63, 64, 200, 500])) for k in range(150)]
    ranges = [(k, i, first + dt.timedelta(a), first + dt.timedelta(a + n)) for k, i, a, n in starts]
    found = range_stats(spark.createDataFrame(ratings, "item_id long, day date, rating double"),
                        spark.createDataFrame(ranges, "range_id long, item_id long, first_day date, last_day date"))
    for row in found.collect():
        inside = [x for i, day, x in ratings if i == row["item_id"] and row["first_day"] <= day <= row["last_day"]]
        assert row["n"] == len(inside)
        assert row["avg"] == (pytest.approx(sum(inside) / len(inside)) if inside else None)


def test_planted_shift_is_found_whatever_the_partitions(spark):
    r = random.Random(3)
    days = [(1, k, r.choice([4, 5, 6]) + (3 if k >= 60 else 0)) for k in range(100) for _ in range(3)]
    days += [(2, k, 6) for k in range(100)] + [(3, k % 2, 6 + k % 2) for k in range(51)]
    table = spark.createDataFrame(days, "item_id long, k int, half_stars long").select(
        "item_id", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("k")).alias("day"), "half_stars")
    found = [mean_shifts(table.repartition(n)).collect() for n in (1, 7)]
    assert found[0] == found[1]
    assert [(row["item_id"], row["shift_day"], row["n_before"]) for row in found[0]] == [(1, dt.date(2024, 3, 1), 180)]


def exact_walk(likes: list[tuple], start: int) -> dict:
    """Long-run shares from the linear equations of the whole network."""
    users, items = sorted({u for u, _ in likes}), sorted({i for _, i in likes})
    links = np.zeros((len(users), len(items)))
    for u, i in likes:
        links[users.index(u), items.index(i)] = 1
    n = len(users) + len(items)
    step = np.zeros((n, n))
    step[:len(users), len(users):] = links / links.sum(axis=1, keepdims=True)
    step[len(users):, :len(users)] = links.T / links.T.sum(axis=1, keepdims=True)
    jump = np.zeros(n)
    jump[users.index(start)] = 0.5
    return dict(zip(items, np.linalg.solve(np.eye(n) - 0.5 * step.T, jump)[len(users):]))
