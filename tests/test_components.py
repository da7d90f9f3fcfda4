"""Building-block jobs compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from cinerank.plans import components as c
from tests.oracle import assert_same

CASES = [
    (c.project_ratings, c.PROJECT_RATINGS_SQL),
    (c.project_item_titles, c.PROJECT_ITEM_TITLES_SQL),
    (c.project_ids, c.PROJECT_IDS_SQL),
    (c.item_rating_counts, c.ITEM_RATING_COUNTS_SQL),
    (c.filter_min_support, c.FILTER_MIN_SUPPORT_SQL),
    (c.scan_table, c.SCAN_TABLE_SQL),
    (c.write_table, c.SCAN_TABLE_SQL),
    (c.create_table_if_absent, c.SCAN_TABLE_SQL),
    (c.preview_rows, c.PREVIEW_ROWS_SQL),
    (c.join_titles, c.JOIN_TITLES_SQL),
    (c.join_rating_counts, c.JOIN_RATING_COUNTS_SQL),
    (c.inline_ratings, c.INLINE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


def test_create_table_if_absent_keeps_existing_table(spark, small_dir):
    first = c.create_table_if_absent(spark, small_dir).count()
    assert c.create_table_if_absent(spark, small_dir).count() == first
