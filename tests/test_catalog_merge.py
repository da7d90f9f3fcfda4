"""Films under several ids get one id everywhere. All titles and rows are made up."""

from __future__ import annotations

import unicodedata

from cinerank.plans import catalog_merge
from tests.oracle import assert_same


def test_matches_sql(spark, mid_dir):
    job = catalog_merge.merge_duplicate_movies(spark, mid_dir)
    assert assert_same(job, mid_dir, catalog_merge.MERGE_DUPLICATE_MOVIES_SQL) > 0


def ids(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
