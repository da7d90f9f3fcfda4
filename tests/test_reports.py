"""Report jobs compared row for row with their DuckDB statements."""

from __future__ import annotations

import pytest

from cinerank.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.item_rating_stats, reports.ITEM_RATING_STATS_SQL),
    (reports.user_rated_items, reports.USER_RATED_ITEMS_SQL),
    (reports.popular_items_min_support, reports.POPULAR_ITEMS_SQL),
    (reports.top_user_ids, reports.TOP_USER_IDS_SQL),
    (reports.user_rating_stats, reports.USER_RATING_STATS_SQL),
    (reports.rating_value_histogram, reports.RATING_VALUE_HISTOGRAM_SQL),
    (reports.genre_rating_stats, reports.GENRE_RATING_STATS_SQL),
    (reports.daily_rating_counts, reports.DAILY_RATING_COUNTS_SQL),
    (reports.orphan_ratings, reports.ORPHAN_RATINGS_SQL),
    (reports.unrated_catalog_items, reports.UNRATED_CATALOG_ITEMS_SQL),
    (reports.rating_quality_report, reports.RATING_QUALITY_REPORT_SQL),
    (reports.exact_duplicate_ratings, reports.EXACT_DUPLICATE_RATINGS_SQL),
    (reports.latest_rating_per_pair, reports.LATEST_RATING_PER_PAIR_SQL),
    (reports.new_user_id_conflicts, reports.NEW_USER_ID_CONFLICTS_SQL),
    (reports.clean_newcomer_ratings, reports.CLEAN_NEWCOMER_RATINGS_SQL),
    (reports.duplicate_titles, reports.DUPLICATE_TITLES_SQL),
    (reports.union_ratings, reports.UNION_RATINGS_SQL),
    (reports.filter_users, reports.FILTER_USERS_SQL),
    (reports.candidate_pairs, reports.CANDIDATE_PAIRS_SQL),
    (reports.unrated_items_for_user, reports.UNRATED_ITEMS_FOR_USER_SQL),
    (reports.unrated_items_per_user, reports.UNRATED_ITEMS_PER_USER_SQL),
    (reports.split_ratings, reports.SPLIT_RATINGS_SQL),
    (reports.sample_ratings_per_user, reports.SAMPLE_RATINGS_PER_USER_SQL),
    (reports.assign_row_ids, reports.ASSIGN_ROW_IDS_SQL),
    (reports.late_rating_detection, reports.LATE_RATING_DETECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)
