"""Tests for reports and data profiles, using small tables with hand-computed expected values."""

from datetime import datetime
from itertools import product
from math import nan

import pytest

from playlens.plans import cleaning, ranking
from tests.helpers import values, write_tables

NEW_YEAR = datetime(2025, 1, 1)


def make_review(user_id, app_id, hours=1.0, verdict=True, day="2020-01-01", helpful=0):
    return user_id, app_id, day, hours, helpful, 0, verdict


def with_review_ids(reviews):
    return [(review_id, *row) for review_id, row in enumerate(reviews, 1)]


def make_game(app_id, user_reviews, price):
    return app_id, f"Game {app_id}", True, False, False, 80, user_reviews, price, 0.0


def collect_row_set(df, *columns):
    return {tuple(row) for row in df.select(*(columns or df.columns)).collect()}


# Users 1 to 5 each review games 1, 2 and 3 twice, and game 4 four times. Hours played equal the app_id, and only game 4
# is not recommended. Games 1 and 2 are eligible in both presets, game 3 only in the enhanced one, and game 4 in neither.
STORE_TABLES = {
    "reviews": with_review_ids(
        make_review(user_id, app_id, float(app_id), app_id != 4, helpful=10 * app_id)
        for app_id, user_id, _ in product((1, 2, 3, 4, 4), range(1, 6), range(2))
    ),
    "games": [
        make_game(1, 100, 10.0),
        make_game(2, 300, 30.0),
        make_game(3, 99, 50.0),
        make_game(4, 49, 70.0),
    ],
    "liked_games": [
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 3),
        (3, 4),
        (4, None),
        (4, 4),
        (4, 999),
    ],
}


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("store"), **STORE_TABLES)


@pytest.fixture(scope="module")
def borderline(tmp_path_factory):
    """Users with 7, 5 and 4 reviews, plus one null user_id. Game 1 has exactly ten reviews from the two active users."""
    user1_reviews = [make_review(1, 1)] * 6 + [make_review(1, 2, verdict=None)]
    user2_reviews = [make_review(2, 1, verdict=False)] * 4 + [make_review(2, None)]
    other_reviews = [make_review(3, 2, verdict=False)] * 4 + [make_review(None, 3)]
    return write_tables(
        tmp_path_factory.mktemp("borderline"),
        reviews=with_review_ids(user1_reviews + user2_reviews + other_reviews),
    )


def test_audit_counts_each_data_quality_issue(spark, tmp_path):
    reviews = [
        make_review(1, 1),
        make_review(1, 1, hours=0.0, day="2021-02-29"),
        make_review(1, 1, hours=-1.0, day="2020-1-1"),
        make_review(None, 1, hours=nan, day=None),
        make_review(None, 1, hours=None),
        make_review(7, None, verdict=None),
        make_review(7, None),
        make_review(7, 9),
    ]
    tables = {
        "reviews": with_review_ids(reviews),
        "games": [make_game(1, 1, 0.0)],
        "user_accounts": [(1, 0, 0)],
    }
    expected = {
        "null_user": 2,
        "null_game": 2,
        "unknown_user": 3,
        "unknown_game": 1,
        "null_label": 1,
        "bad_date": 3,
    }
    expected |= {"missing_hours": 2, "nonpositive_hours": 2, "repeat_review": 2}
    audit_df = cleaning.audit_inputs(spark, write_tables(tmp_path, **tables))
    assert collect_row_set(audit_df) == {
        (finding, count, count / 8) for finding, count in expected.items()
    }


def test_activity_funnel_filters_users_before_games(spark, borderline):
    assert collect_row_set(cleaning.activity_funnel(spark, borderline)) == {
        ("raw", 17, 3, 3, 8, 8, 0.5),
        ("active_users", 12, 2, 2, 7, 4, 7 / 11),
        ("active_games", 10, 2, 1, 6, 4, 0.6),
    }


def test_threshold_grid_counts_games_after_filtering_users(spark, borderline):
    assert collect_row_set(
        cleaning.activity_threshold_grid(spark, borderline, (1, 5, 6), (5, 10))
    ) == {
        (1, 5, 15, 3, 2),
        (1, 10, 10, 2, 1),
        (5, 5, 10, 2, 1),
        (5, 10, 10, 2, 1),
        (6, 5, 6, 1, 1),
        (6, 10, 0, 0, 0),
    }


def test_each_request_gets_first_matching_outcome(spark, store):
    assert collect_row_set(ranking.request_outcomes(spark, store)) == {
        ("basic", 1, 1, 1, 1, "served"),
        ("basic", 2, 3, 2, 0, "no_candidate"),
        ("basic", 3, 3, 1, 1, "served"),
        ("basic", 4, 3, 0, 2, "no_liked_game"),
        ("enhanced", 1, 1, 1, 2, "too_few_ids"),
        ("enhanced", 2, 3, 2, 1, "served"),
        ("enhanced", 3, 3, 2, 1, "served"),
        ("enhanced", 4, 3, 0, 3, "no_liked_game"),
    }


def test_presets_overlap_only_on_requests_served_by_both(spark, store):
    assert collect_row_set(ranking.preset_overlap(spark, store)) == {
        (1, 1, 0, 0, 0.0, False),
        (2, 0, 1, 0, 0.0, False),
        (3, 1, 1, 1, 1.0, True),
        (4, 0, 0, 0, None, False),
    }


def test_exposure_includes_never_recommended_games(spark, store):
    assert collect_row_set(ranking.recommendation_exposure(spark, store)) == {
        ("basic", 1, 0, 0, None, 0.0),
        ("basic", 2, 2, 2, 1.0, 1.0),
        ("enhanced", 1, 0, 0, None, 0.0),
        ("enhanced", 2, 1, 1, 1.0, 0.5),
        ("enhanced", 3, 1, 1, 1.0, 0.5),
    }
