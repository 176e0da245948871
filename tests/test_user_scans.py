"""Tests that user counts and features use the fewest scans the storage layout allows and handle edge-case rows."""

import pytest

from playlens.features.activity import find_active_keys, filter_active_users
from playlens.features.users import USER_FEATURES, build_user_table
from playlens.operators.lookup import LookupTable
from playlens.plans import features_sql
from playlens.sources.buckets import BucketSpec
from playlens.sources.scratch import materialize, materialize_in_buckets
from playlens.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_read,
    make_input_table,
    values,
)

BUCKETS = BucketSpec("user_id", 4)
N_REVIEWS, N_USERS = 6000, 600


def bucket_reviews(reviews):
    return materialize_in_buckets(BUCKETS.deal(reviews), BUCKETS)


@pytest.fixture(scope="module")
def reviews(spark):
    user_ids, app_ids = zip(*((i % N_USERS, i % 7) for i in range(N_REVIEWS)))
    return materialize(
        make_input_table(spark, "reviews", user_id=user_ids, app_id=app_ids)
    )


@pytest.fixture(scope="module")
def games(spark):
    return make_input_table(spark, "games", price_final=[0.0, 5.0, None])


def test_user_features_scan_buckets_once(spark, reviews, games):
    bucketed_df = bucket_reviews(reviews)
    assert (
        N_REVIEWS
        <= count_rows_read(
            spark, lambda: build_user_table(bucketed_df, games, buckets=BUCKETS)
        )
        < 1.5 * N_REVIEWS
    )


def test_bucketed_game_diversity_counts_distinct_non_null_games(spark, games):
    reviews_df = make_input_table(
        spark,
        "reviews",
        review_id=[1, 2, 1, 3, 4, 5, 6, 7, 8, 9, 10],
        user_id=[1, 1, 1, 1, 2, 2, 2, 2, 3, 4, None],
        app_id=[1, 2, 1, 1, None, 2, None, 99, None, 2, 2],
    )
    users_df = build_user_table(bucket_reviews(reviews_df), games, buckets=BUCKETS).rows
    assert values(users_df, "user_game_diversity") == [0.5, 0.5, 0, 1]
    assert_same_rows(users_df, build_user_table(reviews_df, games).rows)


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_bucketed_user_features_match_reference_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    reviews_df, games_df = read_tables(spark, data_dir, "reviews", "games")
    users_df = build_user_table(
        bucket_reviews(reviews_df), games_df, buckets=BUCKETS
    ).rows
    assert_matches_sql(
        users_df.select("user_id", *USER_FEATURES), features_sql.USER_FEATURES, data_dir
    )


def test_active_user_filter_scans_reviews_and_user_counts_once(spark, reviews):
    assert (
        count_rows_read(spark, lambda: filter_active_users(reviews, 5))
        == N_REVIEWS + N_USERS
    )


@pytest.mark.parametrize(
    ("tables", "min_reviews"),
    [("odd_tables", 5), ("odd_tables", 10**6), ("empty_tables", 5)],
)
def test_active_user_size_and_weight_match_filtered_rows(
    spark, tables, min_reviews, request
):
    reviews_df = read_table(spark, request.getfixturevalue(tables), "reviews")
    active_users, active_reviews_df = filter_active_users(reviews_df, min_reviews)
    expected = LookupTable.measure(active_users.rows, "user_id")
    assert (active_users.size, active_users.totals["weight"]) == (
        expected.size,
        active_reviews_df.count(),
    )
    assert active_users.totals["max_weight"] >= expected.totals["max_weight"]
    assert_same_rows(
        active_users.measured, find_active_keys(reviews_df, "user_id", min_reviews).rows
    )
