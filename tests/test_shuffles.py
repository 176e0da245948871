"""Tests that jobs return the same results and avoid unnecessary shuffles when inputs exceed the broadcast limit."""

import re

import pytest

from playlens.features import audit
from playlens.features.activity import (
    find_active_keys,
    clean_reviews,
    filter_active_users,
    find_active_games,
)
from playlens.features.changes import (
    REVIEW_VERSION,
    ChangeSet,
    diff_cleaned_reviews,
    compute_user_changes,
)
from playlens.operators.key_filter import KeyBloomFilter
from playlens.operators.lookup import LookupTable
from playlens.ranking.presets import BASIC
from playlens.ranking.reviewed import ReviewedGames
from playlens.session import BROADCAST_BYTES, settings
from playlens.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    make_input_table,
    values,
)

N_REVIEWS = 30_000
LOW_BROADCAST_LIMIT = {
    BROADCAST_BYTES: "16000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
REVIEW_COLUMN_EXPRS = (
    "'2020-01-01' AS review_date",
    "double(id % 97) AS hours",
    "id % 5 AS helpful",
    "id % 3 AS funny",
)


@pytest.fixture(scope="module")
def reviews(spark):
    """Skewed reviews: four or five per user, with twenty popular games and about ten reviews for each other game."""
    app_id_expr = "CASE WHEN id % 499 = 0 THEN NULL WHEN id % 53 = 0 THEN 100 + id % 47 ELSE id % 20 END AS app_id"
    id_exprs = ("id AS review_id", "nullif(id % 6203, 7) AS user_id", app_id_expr)
    return materialize(
        spark.range(N_REVIEWS).selectExpr(
            *id_exprs, *REVIEW_COLUMN_EXPRS, "id % 4 > 0 AS is_recommended"
        )
    )


@pytest.fixture(scope="module")
def updates(spark):
    """Updates that reassign existing reviews to other users and games, plus some inserts."""
    id_exprs = (
        "id * 59 AS review_id",
        "id * 11 % 6203 AS user_id",
        "id % 150 AS app_id",
    )
    version_exprs = ("TIMESTAMP_NTZ '2025-01-01' AS changed_at", "id AS update_id")
    return materialize(
        spark.range(600).selectExpr(
            *version_exprs, *id_exprs, *REVIEW_COLUMN_EXPRS, "true AS is_recommended"
        )
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, nothing_fits_in_memory):
    df = spark.range(90_000).selectExpr("nullif(id - 300, 1) AS key")
    bloom_filter = KeyBloomFilter.of(
        df.filter("key % 3 = 0").selectExpr("int(key) AS key"), "key", 30_000
    )
    assert bloom_filter.rejected(df).filter("key % 3 = 0").isEmpty()
    assert_same_rows(bloom_filter.passed(df).union(bloom_filter.rejected(df)), df)


def test_applying_updates_does_not_shuffle_unchanged_reviews(spark, reviews, updates):
    expected = ChangeSet(reviews, updates, "review_id", REVIEW_VERSION)
    expected_after = expected.after.toArrow()
    expected_upserts = expected.upserts().toArrow()

    def apply_and_check_updates():
        changes = ChangeSet(reviews, updates, "review_id", REVIEW_VERSION)
        assert_same_rows(changes.after, expected_after)
        assert_same_rows(changes.upserts(), expected_upserts)

    with settings(spark, LOW_BROADCAST_LIMIT):
        assert (
            0 < count_shuffled_rows(spark, apply_and_check_updates)[0] < N_REVIEWS / 10
        )


def test_find_active_games_is_exact_without_shuffling_popular_games(spark, reviews):
    users = find_active_keys(reviews, "user_id", 5)
    expected = (
        find_active_keys(users.restrict(reviews), "app_id", 10)
        .rows.select("app_id")
        .toArrow()
    )
    assert 20 < expected.num_rows < 67
    with settings(spark, LOW_BROADCAST_LIMIT):
        shuffle_sizes = count_shuffled_rows(
            spark,
            lambda: assert_same_rows(
                find_active_games(reviews, users, 10).rows, expected
            ),
        )
    assert shuffle_sizes[0] < N_REVIEWS / 4


def test_clean_reviews_counts_users_and_games_in_one_pass_each(spark, reviews, written):
    expected = clean_reviews(reviews).toArrow()
    written.clear()
    with settings(spark, LOW_BROADCAST_LIMIT):
        assert_same_rows(clean_reviews(reviews), expected)
    assert sum(set(reviews.inputFiles()) <= set(df.inputFiles()) for df in written) == 2


def test_diff_joins_only_reviews_near_activity_threshold(spark, reviews, updates):
    def make_change_set():
        return ChangeSet(reviews.coalesce(1), updates, "review_id", REVIEW_VERSION)

    old, new = (
        {row.review_id: row for row in clean_reviews(df).collect()}
        for df in (reviews, make_change_set().after)
    )
    expected = {
        review_id: "changed"
        for review_id in old.keys() & new.keys()
        if old[review_id] != new[review_id]
    }
    expected |= dict.fromkeys(new.keys() - old.keys(), "added") | dict.fromkeys(
        old.keys() - new.keys(), "removed"
    )

    def check_diff():
        assert (
            dict(
                diff_cleaned_reviews(make_change_set())
                .select("review_id", "change_kind")
                .collect()
            )
            == expected
        )

    with settings(spark, LOW_BROADCAST_LIMIT):
        assert count_shuffled_rows(spark, check_diff)[0] < N_REVIEWS / 3


def test_user_changes_shuffle_only_reviews_of_affected_users(spark, reviews, updates):
    games = LookupTable.measure(
        make_input_table(spark, "games", price_final=[0.0, 5.0, None]).drop("title"),
        "app_id",
    )

    def collect_user_changes():
        return compute_user_changes(
            ChangeSet(reviews, updates, "review_id", REVIEW_VERSION), games
        ).toArrow()

    expected = collect_user_changes()
    with settings(spark, LOW_BROADCAST_LIMIT):
        assert (
            count_shuffled_rows(
                spark, lambda: assert_same_rows(collect_user_changes(), expected)
            )[0]
            < N_REVIEWS / 3
        )


def test_ranking_after_updates_does_not_materialize_all_reviews(
    spark, reviews, updates, written
):
    games = make_input_table(spark, "games", user_reviews=[100, 200, 5])

    def collect_eligible_games():
        updated_df = ChangeSet(reviews, updates, "review_id", REVIEW_VERSION).after
        return ReviewedGames(updated_df, games, BASIC).catalog(BASIC).games.toArrow()

    expected = collect_eligible_games()
    assert {1, 2, 3} & set(expected["app_id"].to_pylist()) == {1, 2}
    with settings(spark, LOW_BROADCAST_LIMIT):
        assert_same_rows(collect_eligible_games(), expected)
    assert (
        max(df.count() for df in written if "review_id" in df.columns) < N_REVIEWS / 10
    )


def test_ranking_after_updates_shuffles_counts_instead_of_reviews(
    spark, reviews, updates
):
    games = make_input_table(spark, "games", user_reviews=[100, 200, 5])
    with settings(spark, LOW_BROADCAST_LIMIT):
        updated_df = ChangeSet(
            reviews.coalesce(1), updates, "review_id", REVIEW_VERSION
        ).after
        assert (
            count_shuffled_rows(spark, lambda: ReviewedGames(updated_df, games, BASIC))[
                0
            ]
            < N_REVIEWS / 3
        )


@pytest.mark.parametrize("broadcast_bytes", ["0", "160000"])
def test_filter_active_users_drops_bloom_filter_false_positives(spark, broadcast_bytes):
    user_id_expr = (
        "CASE WHEN id < 60000 THEN id % 30000 WHEN id % 9 > 0 THEN id END AS user_id"
    )
    df = spark.range(90_000).selectExpr("id AS review_id", user_id_expr)
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        active_users, filtered_df = filter_active_users(df, 2)
        assert active_users.size == 30_000 and active_users.sift(df).count() > 60_000
        assert_same_rows(filtered_df, df.filter("review_id < 60000"))


def test_distinct_user_count_partitions_scale_with_review_count(
    reviews, monkeypatch, capsys
):
    monkeypatch.setattr(audit, "_IDS_PER_TASK", N_REVIEWS // 12)
    month_expr = "IF(user_id IS NULL, 'unknown', '2020-01') AS review_month"
    summary_df = audit.summarize_by_month(
        materialize(reviews.selectExpr("*", month_expr))
    )
    assert re.search(
        r"hashpartitioning\(review_month#\d+, user_id#\d+L, 12\)",
        get_physical_plan(summary_df, capsys),
    )
    assert values(summary_df, "n_reviews", "n_users") == [(N_REVIEWS - 5, 6202), (5, 0)]
