"""DuckDB reference queries for the jobs in ``cleaning``."""

from __future__ import annotations

from playlens.plans.sql import (
    PLAYTIME_CATEGORY,
    parse_date_sql,
    nan_to_null_sql,
    count_if_sql,
    union,
)


def _activity_filter_sql(source_sql: str, key: str, min_reviews: int) -> str:
    return f"SELECT * FROM ({source_sql}) WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) >= {min_reviews}"


_ACTIVE_USER_REVIEWS = _activity_filter_sql("FROM reviews", "user_id", 5)
_ACTIVE_GAME_REVIEWS = _activity_filter_sql(_ACTIVE_USER_REVIEWS, "app_id", 10)
_SIZE_AGGREGATES = "count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, count(DISTINCT app_id) AS n_games"
_LABEL_COUNTS = f"{count_if_sql('is_recommended')} AS n_positive, {count_if_sql('NOT is_recommended')} AS n_negative"

CLEAN_REVIEWS = f"""
SELECT review_id, user_id, app_id, {parse_date_sql("review_date")} AS review_date, {nan_to_null_sql("hours")} AS hours, helpful, funny,
       is_recommended
FROM ({_ACTIVE_GAME_REVIEWS})"""

_SUMMARY_AGGREGATES = (
    f"{_SIZE_AGGREGATES}, {_LABEL_COUNTS}, avg(is_recommended::INT) AS positive_share"
)

REVIEW_SUMMARY = f"SELECT {_SUMMARY_AGGREGATES} FROM reviews"

ACTIVITY_FUNNEL = union(
    f"SELECT 'raw' AS stage, {_SUMMARY_AGGREGATES} FROM reviews",
    f"SELECT 'active_users', {_SUMMARY_AGGREGATES} FROM ({_ACTIVE_USER_REVIEWS})",
    f"SELECT 'active_games', {_SUMMARY_AGGREGATES} FROM ({_ACTIVE_GAME_REVIEWS})",
)

SURVIVORS_BY_THRESHOLDS = union(
    *(
        f"""SELECT {min_user_reviews} AS min_user_reviews, {min_game_reviews} AS min_game_reviews, {_SIZE_AGGREGATES}
            FROM ({_activity_filter_sql(_activity_filter_sql("FROM reviews", "user_id", min_user_reviews), "app_id", min_game_reviews)})"""
        for min_user_reviews in (1, 3, 5, 10)
        for min_game_reviews in (1, 10, 50, 100)
    )
)

INPUT_FINDINGS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, app_id ORDER BY review_id) AS copy_no FROM reviews),
counts AS (
    SELECT count(*) AS total, {count_if_sql("user_id IS NULL")} AS null_user, {count_if_sql("app_id IS NULL")} AS null_game,
           {count_if_sql("user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_accounts)")} AS unknown_user,
           {count_if_sql("app_id IS NOT NULL AND app_id NOT IN (SELECT app_id FROM games)")} AS unknown_game,
           {count_if_sql("is_recommended IS NULL")} AS null_label,
           {count_if_sql(parse_date_sql("review_date") + " IS NULL")} AS bad_date,
           {count_if_sql("isfinite(hours) IS NOT TRUE")} AS missing_hours,
           {count_if_sql("hours <= 0")} AS nonpositive_hours,
           {count_if_sql("user_id IS NOT NULL AND app_id IS NOT NULL AND copy_no > 1")} AS repeat_review
    FROM numbered)
SELECT finding, n_reviews, IF(total = 0, 0, n_reviews / total) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME finding VALUE n_reviews)"""

BALANCE_BY_PLAYTIME = f"""
SELECT *, row_number() OVER (ORDER BY n_reviews DESC, playtime_category)::INTEGER AS frequency_rank
FROM (SELECT {PLAYTIME_CATEGORY} AS playtime_category, count(*) AS n_reviews, {_LABEL_COUNTS},
             {count_if_sql("is_recommended IS NULL")} AS n_unlabeled, avg(is_recommended::INT) AS positive_share
      FROM reviews GROUP BY playtime_category)"""
