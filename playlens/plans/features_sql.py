"""DuckDB reference queries for the jobs in ``features``."""

from __future__ import annotations

from playlens.plans.cleaning_sql import CLEAN_REVIEWS
from playlens.plans.sql import (
    PLAYTIME_CATEGORY,
    REVIEWS_WITH_CATALOG,
    count_if_sql,
    union,
    with_ctes,
)

USER_FEATURES = f"""
SELECT user_id, count(app_id) AS user_total_games, avg(hours) AS user_avg_hours, stddev_samp(hours) AS user_hours_std,
       max(hours) AS user_max_hours, min(hours) AS user_min_hours, avg(is_recommended::INT) AS user_rec_rate,
       avg(helpful) AS user_helpful_rate, avg(funny) AS user_funny_rate, avg(price_final) AS user_avg_price_paid,
       stddev_samp(price_final) AS user_price_std, {count_if_sql("price_final = 0")} / count(*) AS user_prefers_free,
       sum(flags) / nullif(max(sum(flags)) OVER (), 0) AS user_platform_diversity,
       count(DISTINCT app_id) / count(*) AS user_game_diversity, 1 - user_rec_rate AS user_selectivity,
       user_hours_std / nullif(user_avg_hours + 1e-6, 0) AS user_hours_coefficient_variation,
       user_price_std / nullif(user_avg_price_paid + 1e-6, 0) AS user_price_sensitivity
FROM (SELECT *, IF(win, 1, 0) + IF(mac, 1, 0) + IF(linux, 1, 0) AS flags FROM ({REVIEWS_WITH_CATALOG}))
WHERE user_id IS NOT NULL GROUP BY user_id"""

GAME_FEATURES = f"""
SELECT app_id, avg(hours) AS game_avg_hours, stddev_samp(hours) AS game_hours_std, count(hours) AS game_review_count,
       median(hours) AS game_median_hours, avg(is_recommended::INT) AS game_rec_rate,
       count(is_recommended) AS game_total_reviews, avg(helpful) AS game_helpful_avg,
       stddev_samp(helpful) AS game_helpful_std, avg(funny) AS game_funny_avg, stddev_samp(funny) AS game_funny_std,
       any_value(price_final) AS game_price, any_value(positive_ratio) AS game_positive_ratio,
       any_value(user_reviews) AS game_user_reviews,
       game_avg_hours * game_rec_rate * ln(1 + game_total_reviews) / 100 AS game_engagement_score,
       1 / nullif(1 + game_hours_std / nullif(game_avg_hours + 1e-6, 0), 0) AS game_hours_consistency
FROM ({REVIEWS_WITH_CATALOG}) WHERE app_id IS NOT NULL GROUP BY app_id"""

INTERACTION_FEATURES = f"""
WITH joined AS ({REVIEWS_WITH_CATALOG}),
per_user AS (SELECT user_id, avg(hours) AS h, avg(price_final) AS p, avg(is_recommended::INT) AS r
             FROM joined GROUP BY 1),
per_game AS (SELECT app_id, avg(hours) AS g, median(hours) AS m FROM joined GROUP BY 1)
SELECT review_id, user_id, app_id, hours / nullif(h + 1e-6, 0) AS hours_vs_user_avg,
       hours / nullif(g + 1e-6, 0) AS hours_vs_game_avg, hours / nullif(m + 1e-6, 0) AS hours_vs_game_median,
       price_final / nullif(p + 1e-6, 0) AS price_vs_user_avg,
       abs(price_final - p) / nullif(p + 1e-6, 0) AS user_game_price_match,
       abs(positive_ratio - 100 * r) AS user_game_quality_match
FROM joined LEFT JOIN per_user USING (user_id) LEFT JOIN per_game USING (app_id)"""

GAME_POPULARITY = f"""
WITH joined AS ({REVIEWS_WITH_CATALOG})
SELECT DISTINCT app_id, niche_below, popular_above,
       positive_ratio * ln(IF(user_reviews > -1, 1 + user_reviews, NULL)) / 100 AS game_quality_score,
       IF(user_reviews > popular_above, 1, 0)::BIGINT AS is_popular_game,
       IF(user_reviews < niche_below, 1, 0)::BIGINT AS is_niche_game
FROM (SELECT *, (SELECT round(quantile_cont(user_reviews, 0.2), 6) FROM joined) AS niche_below,
             (SELECT round(quantile_cont(user_reviews, 0.8), 6) FROM joined) AS popular_above
      FROM joined)
WHERE app_id IS NOT NULL"""

_INDICATORS = ", ".join(
    f"IF('{category}' IN (FROM vocabulary), playtime_category = '{category}', NULL)::TINYINT AS playtime_{category}"
    for category in ("very_short", "short", "medium", "long", "very_long", "nan")
)
PLAYTIME_INDICATORS = f"""
WITH bucketed AS (SELECT review_id, {PLAYTIME_CATEGORY} AS playtime_category FROM reviews),
vocabulary AS (SELECT playtime_category FROM bucketed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
SELECT *, {_INDICATORS} FROM bucketed"""

_RAW_FEATURES = (
    "hours helpful funny positive_ratio user_reviews price_final discount".split()
)
_COUNT_FEATURES = "user_total_games game_review_count game_total_reviews is_popular_game is_niche_game".split()
_DERIVED_FEATURES = """
    user_avg_hours user_hours_std user_max_hours user_min_hours user_rec_rate user_helpful_rate user_funny_rate
    user_avg_price_paid user_price_std user_prefers_free user_platform_diversity user_game_diversity user_selectivity
    user_hours_coefficient_variation user_price_sensitivity game_avg_hours game_hours_std game_median_hours
    game_rec_rate game_helpful_avg game_helpful_std game_funny_avg game_funny_std game_price game_positive_ratio
    game_user_reviews game_engagement_score game_hours_consistency hours_vs_user_avg hours_vs_game_avg
    hours_vs_game_median price_vs_user_avg user_game_price_match user_game_quality_match game_quality_score""".split()


def _fill_nulls_sql(query: str, numeric_columns: list[str]) -> str:
    fill_exprs = ", ".join(
        f"coalesce({c}, (SELECT median({c}) FROM gappy))::DOUBLE AS {c}"
        for c in numeric_columns
    )
    return with_ctes(
        f"SELECT * REPLACE ({fill_exprs}, coalesce(title, 'unknown') AS title) FROM gappy",
        gappy=query,
    )


FILLED_REVIEWS = _fill_nulls_sql(
    f"SELECT * EXCLUDE (review_date) FROM ({REVIEWS_WITH_CATALOG})", _RAW_FEATURES
)

_UNFILLED_FEATURES = with_ctes(
    f"""SELECT * EXCLUDE (niche_below, popular_above), {PLAYTIME_CATEGORY} AS playtime_category
        FROM ({REVIEWS_WITH_CATALOG})
        JOIN ({USER_FEATURES}) USING (user_id)
        JOIN ({GAME_FEATURES}) USING (app_id)
        JOIN ({INTERACTION_FEATURES}) USING (review_id, user_id, app_id)
        JOIN ({GAME_POPULARITY}) USING (app_id)""",
    reviews=CLEAN_REVIEWS,
)
ENRICHED_REVIEWS = _fill_nulls_sql(
    _UNFILLED_FEATURES, _RAW_FEATURES + _DERIVED_FEATURES
)

_NUMERIC_FEATURES = _RAW_FEATURES + _COUNT_FEATURES + _DERIVED_FEATURES
_FILL_VALUE_TEMPLATE = """SELECT '{0}' AS feature, count(*) - count({0}) AS n_missing, count({0}) AS n_present,
                        median({0}::DOUBLE) AS fill_value FROM unfilled"""
FILL_VALUES = with_ctes(
    union(*map(_FILL_VALUE_TEMPLATE.format, _NUMERIC_FEATURES)),
    unfilled=_UNFILLED_FEATURES,
)

GAME_SNAPSHOT = f"""
SELECT *, coalesce(user_reviews >= 100, false) AS eligible_basic,
       coalesce(user_reviews >= 50, false) AS eligible_enhanced
FROM (SELECT app_id, arg_min(COLUMNS(* EXCLUDE (app_id)), review_id) FROM ({ENRICHED_REVIEWS}) GROUP BY app_id)"""
