"""DuckDB reference queries for the jobs in ``recommending`` that use neither a model nor random sampling."""

from __future__ import annotations

from playlens.plans.features_sql import ENRICHED_REVIEWS, GAME_SNAPSHOT

_PROFILE_COLUMNS = """
    user_total_games user_avg_hours user_rec_rate user_helpful_rate user_avg_price_paid user_prefers_free
    user_selectivity game_avg_hours game_rec_rate game_price game_positive_ratio game_engagement_score is_popular_game
    is_niche_game hours helpful funny hours_vs_user_avg hours_vs_game_avg price_vs_user_avg user_game_quality_match
    positive_ratio user_reviews price_final discount user_funny_rate""".split()
_USER_FEATURE_EXPRESSIONS = {
    "user_avg_hours": "hours",
    "user_rec_rate": "is_recommended::INT",
    "user_helpful_rate": "helpful / 10",
    "user_funny_rate": "funny / 10",
    "user_avg_price_paid": "price_final",
}
_DISTINCT_LIKED_GAMES = "(SELECT DISTINCT request_id, app_id FROM liked_games)"

BASIC_PROFILES = f"""
SELECT request_id, count(*) AS n_liked, {", ".join(f"avg({name}) AS {name}" for name in _PROFILE_COLUMNS)}
FROM {_DISTINCT_LIKED_GAMES} JOIN ({GAME_SNAPSHOT}) USING (app_id) WHERE eligible_basic GROUP BY request_id"""

ENHANCED_PROFILES = f"""
SELECT request_id, count(*) AS n_reviews, {", ".join(f"avg({_USER_FEATURE_EXPRESSIONS.get(name, name)}) AS {name}" for name in _PROFILE_COLUMNS)}
FROM {_DISTINCT_LIKED_GAMES} JOIN ({ENRICHED_REVIEWS}) AS enriched USING (app_id)
WHERE request_id IN (SELECT request_id FROM liked_games GROUP BY 1 HAVING count(*) >= 2)
GROUP BY request_id HAVING max(enriched.user_reviews) >= 50"""
