"""DuckDB reference queries for the jobs in ``ranking``. They score every (liked list, game) pair by brute force."""

from __future__ import annotations

from collections.abc import Callable

from playlens.plans.cleaning_sql import CLEAN_REVIEWS
from playlens.plans.features_sql import GAME_SNAPSHOT
from playlens.plans.ingest_sql import REQUESTED_IDS
from playlens.plans.sql import count_if_sql, union, with_ctes

_MIN_REVIEWS = {"basic": 100, "enhanced": 50}
_MIN_IDS = {"basic": 1, "enhanced": 2}
_SHARED_FEATURES = """positive_ratio price_final game_avg_hours game_rec_rate win mac linux game_positive_ratio
                      game_quality_score is_popular_game""".split()
_ENHANCED_FEATURES = "game_median_hours game_engagement_score is_niche_game game_hours_consistency".split()
_FEATURES = {
    "basic": [*_SHARED_FEATURES, "user_reviews"],
    "enhanced": _SHARED_FEATURES + _ENHANCED_FEATURES,
}
_QUALITY = {
    preset: f"""least(1, greatest(0, 0.4 * coalesce(positive_ratio, {default_rating})::DOUBLE / 100
                                     + 0.3 * least(1, ln(1 + greatest(coalesce(user_reviews, 1), 0)) / {divisor})
                                     + 0.3 * coalesce(game_rec_rate, {default_rec_rate})))"""
    for preset, divisor, default_rating, default_rec_rate in [
        ("basic", 10, 50, 0.5),
        ("enhanced", 12, 70, 0.6),
    ]
}
_SCORE = {
    "basic": "0.25 + 0.3 * content_score + 0.2 * quality_score",
    "enhanced": "0.25 + 0.25 * content_score + 0.2 * quality_score + 0.05 * novelty",
}


def _expand_per_feature(preset: str, template: str, separator: str = ", ") -> str:
    """Format ``template`` for each of the preset's content features and join the results with ``separator``."""
    return separator.join(
        template.format(name=feature) for feature in _FEATURES[preset]
    )


def _eligible_games_sql(preset: str) -> str:
    z_score = """IF(stddev_pop(x_{name}) OVER () <= 1e-12 * abs(x_{name}), 0,
                    (x_{name} - avg(x_{name}) OVER ()) / stddev_pop(x_{name}) OVER ()) AS z_{name}"""
    return f"""SELECT app_id, user_reviews, {_expand_per_feature(preset, z_score)}, {_QUALITY[preset]} AS quality_score
               FROM (SELECT *, {_expand_per_feature(preset, "coalesce({name}::DOUBLE, 0) AS x_{name}")} FROM snapshot)
               WHERE user_reviews >= {_MIN_REVIEWS[preset]}"""


def _centroids_sql(preset: str) -> str:
    return f"""SELECT request_id, count(*) AS n_liked, {_expand_per_feature(preset, "avg(z_{name}) AS c_{name}")}
               FROM (SELECT DISTINCT request_id, app_id FROM liked_games) JOIN ({_eligible_games_sql(preset)}) USING (app_id)
               GROUP BY request_id"""


def _ranked_candidates_sql(
    preset: str, order_by: str = "recommendation_score", excluded: str = "liked_games"
) -> str:
    """Build a query that scores and ranks every candidate game for each list in ``liked_games``."""
    dot_product, centroid_sq_norm, game_sq_norm = (
        _expand_per_feature(preset, f"{a}_{{name}} * {b}_{{name}}", " + ")
        for a, b in ("cz", "cc", "zz")
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round({order_by}, 9) DESC, app_id)::INTEGER AS rank
    FROM (SELECT *, 0.1 * (1 - popularity / max(popularity) OVER (PARTITION BY request_id)) AS novelty,
                 {_SCORE[preset]} AS recommendation_score
          FROM (SELECT request_id, app_id, quality_score, ln(1 + user_reviews) AS popularity,
                       (coalesce(({dot_product}) / nullif(sqrt(({centroid_sq_norm}) * ({game_sq_norm})), 0), 0) + 1) / 2 AS content_score
                FROM ({_centroids_sql(preset)}), ({_eligible_games_sql(preset)}))
          ANTI JOIN {excluded} USING (request_id, app_id))"""


def _top_n_sql(preset: str, top_n: int, order_by: str = "recommendation_score") -> str:
    """Build a query for each list's ``top_n`` rows from ``_ranked_candidates_sql``, joined to the game snapshot."""
    return f"FROM (FROM ({_ranked_candidates_sql(preset, order_by)}) WHERE rank <= {top_n}) JOIN snapshot USING (app_id)"


def _top_ten_sql(preset: str) -> str:
    valid_requests = f"SELECT request_id FROM liked_games GROUP BY 1 HAVING count(*) >= {_MIN_IDS[preset]}"
    return f"""SELECT request_id, rank, app_id, title, recommendation_score, content_score, quality_score, novelty,
                      user_reviews, positive_ratio, price_final
               FROM ({_top_n_sql(preset, 10)}) WHERE request_id IN ({valid_requests})"""


def _union_presets_sql(build_query: Callable[[str], str]) -> str:
    union_query = union(
        *(
            f"SELECT '{preset}' AS preset, * FROM ({build_query(preset)})"
            for preset in _FEATURES
        )
    )
    return with_ctes(union_query, snapshot=GAME_SNAPSHOT)


BASIC_RANKING = with_ctes(
    f"SELECT * EXCLUDE (novelty) FROM ({_top_ten_sql('basic')})", snapshot=GAME_SNAPSHOT
)

ENHANCED_RANKING = with_ctes(_top_ten_sql("enhanced"), snapshot=GAME_SNAPSHOT)

Z_SCORES = _union_presets_sql(
    lambda preset: f"""SELECT app_id, unnest({_FEATURES[preset]}) AS feature, unnest([{_expand_per_feature(preset, "z_{name}")}]) AS z
                       FROM ({_eligible_games_sql(preset)})"""
)

CENTROIDS = _union_presets_sql(
    lambda preset: f"""SELECT request_id, unnest({_FEATURES[preset]}) AS feature, n_liked,
                              unnest([{_expand_per_feature(preset, "c_{name}")}]) AS centroid
                       FROM ({_centroids_sql(preset)})"""
)

CONTENT_MATCHES = _union_presets_sql(
    lambda preset: f"""SELECT request_id, rank, app_id, content_score
                       FROM ({_ranked_candidates_sql(preset, "content_score")}) WHERE rank <= 10"""
)

SIMILAR_GAMES = with_ctes(
    f"""SELECT request_id AS app_id, rank, app_id AS similar_app_id, title AS similar_title, content_score
        FROM ({_top_n_sql("enhanced", 10, "content_score")})""",
    snapshot=GAME_SNAPSHOT,
    liked_games="SELECT DISTINCT app_id AS request_id, app_id FROM reviews",
)

QUALITY_SCORES = f"""
SELECT app_id, game_rec_rate, {_QUALITY["basic"]} AS quality_basic, {_QUALITY["enhanced"]} AS quality_enhanced
FROM games
LEFT JOIN (SELECT app_id, avg(is_recommended::INT) AS game_rec_rate FROM reviews GROUP BY 1) USING (app_id)"""

REQUEST_OUTCOMES = _union_presets_sql(
    lambda preset: f"""
    WITH eligible AS (SELECT app_id AS eligible_id FROM snapshot WHERE user_reviews >= {_MIN_REVIEWS[preset]})
    SELECT *, CASE WHEN n_ids < {_MIN_IDS[preset]} THEN 'too_few_ids' WHEN n_liked = 0 THEN 'no_liked_game'
                   WHEN n_candidates = 0 THEN 'no_candidate' ELSE 'served' END AS outcome
    FROM (SELECT request_id, count(*) AS n_ids, count(DISTINCT eligible_id) AS n_liked,
                 (SELECT count(*) FROM eligible) - n_liked AS n_candidates
          FROM liked_games LEFT JOIN eligible ON app_id = eligible_id GROUP BY request_id)"""
)

EXPOSURE = _union_presets_sql(
    lambda preset: f"""
    WITH ranking AS MATERIALIZED ({_top_ten_sql(preset)})
    SELECT app_id, count(rank) AS n_requests, {count_if_sql("rank = 1")} AS n_first, avg(rank) AS mean_rank,
           n_requests / (SELECT greatest(count(DISTINCT request_id), 1) FROM ranking) AS request_share
    FROM ({_eligible_games_sql(preset)}) LEFT JOIN ranking USING (app_id) GROUP BY app_id"""
)

PRESET_OVERLAP = with_ctes(
    f"""
    SELECT request_id, count(basic_rank)::INTEGER AS n_basic, count(enhanced_rank)::INTEGER AS n_enhanced,
           count(basic_rank + enhanced_rank)::INTEGER AS n_shared, n_shared / nullif(count(app_id), 0) AS jaccard,
           {count_if_sql("basic_rank = 1 AND enhanced_rank = 1")} > 0 AS same_first
    FROM (SELECT request_id, app_id, rank AS basic_rank FROM ({_top_ten_sql("basic")}))
    FULL JOIN (SELECT request_id, app_id, rank AS enhanced_rank FROM ({_top_ten_sql("enhanced")}))
        USING (request_id, app_id)
    RIGHT JOIN (SELECT DISTINCT request_id FROM liked_games) USING (request_id)
    GROUP BY request_id""",
    snapshot=GAME_SNAPSHOT,
)

REPLY_TEXTS = with_ctes(
    f"""
    SELECT request_id, count(rank)::INTEGER AS n_games,
           coalesce(string_agg(title, ',' || chr(10) ORDER BY rank), 'No predictions available.') AS reply
    FROM (SELECT DISTINCT request_id FROM api_requests)
    LEFT JOIN ({_top_n_sql("basic", 5)}) USING (request_id)
    GROUP BY request_id""",
    snapshot=GAME_SNAPSHOT,
    liked_games=REQUESTED_IDS,
)

USER_RANKINGS = with_ctes(
    f"""SELECT request_id AS user_id, rank, app_id, recommendation_score
        FROM ({_ranked_candidates_sql("basic", excluded="reviewed")}) WHERE rank <= 10""",
    snapshot=GAME_SNAPSHOT,
    liked_games=f"SELECT user_id AS request_id, app_id FROM ({CLEAN_REVIEWS}) WHERE is_recommended",
    reviewed="SELECT user_id AS request_id, app_id FROM reviews",
)

_LIKED_HISTORY = f"""
SELECT user_id AS request_id, app_id, arg_max(app_id, review_id) OVER (PARTITION BY user_id) AS hidden_app_id
FROM ({CLEAN_REVIEWS}) WHERE is_recommended AND app_id IN (SELECT app_id FROM snapshot WHERE user_reviews >= 100)"""
_HELD_OUT_RANKS_QUERY = with_ctes(
    f"""SELECT request_id AS user_id, app_id AS hidden_app_id, n_candidates, rank::BIGINT AS hidden_rank,
               rank <= 10 AS hit
        FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS n_candidates FROM ({_ranked_candidates_sql("basic")}))
        SEMI JOIN hidden USING (request_id, app_id)""",
    liked_games=f"FROM ({_LIKED_HISTORY}) WHERE app_id <> hidden_app_id",
    hidden=f"FROM ({_LIKED_HISTORY}) WHERE app_id = hidden_app_id",
)
HELD_OUT_RANKS = with_ctes(_HELD_OUT_RANKS_QUERY, snapshot=GAME_SNAPSHOT)
