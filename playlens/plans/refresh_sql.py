"""DuckDB reference queries for the jobs in ``refresh``. They fully recompute each result from the updated inputs."""

from __future__ import annotations

from playlens.plans.cleaning_sql import CLEAN_REVIEWS
from playlens.plans.features_sql import GAME_FEATURES, USER_FEATURES
from playlens.plans.ingest_sql import GOOD_CATALOG_LINES
from playlens.plans.ranking_sql import BASIC_RANKING
from playlens.plans.sql import nan_to_null_sql, with_ctes

_REVIEW_COLUMNS = f"review_id, user_id, app_id, review_date, {nan_to_null_sql('hours')} AS hours, helpful, funny, is_recommended"
_GAME_COLUMNS = f"""app_id, title, win, mac, linux, positive_ratio, user_reviews, {nan_to_null_sql("price_final")} AS price_final,
            {nan_to_null_sql("discount")} AS discount"""

LATEST_UPDATES = f"""
SELECT {_REVIEW_COLUMNS}, update_id, changed_at FROM review_updates
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC) = 1"""

UPDATED_REVIEWS = f"""
SELECT {_REVIEW_COLUMNS}, 'kept' AS origin FROM reviews ANTI JOIN review_updates USING (review_id)
UNION ALL
SELECT {_REVIEW_COLUMNS}, IF(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') FROM ({LATEST_UPDATES})"""

UPDATED_CATALOG = with_ctes(
    f"""SELECT {_GAME_COLUMNS}, NULL::TIMESTAMP AS exported_at, 'kept' AS origin FROM games ANTI JOIN exports USING (app_id)
        UNION ALL
        SELECT {_GAME_COLUMNS}, exported_at, IF(app_id IN (SELECT app_id FROM games), 'updated', 'inserted') FROM exports
        QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY exported_at DESC, line_id DESC) = 1""",
    exports=GOOD_CATALOG_LINES,
)


def _is_affected_sql(key: str) -> str:
    previous_keys = (
        f"SELECT {key} FROM reviews SEMI JOIN review_updates USING (review_id)"
    )
    return f"coalesce({key} IN (SELECT {key} FROM ({LATEST_UPDATES}) UNION {previous_keys}), false)"


CLEAN_REVIEW_CHANGES = f"""
SELECT review_id, coalesce(fresh.user_id, stale.user_id) AS user_id, coalesce(fresh.app_id, stale.app_id) AS app_id,
       CASE WHEN stale.user_id IS NULL THEN 'added' WHEN fresh.user_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM (SELECT *, row(*COLUMNS(*)) AS whole FROM ({CLEAN_REVIEWS})) AS stale
FULL JOIN (SELECT *, row(*COLUMNS(*)) AS whole FROM ({with_ctes(CLEAN_REVIEWS, reviews=UPDATED_REVIEWS)})) AS fresh
    USING (review_id)
WHERE stale.whole IS DISTINCT FROM fresh.whole"""

UPDATED_USER_FEATURES = f"""
SELECT *, {_is_affected_sql("user_id")} AS touched FROM ({with_ctes(USER_FEATURES, reviews=UPDATED_REVIEWS)})"""

UPDATED_GAME_FEATURES = f"""
SELECT *, {_is_affected_sql("app_id")} AS reviews_touched,
       app_id IN (SELECT app_id FROM ({GOOD_CATALOG_LINES})) AS catalog_touched
FROM ({with_ctes(GAME_FEATURES, reviews=UPDATED_REVIEWS, games=UPDATED_CATALOG)})"""

_NEW_RANKING = with_ctes(
    BASIC_RANKING,
    reviews=f"SELECT * EXCLUDE (origin) FROM ({UPDATED_REVIEWS})",
    games=f"SELECT * EXCLUDE (exported_at, origin) FROM ({UPDATED_CATALOG})",
)
MOVED_RECOMMENDATIONS = f"""
SELECT request_id, app_id, old_rank, new_rank
FROM (SELECT request_id, app_id, rank AS old_rank FROM ({BASIC_RANKING}))
FULL JOIN (SELECT request_id, app_id, rank AS new_rank FROM ({_NEW_RANKING})) USING (request_id, app_id)
WHERE old_rank IS DISTINCT FROM new_rank"""
