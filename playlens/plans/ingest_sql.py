"""DuckDB reference queries for the jobs in ``ingest``."""

from __future__ import annotations

from playlens.plans.sql import parse_date_sql, count_if_sql, with_ctes


def _parse_integer_sql(expr: str, allowed_signs: str = "-") -> str:
    return f"IF(regexp_full_match({expr}, '[{allowed_signs}]?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"


def _parse_decimal_sql(expr: str) -> str:
    return f"IF(regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?'), TRY_CAST({expr} AS DOUBLE), NULL)"


def _parse_boolean_sql(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _all_fields_parsed_sql(*columns: str) -> str:
    return " AND ".join(
        f"(f[{index}] IS NULL OR {column} IS NOT NULL)"
        for index, column in enumerate(columns, 1)
    )


_REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "app_id",
    "review_date",
    "hours",
    "helpful",
    "funny",
    "is_recommended",
)
_VALIDATED_REVIEW_LINES = f"""
SELECT line_id, file_name, {_parse_integer_sql("f[1]")} AS review_id, {_parse_integer_sql("f[2]")} AS user_id,
       {_parse_integer_sql("f[3]")} AS app_id, {parse_date_sql("f[4]")} AS review_date, {_parse_decimal_sql("f[5]")} AS hours,
       {_parse_integer_sql("f[6]")} AS helpful, {_parse_integer_sql("f[7]")} AS funny, {_parse_boolean_sql("f[8]")} AS is_recommended,
       CASE WHEN line IS NULL OR trim(line, ' ') = '' OR f[1] = 'review_id' THEN 'skipped'
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN {_all_fields_parsed_sql(*_REVIEW_COLUMNS)} THEN 'good'
            ELSE 'bad_value' END AS status
FROM (SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line, ',')] AS f FROM review_lines)"""

GOOD_REVIEW_LINES = (
    f"SELECT * EXCLUDE (status) FROM ({_VALIDATED_REVIEW_LINES}) WHERE status = 'good'"
)

LINES_BY_FILE = f"""
SELECT file_name, count(*) AS n_lines, {count_if_sql("status = 'good'")} AS n_good,
       {count_if_sql("status = 'skipped'")} AS n_skipped, {count_if_sql("status = 'field_count'")} AS n_field_count,
       {count_if_sql("status = 'missing_id'")} AS n_missing_id, {count_if_sql("status = 'bad_value'")} AS n_bad_value,
       {count_if_sql("status = 'good' AND copy_no > 1")} AS n_repeated
FROM (SELECT *, row_number() OVER (PARTITION BY status, review_id ORDER BY line_id) AS copy_no
      FROM ({_VALIDATED_REVIEW_LINES}))
GROUP BY file_name"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",\\r\\n]*),'
_GAME_COLUMNS = (
    "app_id",
    "title",
    "win",
    "mac",
    "linux",
    "positive_ratio",
    "user_reviews",
    "price_final",
    "discount",
)
GOOD_CATALOG_LINES = f"""
WITH unquoted AS (
    SELECT *, [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD}', 1)] AS written
    FROM catalog_lines WHERE regexp_full_match(line || ',', '(?:{_CSV_FIELD}){{9}}')),
typed AS (
    SELECT line_id, exported_at, {_parse_integer_sql("f[1]")} AS app_id, nullif(written[2], '') AS title, {_parse_boolean_sql("f[3]")} AS win,
           {_parse_boolean_sql("f[4]")} AS mac, {_parse_boolean_sql("f[5]")} AS linux, {_parse_integer_sql("f[6]")} AS positive_ratio,
           {_parse_integer_sql("f[7]")} AS user_reviews, {_parse_decimal_sql("f[8]")} AS price_final, {_parse_decimal_sql("f[9]")} AS discount, f
    FROM (SELECT *, [nullif(trim(field, ' '), '') FOR field IN written] AS f FROM unquoted))
SELECT * EXCLUDE (f) FROM typed WHERE app_id IS NOT NULL AND {_all_fields_parsed_sql(*_GAME_COLUMNS)}"""

GOOD_METADATA_LINES = with_ctes(
    """
    SELECT line_id, TRY_CAST(doc ->> 'app_id' AS BIGINT) AS app_id, doc ->> 'description' AS description,
           IF(json_type(doc, 'tags') = 'ARRAY', json_extract_string(doc, '$.tags[*]'), NULL) AS tags
    FROM docs
    WHERE json_type(doc, 'app_id') IN ('BIGINT', 'UBIGINT') AND app_id IS NOT NULL
      AND coalesce(json_type(doc, 'description'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(doc, 'tags'), 'NULL') IN ('ARRAY', 'NULL')
      AND list_has_all(['VARCHAR'], json_type(doc, '$.tags[*]'))""",
    docs="SELECT line_id, IF(json_valid(line), line, NULL) AS doc FROM metadata_lines",
)

CLASSIFIED_REQUESTS = f"""
SELECT *, CASE WHEN coalesce(ids, '') = '' THEN 'empty' WHEN list_count(app_ids) < len(app_ids) THEN 'malformed'
               ELSE 'well_formed' END AS kind
FROM (SELECT DISTINCT request_id, received_at, ids,
             [{_parse_integer_sql("trim(token, ' ' || chr(9) || chr(10) || chr(13))", "+-")}
              FOR token IN string_split(ids, ',')] AS app_ids
      FROM api_requests)"""

REQUESTED_IDS = f"""
SELECT request_id, generate_subscripts(app_ids, 1)::INTEGER AS token_no, unnest(app_ids) AS app_id
FROM ({CLASSIFIED_REQUESTS}) WHERE kind = 'well_formed'"""

GAME_LIST = "SELECT app_id AS id, title AS name FROM games WHERE title IS NOT NULL"

REVIEWS_BY_MONTH = f"""
SELECT coalesce(strftime({parse_date_sql("review_date")}, '%Y-%m'), 'unknown') AS review_month, count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_users, count(DISTINCT app_id) AS n_games,
       min(review_id) AS first_review_id, max(review_id) AS last_review_id
FROM reviews GROUP BY review_month"""
