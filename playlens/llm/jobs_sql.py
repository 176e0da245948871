"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       IF(payload_bytes >= 100 AND first_id IS NOT NULL, 'revisit', 'response') AS record_type,
       IF(payload_bytes >= 100, first_id, NULL) AS refers_to
FROM payloads
"""

DEDUPED_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""
