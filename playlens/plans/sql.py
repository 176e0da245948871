"""Helpers for the ``*_sql`` modules, which define each job's expected output as a DuckDB reference query.

The reference queries read the input tables as views, favor simplicity over performance, and share no code with the
jobs. The tests compare each job's output with its reference query.
"""

from __future__ import annotations


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap ``query`` with named CTEs. A CTE may shadow an input table; the CTE definitions still read the original."""
    materialized_ctes = ", ".join(
        f"{name}_rows AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    aliases = ", ".join(f"{name} AS (FROM {name}_rows)" for name in ctes)
    return f"WITH {materialized_ctes} FROM (WITH {aliases} FROM ({query}))"


def union(*queries: str) -> str:
    """Combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def parse_date_sql(expr: str) -> str:
    """Build an expression that strictly parses ``expr`` as a yyyy-MM-dd date, returning null if it is invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"IF({matches_format} AND {expr} >= '0001', TRY_CAST({expr} AS DATE), NULL)"


def nan_to_null_sql(expr: str) -> str:
    """Build an expression that casts ``expr`` to double, replacing NaN and infinite values with null.

    Avoids ``isnan`` because DuckDB would evaluate it from Parquet statistics, which omit NaN.
    """
    return f"IF(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def count_if_sql(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


PLAYTIME_CATEGORY = """
CASE WHEN isfinite(hours) IS NOT TRUE OR hours <= 0 THEN 'nan' WHEN hours <= 1 THEN 'very_short'
     WHEN hours <= 5 THEN 'short' WHEN hours <= 20 THEN 'medium' WHEN hours <= 100 THEN 'long' ELSE 'very_long' END"""

REVIEWS_WITH_CATALOG = f"""
SELECT * REPLACE ({nan_to_null_sql("hours")} AS hours, {nan_to_null_sql("price_final")} AS price_final, {nan_to_null_sql("discount")} AS discount)
FROM reviews LEFT JOIN games USING (app_id)"""
