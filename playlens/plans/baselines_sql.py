"""DuckDB reference queries for the jobs in ``baselines``."""

from __future__ import annotations

from playlens.plans.sql import (
    REVIEWS_WITH_CATALOG,
    nan_to_null_sql,
    count_if_sql,
    union,
    with_ctes,
)


def _scored(score_col: str, group_expr: str) -> str:
    return f"""SELECT {group_expr} AS part, is_recommended, coalesce({nan_to_null_sql(score_col)}, 0) AS score
               FROM ({REVIEWS_WITH_CATALOG}) WHERE is_recommended IS NOT NULL"""


def _auc_sql(scored_sql: str, group_alias: str) -> str:
    """Return SQL for the Mann-Whitney AUC, based on the rank sum of the positive rows with average ranks for ties."""
    return f"""
    SELECT part AS {group_alias}, {count_if_sql("is_recommended")} AS n_positive,
           {count_if_sql("NOT is_recommended")} AS n_negative,
           (sum(mean_rank) FILTER (is_recommended) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY part ORDER BY score)
                    + (count(*) OVER (PARTITION BY part, score) - 1) / 2 AS mean_rank
          FROM ({scored_sql}) WHERE part IS NOT NULL)
    GROUP BY part"""


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_RAW_INPUTS = "hours helpful funny positive_ratio user_reviews price_final discount win mac linux".split()
_INPUTS_AS_SCORES = union(*(_scored(name, f"'{name}'") for name in _RAW_INPUTS))
AUC_BY_INPUT = f"""
SELECT feature, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
FROM (SELECT unnest({_RAW_INPUTS}) AS feature) LEFT JOIN ({_auc_sql(_INPUTS_AS_SCORES, "feature")}) USING (feature)"""

PLAYTIME_AUC_BY_GAME = _auc_sql(_scored("hours", "app_id"), "app_id")

RATING_METRICS = with_ctes(
    f"""
    FROM (SELECT {_ratio_sql("tp + tn", "tp + fp + fn + tn")} AS accuracy, {_ratio_sql("tp", "tp + fp")} AS precision,
                 {_ratio_sql("tp", "tp + fn")} AS recall, {_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS "f1-score",
                 (SELECT auc FROM ({_auc_sql("FROM scored", "everything")})) AS auc,
                 (recall + {_ratio_sql("tn", "tn + fp")}) / 2 AS balanced_accuracy,
                 {_ratio_sql("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc
          FROM (SELECT {count_if_sql("score > 50 AND is_recommended")} AS tp,
                       {count_if_sql("score > 50 AND NOT is_recommended")} AS fp,
                       {count_if_sql("score <= 50 AND is_recommended")} AS fn,
                       {count_if_sql("score <= 50 AND NOT is_recommended")} AS tn
                FROM scored))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))""",
    scored=_scored("positive_ratio", "0"),
)

PLAYTIME_CURVES = f"""
SELECT point_no, score AS threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       {_ratio_sql("tp", "tp + fp")} AS precision, {_ratio_sql("tp", "all_true")} AS recall,
       {_ratio_sql("2 * tp", "tp + fp + all_true")} AS f1, {_ratio_sql("fp", "all_false")} AS false_positive_rate,
       (tp + all_false - fp) / (all_true + all_false) AS accuracy
FROM (SELECT score, row_number() OVER falling AS point_no, sum(n_true) OVER falling AS tp,
             sum(n_false) OVER falling AS fp, sum(n_true) OVER () AS all_true, sum(n_false) OVER () AS all_false
      FROM (SELECT score, {count_if_sql("is_recommended")} AS n_true, {count_if_sql("NOT is_recommended")} AS n_false
            FROM ({_scored("hours", "0")}) GROUP BY score)
      WINDOW falling AS (ORDER BY score DESC))"""
