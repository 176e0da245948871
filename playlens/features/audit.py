"""Data profiling and quality checks for review tables."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns, nan_to_null, ratio_or_zero
from playlens.functions.playtime import with_playtime_category
from playlens.functions.text import parse_day
from playlens.session import get_task_count
from playlens.sources.schemas import LABEL

UNKNOWN_PERIOD = "unknown"

_LABEL_COUNTS = {
    "n_positive": f"count_if({LABEL})",
    "n_negative": f"count_if(NOT {LABEL})",
}
_POSITIVE_SHARE = "try_divide(n_positive, n_positive + n_negative) AS positive_share"
_DISTINCT_COUNTS = {
    "n_users": "count(DISTINCT user_id)",
    "n_games": "count(DISTINCT app_id)",
}
# A HyperLogLog sketch with 2^15 registers estimates a distinct count with a standard error of 0.6%.
_SKETCH_BITS = 15
# Target number of IDs per task for exact distinct counts.
_IDS_PER_TASK = 500_000


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Return a single row with counts of reviews, distinct users, distinct games and labels."""
    counts = reviews.agg(
        *formulas_to_columns(
            {"n_reviews": "count(*)", **_DISTINCT_COUNTS, **_LABEL_COUNTS}
        )
    )
    return counts.selectExpr("*", _POSITIVE_SHARE)


def unreadable_dates(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose date string is non-null but is not a valid date."""
    raw_date = F.col("review_date")
    return reviews.filter(raw_date.isNotNull() & parse_day(raw_date).isNull()).select(
        "review_id", "review_date"
    )


def review_period(day: Column, pattern: str) -> Column:
    """Format a date as ``yyyy`` or ``yyyy-MM``, or ``UNKNOWN_PERIOD`` if null. Unlike ``date_format``, uses no time zone."""
    return F.coalesce(
        F.substring(day.cast("string"), 1, len(pattern)), F.lit(UNKNOWN_PERIOD)
    )


def summarize_by_month(reviews: DataFrame) -> DataFrame:
    """Return review, user and game counts and the review ID range for each ``review_month`` of a stored table.

    Few users appear twice in a month, so map-side deduplication would hold nearly all of a scan task's rows in memory.
    The rows are repartitioned first instead, with the partition count scaled to the row count.
    """
    id_range = {"first_review_id": "min(review_id)", "last_review_id": "max(review_id)"}
    counts = {"n_reviews": "count(*)", "n_games": _DISTINCT_COUNTS["n_games"]}
    monthly_stats = reviews.groupBy("review_month").agg(
        *formulas_to_columns(counts | id_range)
    )
    n_partitions = max(
        get_task_count(reviews.sparkSession), math.ceil(reviews.count() / _IDS_PER_TASK)
    )
    user_months = (
        reviews.select("review_month", "user_id")
        .dropna()
        .repartition(n_partitions, "review_month", "user_id")
    )
    user_counts = (
        user_months.distinct()
        .groupBy("review_month")
        .agg(F.count("*").alias("n_users"))
    )
    summary = monthly_stats.join(user_counts, "review_month", "left").fillna(
        {"n_users": 0}
    )
    return summary.select("review_month", "n_reviews", *_DISTINCT_COUNTS, *id_range)


def summarize_by_year_approx(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users and games per year, plus an ``all`` row covering every year.

    The reviews are scanned once and only sketches are shuffled. The overall row merges the yearly sketches.
    """
    year = review_period(parse_day(F.col("review_date")), "yyyy")
    id_columns = {"approx_users": "user_id", "approx_games": "app_id"}
    sketches = {
        name: f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_columns
    }
    default_total_row = reviews.sparkSession.sql(
        "SELECT 'all' AS review_period, 0L AS n_reviews"
    )
    return (
        reviews.groupBy(year.alias("year"))
        .agg(*formulas_to_columns({"n_reviews": "count(*)", **sketches}))
        .selectExpr("*", "explode(array(year, 'all')) AS review_period")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("review_period")
        .agg(*formulas_to_columns({"n_reviews": "sum(n_reviews)", **estimates}))
    )


def summarize_labels_by_playtime(reviews: DataFrame) -> DataFrame:
    """Count labels per playtime category and rank the categories by review count."""
    counts = {
        "n_reviews": "count(*)",
        **_LABEL_COUNTS,
        "n_unlabeled": f"count_if({LABEL} IS NULL)",
    }
    category_counts = (
        with_playtime_category(reviews)
        .groupBy("playtime_category")
        .agg(*formulas_to_columns(counts))
    )
    # There are at most six categories, so rank them by sorting an array in a single row.
    sorted_counts = category_counts.agg(
        F.expr("array_sort(collect_list(struct(-n_reviews AS rarity, *))) AS buckets")
    )
    ranked = sorted_counts.selectExpr("posexplode(buckets) AS (place, bucket)").select(
        "bucket.*", "place"
    )
    return ranked.selectExpr(
        "playtime_category", *counts, _POSITIVE_SHARE, "place + 1 AS frequency_rank"
    )


def audit_input_quality(
    reviews: DataFrame, games: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return ``(finding, n_reviews, share)`` for each data quality check on the reviews.

    Reviews are aggregated by key before the lookup joins, so a hot user or game is a single row and causes no skew.
    """
    reviews = nan_to_null(reviews)
    row_checks = {
        "null_user": "count_if(user_id IS NULL)",
        "null_game": "count_if(app_id IS NULL)",
        "null_label": f"count_if({LABEL} IS NULL)",
        "bad_date": "count_if(day IS NULL)",
        "missing_hours": "count_if(hours IS NULL)",
        "nonpositive_hours": "count_if(hours <= 0)",
    }

    def count_unmatched(key: str, reference_df: DataFrame, finding: str) -> DataFrame:
        counts = reviews.dropna(subset=[key]).groupBy(key).count()
        return counts.join(reference_df, key, "left_anti").agg(
            F.sum("count").alias(finding)
        )

    pair_counts = (
        reviews.dropna(subset=["user_id", "app_id"])
        .groupBy("user_id", "app_id")
        .count()
    )
    partial_counts = [
        reviews.withColumn("day", parse_day(F.col("review_date"))).agg(
            *formulas_to_columns({"total": "count(*)", **row_checks})
        ),
        count_unmatched("user_id", accounts, "unknown_user"),
        count_unmatched("app_id", games, "unknown_game"),
        pair_counts.agg(F.expr("sum(count - 1) AS repeat_review")),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    counts = unioned.agg(
        *formulas_to_columns(
            {name: f"coalesce(sum({name}), 0)" for name in unioned.columns}
        )
    )
    findings = counts.unpivot("total", None, "finding", "n_reviews")
    return findings.select(
        "finding",
        "n_reviews",
        ratio_or_zero(F.col("n_reviews"), F.col("total")).alias("share"),
    )
