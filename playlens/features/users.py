"""The 16 user-level features aggregated from reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import (
    EPSILON,
    formulas_to_columns,
    nan_to_null,
    with_formulas,
)
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.buckets import BucketSpec
from playlens.sources.schemas import LABEL, PLATFORMS, get_present_columns

USER_FEATURES = (
    "user_total_games",
    "user_avg_hours",
    "user_hours_std",
    "user_max_hours",
    "user_min_hours",
    "user_rec_rate",
    "user_helpful_rate",
    "user_funny_rate",
    "user_avg_price_paid",
    "user_price_std",
    "user_prefers_free",
    "user_platform_diversity",
    "user_game_diversity",
    "user_selectivity",
    "user_hours_coefficient_variation",
    "user_price_sensitivity",
)

_STATISTICS = {
    WEIGHT_COLUMN: "count(*)",
    "user_total_games": "count(app_id)",
    "user_avg_hours": "avg(hours)",
    "user_hours_std": "stddev_samp(hours)",
    "user_max_hours": "max(hours)",
    "user_min_hours": "min(hours)",
    "user_rec_rate": f"avg(int({LABEL}))",
    "user_helpful_rate": "avg(helpful)",
    "user_funny_rate": "avg(funny)",
    "user_avg_price_paid": "avg(price_final)",
    "user_price_std": "stddev_samp(price_final)",
    "user_prefers_free": "count_if(price_final = 0) / count(*)",
}
_RATIOS = {
    "user_game_diversity": f"(user_total_games - coalesce(n_repeats, 0)) / {WEIGHT_COLUMN}",
    "user_selectivity": "1 - user_rec_rate",
    "user_hours_coefficient_variation": f"try_divide(user_hours_std, user_avg_hours + {EPSILON})",
    "user_price_sensitivity": f"try_divide(user_price_std, user_avg_price_paid + {EPSILON})",
}
_IS_REPEAT = "app_id = lag(app_id) OVER (PARTITION BY user_id ORDER BY app_id)"


def compute_user_statistics(
    reviews: DataFrame,
    games: LookupTable,
    scattered: bool = False,
    in_buckets: bool = False,
) -> DataFrame:
    """Compute the features that depend only on each user's own reviews: all except platform diversity.

    ``n_platform_flags`` is returned in its place, and is null if the catalog is missing a platform column.

    Set ``scattered`` if a user's reviews are spread across partitions, to rebalance by ``user_id`` first. Otherwise
    each task would see most users only once, and buffer and shuffle partial aggregates much wider than the input rows.

    Set ``in_buckets`` if the reviews are bucketed by user, so that they are scanned only once. No user in such a table
    is too skewed for a single task, so a window function finds duplicate games without a shuffle.
    """
    reviews = reviews.filter("user_id IS NOT NULL")
    platforms = get_present_columns(games.rows, PLATFORMS)
    flag_count_sql = (
        " + ".join(f"IF({name}, 1, 0)" for name in platforms)
        if len(platforms) == len(PLATFORMS)
        else "int(NULL)"
    )
    formulas = {**_STATISTICS, "n_platform_flags": f"sum({flag_count_sql})"}

    def aggregate_by_user(df: DataFrame, **extra_formulas: str) -> DataFrame:
        joined_df = nan_to_null(games.attach(df, ["price_final", *platforms]))
        return joined_df.groupBy("user_id").agg(
            *formulas_to_columns(formulas | extra_formulas)
        )

    if in_buckets:
        statistics = aggregate_by_user(
            reviews.withColumn("is_repeat", F.expr(_IS_REPEAT)),
            n_repeats="count_if(is_repeat)",
        )
    else:
        input_df = reviews.hint("rebalance", "user_id") if scattered else reviews
        # Count duplicates separately: DISTINCT in the main aggregation would shuffle every buffer per (user, game).
        pair_counts = (
            reviews.filter("app_id IS NOT NULL").groupBy("user_id", "app_id").count()
        )
        duplicate_counts = (
            pair_counts.filter("count > 1")
            .groupBy("user_id")
            .agg(F.sum(F.col("count") - 1).alias("n_repeats"))
        )
        statistics = aggregate_by_user(input_df).join(
            duplicate_counts.hint("merge"), "user_id", "left"
        )
    return with_formulas(statistics, _RATIOS).drop("n_repeats")


def with_platform_diversity(statistics: DataFrame, max_flags: int | None) -> DataFrame:
    """Replace ``n_platform_flags`` with its ratio to the maximum across users, or with 1 if there is no maximum."""
    ratio_sql = (
        "1D" if max_flags is None else f"try_divide(n_platform_flags, {max_flags})"
    )
    return with_formulas(statistics, {"user_platform_diversity": ratio_sql}).drop(
        "n_platform_flags"
    )


def build_user_table(
    reviews: DataFrame,
    games: DataFrame,
    features: Sequence[str] = USER_FEATURES,
    buckets: BucketSpec | None = None,
) -> LookupTable:
    """Materialize one row per user, weighted by review count. Only the requested ``features`` are computed.

    If the reviews are bucketed by user, the result uses the same ``buckets``.
    """
    statistics = compute_user_statistics(
        reviews,
        LookupTable.measure(games.drop("title"), "app_id"),
        in_buckets=bool(buckets),
    )
    projected_df = statistics.select(
        "user_id",
        WEIGHT_COLUMN,
        "n_platform_flags",
        *get_present_columns(statistics, features),
    )
    table = LookupTable.store(
        projected_df, "user_id", buckets, most_flags="max(n_platform_flags)"
    )
    features_df = with_platform_diversity(table.rows, table.totals["most_flags"])
    return table.derive(features_df.select("user_id", WEIGHT_COLUMN, *features))
