"""Game-level features derived from reviews and the catalog."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from playlens.functions.numeric import (
    EPSILON,
    double_literal,
    formulas_to_columns,
    nan_to_null,
    quoted,
    with_formulas,
)
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.operators.medians import with_median
from playlens.operators.quantiles import weighted_quantiles
from playlens.sources.schemas import LABEL

GAME_FEATURES = (
    "game_avg_hours",
    "game_hours_std",
    "game_review_count",
    "game_median_hours",
    "game_rec_rate",
    "game_total_reviews",
    "game_helpful_avg",
    "game_helpful_std",
    "game_funny_avg",
    "game_funny_std",
    "game_price",
    "game_positive_ratio",
    "game_user_reviews",
    "game_engagement_score",
    "game_hours_consistency",
)
POPULARITY_FEATURES = ("game_quality_score", "is_popular_game", "is_niche_game")
# Quantiles of the catalog's ``user_reviews`` count below which a game is niche and above which it is popular.
NICHE_QUANTILE = 0.2
POPULAR_QUANTILE = 0.8

REVIEW_STATISTICS = {
    WEIGHT_COLUMN: "count(*)",
    "game_avg_hours": "avg(hours)",
    "game_hours_std": "stddev_samp(hours)",
    "game_review_count": "count(hours)",
    "game_rec_rate": f"avg(int({LABEL}))",
    "game_total_reviews": f"count({LABEL})",
    "game_helpful_avg": "avg(helpful)",
    "game_helpful_std": "stddev_samp(helpful)",
    "game_funny_avg": "avg(funny)",
    "game_funny_std": "stddev_samp(funny)",
}
DERIVED_FEATURES = {
    "game_price": "price_final",
    "game_positive_ratio": "positive_ratio",
    "game_user_reviews": "user_reviews",
    "game_engagement_score": "game_avg_hours * game_rec_rate * log1p(game_total_reviews) / 100",
    "game_hours_consistency": f"try_divide(1D, 1 + try_divide(game_hours_std, game_avg_hours + {EPSILON}))",
    "game_quality_score": "positive_ratio * log1p(user_reviews) / 100",
}


def compute_review_statistics(
    reviews: DataFrame, names: Iterable[str] = REVIEW_STATISTICS
) -> DataFrame:
    """Compute the named ``REVIEW_STATISTICS`` per game. The aggregates are mergeable, so ``reviews`` may be a stream."""
    agg_exprs = formulas_to_columns({name: REVIEW_STATISTICS[name] for name in names})
    return (
        nan_to_null(reviews)
        .filter("app_id IS NOT NULL")
        .groupBy("app_id")
        .agg(*agg_exprs)
    )


def with_catalog_features(statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Add the catalog columns and ``DERIVED_FEATURES`` to the output of ``compute_review_statistics``."""
    return with_formulas(
        statistics.join(nan_to_null(games), "app_id", "left"), DERIVED_FEATURES
    )


def build_game_table(
    reviews: DataFrame,
    games: DataFrame,
    only: Collection[str] | None = None,
    min_reviews: int = 1,
    rank_error: float = 0.0,
) -> LookupTable:
    """Materialize catalog columns and features for each game with at least ``min_reviews``, weighted by review count.

    If ``only`` is given, no other columns are computed. Use ``with_popularity_features`` to add the popularity flags.
    """
    features = with_catalog_features(
        compute_review_statistics(reviews).filter(f"{WEIGHT_COLUMN} >= {min_reviews}"),
        games,
    )
    if only is not None:
        selected_columns = [
            name
            for name in features.columns
            if name in ("app_id", WEIGHT_COLUMN, *only)
        ]
        features = features.selectExpr(*map(quoted, selected_columns))
        if "game_median_hours" not in only:
            return LookupTable.store(features, "app_id")
    table = with_median(features, reviews, "app_id", "hours", rank_error)
    return table.derive(table.rows.withColumnRenamed("median", "game_median_hours"))


def with_popularity_features(
    table: LookupTable, rank_error: float = 0.0
) -> LookupTable:
    """Add the popular and niche flags and their ``user_reviews`` thresholds to the output of ``build_game_table``.

    The thresholds are quantiles over reviews rather than games: each game is weighted by its review count.
    """
    quantiles = weighted_quantiles(
        table, ["user_reviews"], [NICHE_QUANTILE, POPULAR_QUANTILE], rank_error
    )
    niche_threshold, popular_threshold = map(
        double_literal, quantiles["user_reviews"].values
    )
    formulas = {
        "niche_below": niche_threshold,
        "popular_above": popular_threshold,
        "is_popular_game": f"IF(user_reviews > {popular_threshold}, 1L, 0L)",
        "is_niche_game": f"IF(user_reviews < {niche_threshold}, 1L, 0L)",
    }
    return table.derive(with_formulas(table.rows, formulas))
