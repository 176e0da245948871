"""Approximate quantiles for low-cost profiling of very large review tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playlens.features.games import build_game_table
from playlens.operators.quantiles import column_quantiles, weighted_quantiles
from playlens.session import run_in_parallel
from playlens.sources.schemas import (
    CATALOG_MEASURES,
    REVIEW_MEASURES,
    get_present_columns,
)
from playlens.sources.tables import create_small_table


def estimate_quantiles(
    reviews: DataFrame, games: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``(feature, pct, n_values, estimate)`` for raw review measures and review-weighted catalog measures."""
    spark = reviews.sparkSession
    quantiles = [percentile / 100 for percentile in percentiles]
    catalog_columns = get_present_columns(games, CATALOG_MEASURES)
    review_quantiles, game_quantiles = run_in_parallel(
        spark,
        lambda: column_quantiles(
            reviews, REVIEW_MEASURES, quantiles, rank_error=rank_error
        ),
        lambda: weighted_quantiles(
            build_game_table(reviews, games, catalog_columns),
            catalog_columns,
            quantiles,
            rank_error,
        ),
    )
    estimates = [
        (feature, percentile, stats.n_values, estimate)
        for feature, stats in (review_quantiles | game_quantiles).items()
        for percentile, estimate in zip(percentiles, stats.values)
    ]
    return create_small_table(
        spark, estimates, "feature string, pct int, n_values bigint, estimate double"
    )
