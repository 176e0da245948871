"""Fast path for building a model-free recommender directly from raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlens.features.activity import (
    MIN_GAME_REVIEWS,
    MIN_USER_REVIEWS,
    filter_active_users,
)
from playlens.features.enrichment import build_enriched_games
from playlens.ranking.catalog import Catalog, catalog_columns
from playlens.ranking.presets import Preset
from playlens.ranking.recommender import Recommender
from playlens.sources.schemas import ID_COLUMNS, LABEL, REVIEW_MEASURES


class ReviewedGames:
    """Games that pass the activity filters, with the enriched columns required by the given presets.

    These columns are constant per game, so one count per user and one aggregation per game are enough, and neither the
    filtered nor the enriched table is built. The ``reviews`` attribute holds the reviews of active users; set
    ``reread`` if the job will also read them.
    """

    def __init__(
        self,
        reviews: DataFrame,
        games: DataFrame,
        *presets: Preset,
        reread: bool = False,
    ):
        columns = catalog_columns(*presets)
        projected_df = reviews.select(*ID_COLUMNS, *REVIEW_MEASURES, LABEL)
        _, self.reviews = filter_active_users(
            projected_df, MIN_USER_REVIEWS, reread or "game_median_hours" in columns
        )
        self.games = build_enriched_games(
            self.reviews, games, columns, MIN_GAME_REVIEWS
        )

    def catalog(self, preset: Preset) -> Catalog:
        """Return the catalog of games eligible under ``preset``."""
        return Catalog(self.games, preset)

    def recommender(self, preset: Preset) -> Recommender:
        """Return a model-free recommender over the games eligible under ``preset``."""
        return Recommender(self.catalog(preset))
