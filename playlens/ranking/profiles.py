"""Cold-start user profiles, built by averaging model features over a list of liked games."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playlens.features.training_rows import MODEL_FEATURES
from playlens.functions.numeric import formulas_to_columns
from playlens.operators.lookup import LookupTable
from playlens.ranking.catalog import select_liked_games
from playlens.ranking.unplayed import VOTES_PER_RATE
from playlens.sources.schemas import LABEL, PLATFORMS, get_present_columns

PROFILE_COLUMNS = (
    *(name for name in MODEL_FEATURES if name not in PLATFORMS),
    "user_funny_rate",
)

# User features that review-based profiles compute directly from the reviews: feature -> (source column, divisor).
_USER_FEATURE_SOURCES = {
    "user_avg_hours": ("hours", 1),
    "user_rec_rate": (LABEL, 1),
    "user_helpful_rate": ("helpful", VOTES_PER_RATE),
    "user_funny_rate": ("funny", VOTES_PER_RATE),
    "user_avg_price_paid": ("price_final", 1),
}


@dataclass(frozen=True)
class ProfileBuilder:
    """Builds profiles from a per-game lookup table and the SQL expressions that aggregate it per list."""

    games: LookupTable
    size: dict[str, str]
    means: dict[str, str]

    @classmethod
    def from_snapshot(cls, games: LookupTable) -> ProfileBuilder:
        """Create a builder that weights each game equally."""
        mean_exprs = {
            name: f"avg({name})"
            for name in get_present_columns(games.rows, PROFILE_COLUMNS)
        }
        return cls(
            games.derive(games.rows.selectExpr("app_id", *mean_exprs)),
            {"n_liked": "count(*)"},
            mean_exprs,
        )

    @classmethod
    def from_reviews(cls, enriched_df: DataFrame) -> ProfileBuilder:
        """Create a builder that weights each review equally.

        Reviews are pre-aggregated per game, so lists are never joined to individual reviews.
        """
        total_exprs = {"n_reviews": "count(*)"}
        mean_exprs = {}
        for name in PROFILE_COLUMNS:
            source, divisor = _USER_FEATURE_SOURCES.get(name, (name, 1))
            if source in enriched_df.columns:
                total_exprs |= {
                    f"sum_{source}": f"sum(CAST({source} AS DOUBLE))",
                    f"n_{source}": f"count({source})",
                }
                mean_exprs[name] = (
                    f"try_divide(sum(sum_{source}), sum(n_{source})) / {divisor}"
                )
        game_totals = LookupTable.store(
            enriched_df.groupBy("app_id").agg(*formulas_to_columns(total_exprs)),
            "app_id",
        )
        return cls(game_totals, {"n_reviews": "sum(n_reviews)"}, mean_exprs)

    def profiles(self, lists_df: DataFrame) -> DataFrame:
        """Return one profile per list that contains a game in the lookup table. Duplicate IDs count once."""
        liked_df = self.games.attach(
            select_liked_games(lists_df), how="inner", salt_by="request_id"
        )
        return liked_df.groupBy("request_id").agg(
            *formulas_to_columns(self.size | self.means)
        )
