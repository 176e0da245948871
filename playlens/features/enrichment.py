"""Build the enriched table: each review with its catalog columns and 41 user, game and interaction features."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from playlens.features.games import (
    GAME_FEATURES,
    POPULARITY_FEATURES,
    build_game_table,
    with_popularity_features,
)
from playlens.features.gaps import (
    impute_missing_values,
    get_measure_columns,
    compute_medians,
)
from playlens.features.users import USER_FEATURES, build_user_table
from playlens.functions.numeric import EPSILON, nan_to_null, quoted, with_formulas
from playlens.functions.playtime import with_playtime_category
from playlens.operators.lookup import LookupTable
from playlens.operators.quantiles import ColumnQuantiles, weighted_quantiles
from playlens.session import run_in_parallel
from playlens.sources.buckets import BucketSpec
from playlens.sources.schemas import GAMES, ID_COLUMNS, LABEL, REVIEWS
from playlens.sources.stages import wide_table_parquet_options

INTERACTION_FEATURES = {
    "hours_vs_user_avg": f"try_divide(hours, user_avg_hours + {EPSILON})",
    "hours_vs_game_avg": f"try_divide(hours, game_avg_hours + {EPSILON})",
    "hours_vs_game_median": f"try_divide(hours, game_median_hours + {EPSILON})",
    "price_vs_user_avg": f"try_divide(price_final, user_avg_price_paid + {EPSILON})",
    "user_game_price_match": f"try_divide(abs(price_final - user_avg_price_paid), user_avg_price_paid + {EPSILON})",
    "user_game_quality_match": "abs(positive_ratio - 100 * user_rec_rate)",
}
# The user and game columns that each derived column depends on.
_FEATURE_DEPENDENCIES = {
    "hours_vs_user_avg": ("user_avg_hours",),
    "hours_vs_game_avg": ("game_avg_hours",),
    "hours_vs_game_median": ("game_median_hours",),
    "price_vs_user_avg": ("price_final", "user_avg_price_paid"),
    "user_game_price_match": ("price_final", "user_avg_price_paid"),
    "user_game_quality_match": ("positive_ratio", "user_rec_rate"),
    "is_popular_game": ("user_reviews",),
    "is_niche_game": ("user_reviews",),
}
# These are set for all cleaned reviews or for none, so they skip median imputation. Counts and flags stay integers.
_NON_NULL_FEATURES = (
    "user_total_games",
    "user_prefers_free",
    "user_platform_diversity",
    "user_game_diversity",
    "game_review_count",
    "game_total_reviews",
    "is_popular_game",
    "is_niche_game",
)
_ALWAYS_SELECTED_COLUMNS = (*ID_COLUMNS, LABEL, "playtime_category")
_DERIVED_COLUMNS = (
    *USER_FEATURES,
    *GAME_FEATURES,
    *INTERACTION_FEATURES,
    *POPULARITY_FEATURES,
    "playtime_category",
)
# Features whose values are nearly unique per user.
_HIGH_CARDINALITY_USER_FEATURES = (
    "user_avg_hours",
    "user_hours_std",
    "user_max_hours",
    "user_avg_price_paid",
    "user_price_std",
    "user_hours_coefficient_variation",
    "user_price_sensitivity",
)
# Parquet write options for the enriched table.
ENRICHED_ENCODING = wide_table_parquet_options(
    unordered=[name for name in (*GAMES, *_DERIVED_COLUMNS) if name not in ID_COLUMNS],
    varied=[
        "review_id",
        "user_id",
        *_HIGH_CARDINALITY_USER_FEATURES,
        *INTERACTION_FEATURES,
    ],
)


def expand_dependencies(columns: Collection[str]) -> set[str]:
    """Return the given columns plus the user and game columns they depend on."""
    return {
        *columns,
        *(
            dependency
            for name in columns
            for dependency in _FEATURE_DEPENDENCIES.get(name, ())
        ),
    }


def with_interaction_features(
    df: DataFrame, feature_names: Collection[str] = INTERACTION_FEATURES
) -> DataFrame:
    """Add the requested interaction features and the playtime category. ``df`` must contain their input columns."""
    formulas = {
        name: formula
        for name, formula in INTERACTION_FEATURES.items()
        if name in feature_names
    }
    return with_playtime_category(with_formulas(df, formulas))


class ReviewFeatures:
    """The features of a set of reviews, before missing values are imputed.

    The per-user and per-game tables are materialized, which prevents Spark from pruning their columns. Pass ``only``
    to compute just the columns a job needs; IDs, the label and the playtime category are always included.
    ``rank_error`` is the relative rank error allowed for medians and quantiles, which trades accuracy for fewer passes.
    If the reviews are stored in ``buckets``, the join on the bucket key does not shuffle them.
    """

    def __init__(
        self,
        reviews: DataFrame,
        games: DataFrame,
        only: Collection[str] | None = None,
        rank_error: float = 0.0,
        buckets: BucketSpec | None = None,
    ):
        columns = list(
            dict.fromkeys([*reviews.columns, *games.columns, *_DERIVED_COLUMNS])
        )
        if only is not None:
            columns = [
                name for name in columns if name in (*_ALWAYS_SELECTED_COLUMNS, *only)
            ]
        required_columns = expand_dependencies(columns)

        def build_user_features() -> LookupTable:
            user_buckets = buckets if buckets and buckets.key == "user_id" else None
            return build_user_table(
                reviews,
                games,
                [name for name in USER_FEATURES if name in required_columns],
                user_buckets,
            )

        def build_game_features() -> LookupTable:
            table = build_game_table(
                reviews, games, required_columns, rank_error=rank_error
            )
            return (
                with_popularity_features(table, rank_error)
                if required_columns & {"is_popular_game", "is_niche_game"}
                else table
            )

        self._rank_error = rank_error
        self._buckets = buckets
        self._tables = run_in_parallel(
            reviews.sparkSession, build_user_features, build_game_features
        )
        self._reviews = nan_to_null(reviews)
        self._columns = columns

    def rows(self, reread: bool = False) -> DataFrame:
        """Return one feature row per review. Set ``reread`` to materialize shuffle joins if the result will be reused."""
        df = self._reviews
        required_columns = expand_dependencies(self._columns)
        for table in self._tables:
            columns = [
                name
                for name in table.rows.columns
                if name in required_columns and name != table.key
            ]
            if self._buckets and self._buckets.key == table.key:
                df = table.attach_in_buckets(df, columns)
            else:
                df = table.attach(df, columns, reread=reread)
        return with_interaction_features(df, self._columns).selectExpr(
            *map(quoted, self._columns)
        )

    def rows_and_medians(
        self, skip: Collection[str] = (), for_gaps: bool = False
    ) -> tuple[DataFrame, dict[str, ColumnQuantiles]]:
        """Return the feature rows and the median of each numeric column."""
        df = self.rows(reread=True)
        return df, compute_medians(df, self._tables, skip, self._rank_error, for_gaps)


def enrich(
    reviews: DataFrame,
    games: DataFrame,
    only: Collection[str] | None = None,
    rank_error: float = 0.0,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Build the enriched table from cleaned ``reviews``, optionally limited to the columns in ``only``.

    Extra input columns pass through. They are imputed if they have missing values, and otherwise keep their type.
    """
    features = ReviewFeatures(reviews, games, only, rank_error, buckets)
    df, medians = features.rows_and_medians(_NON_NULL_FEATURES, for_gaps=True)
    extra_columns = [
        name
        for name in (*reviews.columns, *games.columns)
        if name in medians and name not in REVIEWS | GAMES
    ]
    if extra_columns:
        n_reviews = reviews.count()
        medians = {
            name: stats
            for name, stats in medians.items()
            if name not in extra_columns or stats.n_values < n_reviews
        }
    return impute_missing_values(df, medians)


def build_enriched_games(
    reviews: DataFrame, games: DataFrame, only: Collection[str], min_reviews: int = 1
) -> LookupTable:
    """Build the game-level columns of ``enrich`` for games with at least ``min_reviews`` reviews.

    This is sufficient for ranking without a model, and avoids computing user features or a review-level table.
    """
    table = build_game_table(reviews, games, {"user_reviews", *only}, min_reviews)
    with_popularity, medians = run_in_parallel(
        reviews.sparkSession,
        lambda: with_popularity_features(table),
        lambda: weighted_quantiles(
            table, get_measure_columns(table.rows, _NON_NULL_FEATURES), [0.5]
        ),
    )
    return table.derive(impute_missing_values(with_popularity.rows, medians))
