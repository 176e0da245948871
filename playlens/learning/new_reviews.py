"""Score reviews that are not in the enriched table, using stored user and game features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.features.enrichment import with_interaction_features, expand_dependencies
from playlens.features.games import GAME_FEATURES, POPULARITY_FEATURES
from playlens.features.users import USER_FEATURES
from playlens.functions.numeric import nan_to_null
from playlens.learning.classifier import ROW_COLUMNS, Classifier
from playlens.operators.lookup import LookupTable
from playlens.session import run_in_parallel
from playlens.sources.schemas import GAMES, require_columns
from playlens.sources.stages import read_stage

_KNOWN_FLAGS = ["known_user", "known_game"]


class ReviewScorer:
    """A classifier with user and game feature lookup tables. The enriched table is read only at construction."""

    def __init__(self, enriched: DataFrame, classifier: Classifier):
        required_features = expand_dependencies(classifier.inputs.features)
        require_columns(
            enriched.columns,
            ["user_id", "app_id", *sorted(required_features)],
            "the feature table",
        )

        def build_feature_lookup(
            join_key: str, feature_columns: Iterable[str], flag_column: str
        ) -> LookupTable:
            features_df = enriched.select(
                join_key,
                *(name for name in feature_columns if name in required_features),
            ).dropDuplicates([join_key])
            return LookupTable.store(
                features_df.withColumn(flag_column, F.lit(True)), join_key
            )

        self._classifier = classifier
        self._tables = run_in_parallel(
            enriched.sparkSession,
            lambda: build_feature_lookup("user_id", USER_FEATURES, "known_user"),
            lambda: build_feature_lookup(
                "app_id", [*GAMES, *GAME_FEATURES, *POPULARITY_FEATURES], "known_game"
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, features_path: str
    ) -> ReviewScorer:
        """Load a scorer from a saved classifier and a stored enriched stage."""
        return cls(read_stage(spark, features_path), Classifier.load(spark, model_path))

    def score(
        self, reviews: DataFrame, keep_columns: Sequence[str] = ROW_COLUMNS
    ) -> DataFrame:
        """Apply ``Classifier.score`` and add ``known_user`` and ``known_game`` flags. Missing features default to 0.

        ``reviews`` may be scanned several times. The first of ``keep_columns`` must uniquely identify a review.
        """
        joined_df = nan_to_null(reviews)
        for table in self._tables:
            joined_df = table.narrowed_to(reviews).attach(
                joined_df, salt_by=keep_columns[0]
            )
        features_df = with_interaction_features(
            joined_df.fillna(False, _KNOWN_FLAGS), self._classifier.inputs.features
        )
        return self._classifier.score(features_df, [*keep_columns, *_KNOWN_FLAGS])
