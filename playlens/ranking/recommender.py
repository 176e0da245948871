"""Batch recommendations for a DataFrame of liked-game lists."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.features.snapshot import build_game_snapshot
from playlens.functions.numeric import formulas_to_columns
from playlens.learning.classifier import Classifier
from playlens.operators.lookup import LookupTable
from playlens.ranking import search
from playlens.ranking.catalog import (
    DISPLAY_COLUMNS,
    Catalog,
    catalog_columns,
    is_eligible,
)
from playlens.ranking.matching import count_blocks, run_step
from playlens.ranking.presets import Preset
from playlens.ranking.profiles import PROFILE_COLUMNS, ProfileBuilder
from playlens.ranking.unplayed import SIMULATED_COLUMNS
from playlens.session import run_in_parallel
from playlens.sources.schemas import (
    PLATFORMS,
    to_ddl,
    get_present_columns,
    require_columns,
)
from playlens.sources.scratch import materialize
from playlens.sources.stages import read_stage

TOP_N = 10


@dataclass(frozen=True)
class Recommender:
    """Ranks eligible games not already in a list by a weighted sum of model, content, quality and novelty scores.

    Without a classifier, every game gets a neutral model score and ``profiler`` is not required.
    """

    catalog: Catalog
    profiler: ProfileBuilder | None = None
    classifier: Classifier | None = None

    @classmethod
    def from_enriched(cls, enriched_df: DataFrame, preset: Preset) -> Recommender:
        """Create a recommender with a profile builder.

        The enriched table is reduced to one row per game here and is not read again.
        """
        require_columns(
            enriched_df.columns, ["review_id", "app_id"], "the feature table"
        )

        def build_snapshot(*extra_columns: str) -> LookupTable:
            columns = get_present_columns(
                enriched_df,
                ["app_id", "review_id", *catalog_columns(preset), *extra_columns],
            )
            return build_game_snapshot(
                enriched_df.selectExpr(*columns), constant=PLATFORMS
            )

        if preset.profile_from_reviews:
            actions = (
                lambda: Catalog(build_snapshot(), preset),
                lambda: ProfileBuilder.from_reviews(enriched_df),
            )
            return cls(*run_in_parallel(enriched_df.sparkSession, *actions))
        games = build_snapshot(*PROFILE_COLUMNS)
        eligible_games = games.derive(
            games.rows.filter(is_eligible(games.rows, preset))
        )
        return cls(Catalog(games, preset), ProfileBuilder.from_snapshot(eligible_games))

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, features_path: str, preset: Preset
    ) -> Recommender:
        """Load a recommender from a saved classifier and a stored enriched stage."""
        classifier = Classifier.load(spark, model_path)
        return cls.from_enriched(
            read_stage(spark, features_path), preset
        ).with_classifier(classifier)

    def with_classifier(self, classifier: Classifier) -> Recommender:
        """Return a copy that uses ``classifier``. Raises ``SchemaError`` if the feature table lacked a model input."""
        available_columns = [*self.profiler.means, *self.catalog.own_columns]
        require_columns(
            available_columns,
            classifier.inputs.features,
            "the model's inputs in the feature table",
        )
        return replace(self, classifier=classifier)

    def recommend(
        self, lists_df: DataFrame, top_n: int = TOP_N, include_base: bool = False
    ) -> DataFrame:
        """Return the output of ``rank`` with catalog display columns added and unused score components dropped.

        ``include_base`` adds ``base_probability``, the mean prediction of a stacked ensemble's base models.
        """
        ranked_df = self.rank(lists_df, top_n)
        display_columns = get_present_columns(self.catalog.games, DISPLAY_COLUMNS)
        if not include_base:
            ranked_df = ranked_df.drop("base_probability")
        if self.classifier is None:
            ranked_df = ranked_df.drop("ml_score")
        if not self.catalog.preset.blend.novelty:
            ranked_df = ranked_df.drop("novelty")
        if not self.catalog.lookup.fits_broadcast(display_columns):
            # The shuffle join counts its keys first, so materialize to avoid computing the ranking twice.
            ranked_df = materialize(ranked_df)
        joined_df = self.catalog.lookup.attach(
            ranked_df, display_columns, salt_by="request_id"
        )
        return joined_df.select(
            *get_present_columns(
                joined_df, ["request_id", "rank", "app_id", "title", *joined_df.columns]
            )
        )

    def rank(
        self, lists_df: DataFrame, top_n: int = TOP_N, reach: float = 1.0
    ) -> DataFrame:
        """Return the ``top_n`` candidates for each served list, ranked from 1 by score with ties broken by ``app_id``.

        The search is exact by default. Without a model, a ``reach`` below 1 makes it faster but approximate.
        """
        if top_n < 1:
            raise ParameterError(f"top_n must be at least 1, not {top_n}.")
        if self.classifier is None:
            search_fn = partial(search.best_without_model, top_n=top_n, reach=reach)
            details_df = None
        else:
            search_fn = partial(
                search.best_with_model, top_n=top_n, classifier=self.classifier
            )
            details_df = self._packed_profiles(lists_df)
        is_stacked = (
            self.classifier is not None and self.classifier.model.kind == "stack"
        )
        ranked_df = run_step(
            self.catalog,
            lists_df,
            search_fn,
            search.RANKED_SCHEMA + ", base_probability double" * is_stacked,
            details_df,
        )
        if count_blocks(self.catalog) == 1:
            return ranked_df
        quantized_score = F.floor(
            F.col("recommendation_score") * search.SCORE_SCALE + 0.5
        )
        global_rank = F.row_number().over(
            Window.partitionBy("request_id").orderBy(quantized_score.desc(), "app_id")
        )
        return ranked_df.withColumn("rank", global_rank).filter(F.col("rank") <= top_n)

    def place_of(self, lists_df: DataFrame, targets_df: DataFrame) -> DataFrame:
        """Return the rank (``place``, out of ``n_candidates``) of each list's target ``app_id``, without a model.

        Each list has one target, which must be an eligible game that is not already in the list.
        """
        target_features_df = self.catalog.lookup.attach(
            targets_df,
            [*self.catalog.z_columns, "quality_score", "popularity"],
            "inner",
            salt_by="request_id",
        )
        target_expr = f"struct(app_id, {self.catalog.vector}, quality_score, popularity) AS target"
        details_df = target_features_df.selectExpr("request_id", target_expr)
        counts_df = run_step(
            self.catalog,
            lists_df,
            search.count_ahead,
            search.AHEAD_COUNTS_SCHEMA,
            details_df,
        )
        agg_exprs = {"n_candidates": "sum(n_candidates)", "place": "sum(n_ahead) + 1"}
        return counts_df.groupBy("request_id", "app_id").agg(
            *formulas_to_columns(agg_exprs)
        )

    def profiles(self, lists_df: DataFrame) -> DataFrame:
        """Return the profile of each list that meets the minimum length and contains an eligible game."""
        return self.profiler.profiles(lists_df).join(
            self.catalog.served(lists_df), "request_id", "semi"
        )

    def candidate_inputs(self, lists_df: DataFrame) -> DataFrame:
        """Return the model inputs for each candidate of each served list.

        This produces one row per request-candidate pair and is intended for inspection. ``rank`` never builds it.
        """
        platform_columns = [
            name for name in PLATFORMS if name in self.catalog.own_columns
        ]
        column_types = {
            "request_id": "bigint",
            "app_id": "bigint",
            **dict.fromkeys(platform_columns, "boolean"),
        }
        schema = to_ddl(column_types | dict.fromkeys(SIMULATED_COLUMNS, "double"))
        pairs_df = run_step(
            self.catalog,
            lists_df,
            search.candidate_inputs,
            schema,
            self._packed_profiles(lists_df),
        )
        cast_exprs = {
            name: f"{dtype}(nanvl({name}, NULL))"
            for name, dtype in SIMULATED_COLUMNS.items()
        }
        return pairs_df.select(*column_types, *formulas_to_columns(cast_exprs))

    def _packed_profiles(self, lists_df: DataFrame) -> DataFrame:
        profile_expr = f"struct({', '.join(self.profiler.means)}) AS profile"
        return self.profiler.profiles(lists_df).selectExpr("request_id", profile_expr)
