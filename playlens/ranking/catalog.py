"""The catalog of games eligible under a preset, and lookups of liked lists against it.

Lists are ``(request_id, app_id)`` rows; order, duplicates, nulls and unknown ids are ignored. An optional ``liked``
column can be false to mark a game as seen only, which excludes it from both recommendations and the preference vector.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns
from playlens.operators.lookup import LookupTable
from playlens.operators.scaling import fit_scaler
from playlens.ranking.presets import Preset
from playlens.ranking.quality import QUALITY_WEIGHTS, quality_score
from playlens.sources.schemas import PLATFORMS, get_present_columns

DISPLAY_COLUMNS = ("title", "user_reviews", "positive_ratio", "price_final")


def catalog_columns(*presets: Preset) -> list[str]:
    """Return the enriched columns needed to build catalogs for the given presets."""
    preset_features = (
        name
        for preset in presets
        for name in (*preset.content_features, *preset.candidate_features)
    )
    return [*DISPLAY_COLUMNS, *QUALITY_WEIGHTS, "game_avg_hours", *preset_features]


def is_eligible(games: DataFrame, preset: Preset) -> Column:
    """Return a predicate for the preset's minimum review count. Always true if there is no ``user_reviews`` column."""
    return F.expr(
        f"(user_reviews >= {preset.min_reviews}) IS TRUE"
        if "user_reviews" in games.columns
        else "true"
    )


def select_liked_games(lists: DataFrame) -> DataFrame:
    """Return the distinct ``(request_id, app_id)`` pairs of liked games, excluding seen-only games."""
    return (
        (lists.filter("liked") if "liked" in lists.columns else lists)
        .select("request_id", "app_id")
        .distinct()
    )


class Catalog:
    """A preset's eligible games with their z-scores and quality scores, prepared once and reused across lists.

    ``games`` has one row per game, with the enriched columns. Missing features and quality terms are skipped.
    """

    def __init__(self, games: LookupTable, preset: Preset):
        has_review_counts = "user_reviews" in games.rows.columns
        self.preset = (
            preset if has_review_counts else replace(preset, diversity_factor=0.0)
        )
        self.features = get_present_columns(games.rows, preset.content_features)
        self.z_columns = [f"z_{name}" for name in self.features]
        self.own_columns = get_present_columns(
            games.rows, [*preset.candidate_features, "game_avg_hours"]
        )

        eligible_df = games.rows.filter(is_eligible(games.rows, preset))
        scaler = fit_scaler(eligible_df, self.features)
        self.size = scaler.n_rows
        self.games = eligible_df.select(
            "app_id",
            *get_present_columns(eligible_df, [*DISPLAY_COLUMNS, *self.own_columns]),
            *formulas_to_columns(dict(zip(self.z_columns, scaler.z_scores.values()))),
            *formulas_to_columns(
                {
                    "popularity": (
                        "log1p(greatest(user_reviews, 0))"
                        if has_review_counts
                        else "0D"
                    ),
                    "is_eligible": "true",
                }
            ),
            quality_score(eligible_df.columns, preset.quality).alias("quality_score"),
        )
        self.lookup = games.derive(self.games)

    @property
    def vector(self) -> str:
        """A SQL expression that combines the z-score columns into one array."""
        return f"CAST(array({', '.join(self.z_columns)}) AS ARRAY<DOUBLE>) AS vector"

    @property
    def numbers(self) -> DataFrame:
        """The fixed-width game columns needed by ranking tasks."""
        feature_exprs = {
            name: f"{name} IS TRUE" if name in PLATFORMS else f"double({name})"
            for name in self.own_columns
        }
        return self.games.select(
            "app_id",
            F.expr(self.vector),
            "quality_score",
            "popularity",
            *formulas_to_columns(feature_exprs),
        )

    @cached_property
    def shared_numbers(self) -> Broadcast:
        """``numbers`` as a broadcast Arrow table. Callers must first check that ``size`` is small enough."""
        return self.games.sparkSession.sparkContext.broadcast(self.numbers.toArrow())

    def marked(self, lists: DataFrame) -> DataFrame:
        """Annotate list entries with ``listed_id`` and ``liked_id``, which are null for ineligible games.

        Each row represents ``n_ids`` entries, because duplicates are pre-aggregated when the join requires a shuffle.
        """
        is_liked = "liked" if "liked" in lists.columns else "true"
        entries = lists.selectExpr(
            "request_id", "app_id", f"{is_liked} AS liked", "1L AS n_ids"
        )
        if not self.lookup.fits_broadcast(["is_eligible"]):
            entries = entries.groupBy("request_id", "app_id", "liked").agg(
                F.count("*").alias("n_ids")
            )
        return self.lookup.attach(
            entries, ["is_eligible"], salt_by="request_id"
        ).selectExpr(
            "request_id",
            "n_ids",
            "IF(is_eligible, app_id, NULL) AS listed_id",
            "IF(is_eligible AND liked, app_id, NULL) AS liked_id",
        )

    def served(self, lists: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate ``marked`` entries per list, keeping lists with at least ``min_ids`` ids and an eligible liked game."""
        is_served = f"sum(n_ids) >= {self.preset.min_ids} AND count(liked_id) > 0"
        per_list_df = (
            self.marked(lists)
            .groupBy("request_id")
            .agg(*formulas_to_columns({"is_served": is_served, **aggregates}))
        )
        return per_list_df.filter("is_served").drop("is_served")

    def outcomes(self, lists: DataFrame) -> DataFrame:
        """Return each list's id, liked game and candidate counts, and its outcome: ``served`` or a rejection reason."""
        dedup_aggs = {"n": "sum(n_ids)", "liked_id": "max(liked_id)"}
        per_game_df = (
            self.marked(lists)
            .groupBy("request_id", "listed_id")
            .agg(*formulas_to_columns(dedup_aggs))
        )
        count_aggs = {
            "n_ids": "sum(n)",
            "n_liked": "count(liked_id)",
            "n_candidates": f"{self.size} - count(listed_id)",
        }
        outcome = f"""CASE WHEN n_ids < {self.preset.min_ids} THEN 'too_few_ids'
                           WHEN n_liked = 0 THEN 'no_liked_game'
                           WHEN n_candidates = 0 THEN 'no_candidate'
                           ELSE 'served' END AS outcome"""
        return (
            per_game_df.groupBy("request_id")
            .agg(*formulas_to_columns(count_aggs))
            .selectExpr("*", outcome)
        )

    def centroids(self, lists: DataFrame) -> DataFrame:
        """Return ``n_liked`` and the mean of each z-score column for every list with an eligible liked game."""
        liked_df = self.lookup.attach(
            select_liked_games(lists), self.z_columns, "inner", salt_by="request_id"
        )
        mean_aggs = {name: f"avg({name})" for name in self.z_columns}
        return liked_df.groupBy("request_id").agg(
            *formulas_to_columns({"n_liked": "count(*)", **mean_aggs})
        )

    def by_feature(
        self, df: DataFrame, id_columns: list[str], value_name: str
    ) -> DataFrame:
        """Unpivot the z-score columns of ``df`` into one row per ``feature``."""
        renamed_df = df.select(*id_columns, *self.z_columns).toDF(
            *id_columns, *self.features
        )
        return renamed_df.unpivot(id_columns, self.features, "feature", value_name)
