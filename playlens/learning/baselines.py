"""Baseline metrics for the raw inputs. Unlike the derived features, none of them is computed from the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns, zero_filled
from playlens.operators.metrics import (
    EXTENDED_METRICS,
    LABEL_COUNTS,
    unpivot_metrics,
    count_labels_by_score,
    summarize_counts,
)
from playlens.operators.sampling import filter_labeled
from playlens.sources.schemas import (
    CATALOG_MEASURES,
    LABEL,
    PLATFORMS,
    REVIEW_MEASURES,
    get_present_columns,
)
from playlens.sources.tables import create_small_table

CATALOG_INPUTS = (*CATALOG_MEASURES, *PLATFORMS)
# A game is predicted to be recommended if more than this percentage of the store's reviews are positive.
RATING_THRESHOLD = 50


def evaluate_rating_baseline(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Evaluate the catalog rating as a predictor of each review's label."""
    counts = _count_catalog_scores(reviews, games, ["positive_ratio"]).drop("feature")
    return unpivot_metrics(
        summarize_counts(counts, threshold=RATING_THRESHOLD), EXTENDED_METRICS
    )


def compute_univariate_auc(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``(feature, n_positive, n_negative, auc)`` for each raw input used as a score."""
    catalog_inputs = get_present_columns(games, CATALOG_INPUTS)
    counts = count_labels_by_score(
        _unpivot_scores(reviews, [LABEL], REVIEW_MEASURES), F.col("score"), ["feature"]
    )
    summary = summarize_counts(
        counts.unionByName(_count_catalog_scores(reviews, games, catalog_inputs)),
        ["feature"],
    )
    features_df = create_small_table(
        reviews.sparkSession, zip([*REVIEW_MEASURES, *catalog_inputs]), "feature string"
    )
    auc_df = features_df.join(summary, "feature", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    return auc_df.select("feature", "n_positive", "n_negative", "auc")


def _count_catalog_scores(
    reviews: DataFrame, games: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Count labels by ``feature`` and ``score`` for catalog columns, pre-aggregating per game before the join."""
    game_counts = (
        filter_labeled(reviews)
        .groupBy("app_id")
        .agg(*formulas_to_columns(LABEL_COUNTS))
        .join(games, "app_id", "left")
    )
    totals = formulas_to_columns({name: f"sum({name})" for name in LABEL_COUNTS})
    return (
        _unpivot_scores(game_counts, list(LABEL_COUNTS), input_columns)
        .groupBy("feature", "score")
        .agg(*totals)
    )


def _unpivot_scores(
    df: DataFrame, id_columns: list[str], input_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the input columns to ``(feature, score)`` rows, zero-filled as they would be for a model."""
    numeric_df = df.select(
        *id_columns,
        *formulas_to_columns({name: zero_filled(name) for name in input_columns}),
    )
    return numeric_df.unpivot(id_columns, None, "feature", "score")
