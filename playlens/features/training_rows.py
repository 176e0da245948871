"""The class-balanced training table for the classifier."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.chance import sampling_hash
from playlens.functions.numeric import formulas_to_columns
from playlens.functions.playtime import (
    PLAYTIME_CATEGORIES,
    build_indicator_formulas,
    indicator_name,
)
from playlens.operators.lookup import WEIGHT_COLUMN
from playlens.operators.sampling import (
    ClassCounts,
    HashSampler,
    Sample,
    count_classes,
    filter_labeled,
    presample,
)
from playlens.session import run_in_parallel
from playlens.sources.schemas import LABEL, get_present_columns, require_columns
from playlens.sources.tables import create_small_table

logger = logging.getLogger(__name__)

# Enriched columns used by the classifier: user, game, review and catalog features.
MODEL_FEATURES = (
    "user_total_games",
    "user_avg_hours",
    "user_rec_rate",
    "user_helpful_rate",
    "user_avg_price_paid",
    "user_prefers_free",
    "user_selectivity",
    "game_avg_hours",
    "game_rec_rate",
    "game_price",
    "game_positive_ratio",
    "game_engagement_score",
    "is_popular_game",
    "is_niche_game",
    "hours",
    "helpful",
    "funny",
    "hours_vs_user_avg",
    "hours_vs_game_avg",
    "price_vs_user_avg",
    "user_game_quality_match",
    "positive_ratio",
    "user_reviews",
    "price_final",
    "discount",
    "win",
    "mac",
    "linux",
)
# Number of playtime categories to one-hot encode.
VOCABULARY_SIZE = 5
MAX_TRAINING_ROWS = 50_000
# Classes are balanced within a uniformly sampled candidate pool, sized at this multiple of the training row limit.
CANDIDATE_POOL_FACTOR = 3
TRAINING_SEED = 42

_ROWS_PER_FILE = 1_000_000
_SAMPLING_SALT = "training"


@dataclass(frozen=True)
class ReviewProfile:
    """The row count, class counts and playtime vocabulary of a reviews table."""

    n_rows: int
    classes: ClassCounts
    vocabulary: Sequence[str]

    @classmethod
    def of(cls, reviews: DataFrame) -> ReviewProfile:
        """Profile the table in a single pass by counting reviews per label and playtime category."""
        require_columns(reviews.columns, ["review_id", LABEL], "the enriched table")
        counts = reviews.groupBy(
            *get_present_columns(reviews, [LABEL, "playtime_category"])
        ).agg(F.count("*").alias(WEIGHT_COLUMN))
        count_rows = counts.collect()
        local_counts = create_small_table(
            reviews.sparkSession, count_rows, counts.schema.toDDL()
        ).coalesce(1)
        n_rows = sum(row[WEIGHT_COLUMN] for row in count_rows)
        return cls(
            n_rows,
            count_classes(local_counts, WEIGHT_COLUMN),
            build_playtime_vocabulary(local_counts, weight=WEIGHT_COLUMN),
        )


@dataclass(frozen=True)
class TrainingSample:
    """The reviews and playtime indicators selected for the training table.

    Both depend only on IDs, labels and playtime categories, so they can be selected before the features are computed.
    """

    sample: Sample
    vocabulary: Sequence[str]
    seed: int

    @classmethod
    def of(
        cls,
        reviews: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = TRAINING_SEED,
        census: ReviewProfile | None = None,
    ) -> TrainingSample:
        """Sample at most ``max_rows`` reviews, half from each class.

        If ``census`` provides the full table's profile, ``reviews`` may be a ``presample`` of that table, as long as
        it contains the candidate pool.
        """
        require_columns(reviews.columns, ["review_id", LABEL], "the enriched table")

        def draw_balanced_sample() -> Sample:
            sampler = HashSampler(reviews, seed, _SAMPLING_SALT)
            pool_counts = sampler.uniform(CANDIDATE_POOL_FACTOR * max_rows).after
            # A class's lowest hashes all fall within the pool, provided the sample does not exceed its count there.
            sample = sampler.balanced(min(pool_counts.smaller, max_rows // 2))
            if census:
                sample = replace(sample, before=census.classes)
            logger.info(
                "Labeled rows: %s; in the pool: %s; balanced: %s",
                sample.before,
                pool_counts,
                sample.after,
            )
            return sample

        if census:
            return cls(draw_balanced_sample(), census.vocabulary, seed)
        return cls(
            *run_in_parallel(
                reviews.sparkSession,
                draw_balanced_sample,
                lambda: build_playtime_vocabulary(reviews),
            ),
            seed,
        )

    def rows(self, enriched: DataFrame) -> DataFrame:
        """Return the model columns of the sampled reviews, in random order."""
        sort_key = sampling_hash("review_id", self.seed, "order")
        n_files = max(1, math.ceil(self.sample.after.total / _ROWS_PER_FILE))
        sampled_df = select_model_columns(
            enriched.filter(self.sample.is_drawn), self.vocabulary
        )
        return sampled_df.repartition(n_files, sort_key).sortWithinPartitions(sort_key)


def training_rows(
    enriched: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = TRAINING_SEED,
    census: ReviewProfile | None = None,
) -> DataFrame:
    """Build a training table of at most ``max_rows`` rows, half from each class, in random order.

    A large table is scanned once to profile it, unless ``census`` is provided, and once to presample candidate rows.
    """
    census = census or ReviewProfile.of(enriched)
    projected_df = enriched.select(
        *get_present_columns(
            enriched, ["review_id", *MODEL_FEATURES, LABEL, "playtime_category"]
        )
    )
    candidates_df = presample(
        projected_df,
        CANDIDATE_POOL_FACTOR * max_rows,
        census.classes.total,
        seed,
        _SAMPLING_SALT,
    )
    return TrainingSample.of(candidates_df, max_rows, seed, census).rows(candidates_df)


def build_playtime_vocabulary(
    df: DataFrame, size: int = VOCABULARY_SIZE, weight: str = "1"
) -> list[str]:
    """Return the ``size`` most frequent values of ``playtime_category``, breaking ties alphabetically.

    Each row is weighted by the SQL expression ``weight``.
    """
    if "playtime_category" not in df.columns:
        return []
    counts = df.groupBy("playtime_category").agg(F.expr(f"sum({weight}) AS n_reviews"))
    ranked = counts.orderBy(F.desc("n_reviews"), "playtime_category")
    return [
        row.playtime_category
        for row in ranked.filter("playtime_category IS NOT NULL").take(size)
    ]


def select_model_columns(enriched: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Select the ID, available model features, label and playtime indicators from the labeled rows."""
    features = get_present_columns(enriched, MODEL_FEATURES)
    return filter_labeled(enriched).select(
        "review_id",
        *features,
        LABEL,
        *formulas_to_columns(build_indicator_formulas(vocabulary)),
    )


def with_all_indicators(df: DataFrame) -> DataFrame:
    """Put an indicator column for every category at the end of the schema, null for those outside the vocabulary.

    The vocabulary depends on the data, so this gives consumers a stable schema.
    """
    indicators = [indicator_name(category) for category in PLAYTIME_CATEGORIES]
    columns = df.columns
    return df.selectExpr(
        *(name for name in columns if name not in indicators),
        *(
            name if name in columns else f"CAST(NULL AS TINYINT) AS {name}"
            for name in indicators
        ),
    )
