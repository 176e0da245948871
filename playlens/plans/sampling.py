"""Deterministic sampling jobs. Every run returns the same rows, regardless of input order or partitioning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlens.features.training_rows import (
    MAX_TRAINING_ROWS,
    CANDIDATE_POOL_FACTOR,
    TRAINING_SEED,
    with_all_indicators,
)
from playlens.learning.evaluation import MAX_EVALUATION_ROWS, sample_evaluation_rows
from playlens.learning.selection import MAX_FITTED_ROWS
from playlens.operators import sampling
from playlens.plans.training_run import TrainingRun
from playlens.sources.schemas import ID_COLUMNS, LABEL
from playlens.sources.tables import read_table

logger = logging.getLogger(__name__)


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Write the training stage: a class-balanced, shuffled sample of the enriched reviews with the model's features."""
    run = TrainingRun(spark, data_dir, output_dir, max_training_rows=max_rows)
    run.rebuild("training")
    return with_all_indicators(run.stage("training"))


def sample_capped(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = CANDIDATE_POOL_FACTOR * MAX_TRAINING_ROWS,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Downsample the labeled reviews uniformly to exactly ``max_rows`` rows."""
    reviews = _read_review_labels(spark, data_dir)
    return reviews.filter(
        sampling.HashSampler(reviews, seed, "capped").uniform(max_rows).is_drawn
    )


def sample_balanced(
    spark: SparkSession, data_dir: str, seed: int = TRAINING_SEED
) -> DataFrame:
    """Downsample the majority class of the labeled reviews to exactly the size of the minority class."""
    reviews = _read_review_labels(spark, data_dir)
    sample = sampling.HashSampler(reviews, seed, "balanced").balanced()
    logger.info("Classes before balancing: %s; after: %s", sample.before, sample.after)
    return reviews.filter(sample.is_drawn)


def approx_balanced_sample(
    spark: SparkSession, data_dir: str, seed: int = TRAINING_SEED
) -> DataFrame:
    """Downsample the majority class to roughly the size of the minority class, for when exact counts are not needed."""
    return sampling.downsample_majority_class(
        _read_review_labels(spark, data_dir), seed
    )


def sample_stratified(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_FITTED_ROWS,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Return a stratified sample of exactly ``max_rows`` labeled reviews, preserving class proportions."""
    reviews = _read_review_labels(spark, data_dir)
    return reviews.filter(
        sampling.HashSampler(reviews, seed, "stratified").stratified(max_rows).is_drawn
    )


def split_evaluation_rows(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_EVALUATION_ROWS
) -> DataFrame:
    """Flag a third of the labeled reviews, capped at ``max_rows``, as the evaluation set."""
    reviews = sampling.filter_labeled(_read_review_labels(spark, data_dir))
    return reviews.withColumn(
        "for_evaluation", sample_evaluation_rows(reviews, max_rows).is_drawn
    )


def shuffle_reviews(
    spark: SparkSession, data_dir: str, seed: int = TRAINING_SEED
) -> DataFrame:
    """Assign zero-based row numbers to all reviews in random order."""
    return sampling.add_random_row_numbers(_read_review_labels(spark, data_dir), seed)


def _read_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").select(*ID_COLUMNS, LABEL)
