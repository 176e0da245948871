"""Jobs that audit the raw reviews and apply the activity filters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlens.features import activity, audit
from playlens.plans.training_run import TrainingRun
from playlens.session import run_in_parallel
from playlens.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the raw reviews, apply the user and game activity filters, and write the result as the filtered stage."""
    run = TrainingRun(spark, data_dir, output_dir)
    reviews_df = run.table("reviews")

    def filter_and_count() -> None:
        run.rebuild("filtered")
        filtered_df = run.stage("filtered")
        counts = run_in_parallel(
            spark,
            filtered_df.count,
            *(
                filtered_df.select(key).distinct().count
                for key in ("user_id", "app_id")
            ),
        )
        logger.info("Kept %d reviews of %d users and %d games", *counts)

    def report_invalid_dates() -> None:
        invalid_dates_df = run.store(
            "unreadable_dates", audit.unreadable_dates(reviews_df)
        )
        logger.info(
            "%d review dates cannot be read; see %s",
            invalid_dates_df.count(),
            run.path("unreadable_dates"),
        )

    run_in_parallel(spark, filter_and_count, report_invalid_dates)
    return run.stage("filtered")


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that have null or unmatched keys, contain invalid values or are duplicates."""
    return audit.audit_input_quality(
        *read_tables(spark, data_dir, "reviews", "games", "user_accounts")
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of raw reviews, distinct users, distinct games and labels."""
    return audit.summarize_reviews(read_table(spark, data_dir, "reviews"))


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, users, games and labels before and after each activity filter."""
    return activity.compute_filter_funnel(read_table(spark, data_dir, "reviews"))


def activity_threshold_grid(
    spark: SparkSession,
    data_dir: str,
    user_thresholds: tuple[int, ...] = (1, 3, 5, 10),
    game_thresholds: tuple[int, ...] = (1, 10, 50, 100),
) -> DataFrame:
    """Report how much data is retained for each pair of activity thresholds."""
    return activity.compute_threshold_grid(
        read_table(spark, data_dir, "reviews"), user_thresholds, game_thresholds
    )


def activity_core(
    spark: SparkSession,
    data_dir: str,
    min_user_reviews: int = activity.MIN_USER_REVIEWS,
    min_game_reviews: int = activity.MIN_GAME_REVIEWS,
) -> DataFrame:
    """Compute the k-core by repeating the activity filters until every remaining user and game has enough reviews."""
    k_core_df, n_passes = activity.compute_k_core(
        read_table(spark, data_dir, "reviews"), min_user_reviews, min_game_reviews
    )
    logger.info(
        "The activity filters reached their fixed point after %d passes", n_passes
    )
    return k_core_df


def label_balance_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and frequency rank of each playtime bucket."""
    return audit.summarize_labels_by_playtime(read_table(spark, data_dir, "reviews"))


def approx_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and games per year and overall, in one pass."""
    return audit.summarize_by_year_approx(read_table(spark, data_dir, "reviews"))
