"""Streaming jobs that process reviews, raw review CSV lines and review updates.

Each job starts a query that stores its checkpoint and tables in ``output_dir``, and returns the query with a reader
for its output table. No job sets a watermark, because late reviews must always be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.features.activity import (
    MIN_GAME_REVIEWS,
    MIN_USER_REVIEWS,
    cast_review_columns,
)
from playlens.features.changes import REVIEW_VERSION
from playlens.features.games import DERIVED_FEATURES, compute_review_statistics
from playlens.functions.numeric import nan_to_null
from playlens.learning.new_reviews import ReviewScorer
from playlens.operators.latest import get_latest_records
from playlens.session import cached, run_in_parallel
from playlens.sources import files, lines
from playlens.sources.keyed_table import KeyedTable
from playlens.sources.schemas import LABEL, REVIEWS
from playlens.streaming.batches import (
    ResultLog,
    RunningJob,
    start,
    start_deduplicated_query,
)
from playlens.streaming.gates import ActivityThresholdFilter

_RUNNING_STATISTICS = (
    "n_rows",
    "game_review_count",
    "game_total_reviews",
    "game_avg_hours",
    "game_hours_std",
    "game_rec_rate",
    "game_helpful_avg",
    "game_funny_avg",
)


def ingest_reviews(
    review_lines: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Load review CSV lines into a table deduplicated on ``review_id``, keeping the earliest valid line."""
    spark = review_lines.sparkSession
    table = KeyedTable(
        spark,
        files.join_path(output_dir, "reviews"),
        "review_id",
        newest_by=["~line_id"],
    )
    quarantine = ResultLog(spark, output_dir, "quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(lines.parse_review_lines(batch_df)) as parsed_df:
            valid_df = lines.good_rows(parsed_df).select(
                *REVIEWS, "line_id", "file_name"
            )
            run_in_parallel(
                spark,
                lambda: table.merge(
                    get_latest_records(valid_df, [table.key], table.newest_by)
                ),
                lambda: quarantine.write(lines.bad_lines(parsed_df), batch_id),
            )

    return RunningJob(
        start(review_lines, output_dir, ingest_batch, interval), table.read
    )


def upsert_reviews(
    review_updates: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Upsert the latest version of each review, regardless of arrival order."""
    table = KeyedTable(
        review_updates.sparkSession,
        files.join_path(output_dir, "reviews"),
        "review_id",
        REVIEW_VERSION,
    )
    versions_df = nan_to_null(review_updates).select(
        *REVIEWS, "update_id", "changed_at"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(get_latest_records(batch_df, ["review_id"], REVIEW_VERSION))

    return RunningJob(
        start(versions_df, output_dir, upsert_batch, interval), table.read
    )


def clean_reviews(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Apply the activity filters, buffering each review until its user, then its game, meets the threshold."""
    spark = reviews.sparkSession
    user_filter = ActivityThresholdFilter(
        spark, output_dir, "user_id", MIN_USER_REVIEWS
    )
    game_filter = ActivityThresholdFilter(spark, output_dir, "app_id", MIN_GAME_REVIEWS)
    filtered_log = ResultLog(spark, output_dir, "filtered")

    def filter_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_result = user_filter.admit(batch_df, batch_id)
        game_result = game_filter.admit(user_result.passed, batch_id, stored=True)
        run_in_parallel(
            spark,
            lambda: user_filter.held.write(user_result.waiting, batch_id),
            lambda: game_filter.held.write(game_result.waiting, batch_id),
            lambda: filtered_log.write(
                cast_review_columns(game_result.passed), batch_id
            ),
        )

    return RunningJob(
        start(reviews, output_dir, filter_batch, interval), filtered_log.read
    )


def game_stats(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain per-game playtime, recommendation rate and engagement. Each batch upserts only the affected games."""
    table = KeyedTable(
        reviews.sparkSession, files.join_path(output_dir, "game_stats"), "app_id"
    )
    stats_df = (
        compute_review_statistics(reviews, _RUNNING_STATISTICS)
        .withColumnRenamed("n_rows", "n_reviews")
        .withColumn(
            "game_engagement_score", F.expr(DERIVED_FEATURES["game_engagement_score"])
        )
    )
    return RunningJob(
        start(
            stats_df, output_dir, lambda batch_df, _: table.merge(batch_df), interval
        ),
        table.read,
    )


def score_reviews(
    review_updates: DataFrame,
    model_path: str,
    features_path: str,
    output_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Predict the label of each new or edited review once, using a saved model and a stored enriched stage."""
    spark = review_updates.sparkSession
    scorer = ReviewScorer.load(spark, model_path, features_path)
    score_log = ResultLog(spark, output_dir, "scores")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            score_log.write(
                scorer.score(batch_df, ["update_id", "review_id", LABEL]), batch_id
            )

    return RunningJob(
        start_deduplicated_query(
            review_updates, "update_id", output_dir, score_batch, interval
        ),
        score_log.read,
    )
