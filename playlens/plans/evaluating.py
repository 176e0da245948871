"""Jobs that apply and evaluate the saved classifier. Each job trains a classifier first if none has been saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.features.changes import REVIEW_VERSION
from playlens.learning.evaluation import (
    TOP_FEATURES,
    compute_calibration_curve,
    evaluate,
    compute_segment_metrics,
    compute_permutation_importance,
)
from playlens.learning.new_reviews import ReviewScorer
from playlens.operators.latest import get_latest_records
from playlens.operators.metrics import EXTENDED_METRICS
from playlens.plans.training_run import TrainingRun
from playlens.sources.schemas import ID_COLUMNS, LABEL
from playlens.sources.scratch import materialize


def score_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved classifier's prediction for every enriched review, including unlabeled ones."""
    run = TrainingRun(spark, data_dir, output_dir)
    return run.store(
        "review_scores",
        run.classifier().score(run.model_features, [*ID_COLUMNS, LABEL]),
    )


def model_metrics_by_playtime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved classifier on all labeled reviews by playtime bucket, to show where it underperforms."""
    run = TrainingRun(spark, data_dir, output_dir)
    scored_df = run.classifier().score(run.model_features, [LABEL, "playtime_category"])
    return compute_segment_metrics(scored_df, "playtime_category")


def model_metrics_on_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved classifier on reviews written since the export, by whether the user and game are ``known``.

    In the enriched table, a review's own label contributes to its user and game rates, and this target leakage inflates
    every metric computed there. New reviews have no such leakage, so they reflect expected production performance.
    """
    run = TrainingRun(spark, data_dir, output_dir)
    reviews_df, updates_df = run.tables("reviews", "review_updates")
    new_reviews_df = materialize(
        get_latest_records(updates_df, ["review_id"], REVIEW_VERSION).join(
            reviews_df, "review_id", "anti"
        )
    )
    classifier = run.classifier()
    segment_sql = """CASE WHEN known_user AND known_game THEN 'user_and_game' WHEN known_user THEN 'user'
                    WHEN known_game THEN 'game' ELSE 'neither' END AS known"""
    return compute_segment_metrics(
        ReviewScorer(run.model_features, classifier)
        .score(new_reviews_df)
        .selectExpr("*", segment_sql),
        "known",
    )


def model_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bands: int = 10
) -> DataFrame:
    """Compare the saved classifier's probabilities with the observed positive rate per bin, over all labeled reviews."""
    run = TrainingRun(spark, data_dir, output_dir)
    return compute_calibration_curve(
        run.classifier().score(run.model_features, [LABEL]), bands
    )


def model_extended_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the seven extended metrics for the saved classifier on all held-out rows."""
    classifier, model_data = TrainingRun(spark, data_dir, output_dir).saved_model()
    return evaluate(classifier.score(model_data.held_out_rows), EXTENDED_METRICS)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = TOP_FEATURES,
    uncapped: bool = False,
) -> DataFrame:
    """Return the saved classifier's top features by permutation importance, measured as the drop in AUC.

    Importance is computed on the evaluation set, or on all held-out rows if ``uncapped`` is set.
    """
    classifier, model_data = TrainingRun(spark, data_dir, output_dir).saved_model()
    return compute_permutation_importance(
        classifier,
        model_data.held_out_rows if uncapped else model_data.evaluation_rows,
        top,
    )
