"""Jobs that measure how well raw features predict the label, as baselines for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numeric import zero_filled
from playlens.learning.baselines import evaluate_rating_baseline, compute_univariate_auc
from playlens.operators.metrics import summarize_scores, threshold_sweep
from playlens.plans.workspace import Workspace
from playlens.sources.tables import read_table, read_tables


def baseline_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the catalog rating as a predictor on all labeled reviews and write the metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.store(
        "baseline_evaluation",
        evaluate_rating_baseline(*workspace.tables("reviews", "games")),
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each raw feature."""
    return compute_univariate_auc(*read_tables(spark, data_dir, "reviews", "games"))


def playtime_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for playtime as a predictor of the label."""
    return threshold_sweep(
        read_table(spark, data_dir, "reviews"), F.expr(zero_filled("hours"))
    )


def playtime_auc_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact per-game ROC AUC of playtime as a predictor of the label."""
    reviews_df = read_table(spark, data_dir, "reviews").filter("app_id IS NOT NULL")
    summary_df = summarize_scores(reviews_df, F.expr(zero_filled("hours")), ["app_id"])
    return summary_df.select("app_id", "n_positive", "n_negative", "auc")
