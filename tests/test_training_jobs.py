"""Tests for the training pipeline, from raw reviews to model evaluation, including reuse of persisted stages."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from playlens.errors import ParameterError, SchemaError
from playlens.features.training_rows import MODEL_FEATURES
from playlens.learning.classifier import Classifier
from playlens.learning.evaluation import sample_evaluation_rows
from playlens.learning.modeling import FitSettings, ModelingWorkflow
from playlens.learning.new_reviews import ReviewScorer
from playlens.operators.sampling import ClassCounts, count_classes
from playlens.plans import evaluating, training
from playlens.plans.refresh_sql import UPDATED_REVIEWS
from playlens.plans.sampling import training_table
from playlens.plans.training_run import STAGES, TrainingRun
from playlens.sources.schemas import LABEL
from playlens.sources.stages import MANIFEST, read_stage
from playlens.sources.tables import read_table
from tests import odd_rows
from tests.helpers import assert_same_rows, pairwise_auc, run_sql, values, write_tables


@pytest.fixture
def output_dir(odd_run, tmp_path):
    """Return a writable copy of the completed training run's output directory."""
    return str(shutil.copytree(odd_run, tmp_path / "run"))


@pytest.fixture(scope="module")
def enriched(spark, odd_run):
    return read_stage(spark, f"{odd_run}/enriched")


def compute_auc(df, score_col="probability"):
    return pairwise_auc(*zip(*values(df.dropna(subset=[LABEL]), LABEL, score_col)))


def test_resumed_run_matches_uninterrupted_run(spark, odd_tables, odd_run, tmp_path):
    for stage in ("filtered", "enriched"):
        shutil.copytree(Path(odd_run, stage), tmp_path / stage)
    shutil.copytree(
        Path(odd_run, "filtered"),
        tmp_path / "training",
        ignore=shutil.ignore_patterns(f"*{MANIFEST}*"),
    )

    report = training.run_training(spark, odd_tables, str(tmp_path)).collect()

    assert [(row.stage, row.reused) for row in report] == list(
        zip(STAGES, [True, True, False, False, False])
    )
    n_filtered, n_enriched, n_sampled, n_fitted, n_metrics = (
        row.n_rows for row in report
    )
    assert (n_enriched, n_fitted, n_metrics) == (
        n_filtered,
        n_sampled - n_sampled // 3,
        5,
    )
    assert Classifier.load(spark, str(tmp_path / "model")) == Classifier.load(
        spark, f"{odd_run}/model"
    )
    for stage in ("training", "evaluation"):
        assert_same_rows(
            read_stage(spark, str(tmp_path / stage)),
            read_stage(spark, f"{odd_run}/{stage}"),
            tolerance=0,
        )


def test_stages_are_invalidated_when_inputs_or_settings_change(
    spark, odd_tables, odd_run, tmp_path
):
    def get_current_stages(data_dir, **settings):
        run = TrainingRun(spark, data_dir, odd_run, **settings)
        return [stage for stage in STAGES if run.is_current(stage)]

    assert get_current_stages(odd_tables) == list(STAGES)
    assert get_current_stages(odd_tables, max_training_rows=10) == [
        "filtered",
        "enriched",
    ]
    assert (
        get_current_stages(write_tables(tmp_path, **odd_rows.generate_all_tables()))
        == []
    )


def test_data_processing_from_csv_matches_parquet(
    spark, odd_tables, odd_run, enriched, tmp_path
):
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for table in ("reviews", "games"):
        spark.read.parquet(f"{odd_tables}/{table}.parquet").write.csv(
            str(tmp_path / f"{table}.csv"), **csv_options
        )

    (counts,) = training.run_data_processing(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    assert counts.raw_reviews == read_table(spark, odd_tables, "reviews").count()
    assert counts.filtered_reviews == counts.enriched_rows == enriched.count()
    assert counts.labeled_rows == count_classes(enriched).total
    assert (
        counts.training_rows
        == 2 * counts.training_positives
        == 2 * count_classes(enriched).smaller
    )
    for stage in ("filtered", "training"):
        assert_same_rows(
            read_stage(spark, f"{tmp_path}/out/{stage}"),
            read_stage(spark, f"{odd_run}/{stage}"),
        )


def test_inputs_are_validated_before_any_stage_is_written(spark, odd_tables, tmp_path):
    shutil.copy(Path(odd_tables, "reviews.parquet"), tmp_path)
    (tmp_path / "games.csv").write_text("app_id,title\n")
    with pytest.raises(SchemaError, match="price_final"):
        training.run_training(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ParameterError, match="data_processing"):
        training.run_training(spark, odd_tables, str(tmp_path / "out"), part="serving")
    assert not (tmp_path / "out").exists()


def test_training_table_preserves_features_and_adds_five_indicators(
    spark, odd_tables, enriched, tmp_path
):
    training_df = training_table(spark, odd_tables, str(tmp_path), max_rows=500)
    columns = ["review_id", *MODEL_FEATURES, LABEL]
    assert count_classes(training_df) == ClassCounts(250, 250)
    assert_same_rows(
        training_df.select(*columns),
        enriched.join(training_df, "review_id", "semi").select(*columns),
    )
    assert len(training_df.columns) - len(columns) == 6
    assert (
        len(read_stage(spark, str(tmp_path / "training")).columns) - len(columns) == 5
    )
    assert (
        training_df.join(enriched, "review_id")
        .where("playtime_long <> int(playtime_category = 'long')")
        .isEmpty()
    )


def test_modeling_reports_holdout_metrics(spark, odd_tables, output_dir):
    metrics = dict(training.run_modeling(spark, odd_tables, output_dir).collect())

    training_df = read_stage(spark, f"{output_dir}/training")
    scored_df = Classifier.load(spark, f"{output_dir}/model").score(
        training_df.where(sample_evaluation_rows(training_df).is_drawn)
    )
    assert (
        metrics["auc"] == pytest.approx(compute_auc(scored_df))
        and metrics["auc"] > 0.75
    )
    assert (
        metrics["accuracy"]
        == scored_df.where(f"predicted = {LABEL}").count() / scored_df.count()
    )
    assert (
        metrics.items()
        < dict(
            evaluating.model_extended_report(spark, odd_tables, output_dir).collect()
        ).items()
    )
    importance_df = evaluating.feature_importance(spark, odd_tables, output_dir)
    assert values(importance_df, "rank") == list(range(1, 11))
    assert_same_rows(
        importance_df, read_stage(spark, f"{output_dir}/feature_importance")
    )


def test_reported_metrics_match_scores(spark, odd_tables, output_dir, enriched):
    training_scores_df = training.train_classifier(
        spark, odd_tables, output_dir, max_fitted_rows=500
    )
    scores_df = evaluating.score_reviews(spark, odd_tables, output_dir)
    assert training_scores_df.where("fitted").count() == 500
    assert scores_df.count() == enriched.count()
    assert_same_rows(
        training_scores_df.drop("fitted"),
        scores_df.drop("user_id", "app_id").join(
            training_scores_df, "review_id", "semi"
        ),
    )
    assert compute_auc(scores_df) > compute_auc(enriched, "game_rec_rate")

    scores_pdf = (
        scores_df.join(enriched.select("review_id", "playtime_category"), "review_id")
        .dropna()
        .toPandas()
    )
    segments = {
        "all": scores_pdf,
        **dict(list(scores_pdf.groupby("playtime_category"))),
    }
    report = evaluating.model_metrics_by_playtime(
        spark, odd_tables, output_dir
    ).collect()
    assert {row.playtime_category for row in report} == set(segments)
    for category, *actual in report:
        segment = segments[category]
        counts = [
            len(segment),
            segment[LABEL].sum(),
            segment.predicted.sum(),
            (segment[LABEL] & segment.predicted).sum(),
        ]
        accuracy = (segment[LABEL] == segment.predicted).mean()
        assert actual == pytest.approx(
            [*counts, accuracy, pairwise_auc(segment[LABEL], segment.probability)]
        )


def test_calibration_bins_cover_all_labeled_reviews(
    spark, odd_tables, odd_run, enriched
):
    scored_pdf = (
        Classifier.load(spark, f"{odd_run}/model").score(enriched).dropna().toPandas()
    )
    bins = scored_pdf.groupby((4 * scored_pdf.probability).astype(int) + 1)
    expected = [
        (bin_id, len(group), group.probability.mean(), group[LABEL].mean())
        for bin_id, group in bins
    ]
    calibration_df = evaluating.model_calibration(spark, odd_tables, odd_run, bands=4)
    np.testing.assert_allclose(
        values(calibration_df, *calibration_df.columns), expected
    )


def test_new_review_metrics_use_latest_version(spark, odd_tables, odd_run, enriched):
    report = (
        evaluating.model_metrics_on_new_reviews(spark, odd_tables, odd_run)
        .toPandas()
        .set_index("known")
    )
    new_reviews = run_sql(
        f"FROM ({UPDATED_REVIEWS}) WHERE origin = 'inserted' AND {LABEL} IS NOT NULL",
        odd_tables,
    )
    assert (
        report.n_reviews["all"]
        == report.n_reviews.drop("all").sum()
        == new_reviews.num_rows
    )

    scorer = ReviewScorer(enriched, Classifier.load(spark, f"{odd_run}/model"))
    scored_df = scorer.score(spark.createDataFrame(new_reviews))
    assert report.auc["all"] == pytest.approx(compute_auc(scored_df))
    assert report.auc["user_and_game"] == pytest.approx(
        compute_auc(scored_df.where("known_user AND known_game"))
    )


def test_leaderboard_selects_model_with_highest_validation_auc(
    spark, odd_tables, output_dir
):
    leaderboard = (
        training.model_leaderboard(spark, odd_tables, output_dir)
        .orderBy("validation_auc")
        .collect()
    )
    assert [entry.chosen for entry in leaderboard] == [False, False, False, True]


def test_stacked_classifier_is_saved_as_single_model(
    spark, odd_tables, output_dir, enriched
):
    scores_df = training.train_stacked_classifier(spark, odd_tables, output_dir)
    assert compute_auc(scores_df) > max(
        0.75, compute_auc(scores_df, "base_probability") - 0.02
    )
    assert (
        compute_auc(
            Classifier.load(spark, f"{output_dir}/stacked_model").score(enriched)
        )
        > 0.75
    )


def test_uncapped_training_scores_one_third_holdout(
    spark, odd_tables, output_dir, enriched
):
    scores_df = training.train_uncapped_holdout(spark, odd_tables, output_dir)
    assert scores_df.count() == count_classes(enriched).total // 3
    metrics = dict(read_stage(spark, f"{output_dir}/uncapped_evaluation").collect())
    assert metrics["auc"] == pytest.approx(compute_auc(scores_df))
    assert compute_auc(scores_df) > 0.75
    assert (
        abs(scores_df.selectExpr(f"avg(probability - int({LABEL}))").first()[0]) < 0.05
    )


def test_reports_do_not_modify_saved_model(spark, odd_tables, output_dir):
    training_scores_df = training.train_classifier(
        spark, odd_tables, output_dir, 500, candidates=("decision_tree",)
    )
    original_manifest = Path(output_dir, "model", MANIFEST).read_bytes()
    metrics = dict(
        evaluating.model_extended_report(spark, odd_tables, output_dir).collect()
    )
    assert metrics["auc"] == pytest.approx(
        compute_auc(training_scores_df.where("NOT fitted"))
    )
    for report_job in (
        evaluating.feature_importance,
        evaluating.model_calibration,
        evaluating.model_metrics_by_playtime,
    ):
        report_job(spark, odd_tables, output_dir)
    assert Path(output_dir, "model", MANIFEST).read_bytes() == original_manifest


def test_evaluation_row_cap_can_be_disabled(spark):
    df = spark.range(9000).selectExpr("id AS review_id", f"id % 2 = 0 AS {LABEL}")
    capped, uncapped = (
        ModelingWorkflow(df, FitSettings(**overrides))
        for overrides in ({}, {"max_evaluation_rows": 0})
    )
    assert (capped.evaluation_rows.count(), uncapped.evaluation_rows.count()) == (
        2000,
        3000,
    )
