"""Data preparation and training jobs for the would-recommend classifier."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import ParameterError
from playlens.features.audit import summarize_reviews
from playlens.features.training_rows import (
    MAX_TRAINING_ROWS,
    MODEL_FEATURES,
    build_playtime_vocabulary,
)
from playlens.functions.playtime import with_playtime_category
from playlens.learning.classifier import Classifier, ModelInputs
from playlens.learning.evaluation import (
    MAX_EVALUATION_ROWS,
    evaluate,
    sample_evaluation_rows,
    compute_permutation_importance,
)
from playlens.learning.learners import LEARNERS, fit_logistic
from playlens.learning.modeling import FitSettings, ModelingWorkflow
from playlens.learning.odds import fit_ridge_logistic
from playlens.learning.selection import (
    CANDIDATES,
    MAX_FITTED_ROWS,
    TIME_LIMIT_SECONDS,
    require_both_classes,
)
from playlens.learning.stacking import BASE_MODELS, FOLDS, fit_stacked_ensemble
from playlens.operators.sampling import count_classes, filter_labeled
from playlens.plans.training_run import DATA_STAGES, MODEL_STAGES, STAGES, TrainingRun
from playlens.session import run_in_parallel
from playlens.sources import files
from playlens.sources.schemas import LABEL, to_ddl, get_present_columns
from playlens.sources.stages import read_lineage, read_stage, write_stage
from playlens.sources.tables import read_tables, create_small_table

logger = logging.getLogger(__name__)

STAGE_GROUPS = {"data_processing": DATA_STAGES, "modeling": MODEL_STAGES, "all": STAGES}


def run_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part: str = "all",
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    time_limit: float = TIME_LIMIT_SECONDS,
    candidates: tuple[str, ...] = CANDIDATES,
    hold_out: bool = True,
    stacked: bool = False,
    max_evaluation_rows: int | None = MAX_EVALUATION_ROWS,
) -> DataFrame:
    """Run the pipeline from raw reviews to a saved, evaluated model, reusing stages completed by earlier runs.

    ``part`` selects the stage group: ``data_processing``, ``modeling`` or ``all``. Returns one row per stage in that
    group. Set ``stacked`` to train the bagged and stacked ensemble. A ``max_evaluation_rows`` of 0 disables the limit.
    """
    if part not in STAGE_GROUPS:
        raise ParameterError(
            f"part must be one of {', '.join(STAGE_GROUPS)}, not {part!r}."
        )
    settings = FitSettings(
        max_fitted_rows, time_limit, candidates, hold_out, stacked, max_evaluation_rows
    )
    run = TrainingRun(spark, data_dir, output_dir, settings, max_training_rows)
    run.tables("reviews", "games")
    for name in STAGE_GROUPS[part]:
        run.ensure(name)
    report = [
        (name, STAGES.index(name) + 1, name not in run.built, run.n_rows(name))
        for name in STAGE_GROUPS[part]
    ]
    return create_small_table(
        spark, report, "stage string, stage_no int, reused boolean, n_rows bigint"
    )


def run_data_processing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rebuild the filtered, enriched and training stages from CSV or Parquet inputs and return summary counts."""
    run = TrainingRun(spark, data_dir, output_dir, max_training_rows=max_training_rows)
    _, games = run.tables("reviews", "games")
    for name in DATA_STAGES:
        run.rebuild(name)
    filtered_df = run.stage("filtered")
    training_df = run.stage("training")
    n_games, filtered_summary, class_counts = run_in_parallel(
        spark,
        games.count,
        summarize_reviews(filtered_df).first,
        lambda: count_classes(training_df),
    )
    counts = {
        "raw_reviews": run.n_raw_reviews,
        "raw_games": n_games,
        "filtered_reviews": filtered_summary.n_reviews,
        "filtered_users": filtered_summary.n_users,
        "filtered_games": filtered_summary.n_games,
        "enriched_rows": run.enriched_census.n_rows,
        "labeled_rows": run.enriched_census.classes.total,
        "training_rows": class_counts.total,
        "training_positives": class_counts.positive,
    }
    return create_small_table(
        spark, [list(counts.values())], to_ddl(dict.fromkeys(counts, "bigint"))
    )


def fit_and_evaluate(
    spark: SparkSession,
    training_path: str,
    output_dir: str,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    time_limit: float = TIME_LIMIT_SECONDS,
    candidates: tuple[str, ...] = CANDIDATES,
    hold_out: bool = True,
    stacked: bool = False,
    max_evaluation_rows: int | None = MAX_EVALUATION_ROWS,
) -> DataFrame:
    """Fit and save a classifier on a stored training stage, reload it, and write its metrics and feature importance."""
    settings = FitSettings(
        max_fitted_rows, time_limit, candidates, hold_out, stacked, max_evaluation_rows
    )
    modeling = ModelingWorkflow(read_stage(spark, training_path), settings)
    lineage = {**(read_lineage(spark, training_path) or {}), "fit": asdict(settings)}
    model_path = files.join_path(output_dir, "model")
    modeling.fit(model_path, lineage)

    classifier = Classifier.load(spark, model_path)
    eval_df = modeling.evaluation_rows
    metrics, importance = run_in_parallel(
        spark,
        lambda: write_stage(
            evaluate(classifier.score(eval_df)),
            files.join_path(output_dir, "evaluation"),
            origin=lineage,
        ),
        lambda: compute_permutation_importance(classifier, eval_df),
    )
    logger.info(
        "Most important inputs: %s",
        dict(importance.select("feature", "importance").collect()),
    )
    write_stage(
        importance.coalesce(1), files.join_path(output_dir, "feature_importance")
    )
    return metrics


def run_modeling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_evaluation_rows: int | None = MAX_EVALUATION_ROWS,
) -> DataFrame:
    """Run ``fit_and_evaluate`` on the training stage, building the stage first if it is missing or stale."""
    run = TrainingRun(spark, data_dir, output_dir)
    return fit_and_evaluate(
        spark,
        run.ensure("training"),
        run.output_dir,
        max_evaluation_rows=max_evaluation_rows,
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    time_limit: float = TIME_LIMIT_SECONDS,
    candidates: tuple[str, ...] = CANDIDATES,
) -> DataFrame:
    """Save the candidate model with the best validation ROC AUC and use it to score the training table."""
    run = TrainingRun(
        spark,
        data_dir,
        output_dir,
        FitSettings(max_fitted_rows, time_limit, candidates),
    )
    selection = run.fit()
    scored_df = selection.classifier.score(run.modeling.training)
    return scored_df.select(
        "review_id",
        LABEL,
        selection.fitted.is_drawn.alias("fitted"),
        "probability",
        "predicted",
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Train every model type, including boosted trees, save the best, and return the validation ROC AUC of each."""
    settings = FitSettings(time_limit=time_limit, candidates=tuple(LEARNERS))
    selection = TrainingRun(spark, data_dir, output_dir, settings).fit()
    entries = [
        (
            name,
            selection.validation_auc.get(name),
            name == selection.chosen,
            name in selection.cancelled,
        )
        for name in LEARNERS
    ]
    return create_small_table(
        spark,
        entries,
        "candidate string, validation_auc double, chosen boolean, cancelled boolean",
    )


def train_stacked_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    folds: int = FOLDS,
    base_models: tuple[str, ...] = BASE_MODELS,
) -> DataFrame:
    """Save an ensemble of bagged base models with one stacking level, and return its out-of-fold training scores."""
    run = TrainingRun(spark, data_dir, output_dir)
    stacking = fit_stacked_ensemble(
        run.stage("training"), max_fitted_rows, folds, base_models
    )
    stacking.classifier.save(
        spark, run.path("stacked_model"), {"out_of_fold_auc": stacking.out_of_fold_auc}
    )
    return stacking.scores


def train_uncapped_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on two thirds of all labeled enriched reviews, without a row limit or class balancing, and score the rest."""
    run = TrainingRun(spark, data_dir, output_dir)
    reviews = with_playtime_category(run.stage("filtered"))
    holdout, vocabulary, features = run_in_parallel(
        spark,
        lambda: sample_evaluation_rows(reviews, max_rows=None),
        lambda: build_playtime_vocabulary(reviews),
        lambda: filter_labeled(run.model_features),
    )
    require_both_classes(holdout.before)
    inputs = ModelInputs(
        tuple(get_present_columns(features, MODEL_FEATURES)), tuple(vocabulary)
    )
    model = fit_logistic(
        inputs.encode(features.filter(~holdout.is_drawn)), len(inputs.names)
    )
    classifier = Classifier(inputs, model)
    classifier.save(spark, run.path("uncapped_model"))

    scores = run.store(
        "uncapped_scores", classifier.score(features.filter(holdout.is_drawn))
    )
    run.store("uncapped_evaluation", evaluate(scores))
    return scores


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression on the raw features of all labeled reviews and return odds ratios."""
    model = fit_ridge_logistic(*read_tables(spark, data_dir, "reviews", "games"))
    odds_ratios = [(term, math.exp(weight)) for term, weight in model.weights.items()]
    return create_small_table(spark, odds_ratios, "term string, odds_ratio double")
