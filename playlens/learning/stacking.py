"""K-fold bagging with one stacking level (Wolpert 1992, "Stacked Generalization")."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.functions.numeric import formulas_to_columns
from playlens.learning.classifier import ENCODED_INPUTS_COLUMN, Classifier, ModelInputs
from playlens.learning.learners import FIT_SEED, Learner, fit_logistic, get_learners
from playlens.learning.models import Model, StackedEnsemble, mean_formula
from playlens.learning.selection import MAX_FITTED_ROWS, build_fit_sampler, fixed_layout
from playlens.operators.metrics import auc_by_score
from playlens.operators.sampling import Sample, add_random_row_numbers
from playlens.session import run_in_parallel, get_task_count
from playlens.sources.schemas import LABEL
from playlens.sources.scratch import materialize

logger = logging.getLogger(__name__)

FOLDS = 3
BASE_MODELS = ("logistic", "random_forest")

_ROW_COLUMNS = ("review_id", LABEL, "fold")


@dataclass(frozen=True)
class StackingResult:
    """The ensemble classifier, the out-of-fold AUC of each base model type, and the scores of the training rows.

    ``scores`` contains ``fold``, which is null for rows not sampled for fitting; ``base_probability``, the mean
    prediction of the base models not trained on the row; and ``probability``, the second-level model's output for
    those predictions.
    """

    classifier: Classifier
    out_of_fold_auc: dict[str, float | None]
    scores: DataFrame
    fitted: Sample


def fit_stacked_ensemble(
    training_df: DataFrame,
    max_rows: int = MAX_FITTED_ROWS,
    n_folds: int = FOLDS,
    base_models: Sequence[str] = BASE_MODELS,
) -> StackingResult:
    """Fit each base model once per held-out fold, then a logistic second-level model on the out-of-fold predictions."""
    if n_folds < 2:
        raise ParameterError(f"folds must be at least 2, not {n_folds}.")
    spark = training_df.sparkSession
    learners = get_learners(base_models)
    sample = build_fit_sampler(training_df).stratified(max_rows)
    inputs = ModelInputs.of(training_df)
    numbered_df = add_random_row_numbers(
        training_df.filter(sample.is_drawn), FIT_SEED, "folds"
    )
    folds_df = numbered_df.withColumn("fold", F.expr(f"int(row_no % {n_folds})"))

    with fixed_layout(
        inputs.encode(folds_df, _ROW_COLUMNS), sample.after.total
    ) as sample_df:

        def fit_bag(learner: Learner) -> list[Model]:
            train_splits = (
                sample_df.filter(f"fold <> {fold}") for fold in range(n_folds)
            )
            return run_in_parallel(
                spark,
                *(
                    partial(learner, split_df, len(inputs.names))
                    for split_df in train_splits
                ),
            )

        bags = dict(
            zip(
                learners,
                run_in_parallel(
                    spark, *(partial(fit_bag, learner) for learner in learners.values())
                ),
            )
        )
        unsampled_df = inputs.encode(training_df.filter(~sample.is_drawn))
        all_rows_df = sample_df.unionByName(
            unsampled_df, allowMissingColumns=True
        ).repartition(get_task_count(spark), "review_id")
        base_scores_df = materialize(_score_out_of_fold(all_rows_df, bags))

    base_scores_df = base_scores_df.withColumn(ENCODED_INPUTS_COLUMN, F.array(*bags))
    out_of_fold_df = base_scores_df.filter("fold IS NOT NULL")
    second_level, auc = run_in_parallel(
        spark,
        lambda: fit_logistic(out_of_fold_df, len(bags), cube_roots=False),
        lambda: auc_by_score(out_of_fold_df, {name: name for name in bags}),
    )
    logger.info("Out-of-fold AUC by base model: %s", auc)
    score_exprs = {
        "base_probability": mean_formula(list(bags)),
        "probability": second_level.formula(ENCODED_INPUTS_COLUMN),
    }
    scores_df = base_scores_df.select(*_ROW_COLUMNS, *formulas_to_columns(score_exprs))
    return StackingResult(
        Classifier(inputs, StackedEnsemble(list(bags.values()), second_level)),
        auc,
        scores_df,
        sample,
    )


def _score_out_of_fold(df: DataFrame, bags: Mapping[str, Sequence[Model]]) -> DataFrame:
    """Return one score column per bag, holding the mean probability of its models that were not trained on the row."""
    model_exprs, bag_exprs = {}, {}
    for name, bag in bags.items():
        columns = [f"{name}_without_{fold}" for fold in range(len(bag))]
        model_exprs |= {
            column: model.formula(ENCODED_INPUTS_COLUMN)
            for column, model in zip(columns, bag)
        }
        bag_exprs[name] = (
            f"IF(fold IS NULL, {mean_formula(columns)}, array({', '.join(columns)})[fold])"
        )
    return df.select(*_ROW_COLUMNS, *formulas_to_columns(model_exprs)).select(
        *_ROW_COLUMNS, *formulas_to_columns(bag_exprs)
    )
