"""Workflow for fitting and saving a classifier from a training table, and selecting its evaluation rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from playlens.learning.evaluation import MAX_EVALUATION_ROWS, sample_evaluation_rows
from playlens.learning.selection import (
    CANDIDATES,
    MAX_FITTED_ROWS,
    TIME_LIMIT_SECONDS,
    SelectionResult,
    build_fit_sampler,
    select_classifier,
)
from playlens.learning.stacking import fit_stacked_ensemble
from playlens.operators.sampling import Sample

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitSettings:
    """Settings for training a classifier, either by selecting the best of the ``candidates`` or as a ``stacked`` ensemble.

    The evaluation sample is a third of the training table, capped at ``max_evaluation_rows`` unless that is 0 or
    ``None``. ``hold_out`` excludes those rows from fitting.
    """

    max_fitted_rows: int = MAX_FITTED_ROWS
    time_limit: float = TIME_LIMIT_SECONDS
    candidates: tuple[str, ...] = CANDIDATES
    hold_out: bool = False
    stacked: bool = False
    max_evaluation_rows: int | None = MAX_EVALUATION_ROWS


class ModelingWorkflow:
    """Fits a classifier and selects evaluation rows from a single training table."""

    def __init__(self, training: DataFrame, settings: FitSettings):
        self.training = training
        self.settings = settings

    def fit(
        self, model_path: str, lineage: Mapping[str, Any] | None = None
    ) -> SelectionResult:
        """Select a classifier and save it with its lineage and the candidates' validation AUCs."""
        settings = self.settings
        train_df = self._offered_rows
        if settings.stacked:
            stacking = fit_stacked_ensemble(train_df, settings.max_fitted_rows)
            selection = SelectionResult(
                stacking.classifier, stacking.fitted, stacking.out_of_fold_auc, "stack"
            )
        else:
            selection = select_classifier(
                train_df,
                settings.max_fitted_rows,
                settings.time_limit,
                settings.candidates,
            )
        metadata = {
            "origin": lineage,
            "n_rows": selection.fitted.after.total,
            "validation_auc": selection.validation_auc,
        }
        selection.classifier.save(train_df.sparkSession, model_path, metadata)
        return selection

    @property
    def evaluation_rows(self) -> DataFrame:
        """The sample of the training table used for evaluation."""
        return self.training.filter(self._evaluation_sample.is_drawn)

    @property
    def held_out_rows(self) -> DataFrame:
        """All rows not used for fitting. Falls back to ``evaluation_rows`` if every row was used."""
        is_unseen = (
            ~build_fit_sampler(self._offered_rows)
            .stratified(self.settings.max_fitted_rows)
            .is_drawn
        )
        held_out_df = self.training.filter(
            is_unseen | self._evaluation_sample.is_drawn
            if self.settings.hold_out
            else is_unseen
        )
        if not held_out_df.isEmpty():
            return held_out_df
        logger.warning(
            "The model was fitted on the whole training table, so its metrics flatter it"
        )
        return self.evaluation_rows

    @property
    def _offered_rows(self) -> DataFrame:
        return (
            self.training.filter(~self._evaluation_sample.is_drawn)
            if self.settings.hold_out
            else self.training
        )

    @cached_property
    def _evaluation_sample(self) -> Sample:
        sample = sample_evaluation_rows(
            self.training, self.settings.max_evaluation_rows or None
        )
        class_counts = sample.after
        logger.info(
            "Evaluating on %d rows: %d true and %d false",
            class_counts.total,
            class_counts.positive,
            class_counts.negative,
        )
        return sample
