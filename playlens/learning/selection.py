"""Model selection by validation ROC AUC, within a time limit."""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playlens.errors import TrainingError
from playlens.learning.classifier import ENCODED_INPUTS_COLUMN, Classifier, ModelInputs
from playlens.learning.learners import FIT_SEED, get_learners
from playlens.learning.models import Model
from playlens.operators.metrics import auc_by_score
from playlens.operators.sampling import ClassCounts, HashSampler, Sample
from playlens.session import cached
from playlens.sources.schemas import LABEL, require_columns

logger = logging.getLogger(__name__)

# Boosting is opt-in because it needs a pass over the data for every level of every tree.
CANDIDATES = ("logistic", "decision_tree", "random_forest")
MAX_FITTED_ROWS = 15_000
TIME_LIMIT_SECONDS = 300.0
VALIDATION_SAMPLE_DIVISOR = 5

_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class SelectionResult:
    """The selected classifier, the sample used for fitting, and each candidate's validation AUC."""

    classifier: Classifier
    fitted: Sample
    validation_auc: dict[str, float | None]
    chosen: str
    cancelled: tuple[str, ...] = ()


def select_classifier(
    training_df: DataFrame,
    max_rows: int = MAX_FITTED_ROWS,
    time_limit: float = TIME_LIMIT_SECONDS,
    candidates: Sequence[str] = CANDIDATES,
) -> SelectionResult:
    """Fit all ``candidates`` in parallel on a stratified sample and select the best on a 20% holdout of that sample.

    Fits still running after ``time_limit`` seconds are cancelled, logged and reported in ``cancelled``.
    """
    deadline = time.monotonic() + time_limit
    learners = get_learners(candidates)
    sampler = build_fit_sampler(training_df)
    inputs = ModelInputs.of(training_df)
    sample = sampler.stratified(max_rows)
    # Ensure that a class with at least two rows appears in both the training and validation splits.
    validation_sizes = (
        max(n // VALIDATION_SAMPLE_DIVISOR, min(n // 2, 1))
        for n in (sample.after.positive, sample.after.negative)
    )
    is_validation = sampler.by_class(ClassCounts(*validation_sizes)).is_drawn

    with fixed_layout(
        inputs.encode(training_df.filter(sample.is_drawn)), sample.after.total
    ) as sample_df:
        train_split_df = sample_df.filter(~is_validation)
        fit_fns = {
            name: partial(learner, train_split_df, len(inputs.names))
            for name, learner in learners.items()
        }
        models = _fit_with_deadline(sample_df.sparkSession, fit_fns, deadline)
        if not models:
            raise TrainingError(
                f"No candidate model was ready within {time_limit:g} seconds."
            )
        score_exprs = {
            name: model.formula(ENCODED_INPUTS_COLUMN) for name, model in models.items()
        }
        auc = auc_by_score(sample_df.filter(is_validation), score_exprs)
    best_name = max(auc, key=lambda name: auc[name] or 0)
    logger.info("Validation AUC by candidate: %s. Keeping %s.", auc, best_name)
    if cancelled := tuple(name for name in learners if name not in models):
        logger.warning(
            "Cancelled at the time limit of %g seconds: %s",
            time_limit,
            ", ".join(cancelled),
        )
    return SelectionResult(
        Classifier(inputs, models[best_name]), sample, auc, best_name, cancelled
    )


def build_fit_sampler(training_df: DataFrame) -> HashSampler:
    """Validate the training table and return the sampler that selects rows for fitting."""
    require_columns(training_df.columns, ["review_id", LABEL], "the training table")
    sampler = HashSampler(training_df, FIT_SEED, "fit")
    require_both_classes(sampler.counts)
    return sampler


def require_both_classes(counts: ClassCounts) -> None:
    """Raise ``TrainingError`` if either class has no rows."""
    if counts.smaller == 0:
        raise TrainingError(
            f"Both classes are needed: {counts.positive} rows are true and {counts.negative} false."
        )


@contextmanager
def fixed_layout(rows: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ID, because MLlib's tree sampling depends on partition and row order."""
    n_partitions = max(1, math.ceil(n_rows / _ROWS_PER_PARTITION))
    with cached(
        rows.repartition(n_partitions, "review_id").sortWithinPartitions("review_id")
    ) as cached_df:
        cached_df.count()
        yield cached_df


def _fit_with_deadline(
    spark: SparkSession, fit_fns: Mapping[str, Callable[[], Model]], deadline: float
) -> dict[str, Model]:
    """Run the fits concurrently and return the models that finish before the deadline."""
    job_tag = f"playlens-fit-{uuid.uuid4().hex}"

    def run_with_job_tag(fit_fn: Callable[[], Model]) -> Model:
        spark.sparkContext.addJobTag(job_tag)
        return fit_fn()

    with ThreadPoolExecutor(len(fit_fns)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(run_with_job_tag), fit_fn
            )
            for name, fit_fn in fit_fns.items()
        }
        done, pending = wait(
            futures.values(), timeout=max(0.0, deadline - time.monotonic())
        )
        while pending:
            # Cancel repeatedly: a fit runs several Spark jobs, and a cancellation between two of them has no effect.
            spark.sparkContext.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.01).not_done
    return {name: future.result() for name, future in futures.items() if future in done}
