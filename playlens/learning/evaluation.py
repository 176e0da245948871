"""Classifier evaluation: metrics on a sample, and feature importance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.chance import sampling_hash
from playlens.functions.numeric import formulas_to_columns
from playlens.learning.classifier import (
    DECISION_THRESHOLD,
    ENCODED_INPUTS_COLUMN,
    Classifier,
)
from playlens.operators.metrics import (
    CONFUSION_METRICS,
    STANDARD_METRICS,
    unpivot_metrics,
    summarize_scores,
)
from playlens.operators.sampling import HashSampler, Sample, filter_labeled
from playlens.session import get_task_count
from playlens.sources.schemas import LABEL, require_columns
from playlens.sources.tables import create_small_table

# The size and seed of the evaluation sample, and the number of features in the importance report.
MAX_EVALUATION_ROWS = 2_000
EVALUATION_SAMPLE_DIVISOR = 3
EVALUATION_SEED = 123
TOP_FEATURES = 10

_ROWS_PER_PERMUTATION = 10_000
_UNPERMUTED_INDEX = -1


def sample_evaluation_rows(
    df: DataFrame, max_rows: int | None = MAX_EVALUATION_ROWS
) -> Sample:
    """Sample a third of the labeled rows, capped at ``max_rows``."""
    require_columns(df.columns, ["review_id", LABEL], "the rows to evaluate on")
    sampler = HashSampler(df, EVALUATION_SEED, "evaluation")
    target_size = sampler.counts.total // EVALUATION_SAMPLE_DIVISOR
    return sampler.uniform(
        target_size if max_rows is None else min(target_size, max_rows)
    )


def evaluate(
    scored_df: DataFrame, metrics: Sequence[str] = STANDARD_METRICS
) -> DataFrame:
    """Compute ``(metric, value)`` rows from the output of ``Classifier.score``."""
    return unpivot_metrics(
        summarize_scores(scored_df, F.col("probability"), threshold=DECISION_THRESHOLD),
        metrics,
    )


def compute_segment_metrics(scored_df: DataFrame, segment_column: str) -> DataFrame:
    """Compute counts, accuracy and AUC for each value of a string column, plus an overall ``all`` segment."""
    exploded_df = scored_df.selectExpr(
        LABEL,
        "probability",
        f"explode(array({segment_column}, 'all')) AS {segment_column}",
    )
    return summarize_scores(
        exploded_df, F.col("probability"), [segment_column], DECISION_THRESHOLD
    ).selectExpr(
        segment_column,
        "n_positive + n_negative AS n_reviews",
        "n_positive",
        "tp + fp AS n_predicted",
        "tp AS true_positives",
        f"{CONFUSION_METRICS['accuracy']} AS accuracy",
        "auc",
    )


def compute_calibration_curve(scored_df: DataFrame, n_bins: int) -> DataFrame:
    """Compute the mean probability and positive rate of the labeled rows in ``n_bins`` equal-width probability bins."""
    probability_bin = F.expr(
        f"int(least(floor(probability * {n_bins}) + 1, {n_bins})) AS band"
    )
    aggregations = {
        "n_reviews": "count(*)",
        "mean_probability": "avg(probability)",
        "positive_share": f"avg(int({LABEL}))",
    }
    return (
        filter_labeled(scored_df)
        .groupBy(probability_bin)
        .agg(*formulas_to_columns(aggregations))
    )


def compute_permutation_importance(
    classifier: Classifier, df: DataFrame, top_n: int = TOP_FEATURES, n_repeats: int = 3
) -> DataFrame:
    """Return the ``top_n`` inputs, ranked by the drop in AUC when each is permuted across rows (Breiman 2001).

    Each row is scored once unchanged, and once per input with that input taken from another row, so a single pass
    covers all inputs and repeats. AUC is undefined unless both classes are present; every importance is then 0.
    """
    inputs = classifier.inputs
    permuted_sql = f"transform({ENCODED_INPUTS_COLUMN}, (own, place) -> IF(place = input_no, donated[place], own)) AS mixed"
    trials_df = (
        _with_permuted_inputs(inputs.encode(filter_labeled(df)), n_repeats)
        .repartition(get_task_count(df.sparkSession), "review_id")
        .selectExpr(
            "*",
            f"explode(sequence({_UNPERMUTED_INDEX}, {len(inputs.names) - 1})) AS input_no",
        )
        .selectExpr("repeat_no", "input_no", LABEL, permuted_sql)
    )
    trial_metrics = summarize_scores(
        trials_df, F.expr(classifier.model.formula("mixed")), ["repeat_no", "input_no"]
    )
    auc = {
        (trial.repeat_no, trial.input_no): trial.auc
        for trial in trial_metrics.dropna().collect()
    }

    def compute_mean_auc_drop(input_index: int) -> float:
        return (
            sum(
                auc[n, _UNPERMUTED_INDEX] - auc[n, input_index]
                for n in range(n_repeats)
            )
            / n_repeats
            if auc
            else 0.0
        )

    auc_deltas = sorted(
        (-compute_mean_auc_drop(input_index), name)
        for input_index, name in enumerate(inputs.names)
    )
    ranked = [
        (rank, name, -delta) for rank, (delta, name) in enumerate(auc_deltas[:top_n], 1)
    ]
    return create_small_table(
        df.sparkSession, ranked, "rank int, feature string, importance double"
    )


def _with_permuted_inputs(df: DataFrame, n_repeats: int) -> DataFrame:
    """Replicate each row once per ``repeat_no`` and add another row's inputs as the ``donated`` column.

    Rows are hashed into random groups of bounded size, and the inputs are cyclically shifted by one row in each group.
    """
    n_groups = max(1, math.ceil(df.count() / _ROWS_PER_PERMUTATION))
    sort_key = F.xxhash64(
        sampling_hash("review_id", EVALUATION_SEED, "donors"), "repeat_no"
    )
    window = Window.partitionBy("repeat_no", "ring_no").orderBy("place")
    last_inputs = F.last(ENCODED_INPUTS_COLUMN).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.selectExpr("*", f"explode(sequence(0, {n_repeats - 1})) AS repeat_no")
        .withColumns({"place": sort_key, "ring_no": F.pmod(sort_key, F.lit(n_groups))})
        .withColumn(
            "donated",
            F.coalesce(F.lag(ENCODED_INPUTS_COLUMN).over(window), last_inputs),
        )
    )
