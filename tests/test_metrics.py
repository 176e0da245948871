"""Tests for classification metrics against hand-computed values and the pairwise definition of AUC."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from playlens.operators.metrics import (
    EXTENDED_METRICS,
    unpivot_metrics,
    summarize_scores,
    threshold_sweep,
)
from playlens.session import settings
from playlens.sources.schemas import LABEL
from tests.helpers import pairwise_auc, values


@pytest.fixture
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(900) < 1 / 3, 0.0, rng.normal(size=900).round(2))
    group_ids = rng.choice(3, 900, p=[0.8, 0.19, 0.01])
    return pd.DataFrame(
        {"part": group_ids, "score": scores, LABEL: scores > rng.normal(size=900)}
    )


def compute_metrics(spark, rows):
    df = spark.createDataFrame(rows, f"{LABEL} boolean, score double")
    return dict(
        unpivot_metrics(
            summarize_scores(df, F.col("score")), EXTENDED_METRICS
        ).collect()
    )


def test_metrics_match_hand_computed_values(spark):
    actual = compute_metrics(
        spark, [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (None, 0.7)]
    )
    expected = {
        "accuracy": 0.75,
        "precision": 1,
        "recall": 0.5,
        "f1-score": 2 / 3,
        "auc": 0.875,
    }
    assert actual == pytest.approx(
        {**expected, "balanced_accuracy": 0.75, "mcc": 2 / 12**0.5}
    )


def test_single_class_auc_is_null_and_zero_division_returns_zero(spark):
    actual = compute_metrics(spark, [(False, 0.5), (False, 0.1)])
    assert (
        actual["auc"],
        actual["precision"],
        actual["recall"],
        actual["mcc"],
        actual["accuracy"],
    ) == (None, 0, 0, 0, 1)


def test_auc_per_group_across_range_partitions(spark, scored, several_ranges):
    actual = values(
        summarize_scores(spark.createDataFrame(scored), F.col("score"), ["part"]), "auc"
    )
    assert actual == pytest.approx(
        [pairwise_auc(group[LABEL], group.score) for _, group in scored.groupby("part")]
    )


def test_auc_matches_mllib(spark, scored):
    df = spark.createDataFrame(scored).withColumn("label", F.col(LABEL).cast("double"))
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(df)
    assert summarize_scores(df, F.col("score")).first().auc == pytest.approx(expected)


def test_threshold_sweep_across_range_partitions(spark, scored, several_ranges):
    sweep = threshold_sweep(spark.createDataFrame(scored), F.col("score"))
    expected = [
        (
            point_no,
            threshold,
            sum(scored[LABEL][scored.score >= threshold]),
            sum(~scored[LABEL][scored.score >= threshold]),
        )
        for point_no, threshold in enumerate(sorted(set(scored.score), reverse=True), 1)
    ]
    assert (
        values(sweep, "point_no", "threshold", "true_positives", "false_positives")
        == expected
    )
