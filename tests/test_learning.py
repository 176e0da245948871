"""Tests for classifier training, selection, persistence and feature importance on synthetic data with a known signal."""

import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array

from playlens.errors import ParameterError, SchemaError, StorageError, TrainingError
from playlens.learning.classifier import ENCODED_INPUTS_COLUMN, Classifier, ModelInputs
from playlens.learning.evaluation import compute_permutation_importance
from playlens.learning.learners import LEARNERS
from playlens.learning.models import Logistic
from playlens.learning.odds import RIDGE_PENALTY, fit_ridge_logistic
from playlens.learning.selection import select_classifier
from playlens.learning.stacking import fit_stacked_ensemble
from playlens.plans.sql import REVIEWS_WITH_CATALOG
from playlens.plans.training import fit_logistic_baseline
from playlens.sources.schemas import LABEL
from playlens.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    run_sql,
    make_input_table,
    values,
)


def make_synthetic_data(spark, seed):
    """Generate rows whose label depends strongly on hours and weakly on the Windows flag.

    The other features are noise with missing values, a constant, and an indicator derived from hours.
    """
    rng, n_rows = np.random.default_rng(seed), 900
    hours = rng.lognormal(2, 1, n_rows)
    win = rng.random(n_rows) < 0.5
    columns = {
        "review_id": range(n_rows),
        "hours": hours,
        "helpful": np.where(rng.random(n_rows) < 0.1, math.nan, rng.poisson(2, n_rows)),
        "discount": 5.0,
        "win": win,
        LABEL: 3 * (np.log(hours) - 2) + win - 0.5 > rng.logistic(size=n_rows),
        "playtime_short": ((hours > 1) & (hours <= 5)).astype(int),
    }
    return materialize(spark.createDataFrame(pd.DataFrame(columns)).coalesce(1))


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_data(spark, 1)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_data(spark, 2)


@pytest.fixture(scope="module")
def selection(training):
    return select_classifier(training, max_rows=600)


def compute_auc(scored_df):
    return pairwise_auc(*zip(*values(scored_df, LABEL, "probability")))


@pytest.mark.parametrize("name", LEARNERS)
def test_extracted_model_matches_mllib_predictions(training, unseen, monkeypatch, name):
    fit_calls, original_fit = [], Estimator.fit

    def recording_fit(estimator, vectors_df):
        fit_calls.append((original_fit(estimator, vectors_df), vectors_df))
        return fit_calls[0][0]

    monkeypatch.setattr(Estimator, "fit", recording_fit)
    inputs = ModelInputs.of(training)
    classifier = Classifier(
        inputs, LEARNERS[name](inputs.encode(training), len(inputs.names))
    )

    predictions = fit_calls[0][0].transform(fit_calls[0][1])
    probability_col = (
        vector_to_array("probability")[1]
        if "probability" in predictions.columns
        else "prediction"
    )
    expected = [row[0] for row in predictions.select(probability_col).collect()]
    feature_arrays = np.array(values(inputs.encode(training), ENCODED_INPUTS_COLUMN)).T
    np.testing.assert_allclose(
        values(classifier.score(training), "probability"), expected, atol=1e-5
    )
    np.testing.assert_allclose(
        classifier.model.evaluate(list(feature_arrays)), expected, atol=1e-5
    )
    assert compute_auc(classifier.score(unseen)) > 0.85


def test_selects_candidate_with_highest_validation_auc(selection, training, unseen):
    assert len(selection.validation_auc) == 3
    assert selection.validation_auc[selection.chosen] == max(
        selection.validation_auc.values()
    )
    assert selection.classifier.inputs == ModelInputs(
        ("hours", "helpful", "discount", "win"), ("short",)
    )
    assert training.where(selection.fitted.is_drawn).count() == 600
    assert compute_auc(selection.classifier.score(unseen)) > 0.88


def test_selection_is_independent_of_partitioning(selection, training):
    repartitioned = select_classifier(training.repartition(5), max_rows=600)
    assert (repartitioned.classifier, repartitioned.validation_auc) == (
        selection.classifier,
        selection.validation_auc,
    )


def test_slow_candidate_is_cancelled_at_time_limit(training, monkeypatch):
    def slow_learner(df, n_inputs):
        df.sparkSession.range(10**15).selectExpr("max(hash(id))").first()

    monkeypatch.setitem(
        LEARNERS, "quick", lambda df, n_inputs: Logistic([0.0] * n_inputs, 0.0)
    )
    monkeypatch.setitem(LEARNERS, "endless", slow_learner)
    start_time = time.monotonic()
    assert select_classifier(
        training, time_limit=5, candidates=["endless", "quick"]
    ).validation_auc == {"quick": 0.5}
    assert time.monotonic() - start_time < 30
    with pytest.raises(TrainingError, match="within 0 seconds"):
        select_classifier(training, time_limit=0, candidates=["endless"])


def test_rejects_invalid_training_data_and_unknown_candidates(training):
    with pytest.raises(SchemaError, match=LABEL):
        select_classifier(training.drop(LABEL))
    with pytest.raises(SchemaError, match="no model input"):
        select_classifier(training.select("review_id", LABEL))
    with pytest.raises(TrainingError, match="Both classes"):
        select_classifier(training.where(LABEL))
    with pytest.raises(ParameterError, match="random_forest"):
        select_classifier(training, candidates=["crystal_ball"])


def test_classifier_save_load_round_trip(spark, selection, unseen, tmp_path):
    with pytest.raises(StorageError, match="no readable model"):
        Classifier.load(spark, str(tmp_path))
    selection.classifier.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert_same_rows(
        loaded.score(unseen), selection.classifier.score(unseen), tolerance=0
    )
    with pytest.raises(SchemaError, match="helpful"):
        loaded.score(unseen.drop("helpful"))


def test_stacking_uses_out_of_fold_predictions(spark, training, unseen, tmp_path):
    stacking = fit_stacked_ensemble(training, max_rows=700)
    ensemble = stacking.classifier.model
    inputs = stacking.classifier.inputs
    scored_pdf = (
        inputs.encode(training, ["review_id"])
        .join(stacking.scores, "review_id")
        .toPandas()
    )
    assert sorted(scored_pdf.fold.value_counts(dropna=False)) == [200, 233, 233, 234]

    feature_arrays = list(np.stack(scored_pdf[ENCODED_INPUTS_COLUMN]).T)
    is_training_row = scored_pdf.fold.notna()
    fold_scores = [
        np.array([model.evaluate(feature_arrays) for model in bag])
        for bag in ensemble.bags
    ]
    fold_ids = scored_pdf.fold.fillna(0).astype(int)
    base_scores = [
        np.where(is_training_row, bag[fold_ids, scored_pdf.index], bag.mean(axis=0))
        for bag in fold_scores
    ]
    np.testing.assert_allclose(
        scored_pdf.base_probability, np.mean(base_scores, axis=0)
    )
    np.testing.assert_allclose(
        scored_pdf.probability, ensemble.second_level.evaluate(base_scores)
    )

    stacking.classifier.save(spark, str(tmp_path))
    assert Classifier.load(spark, str(tmp_path)) == stacking.classifier
    assert (
        min(
            *stacking.out_of_fold_auc.values(),
            compute_auc(stacking.classifier.score(unseen)),
        )
        > 0.85
    )


def test_signal_feature_has_highest_permutation_importance(selection, unseen):
    importance = compute_permutation_importance(selection.classifier, unseen)
    by_feature = dict(values(importance, "feature", "importance"))
    assert next(iter(by_feature)) == "hours" and by_feature["hours"] > 0.2
    assert by_feature["discount"] == 0
    assert_same_rows(
        compute_permutation_importance(selection.classifier, unseen.repartition(3)),
        importance,
        tolerance=0,
    )


def test_logistic_baseline_converges_to_zero_gradient(spark, odd_tables):
    odds = dict(fit_logistic_baseline(spark, odd_tables).collect())
    intercept = math.log(odds.pop("intercept"))
    weights = np.log(list(odds.values()))
    labeled_pdf = run_sql(
        f"FROM ({REVIEWS_WITH_CATALOG}) WHERE {LABEL} IS NOT NULL", odd_tables
    ).to_pandas()
    features = np.nan_to_num(labeled_pdf[list(odds)].astype(float).to_numpy())
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)

    residuals = 1 / (1 + np.exp(-intercept - standardized @ weights)) - labeled_pdf[
        LABEL
    ].to_numpy(float)
    gradient = [
        residuals.mean(),
        *(residuals @ standardized / len(labeled_pdf) + 2 * RIDGE_PENALTY * weights),
    ]

    assert len(weights) == 10
    np.testing.assert_allclose(gradient, 0, atol=1e-11)


def test_logistic_baseline_handles_constant_features_and_single_class(spark):
    reviews = make_input_table(spark, "reviews", is_recommended=[True, True, False])
    games = make_input_table(spark, "games", title=["One"])
    weights = fit_ridge_logistic(reviews, games).weights
    assert weights.pop("intercept") == pytest.approx(math.log(2)) and not any(
        weights.values()
    )
    assert fit_ridge_logistic(reviews.where(LABEL), games).weights == {}
