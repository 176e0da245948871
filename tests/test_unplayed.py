"""Tests for the features sampled for unplayed games, including edge-case profile values."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from playlens.learning.classifier import Classifier, ModelInputs
from playlens.learning.models import Logistic
from playlens.ranking import search, unplayed
from playlens.ranking.blocks import GameBlock, MatchBatch
from playlens.ranking.presets import BASIC, ENHANCED, GAME_INPUTS
from playlens.ranking.unplayed import PlayerProfiles, encode_model_inputs


def games_with_hours(*hours):
    zeros = np.zeros(len(hours))
    return GameBlock(
        np.arange(len(hours)),
        zeros[:, None],
        zeros,
        zeros,
        {"game_avg_hours": np.array(hours, float)},
    )


def get_request_features(profile, games, preset=BASIC, request_id=1):
    """Return the features for a single request, with one value per game."""
    columns = {name: np.array([value], float) for name, value in profile.items()}
    features = PlayerProfiles(np.array([request_id]), columns, preset).features(games)
    return {
        name: np.broadcast_to(values, (1, len(games)))[0]
        for name, values in features.items()
    }


def test_handles_profile_with_zero_playtime():
    games = games_with_hours(8, 0, math.nan)
    basic, enhanced = (
        get_request_features({"user_avg_hours": 0.0}, games, preset)
        for preset in (BASIC, ENHANCED)
    )
    assert np.isnan(basic["hours"]).all()
    np.testing.assert_equal(enhanced["typical_hours"], [0, math.nan, math.nan])
    np.testing.assert_equal(enhanced["hours"], [0.1, math.nan, math.nan])

    encoded = encode_model_inputs(
        ModelInputs(("hours", "price_vs_user_avg"), ("very_short", "nan")), enhanced
    )
    np.testing.assert_allclose(
        np.broadcast_arrays(*encoded), [[0.1, 0, 0], [0, 0, 0], [1, 0, 0], [0, 1, 1]]
    )


def test_handles_negative_and_missing_vote_rates():
    features = get_request_features(
        {"user_helpful_rate": -1.0, "user_funny_rate": None}, games_with_hours(1)
    )
    assert features["helpful"] == 0 and np.isnan(features["funny"])


@pytest.mark.parametrize("mean", [0.01, 1, 800, 3e9])
def test_sampled_votes_match_poisson_mean_and_variance(mean):
    n_games = 100_000
    votes = get_request_features(
        {"user_helpful_rate": mean / 10}, games_with_hours(*[1] * n_games)
    )["helpful"]
    assert abs(votes.mean() - mean) < 5 * math.sqrt(mean / n_games)
    assert abs(votes.var() - mean) < 5 * math.sqrt((mean + 2 * mean**2) / n_games)


def test_sampling_is_deterministic_per_request_and_game():
    games = games_with_hours(*range(1, 50))
    subset = np.array([40, 3])
    single = get_request_features({"user_helpful_rate": 3}, games)
    batched = PlayerProfiles(
        np.array([2, 1]), {"user_helpful_rate": np.array([900.0, 3])}, BASIC
    ).features(games[subset])
    for name in ("z", "hours", "helpful", "funny"):
        np.testing.assert_equal(batched[name][1], single[name][subset])
    assert not np.isin(batched["z"][0], single["z"]).any()


def test_quality_match_uses_candidate_rating_when_enabled():
    games = games_with_hours(1, 1)
    games.own["positive_ratio"] = np.array([10.0, 95.0])
    profile = {
        "positive_ratio": 78,
        "user_rec_rate": 0.9,
        "user_game_quality_match": 12,
    }
    for preset, expected in (
        (ENHANCED, [12, 12]),
        (replace(ENHANCED, candidate_features=GAME_INPUTS), [80, 5]),
    ):
        np.testing.assert_allclose(
            get_request_features(profile, games, preset)["user_game_quality_match"],
            expected,
        )


def test_poisson_tables_are_batched_and_preserve_per_request_samples(monkeypatch):
    rates = np.tile([*np.linspace(0.81, 1.59, 40), 0, math.nan, 3e8], 2)
    games = games_with_hours(*[1] * 300)
    expected = [
        get_request_features({"user_helpful_rate": rate}, games, request_id=i)[
            "helpful"
        ]
        for i, rate in enumerate(rates)
    ]
    batch_sizes = []
    build_tables = unplayed._poisson_tables
    monkeypatch.setattr(
        unplayed,
        "_poisson_tables",
        lambda means: batch_sizes.append(len(means)) or build_tables(means),
    )

    batched = PlayerProfiles(
        np.arange(len(rates)), {"user_helpful_rate": rates}, BASIC
    ).features(games)
    np.testing.assert_equal(batched["helpful"], expected)
    assert sorted(batch_sizes) == [1, 1, 1, 1, 40]


def test_last_pending_request_scores_remaining_games_in_one_round(monkeypatch):
    shapes = []
    original_features = PlayerProfiles.features
    monkeypatch.setattr(
        PlayerProfiles,
        "features",
        lambda *args: shapes.append(args[1].app_id.shape) or original_features(*args),
    )
    game_lists = [[0]] * 10
    profiles = [{"user_rec_rate": 0.0}] + [{"user_rec_rate": 1.0}] * 9
    requests = pa.record_batch(
        {
            "request_id": range(10),
            "listed": game_lists,
            "liked": game_lists,
            "profile": profiles,
        }
    )
    games = replace(games_with_hours(*[1] * 1000), quality=np.linspace(0, 1, 1000))
    classifier = Classifier(
        ModelInputs(("user_rec_rate",), ()), Logistic([100.0], -50.0)
    )

    (ranked,) = search.best_with_model(
        MatchBatch(requests, games, BASIC), 3, classifier
    )
    assert ranked["app_id"].to_pylist() == [999, 998, 997] * 10
    assert shapes == [(10, 128), (1, 872), (10, 3)]


def test_poisson_tables_are_built_once_regardless_of_game_count(monkeypatch):
    calls, original_poisson = [], unplayed._poisson
    monkeypatch.setattr(
        unplayed,
        "_poisson",
        lambda means: calls.append(means) or original_poisson(means),
    )
    profile = {"user_helpful_rate": 3.0}
    games = games_with_hours(*[1] * 1000)
    request = pa.record_batch(
        {"request_id": [1], "listed": [[0]], "liked": [[0]], "profile": [profile]}
    )
    classifier = Classifier(ModelInputs(("helpful",), ()), Logistic([0.01], 0.0))

    (ranked,) = search.best_with_model(MatchBatch(request, games, BASIC), 3, classifier)
    assert len(calls) == 2
    votes = get_request_features(profile, games)["helpful"]
    assert (
        ranked["app_id"].to_pylist()
        == sorted(range(1, 1000), key=lambda app_id: -votes[app_id])[:3]
    )
