"""Simulated model features for unplayed games: hours, votes and the ratios derived from them.

Values are sampled from distributions based on the request's profile. Each sample comes from a hash of the request and
game IDs, so results are deterministic across batches and runs. Missing values are represented as NaN.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np

from playlens.functions.numeric import EPSILON
from playlens.functions.playtime import NO_PLAYTIME, PLAYTIME_BUCKETS
from playlens.learning.classifier import ModelInputs
from playlens.learning.models import Values
from playlens.ranking.blocks import GameBlock
from playlens.ranking.presets import Preset

SIMULATED_COLUMNS = {
    "typical_hours": "double",
    "z": "double",
    "hours": "double",
    "helpful": "bigint",
    "funny": "bigint",
    "hours_vs_user_avg": "double",
    "hours_vs_game_avg": "double",
    "price_vs_user_avg": "double",
}
# Defaults for user features missing from the feature table, and the factor that converts a vote rate to mean votes.
DEFAULT_USER_FEATURES = {
    "user_avg_hours": 10.0,
    "user_helpful_rate": 0.1,
    "user_funny_rate": 0.05,
}
VOTES_PER_RATE = 10

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_MAX_TABULATED_MEAN = 1e6
_GUIDE_TABLE_SIZE = 128


class PlayerProfiles:
    """User profiles for a batch of requests, used to generate model features. Each array has one row per request."""

    def __init__(
        self,
        request_ids: np.ndarray,
        profiles: Mapping[str, np.ndarray],
        preset: Preset,
    ):
        self._preset = preset
        defaults = {
            name: np.full(len(request_ids), value)
            for name, value in DEFAULT_USER_FEATURES.items()
        }
        self._profile = {
            name: values[:, None] for name, values in (defaults | profiles).items()
        }
        self._seed = _mix_bits(request_ids.view(np.uint64) + _GAMMA)[:, None]
        self._helpful = _poisson(VOTES_PER_RATE * self._profile["user_helpful_rate"])
        self._funny = _poisson(VOTES_PER_RATE * self._profile["user_funny_rate"])

    def features(
        self, games: GameBlock, rows: np.ndarray | None = None
    ) -> dict[str, Values]:
        """Return each game's ``SIMULATED_COLUMNS`` and ``candidate_features``, with other features from the profile.

        ``rows`` selects a subset of the requests by index.
        """
        rows = np.arange(len(self._seed)) if rows is None else rows
        profile = {name: values[rows] for name, values in self._profile.items()}
        base_features = profile | {
            name: games.own[name]
            for name in self._preset.candidate_features
            if name in games.own
        }
        u_radius, u_angle, u_helpful, u_funny = self._uniforms(games.app_id, rows)
        z = np.sqrt(-2 * np.log(u_radius)) * np.cos(
            2 * np.pi * u_angle, dtype=np.float32
        )
        typical_hours = self._typical_hours(games, profile["user_avg_hours"])
        hours = np.maximum(
            self._preset.playtime.floor,
            typical_hours * np.exp(self._preset.playtime.log_deviation * z),
        )

        def divide_by_mean(value: Values, mean_column: str) -> Values:
            divisor = base_features.get(mean_column, math.nan) + EPSILON
            return value / np.where(divisor == 0, math.nan, divisor)

        if (
            "positive_ratio" in self._preset.candidate_features
            and "user_game_quality_match" in base_features
        ):
            base_features["user_game_quality_match"] = abs(
                base_features["positive_ratio"] - 100 * base_features["user_rec_rate"]
            )
        return base_features | {
            "typical_hours": typical_hours,
            "z": z,
            "hours": hours,
            "helpful": self._helpful(rows, u_helpful),
            "funny": self._funny(rows, u_funny),
            "hours_vs_user_avg": divide_by_mean(hours, "user_avg_hours"),
            "hours_vs_game_avg": divide_by_mean(hours, "game_avg_hours"),
            "price_vs_user_avg": divide_by_mean(
                base_features.get("price_final", math.nan), "user_avg_price_paid"
            ),
        }

    def _typical_hours(self, games: GameBlock, user_avg_hours: np.ndarray) -> Values:
        ratio_bounds = self._preset.playtime.habit_range
        game_hours = games.own.get("game_avg_hours", user_avg_hours)
        if ratio_bounds is None:
            return np.where(user_avg_hours == 0, math.nan, game_hours)
        with np.errstate(divide="ignore", invalid="ignore"):
            return user_avg_hours * np.clip(game_hours / user_avg_hours, *ratio_bounds)

    def _uniforms(self, app_ids: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Return four uniforms in (0, 1) per request-game pair, from the 32-bit halves of two SplitMix64 hashes."""
        first_hash = _mix_bits(self._seed[rows] + app_ids.view(np.uint64) * _GAMMA)
        second_hash = _mix_bits(first_hash + _GAMMA)
        return [
            (bits.view(np.uint32)[:, half::2] + 0.5) * 2**-32
            for bits in (first_hash, second_hash)
            for half in (0, 1)
        ]


def encode_model_inputs(
    inputs: ModelInputs, features: Mapping[str, Values]
) -> list[Values]:
    """Encode NumPy arrays as ``ModelInputs.encode`` does rows: the features, then one-hot ``hours`` buckets."""
    hours = features["hours"]
    encoded = [_round_to_float32(features[name]) for name in inputs.features]
    for category in inputs.vocabulary:
        if category == NO_PLAYTIME:
            encoded.append(~(hours > 0))
        else:
            lower, upper = PLAYTIME_BUCKETS[category]
            encoded.append((hours > lower) & (hours <= upper))
    return encoded


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    if values.dtype == bool:
        return values
    rounded = values.astype(np.float32)
    rounded[np.isnan(rounded)] = 0
    return rounded.astype(np.float64)


def _mix_bits(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``state`` in place."""
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> 31
    return state


def _poisson(means: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build an inverse-CDF Poisson sampler with one mean per row. The sampler takes row indices and uniform values.

    A guide table (Chen and Asau 1974) stores the result for each subinterval of (0, 1) that maps to a single outcome.
    """
    means, table_indices = np.unique(
        np.maximum(means, 1e-300).ravel(), return_inverse=True
    )
    # Means of the same magnitude have tables of similar length, so compute them together.
    mean_groups = np.split(
        means, np.flatnonzero(np.diff(np.frexp(np.fmax(means, 1))[1])) + 1
    )
    cdfs, outcomes, lengths = map(
        np.concatenate, zip(*map(_poisson_tables, mean_groups))
    )
    # The CDFs are rounded to the resolution of the uniforms, so they can be offset and concatenated without interfering.
    cdfs += np.arange(len(means)).repeat(lengths)
    edges = cdfs.searchsorted(
        np.arange(len(means) * _GUIDE_TABLE_SIZE + 1) / _GUIDE_TABLE_SIZE + 0.5 / 2**32
    )
    guide_table = np.where(edges[:-1] == edges[1:], outcomes[edges[:-1]], -1)

    def sample(rows: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        positions = table_indices[rows, None] + uniforms
        samples = guide_table.take((positions * _GUIDE_TABLE_SIZE).astype(np.intp))
        unresolved = np.flatnonzero(samples < 0)
        samples.put(unresolved, outcomes[cdfs.searchsorted(positions.take(unresolved))])
        return samples

    return sample


def _poisson_tables(means: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tabulate Poisson CDFs over ten standard deviations around each mean.

    Returns the concatenated CDF values, the outcome for each value, and the length of each table.
    """
    mean = means[:, None]
    capped_mean = np.where(np.isnan(mean), 1.0, np.minimum(mean, _MAX_TABULATED_MEAN))
    half_width = 10 * np.sqrt(capped_mean) + 20
    lengths = (2 * half_width).astype(np.intp)
    offsets = np.arange(lengths.max())
    counts = np.floor(np.maximum(capped_mean - half_width, 0)) + offsets
    in_range = offsets < lengths
    log_mass = np.log(capped_mean / np.maximum(counts, 1)).cumsum(axis=1)
    cumulative = (
        np.exp(log_mass - log_mass.max(axis=1, keepdims=True)) * in_range
    ).cumsum(axis=1)
    # Above the maximum tabulated mean the distribution is approximately normal, so shift and scale the table to fit.
    outcomes = np.rint(mean + (counts - capped_mean) * np.sqrt(mean / capped_mean))
    return (
        np.rint(cumulative / cumulative[:, -1:] * 2**32)[in_range] / 2**32,
        outcomes[in_range],
        lengths.ravel(),
    )
