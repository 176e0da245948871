"""Search functions that a ranking task can run on a ``MatchBatch``.

Ranking never materializes a row per request-candidate pair. Each request also prunes candidates whose score upper
bound cannot beat its current top N, so the savings grow with the size of the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playlens.learning.classifier import Classifier
from playlens.ranking.blocks import GameBlock, MatchBatch
from playlens.ranking.presets import NEUTRAL_ML_SCORE
from playlens.ranking.unplayed import (
    SIMULATED_COLUMNS,
    PlayerProfiles,
    encode_model_inputs,
)
from playlens.sources.schemas import PLATFORMS

# Scores are quantized to 1e-9 so that floating-point summation order cannot break a tie. Ties go to the lower app_id.
SCORE_SCALE = 10**9
# Output schemas of the search functions.
RANKED_SCHEMA = """request_id bigint, rank int, app_id bigint, recommendation_score double,
            ml_score double, content_score double, quality_score double, novelty double"""
AHEAD_COUNTS_SCHEMA = (
    "request_id bigint, app_id bigint, n_candidates bigint, n_ahead bigint"
)
TOP_POPULARITY_SCHEMA = "request_id bigint, top_popularity double"

_INITIAL_CELLS = 2
# Model scoring batch size (requests x games), chosen to fit in the CPU cache.
_REQUESTS_PER_ROUND, _GAMES_PER_ROUND = 256, 128


def best_without_model(
    match: MatchBatch, top_n: int, reach: float
) -> Iterator[pa.RecordBatch]:
    """Yield each request's ``top_n`` candidates. A ``reach`` below 1 shrinks the cell bounds for approximate search."""
    cells = match.games.cells
    n_games = len(match.games)
    upper_bounds = match.ceilings(reach)
    priorities = match.ceilings(0.0)
    is_initial = (
        priorities
        >= np.sort(priorities, axis=1)[:, -min(_INITIAL_CELLS, len(cells)), None]
    )
    top_keys = np.full((len(match), min(top_n, n_games)), -1)
    # Search the most promising cells first to raise the pruning threshold for the rest.
    for pass_mask in (is_initial, ~is_initial):
        for cell_index, cell in enumerate(cells):
            threshold = top_keys[:, 0] // n_games / SCORE_SCALE
            rows = match.reaching(
                threshold,
                cell,
                pass_mask[:, cell_index] & (upper_bounds[:, cell_index] >= threshold),
            )
            if len(rows):
                keys = _encode_sort_keys(
                    match.scores(rows, cell.members), cell.members, n_games
                )
                top_keys[rows] = _top_k(
                    np.hstack([keys, top_keys[rows]]), top_keys.shape[1]
                )
    yield _build_ranked_batch(match, np.sort(top_keys)[:, ::-1], NEUTRAL_ML_SCORE)


def best_with_model(
    match: MatchBatch, top_n: int, classifier: Classifier
) -> Iterator[pa.RecordBatch]:
    """Yield each request's ``top_n`` candidates, including the model score in the ranking.

    Games are scored in descending order of their model-free score. A request stops early once even a perfect model
    score could not put its next game in the top N. As requests finish, each round scores more games for those left.
    """
    n_games = len(match.games)
    model_weight = match.preset.blend.model
    model = classifier.model
    for batch in MatchBatch.in_slices(
        match.requests, match.games, match.preset, _REQUESTS_PER_ROUND
    ):
        rows = np.arange(len(batch))
        top_keys = np.full((len(batch), min(top_n, n_games)), -1)
        neutral_scores = batch.scores(rows, slice(None))
        profiles = _build_player_profiles(batch)
        games = batch.games.without_content
        pending = np.argsort(-neutral_scores)
        while pending.size:
            threshold = (
                top_keys[rows, 0] // n_games - 1
            ) / SCORE_SCALE - model_weight * (1 - NEUTRAL_ML_SCORE)
            if not len(
                rows := rows[neutral_scores[rows, pending[rows, 0]] >= threshold]
            ):
                break
            games_per_request = _GAMES_PER_ROUND * len(batch) // len(rows)
            game_indices = pending[rows, :games_per_request]
            pending = pending[:, games_per_request:]
            probability = model.evaluate(
                encode_model_inputs(
                    classifier.inputs, profiles.features(games[game_indices], rows)
                )
            )
            scores = neutral_scores.take(
                rows[:, None] * n_games + game_indices
            ) + model_weight * (probability - NEUTRAL_ML_SCORE)
            top_keys[rows] = _top_k(
                np.hstack(
                    [_encode_sort_keys(scores, game_indices, n_games), top_keys[rows]]
                ),
                top_keys.shape[1],
            )
        top_keys = np.sort(top_keys)[:, ::-1]
        inputs = encode_model_inputs(
            classifier.inputs,
            profiles.features(games[_decode_game_index(top_keys, n_games)]),
        )
        extra_columns = (
            {"base_probability": sum(model.bag_means(inputs)) / len(model.bags)}
            if model.kind == "stack"
            else {}
        )
        yield _build_ranked_batch(
            batch, top_keys, model.evaluate(inputs), **extra_columns
        )


def count_ahead(match: MatchBatch) -> Iterator[pa.RecordBatch]:
    """Count each request's candidates in this block, and how many of them outrank its ``target`` game."""
    target = GameBlock.of(pa.Table.from_struct_array(match.requests["target"]))
    target_scores = match.score_parts(np.arange(len(match)), target, NEUTRAL_ML_SCORE)[
        "recommendation_score"
    ]
    n_ahead = np.zeros(len(match), np.int64)
    for cell, upper_bound in zip(match.games.cells, match.ceilings().T):
        rows = match.reaching(target_scores, cell, upper_bound >= target_scores)
        candidate_ids = match.games.app_id[cell.members]
        target_ids = target.app_id[rows, None]
        is_ahead = _quantize_scores(match.scores(rows, cell.members)) + (
            candidate_ids < target_ids
        ) > _quantize_scores(target_scores[rows, None])
        n_ahead[rows] += np.count_nonzero(
            is_ahead & (candidate_ids != target_ids), axis=1
        )
    counts = {
        "n_candidates": len(match.games) - match.is_listed.sum(axis=0),
        "n_ahead": n_ahead,
    }
    yield pa.record_batch(
        {"request_id": match.request_id, "app_id": target.app_id, **counts}
    )


def top_popularity(match: MatchBatch) -> Iterator[pa.RecordBatch]:
    """Yield the maximum popularity among each request's candidates in this block."""
    yield pa.record_batch(
        {"request_id": match.request_id, "top_popularity": match.top_popularity()}
    )


def candidate_inputs(match: MatchBatch) -> Iterator[pa.RecordBatch]:
    """Yield the platform flags and simulated features of every request-candidate pair. Missing values are NaN."""
    batch_size = max(1, _REQUESTS_PER_ROUND * _GAMES_PER_ROUND // len(match.games))
    for batch in MatchBatch.in_slices(
        match.requests, match.games, match.preset, batch_size
    ):
        ids, is_candidate = {
            "request_id": batch.request_id[:, None],
            "app_id": batch.games.app_id,
        }, ~batch.is_listed.T
        values = ids | _build_player_profiles(batch).features(batch.games)
        output_columns = (
            name for name in (*ids, *PLATFORMS, *SIMULATED_COLUMNS) if name in values
        )
        yield pa.record_batch(
            {
                name: np.broadcast_to(values[name], is_candidate.shape)[is_candidate]
                for name in output_columns
            }
        )


def _build_player_profiles(match: MatchBatch) -> PlayerProfiles:
    return PlayerProfiles(match.request_id, match.profiles, match.preset)


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_SCALE + 0.5)


def _encode_sort_keys(
    scores: np.ndarray, game_indices: np.ndarray, n_games: int
) -> np.ndarray:
    """Pack each score and game index into an integer key that sorts by score, then by descending ``app_id``.

    Negative keys mark non-candidates.
    """
    return _quantize_scores(scores).astype(np.int64) * n_games + (
        n_games - 1 - game_indices
    )


def _decode_game_index(keys: np.ndarray, n_games: int) -> np.ndarray:
    return n_games - 1 - keys % n_games


def _top_k(values: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` largest values along the last axis, with the smallest first and the rest unordered."""
    return np.partition(values, -count)[..., -count:]


def _build_ranked_batch(
    match: MatchBatch,
    top_keys: np.ndarray,
    ml_score: np.ndarray | float,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build the output batch from each request's sort keys, which must be in descending order."""
    rows, ranks = np.nonzero(top_keys >= 0)
    games = match.games[_decode_game_index(top_keys[rows, ranks], len(match.games))]
    ids = {
        "request_id": match.request_id[rows],
        "rank": (ranks + 1).astype(np.int32),
        "app_id": games.app_id,
    }
    ml_score, *extra_values = (
        np.broadcast_to(values, top_keys.shape)[rows, ranks]
        for values in (ml_score, *extra_columns.values())
    )
    return pa.record_batch(
        ids
        | match.score_parts(rows, games, ml_score)
        | dict(zip(extra_columns, extra_values))
    )
