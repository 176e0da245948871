"""Array representations of the game block and request batch processed by a ranking task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.ranking.presets import NEUTRAL_ML_SCORE, Preset

# Sentinel score for games already in a request's list. Candidate scores are always non-negative.
NO_CANDIDATE_SCORE = -1.0

_ZERO_NORM = 1e-12
_BOUND_TOLERANCE = 1e-6
_K_MEANS_ITERATIONS = 4
_MAX_PAIRS_AT_ONCE = 2**24


@dataclass(frozen=True)
class Cell:
    """A cluster of games with similar unit vectors. All ``members`` are within ``half_angle`` of the ``axis``."""

    members: np.ndarray
    axis: np.ndarray
    half_angle: float


@dataclass(frozen=True)
class GameBlock:
    """A block of games with their content vectors (``vector``) and game-level model features (``own``)."""

    app_id: np.ndarray
    vector: np.ndarray
    quality: np.ndarray
    popularity: np.ndarray
    own: dict[str, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> GameBlock:
        """Build a block from an Arrow table with the ``Catalog.numbers`` schema."""
        features = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "vector"
        }
        app_id, quality, popularity = map(
            features.pop, ("app_id", "quality_score", "popularity")
        )
        return cls(app_id, _to_matrix(table["vector"]), quality, popularity, features)

    def __len__(self) -> int:
        return len(self.app_id)

    def __getitem__(self, indices: np.ndarray) -> GameBlock:
        features = {name: values.take(indices) for name, values in self.own.items()}
        columns = (self.app_id, self.vector, self.quality, self.popularity)
        return GameBlock(
            *(values.take(indices, axis=0) for values in columns), features
        )

    @cached_property
    def without_content(self) -> GameBlock:
        """This block with empty content vectors, since the model does not use them and they are expensive to index."""
        return replace(self, vector=self.vector[:, :0])

    @cached_property
    def direction(self) -> np.ndarray:
        return _l2_normalize(self.vector)

    @cached_property
    def cells(self) -> list[Cell]:
        """The games clustered into about sqrt(n) cells by a few iterations of spherical k-means."""
        centroids = self.direction[:: math.isqrt(len(self))]
        for _ in range(_K_MEANS_ITERATIONS):
            labels = (
                self.direction.astype(np.float32) @ centroids.T.astype(np.float32)
            ).argmax(axis=1)
            centroids = _l2_normalize(
                _sum_by_group(labels, self.direction, len(centroids))
            )
        clusters = (
            (np.flatnonzero(labels == label), centroids[label])
            for label in np.unique(labels)
        )
        return [
            Cell(members, axis, _cosine_to_angle(self.direction[members] @ axis).max())
            for members, axis in clusters
        ]


class MatchBatch:
    """A batch of requests to score against a block of games sorted by ``app_id``.

    The ``listed`` column holds the ids in each request that belong to this block. A request's preference vector is its
    ``vector`` column if present, and otherwise the mean vector of its ``liked`` games.
    """

    def __init__(self, requests: pa.RecordBatch, games: GameBlock, preset: Preset):
        self.requests = requests
        self.games = games
        self.preset = preset
        self.request_id = requests["request_id"].to_numpy()
        self.is_listed = np.zeros((len(games), len(self)), bool)
        self.is_listed[self._entries("listed")] = True
        if "vector" in requests.column_names:
            self.direction = _l2_normalize(_to_matrix(requests["vector"]))
        else:
            game_indices, rows = self._entries("liked")
            self.direction = _l2_normalize(
                _sum_by_group(rows, games.vector[game_indices], len(self))
                / np.bincount(rows)[:, None]
            )

    @classmethod
    def in_slices(
        cls,
        requests: pa.RecordBatch,
        games: GameBlock,
        preset: Preset,
        max_size: int = 2**31,
    ) -> Iterator[MatchBatch]:
        """Split the requests into batches of at most ``max_size``, small enough for their scores to fit in memory."""
        batch_size = min(max(1, _MAX_PAIRS_AT_ONCE // len(games)), max_size)
        return (
            cls(requests.slice(start, batch_size), games, preset)
            for start in range(0, len(requests), batch_size)
        )

    def __len__(self) -> int:
        return len(self.request_id)

    @cached_property
    def profiles(self) -> dict[str, np.ndarray]:
        """The request profile fields as arrays, keyed by name. Nulls become NaN."""
        table = pa.Table.from_struct_array(self.requests["profile"])
        return {name: table[name].to_numpy() for name in table.column_names}

    def scores(self, rows: np.ndarray, game_indices: np.ndarray | slice) -> np.ndarray:
        """Score the selected requests and games in a single matrix product, assuming a neutral ML score."""
        request_factors, game_factors = self._factors
        return np.where(
            self.is_listed[game_indices][:, rows].T,
            NO_CANDIDATE_SCORE,
            request_factors[rows] @ game_factors[game_indices].T,
        )

    def reaching(
        self, thresholds: np.ndarray, cell: Cell, request_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of requests in ``request_mask`` whose score threshold is met by any game in ``cell``."""
        request_factors, game_factors = self._factors
        rows = np.flatnonzero(request_mask)
        return rows[
            (game_factors[cell.members] @ request_factors[rows].T).max(axis=0)
            + _BOUND_TOLERANCE
            >= thresholds[rows]
        ]

    def score_parts(
        self, rows: np.ndarray, games: GameBlock, ml_score: np.ndarray | float
    ) -> dict[str, np.ndarray]:
        """Compute the recommendation score and its components, pairing ``rows`` and ``games`` element-wise."""
        content_score = self._content(
            (self.direction[rows] * games.direction).sum(axis=1).clip(-1, 1)
        )
        novelty = np.maximum(
            self._full_novelty - self._novelty_slope[rows] * games.popularity, 0.0
        )
        return {
            "recommendation_score": self.preset.blend.of(
                ml_score, content_score, games.quality, novelty
            ),
            "ml_score": np.broadcast_to(ml_score, len(rows)),
            "content_score": content_score,
            "quality_score": games.quality,
            "novelty": novelty,
        }

    def ceilings(self, reach: float = 1.0) -> np.ndarray:
        """Return a score upper bound per request and cell.

        ``reach`` scales each cell's half-angle; the bound is not guaranteed for values below 1.
        This is the cone bound of Ram and Gray 2012, "Maximum Inner-Product Search using Cone Trees".
        """
        request_factors, game_factors = self._factors
        cells = self.games.cells
        angle_to_axis = _cosine_to_angle(
            self.direction @ np.array([cell.axis for cell in cells]).T
        )
        max_cosine = np.cos(
            np.maximum(angle_to_axis - [reach * cell.half_angle for cell in cells], 0)
        )
        max_other_factors = np.array(
            [game_factors[cell.members, -2:].max(axis=0) for cell in cells]
        )
        return (
            max_cosine * (self.preset.blend.content / 2)
            + request_factors[:, -2:] @ max_other_factors.T
            + _BOUND_TOLERANCE
        )

    def top_popularity(self) -> np.ndarray:
        """Return each request's maximum candidate popularity in this block, or 0 if it has no candidates."""
        max_list_length = (
            pc.max(pc.list_value_length(self.requests["listed"])).as_py() or 0
        )
        top_indices = np.argsort(-self.games.popularity)[: max_list_length + 1]
        return np.where(
            self.is_listed[top_indices], 0.0, self.games.popularity[top_indices, None]
        ).max(axis=0)

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Request and game factor matrices whose row dot products are the scores: content, base and novelty terms."""
        blend, games = self.preset.blend, self.games
        base_score = blend.of(
            NEUTRAL_ML_SCORE, self._content(0.0), games.quality, self._full_novelty
        )
        request_factors = [
            self.direction * (blend.content / 2),
            np.ones(len(self)),
            blend.novelty * self._novelty_slope,
        ]
        game_factors = [games.direction, base_score, -games.popularity]
        return np.column_stack(request_factors), np.column_stack(game_factors)

    @property
    def _full_novelty(self) -> float:
        return max(self.preset.diversity_factor, 0.0)

    @cached_property
    def _novelty_slope(self) -> np.ndarray:
        """The novelty penalty per unit of popularity for each request."""
        if not self._full_novelty:
            return np.zeros(len(self))
        is_precomputed = "top_popularity" in self.requests.column_names
        max_popularity = (
            self.requests["top_popularity"].to_numpy()
            if is_precomputed
            else self.top_popularity()
        )
        return np.divide(
            self._full_novelty,
            max_popularity,
            out=np.zeros(len(self)),
            where=max_popularity > 0,
        )

    def _content(self, cosine: np.ndarray | float) -> np.ndarray | float:
        """Rescale cosine similarity to [0, 1]. Return 0 if there are no content features."""
        return (cosine + 1) / 2 if self.direction.shape[1] else cosine * 0

    def _entries(self, ids: str) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the list column named by ``ids`` into parallel arrays of game indices and request indices."""
        game_indices = np.searchsorted(
            self.games.app_id, pc.list_flatten(self.requests[ids]).to_numpy()
        )
        return game_indices, pc.list_parent_indices(self.requests[ids]).to_numpy()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), len(flat) // len(vectors))


def _sum_by_group(groups: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, column, n_groups) for column in vectors.T]
    return np.array(sums).reshape(len(sums), n_groups).T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero vectors stay zero, so their cosine similarity is always 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors, norms, out=np.zeros(vectors.shape), where=norms > _ZERO_NORM
    )


def _cosine_to_angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(cosine.clip(-1, 1))
