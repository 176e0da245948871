"""Configuration presets for the basic and enhanced recommenders."""

from __future__ import annotations

from dataclasses import dataclass, replace

from playlens.errors import ParameterError
from playlens.learning.models import Values
from playlens.sources.schemas import CATALOG_MEASURES, PLATFORMS

# Placeholder for the predicted probability when no model is used.
NEUTRAL_ML_SCORE = 0.5
# Game-level model features. A preset may read any of them from the candidate instead of the profile.
GAME_INPUTS = (
    "game_avg_hours",
    "game_rec_rate",
    "game_price",
    "game_positive_ratio",
    "game_engagement_score",
    "is_popular_game",
    "is_niche_game",
    *CATALOG_MEASURES,
    *PLATFORMS,
)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the recommendation score components."""

    model: float = 0.0
    content: float = 0.0
    quality: float = 0.0
    novelty: float = 0.0

    def of(
        self, model: Values, content: Values, quality: Values, novelty: Values
    ) -> Values:
        """Return the weighted sum of the score components."""
        return (
            self.model * model
            + self.content * content
            + self.quality * quality
            + self.novelty * novelty
        )


@dataclass(frozen=True)
class QualityConfig:
    """Quality score settings: the log review count at which the review term saturates, and defaults for nulls."""

    full_log_reviews: float
    default_positive_ratio: float
    default_user_reviews: float
    default_rec_rate: float


@dataclass(frozen=True)
class PlaytimeConfig:
    """Settings for sampling an unplayed game's hours: log-normal around the game's mean, with a minimum of ``floor``.

    If ``habit_range`` is set, that mean is first clipped to these multiples of the profile's mean hours.
    """

    log_deviation: float
    floor: float
    habit_range: tuple[float, float] | None = None


@dataclass(frozen=True)
class Preset:
    """Configuration of a recommender.

    A game needs a catalog review count of at least ``min_reviews`` to be eligible, and a liked list needs at least
    ``min_ids`` entries to be served. Novelty ranges from ``diversity_factor`` for a game without reviews to zero for
    the most reviewed candidate. The model reads ``candidate_features`` from the candidate and all other features from
    the list's profile.
    """

    name: str
    min_reviews: int
    min_ids: int
    content_features: tuple[str, ...]
    blend: ScoreWeights
    diversity_factor: float
    quality: QualityConfig
    playtime: PlaytimeConfig
    profile_from_reviews: bool
    candidate_features: tuple[str, ...] = PLATFORMS

    def content_only(self) -> Preset:
        """Return a copy that ranks by content similarity alone and accepts lists of any length."""
        return replace(
            self, min_ids=1, blend=ScoreWeights(content=1.0), diversity_factor=0.0
        )


# Thresholds, features and weights for serving online requests.
BASIC = Preset(
    name="basic",
    min_reviews=100,
    min_ids=1,
    content_features=(
        "positive_ratio",
        "user_reviews",
        "price_final",
        "game_avg_hours",
        "game_rec_rate",
        "win",
        "mac",
        "linux",
        "game_positive_ratio",
        "game_quality_score",
        "is_popular_game",
    ),
    blend=ScoreWeights(model=0.5, content=0.3, quality=0.2),
    diversity_factor=0.0,
    quality=QualityConfig(
        full_log_reviews=10,
        default_positive_ratio=50,
        default_user_reviews=1,
        default_rec_rate=0.5,
    ),
    playtime=PlaytimeConfig(log_deviation=0.3, floor=0.5),
    profile_from_reviews=False,
)

# Preset for longer lists, which also boosts less popular games.
ENHANCED = Preset(
    name="enhanced",
    min_reviews=50,
    min_ids=2,
    content_features=(
        "positive_ratio",
        "price_final",
        "game_avg_hours",
        "game_median_hours",
        "game_rec_rate",
        "game_engagement_score",
        "win",
        "mac",
        "linux",
        "game_positive_ratio",
        "game_quality_score",
        "is_popular_game",
        "is_niche_game",
        "game_hours_consistency",
    ),
    blend=ScoreWeights(model=0.5, content=0.25, quality=0.2, novelty=0.05),
    diversity_factor=0.1,
    quality=QualityConfig(
        full_log_reviews=12,
        default_positive_ratio=70,
        default_user_reviews=1,
        default_rec_rate=0.6,
    ),
    playtime=PlaytimeConfig(log_deviation=0.2, floor=0.1, habit_range=(0.3, 3.0)),
    profile_from_reviews=True,
)

PRESETS = {preset.name: preset for preset in (BASIC, ENHANCED)}


def get_preset(name: str, **overrides: object) -> Preset:
    """Look up a preset by name and apply any ``overrides`` that are not ``None``."""
    if name not in PRESETS:
        raise ParameterError(
            f"preset must be one of {', '.join(PRESETS)}, not {name!r}."
        )
    return replace(
        PRESETS[name],
        **{field: value for field, value in overrides.items() if value is not None},
    )
