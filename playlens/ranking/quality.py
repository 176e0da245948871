"""Game quality score in [0, 1], based on rating, review count and observed recommendation rate."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.ranking.presets import QualityConfig

# Weight of each input column in the quality score.
QUALITY_WEIGHTS = {"positive_ratio": 0.4, "user_reviews": 0.3, "game_rec_rate": 0.3}


def quality_score(columns: Collection[str], config: QualityConfig) -> Column:
    """Build the quality score expression, skipping terms whose input column is not in ``columns``."""
    log_reviews = (
        f"log1p(greatest(coalesce(user_reviews, {config.default_user_reviews}), 0))"
    )
    terms = {
        "positive_ratio": f"coalesce(positive_ratio, {config.default_positive_ratio}) / 100",
        "user_reviews": f"least({log_reviews} / {config.full_log_reviews}, 1D)",
        "game_rec_rate": f"coalesce(game_rec_rate, {config.default_rec_rate}D)",
    }
    weighted_terms = [
        f"{weight}D * {terms[name]}"
        for name, weight in QUALITY_WEIGHTS.items()
        if name in columns
    ]
    return F.expr(f"least(greatest({' + '.join(weighted_terms) or '0D'}, 0D), 1D)")
