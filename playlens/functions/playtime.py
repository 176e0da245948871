"""Playtime buckets and their one-hot indicator columns."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from playlens.functions.numeric import double_literal, with_formulas

# Bounds in hours: the lower bound is exclusive and the upper bound is inclusive.
PLAYTIME_BUCKETS = {
    "very_short": (0.0, 1.0),
    "short": (1.0, 5.0),
    "medium": (5.0, 20.0),
    "long": (20.0, 100.0),
    "very_long": (100.0, math.inf),
}
NO_PLAYTIME = "nan"
PLAYTIME_CATEGORIES = (*PLAYTIME_BUCKETS, NO_PLAYTIME)


def with_playtime_category(reviews: DataFrame) -> DataFrame:
    """Add ``playtime_category`` by binning ``hours``. Zero, negative and missing hours map to ``NO_PLAYTIME``."""
    cases = [f"WHEN hours IS NULL OR isnan(hours) OR hours <= 0 THEN '{NO_PLAYTIME}'"]
    cases += [
        f"WHEN hours <= {double_literal(upper)} THEN '{name}'"
        for name, (_, upper) in PLAYTIME_BUCKETS.items()
    ]
    return with_formulas(reviews, {"playtime_category": f"CASE {' '.join(cases)} END"})


def indicator_name(category: str) -> str:
    """Return the name of a category's indicator column."""
    return f"playtime_{category}"


def build_indicator_formulas(vocabulary: Iterable[str]) -> dict[str, str]:
    """Build SQL formulas that one-hot encode ``playtime_category``, one per category in the vocabulary."""
    return {
        indicator_name(name): f"tinyint(playtime_category <=> '{name}')"
        for name in vocabulary
    }
