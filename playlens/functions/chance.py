"""Deterministic pseudo-random values derived from row keys.

``rand()`` depends on row order and partitioning, so a retried task could sample different rows than the failed attempt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.numeric import quoted


def sampling_hash(key: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the key. A different seed or salt gives independent values.

    XXH64 is a bijection on 64-bit integers, so distinct ``bigint`` keys never collide.
    """
    return F.expr(f"xxhash64('{salt}:{seed}', bigint({quoted(key)}))")
