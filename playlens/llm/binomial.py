"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``0 < p < 1``."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)
    log_binom_coeff = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    pmf_at_k = math.exp(log_binom_coeff + k * math.log(p) + (n - k) * math.log1p(-p))
    # Terms more than 40 standard deviations below k are negligible in double precision.
    counts = np.arange(k, max(k - 20 * math.isqrt(n) - 100, 0), -1)
    return min(
        pmf_at_k
        * (1 + float(np.cumprod(counts / (n - counts + 1) * (1 - p) / p).sum())),
        1.0,
    )


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the one-sided ``1 - alpha`` upper confidence bound on the rate ``k / n`` (Clopper and Pearson 1934)."""
    if k >= n:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (low, mid) if binomial_cdf(k, n, mid) <= alpha else (mid, high)
    return high
