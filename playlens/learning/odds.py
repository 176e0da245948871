"""Interpretable logistic regression of the review label, solved exactly so that its odds ratios can be reported.

With so few features, the full Hessian can be computed in a single aggregation. Newton's method then converges to
machine precision in a few passes, whereas MLlib's L-BFGS would scan the reviews dozens of times.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playlens.functions.numeric import double_array_sql, formulas_to_columns
from playlens.learning.baselines import CATALOG_INPUTS
from playlens.operators.lookup import LookupTable
from playlens.operators.sampling import count_classes, filter_labeled
from playlens.operators.scaling import fit_scaler
from playlens.session import run_in_parallel
from playlens.sources.schemas import LABEL, REVIEW_MEASURES, get_present_columns

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 0.005

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is roughly the square of the last step.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticFit:
    """Fitted weights of the standardized features and the ``intercept``. ``weights`` is empty if a class is missing."""

    weights: dict[str, float]
    iterations: int
    converged: bool


def fit_ridge_logistic(
    reviews: DataFrame, games: DataFrame, penalty: float = RIDGE_PENALTY
) -> LogisticFit:
    """Minimize the mean log loss plus ``penalty`` times the squared weights of the standardized raw features."""
    catalog = LookupTable.measure(
        games.select("app_id", *get_present_columns(games, CATALOG_INPUTS)), "app_id"
    )
    training_df = catalog.attach(
        filter_labeled(reviews).select("review_id", "app_id", LABEL, *REVIEW_MEASURES),
        reread=True,
    )
    features = get_present_columns(training_df, [*REVIEW_MEASURES, *CATALOG_INPUTS])
    counts, scaler = run_in_parallel(
        training_df.sparkSession,
        lambda: count_classes(reviews),
        lambda: fit_scaler(training_df, features),
    )
    if counts.smaller == 0:
        return LogisticFit({}, 0, False)

    terms = {**scaler.z_scores, "intercept": "1D"}
    design_df = training_df.select(
        *formulas_to_columns({"y": f"double({LABEL})", **terms})
    )
    initial_weights = np.array(
        [0.0] * len(features) + [np.log(counts.positive / counts.negative)]
    )
    fit = _run_newton_method(
        design_df,
        list(terms),
        initial_weights,
        penalties=np.array([penalty] * len(features) + [0.0]),
    )
    log_level = logging.INFO if fit.converged else logging.WARNING
    logger.log(
        log_level,
        "Logistic baseline: %d iterations, converged: %s",
        fit.iterations,
        fit.converged,
    )
    return fit


def _run_newton_method(
    design_df: DataFrame,
    terms: Sequence[str],
    weights: np.ndarray,
    penalties: np.ndarray,
) -> LogisticFit:
    """Run Newton's method from ``weights``, halving and retrying any step that increases the loss."""
    step, best_loss = np.zeros_like(weights), np.inf
    for iteration in range(1, _MAX_ITERATIONS + 1):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_df, terms, trial_weights
        )
        loss += penalties @ trial_weights**2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(2 * penalties), gradient + 2 * penalties * weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return LogisticFit(
                dict(zip(terms, (weights + step).tolist())), iteration, True
            )
    return LogisticFit(dict(zip(terms, weights.tolist())), _MAX_ITERATIONS, False)


def _compute_loss_and_derivatives(
    design_df: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian at ``weights``."""
    margin_expr = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(terms))
    predictions_df = (
        # explode() keeps the weights from being inlined as constants, so every pass reuses the same generated code.
        design_df.selectExpr(
            "*", f"explode(array({double_array_sql(weights)})) AS weights"
        )
        .selectExpr("*", f"{margin_expr} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
    )
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        "1D",
        "greatest(margin, 0D) + log1p(exp(-abs(margin))) - y * margin",
        *(f"(p - y) * {term}" for term in terms),
        *(f"p * (1 - p) * {terms[i]} * {terms[j]}" for i, j in zip(*upper_indices)),
    ]
    n_rows, *totals = predictions_df.selectExpr(
        *(f"sum({formula})" for formula in sum_exprs)
    ).first()
    loss, gradient, upper_triangle = np.split(
        np.array(totals) / n_rows, [1, 1 + len(terms)]
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian[upper_indices[::-1]] = upper_triangle
    return loss.item(), gradient, hessian
