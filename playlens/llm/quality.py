"""Quality rules with cutoffs calibrated to bound the false rejection rate (based on Angelopoulos et al. 2021).

A quarter of the labeled texts is used to propose a cutoff for each rule. Scaling all cutoffs by a common factor gives a
grid of rule sets, from lenient to strict. The remaining labeled texts are the holdout: each stratum advances through
the grid for as long as an exact binomial test shows that its false rejection rate is below the limit. Fixed-sequence
testing corrects for multiple comparisons across scales, and a Bonferroni correction does so across strata, so all
guarantees hold simultaneously. Among the certified scales, each stratum selects one that best separates good texts from
bad, which is rarely the strictest.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.functions.numeric import quoted
from playlens.llm import binomial
from playlens.llm.documents import temp_column_name
from playlens.llm.signals import (
    SIGNAL_COUNTS,
    RATIO_RULES,
    count_signals,
    fails_base_rules,
    rule_ratio,
)
from playlens.operators.lookup import LookupTable
from playlens.sources.schemas import require_columns
from playlens.sources.scratch import materialize_with_cleanup, materialize

# Fallback stratum that pools all strata with too few labels to be calibrated individually.
POOLED_STRATUM = "*"

# Scale factors applied to the proposed cutoffs, from lenient to strict.
_SCALE_GRID = 2 ** np.linspace(4, -1, 21)
_SHARE_BINS = 200
_PROPOSAL_SPLIT_FRACTION = 0.25
_LIMITS_SCHEMA = """stratum string, scale double, n_good bigint, n_false_rejections bigint, false_rejection_bound double,
             n_bad bigint, n_caught bigint"""


@dataclass(frozen=True)
class RiskLimit:
    """With probability at least ``1 - error``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    error: float = 0.05

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.error < 1):
            raise ParameterError(f"Both shares must lie between 0 and 1 in {self}.")

    def gain(self, good_rejected: np.ndarray, bad_rejected: np.ndarray) -> np.ndarray:
        """Return the utility of a cutoff. The stricter the limit, the higher the penalty for rejecting a good text."""
        return bad_rejected - good_rejected / self.false_rejection


@dataclass(frozen=True)
class QualityRules:
    """Calibrated rules that reject a text if any rule's ratio exceeds its cutoff times the stratum's ``scale``.

    ``limits`` has one row per stratum with its calibration statistics and scale, null if only the base rules apply.
    """

    strata: Sequence[str]
    cutoffs: Mapping[str, float]
    limits: LookupTable

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``signals.SIGNAL_COUNTS`` columns and the ``base_failed`` and ``kept`` flags to every row.

        Existing columns with those names are replaced. Null and empty texts have no words, so they fail the base rules.
        Texts are never truncated, and each row is evaluated independently, regardless of its id. A ratio equal to its
        cutoff passes.
        """
        scored, counts, is_kept, temp_cols = self._scored(docs)
        results = {name: counts[name] for name in SIGNAL_COUNTS} | {
            "base_failed": fails_base_rules(counts),
            "kept": is_kept,
        }
        return scored.withColumns(results).drop(*temp_cols)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as ``kept``, leaving their columns unchanged."""
        scored, _, is_kept, temp_cols = self._scored(docs)
        return scored.filter(is_kept).drop(*temp_cols)

    def _scored(self, docs: DataFrame) -> tuple[DataFrame, Column, Column, list[str]]:
        stratum_col, scale_col, counts_col = temp_cols = [
            temp_column_name() for _ in range(3)
        ]
        scales = self.limits.rows.selectExpr(
            f"stratum AS {stratum_col}",
            f"coalesce(scale, double('inf')) AS {scale_col}",
        )
        stratified = docs.withColumn(stratum_col, _stratum_key(self.strata))
        scored = LookupTable.measure(scales, stratum_col).attach(
            stratified, salt_by="doc_id"
        )
        counts = F.col(counts_col)
        scale = F.coalesce(scale_col, F.lit(self.limits.totals["pooled"] or math.inf))
        # Avoid a conjunction: Spark would push one predicate below the join and compute every text's signals twice.
        is_kept = F.coalesce(
            F.when(~fails_base_rules(counts), _max_cutoff_ratio(counts, self.cutoffs))
            <= scale,
            F.lit(False),
        )
        return (
            scored.withColumn(counts_col, count_signals("text")),
            counts,
            is_kept,
            temp_cols,
        )


def calibrate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: RiskLimit = RiskLimit(),
) -> QualityRules:
    """Calibrate cutoffs on all documents that have a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    The guarantee covers the distinct good texts that pass the base rules. Duplicates are not independent samples, so
    they count once, and as good if any of their labels is good. Null labels and ids are ignored, and a null in a
    ``strata`` column is treated as a regular value. Strata with too few labels share the cutoffs and the guarantee of
    ``POOLED_STRATUM``. If that cannot be certified either, e.g. when there are no labels, only the base rules apply.
    """
    require_columns(docs.columns, ["doc_id", "text", *strata], "documents")
    require_columns(labels.columns, ["doc_id", "quality"], "labels")
    examples = materialize_with_cleanup(
        docs.sparkSession, lambda: _build_labeled_examples(docs, labels, strata)
    )
    in_proposal_split = (
        F.pmod("text_hash", F.lit(1000)) < 1000 * _PROPOSAL_SPLIT_FRACTION
    )
    cutoffs = _propose_cutoffs(examples.filter(in_proposal_split), risk)
    limits = _calibrate_stratum_scales(
        examples.filter(~in_proposal_split), cutoffs, risk
    )
    pooled_scale_sql = f"max(IF(stratum = '{POOLED_STRATUM}', scale, NULL))"
    return QualityRules(
        strata, cutoffs, LookupTable.store(limits, "stratum", pooled=pooled_scale_sql)
    )


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*map(quoted, strata))) if strata else F.lit("{}")


def _max_cutoff_ratio(counts: Column, cutoffs: Mapping[str, float]) -> Column:
    """Return the maximum, over all rules, of the rule's ratio divided by its proposed cutoff."""
    return F.array_max(
        F.array(
            F.lit(0.0),
            *(rule_ratio(counts, rule) / cutoff for rule, cutoff in cutoffs.items()),
        )
    )


def _build_labeled_examples(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Compute signal counts for each distinct labeled text that passes the base rules, without shuffling any text."""
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = LookupTable.store(
        doc_labels.agg(F.expr("max(int(quality)) > 0 AS is_good")), "doc_id"
    )
    rows = docs.select("doc_id", _stratum_key(strata).alias("stratum"), "text")
    if doc_labels.fits_broadcast():
        rows = doc_labels.restrict(rows)
    signals = rows.withColumns(
        {"text_hash": F.xxhash64("text"), "counts": count_signals("text")}
    ).drop("text")
    labeled = doc_labels.attach(materialize(signals), how="inner", salt_by="text_hash")
    by_text = labeled.filter(~fails_base_rules(F.col("counts"))).groupBy(
        "stratum", "text_hash", "counts"
    )
    return by_text.agg(F.bool_or("is_good").alias("is_good"))


def _count_labels(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("count_if(is_good) AS n_good"), F.expr("count_if(NOT is_good) AS n_bad")
    )


def _propose_cutoffs(examples: DataFrame, risk: RiskLimit) -> dict[str, float]:
    """Return the cutoff with the highest gain for each rule, omitting rules with no positive gain."""
    bins = F.array(
        *(
            F.ceil(rule_ratio(F.col("counts"), rule) * _SHARE_BINS)
            for rule in RATIO_RULES
        )
    )
    histogram = _count_labels(
        examples.select("is_good", F.posexplode(bins).alias("rule", "bin")),
        "rule",
        "bin",
    )
    counts = np.zeros((len(RATIO_RULES), 2, _SHARE_BINS + 1))
    for rule_idx, bin_idx, *label_counts in histogram.collect():
        counts[rule_idx, :, bin_idx] = label_counts
    counts_above = counts.sum(axis=2, keepdims=True) - counts.cumsum(axis=2)
    gains = {
        rule: risk.gain(*rejected[:, 1:])
        for rule, rejected in zip(RATIO_RULES, counts_above)
    }
    return {
        rule: (1 + _middle_argmax(gain)) / _SHARE_BINS
        for rule, gain in gains.items()
        if gain.max() > 0
    }


def _middle_argmax(gains: np.ndarray) -> int:
    """Return the index of the highest gain, taking the middle one among ties for the widest margin on both sides."""
    best_indices = np.flatnonzero(gains == gains.max())
    return int(best_indices[len(best_indices) // 2])


def _calibrate_stratum_scales(
    holdout: DataFrame, cutoffs: Mapping[str, float], risk: RiskLimit
) -> DataFrame:
    """Calibrate each stratum's scale. Tasks receive only label counts, grouped by the first scale that rejects a text."""
    severities = holdout.withColumn(
        "severity", _max_cutoff_ratio(F.col("counts"), cutoffs)
    )
    first_rejecting_idx = F.size(
        F.filter(F.lit(_SCALE_GRID.tolist()), lambda scale: F.col("severity") <= scale)
    )
    label_counts = materialize(
        _count_labels(
            severities.withColumn("rung", first_rejecting_idx), "stratum", "rung"
        )
    )

    def bonferroni_alpha(df: DataFrame) -> float:
        return risk.error / max(df.select("stratum").distinct().count(), 1)

    # Pooling depends only on the number of good texts in a stratum, not on their ratios, so it does not bias the tests.
    min_good_texts = math.ceil(
        math.log(bonferroni_alpha(label_counts)) / math.log1p(-risk.false_rejection)
    )
    effective_stratum = F.expr(
        f"IF(sum(n_good) OVER (PARTITION BY stratum) >= {min_good_texts}, stratum, '{POOLED_STRATUM}')"
    )
    pooled = label_counts.withColumn("stratum", effective_stratum).groupBy(
        "stratum", "rung"
    )
    counts = pooled.agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
    alpha = bonferroni_alpha(counts)
    return counts.groupBy("stratum").applyInArrow(
        lambda group: _calibrate_stratum_scale(group, risk, alpha), _LIMITS_SCHEMA
    )


def _calibrate_stratum_scale(
    counts: pa.Table, risk: RiskLimit, alpha: float
) -> pa.Table:
    # Cumulative counts: element i is the number of texts rejected by the first i scales, and the last is the total.
    cum_good, cum_bad = (
        np.bincount(
            counts["rung"].to_numpy() + 1, counts[name].to_numpy(), len(_SCALE_GRID) + 2
        )
        .cumsum()
        .astype(np.int64)
        for name in ("n_good", "n_bad")
    )
    n_good, n_certified = int(cum_good[-1]), 0
    while (
        n_certified < len(_SCALE_GRID)
        and binomial.binomial_cdf(
            int(cum_good[n_certified + 1]), n_good, risk.false_rejection
        )
        <= alpha
    ):
        n_certified += 1
    gains = risk.gain(cum_good, cum_bad)[: n_certified + 1]
    best_idx = _middle_argmax(gains) if gains.max() > 0 else 0
    return pa.table(
        {
            "stratum": counts["stratum"][:1],
            "scale": pa.array(
                [_SCALE_GRID[best_idx - 1] if best_idx else None], pa.float64()
            ),
            "n_good": [n_good],
            "n_false_rejections": [cum_good[best_idx]],
            "false_rejection_bound": [
                (
                    binomial.clopper_pearson_upper_bound(
                        int(cum_good[best_idx]), n_good, alpha
                    )
                    if best_idx
                    else 0.0
                )
            ],
            "n_bad": [cum_bad[-1]],
            "n_caught": [cum_bad[best_idx]],
        }
    )
