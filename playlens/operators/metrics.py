"""Exact binary classification metrics for a score column.

Scores are first aggregated into class counts per distinct score. Cumulative sums over those counts are computed within
range partitions, so no task has to sort an entire table or group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns
from playlens.operators.sampling import filter_labeled
from playlens.session import get_task_count
from playlens.sources.schemas import LABEL, to_ddl
from playlens.sources.scratch import materialize
from playlens.sources.tables import create_small_table

LABEL_COUNTS = {
    "positives": f"count_if({LABEL})",
    "negatives": f"count_if(NOT {LABEL})",
}
# Metrics derived from the confusion matrix counts tp, fp, fn and tn. Division by zero yields 0.
CONFUSION_METRICS = {
    "accuracy": "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0D)",
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1-score": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
    "false_positive_rate": "coalesce(try_divide(fp, fp + tn), 0D)",
    "balanced_accuracy": "(coalesce(try_divide(tp, tp + fn), 0D) + coalesce(try_divide(tn, tn + fp), 0D)) / 2",
    "mcc": """coalesce(try_divide(1D * tp * tn - 1D * fp * fn,
                                  sqrt(1D * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))), 0D)""",
}
STANDARD_METRICS = ("accuracy", "precision", "recall", "f1-score", "auc")
EXTENDED_METRICS = (*STANDARD_METRICS, "balanced_accuracy", "mcc")

_CURVE_POINT_COLUMNS = {
    "point_no": "point_no",
    "threshold": "score",
    "true_positives": "tp",
    "false_positives": "fp",
    "precision": CONFUSION_METRICS["precision"],
    "recall": CONFUSION_METRICS["recall"],
    "f1": CONFUSION_METRICS["f1-score"],
    "false_positive_rate": CONFUSION_METRICS["false_positive_rate"],
    "accuracy": CONFUSION_METRICS["accuracy"],
}
# Concordant pairs: those within each range, plus each range's positives paired with the negatives of lower ranges.
_CONCORDANT_PAIRS_SQL = """aggregate(
    array_sort(ranges),
    named_struct('pairs', 0D, 'lower', 0D),
    (sums, r) -> named_struct('pairs', sums.pairs + r.pairs + r.positives * sums.lower,
                              'lower', sums.lower + r.negatives),
    sums -> sums.pairs)"""


def summarize_scores(
    df: DataFrame, score: Column, group_cols: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``auc`` and the counts ``tp, fp, fn, tn`` per group of labeled rows.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive row scores higher, with ties counting as
    half. It is null if either class is missing. A score above ``threshold`` is predicted positive.
    """
    return summarize_counts(
        count_labels_by_score(df, score, group_cols), group_cols, threshold
    )


def count_labels_by_score(
    df: DataFrame, score: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    return (
        filter_labeled(df)
        .groupBy(*group_cols, score.alias("score"))
        .agg(*formulas_to_columns(LABEL_COUNTS))
    )


def summarize_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute the ``summarize_scores`` result from counts pre-aggregated as in ``count_labels_by_score``."""
    negatives_below = (
        _running_sum("negatives", [*group_cols, "range_no"], F.asc("score"))
        - F.col("negatives") / 2
    )
    range_totals_df = (
        _repartition_by_range_no(_assign_ranges(counts_df, *group_cols, "score"))
        .withColumn("pairs", F.col("positives") * negatives_below)
        .withColumn("predicted", F.col("score") > threshold)
        .groupBy(*group_cols, "range_no")
        .agg(
            *formulas_to_columns(
                {name: f"sum({name})" for name in ("positives", "negatives", "pairs")}
            ),
            *formulas_to_columns(
                {
                    "tp": "sum(IF(predicted, positives, 0))",
                    "fp": "sum(IF(predicted, negatives, 0))",
                }
            ),
        )
    )
    sum_cols = {
        "n_positive": "positives",
        "n_negative": "negatives",
        "tp": "tp",
        "fp": "fp",
    }
    totals_df = range_totals_df.groupBy(*group_cols).agg(
        *formulas_to_columns(
            {name: f"coalesce(sum({column}), 0)" for name, column in sum_cols.items()}
        ),
        # The list is bounded: each group has at most one entry per shuffle partition.
        F.expr("collect_list(struct(range_no, positives, negatives, pairs)) AS ranges"),
    )
    auc_sql = (
        f"try_divide({_CONCORDANT_PAIRS_SQL}, 1D * n_positive * n_negative) AS auc"
    )
    return totals_df.selectExpr(
        *group_cols,
        *sum_cols,
        "n_positive - tp AS fn",
        "n_negative - fp AS tn",
        auc_sql,
    )


def auc_by_score(
    df: DataFrame, score_exprs: Mapping[str, str]
) -> dict[str, float | None]:
    """Compute the ROC AUC of each named score expression in a single pass."""
    scored_df = df.select(LABEL, *formulas_to_columns(score_exprs))
    summary_df = summarize_scores(
        scored_df.unpivot(LABEL, None, "name", "value"), F.col("value"), ["name"]
    )
    auc_by_name = dict(summary_df.select("name", "auc").collect())
    return {name: auc_by_name.get(name) for name in score_exprs}


def unpivot_metrics(
    summary_df: DataFrame, metrics: Sequence[str] = STANDARD_METRICS
) -> DataFrame:
    """Unpivot an ungrouped ``summarize_scores`` result into ``(metric, value)`` rows."""
    stack_args = ", ".join(
        f"'{name}', {CONFUSION_METRICS.get(name, name)}" for name in metrics
    )
    return summary_df.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )


def threshold_sweep(df: DataFrame, score: Column) -> DataFrame:
    """Return one ROC and precision-recall curve point per distinct score, numbered in descending score order.

    At each point, rows with a score greater than or equal to ``threshold`` are predicted positive.
    """
    score_desc = F.desc("score")
    # Range boundaries are sampled, so materialize the ranges to keep them consistent across the two passes below.
    points_df = materialize(
        _assign_ranges(count_labels_by_score(df, score), score_desc).withColumn(
            "points", F.lit(1)
        )
    )
    sum_cols = {"point_no": "points", "tp": "positives", "fp": "negatives"}
    range_totals_df = points_df.groupBy("range_no").agg(
        *formulas_to_columns({name: f"sum({name})" for name in sum_cols.values()})
    )
    totals_pdf = (
        range_totals_df.toArrow().to_pandas().set_index("range_no").sort_index()
    )
    offset_schema = {
        "range_no": "int",
        **{f"{name}_before": "bigint" for name in sum_cols},
    }
    offsets_df = create_small_table(
        df.sparkSession,
        (totals_pdf.cumsum() - totals_pdf).itertuples(),
        to_ddl(offset_schema),
    )

    cumulative_cols = {
        name: _running_sum(sum_cols[name], ["range_no"], score_desc)
        + F.col(f"{name}_before")
        for name in sum_cols
    }
    fn_tn_cols = {
        "fn": F.expr(f"{totals_pdf.positives.sum()} - tp"),
        "tn": F.expr(f"{totals_pdf.negatives.sum()} - fp"),
    }
    confusion_df = (
        _repartition_by_range_no(points_df)
        .join(F.broadcast(offsets_df), "range_no")
        .withColumns(cumulative_cols)
        .withColumns(fn_tn_cols)
    )
    return confusion_df.select(*formulas_to_columns(_CURVE_POINT_COLUMNS))


def _assign_ranges(counts_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into roughly equal shuffle partitions and add the partition ID as ``range_no``."""
    return counts_df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )


def _repartition_by_range_no(df: DataFrame) -> DataFrame:
    """Repartition for a per-range window. Default hash partitioning would send several ranges to the same task."""
    return df.repartitionById(get_task_count(df.sparkSession), "range_no")


def _running_sum(
    column: str, partition_cols: Sequence[str], order_by: Column
) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
