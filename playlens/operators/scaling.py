"""Z-score standardization using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playlens.functions.numeric import double_literal, formulas_to_columns, zero_filled

# Means of equal values can differ by floating-point error. Treat such a column as constant, or its z-scores are noise.
_MOMENTS = {
    "n": "count(*)",
    "mean": "avg(value)",
    "deviation": "stddev_pop(value)",
    "varies": "max(value) - min(value) > 1e-13 * max(abs(value))",
}


@dataclass(frozen=True)
class Scaler:
    """The z-score SQL expression for each column, and the number of rows the scaler was fitted on."""

    z_scores: dict[str, str]
    n_rows: int


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Compute the mean and standard deviation of ``zero_filled`` columns in one pass. Constant columns get z-score 0."""
    # The trailing constant ensures rows are counted even when there are no columns.
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join([*map(zero_filled, columns), '0D'])})) AS (place, value)"
    )
    moments = (
        unpivoted_df.groupBy("place").agg(*formulas_to_columns(_MOMENTS)).collect()
    )
    z_scores = dict.fromkeys(columns, "0D")
    for stats in moments:
        if stats.varies and stats.deviation > 0:
            name = columns[stats.place]
            z_scores[name] = (
                f"({zero_filled(name)} - {double_literal(stats.mean)}) / {double_literal(stats.deviation)}"
            )
    return Scaler(z_scores, moments[0].n if moments else 0)
