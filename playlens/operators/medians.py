"""Compute per-group medians without collecting a group's values in a single task.

The exact median uses the same histogram search as ``quantiles``, but keeps its state in Spark because the number of
groups is unbounded. Values are aggregated into bins on the map side, so a task sees a bounded number of bins per group
regardless of skew. Each group has a bracket: its median lies at ``position`` among the ``n`` values from ``lo`` to ``hi``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.functions.numeric import truncate_bits_sql, formulas_to_columns, quoted
from playlens.operators.lookup import LookupTable
from playlens.operators.quantiles import NARROWING_BINS

# At 0.025% relative width, each bin holds one distinct playtime up to a few hundred hours, so one pass is usually enough.
_FIRST_PASS_BITS = 13

_IS_UNRESOLVED_SQL = "bracket.lo < bracket.hi AND bracket.n > 2 AND bracket.position NOT IN (0, bracket.n - 1)"
_MEDIAN_SQL = "bracket.lo + coalesce((bracket.hi - bracket.lo) * try_divide(bracket.position, bracket.n - 1), 0D)"


def approx_median_by_key(
    df: DataFrame, key: str, column: str, rank_error: float
) -> DataFrame:
    """Return ``n_values`` and an approximate ``median`` per non-null key, with relative rank error up to ``rank_error``."""
    if not 0 < rank_error < 1:
        raise ParameterError(f"rank_error must lie between 0 and 1, not {rank_error}.")
    agg_exprs = {
        "n_values": "count(value)",
        "median": f"percentile_approx(value, 0.5, {math.ceil(1 / rank_error)})",
    }
    values_df = df.filter(f"{key} IS NOT NULL").selectExpr(
        key, f"nanvl(double({quoted(column)}), NULL) AS value"
    )
    return values_df.groupBy(key).agg(*formulas_to_columns(agg_exprs))


def with_median(
    groups_df: DataFrame, df: DataFrame, key: str, column: str, rank_error: float = 0.0
) -> LookupTable:
    """Add the per-key ``median`` of ``column`` in ``df`` to ``groups_df`` (one row per key) and materialize the result."""
    if rank_error:
        medians_df = approx_median_by_key(df, key, column, rank_error).select(
            key, "median"
        )
        return LookupTable.store(groups_df.join(medians_df, key, "left"), key)
    values_df = df.selectExpr(key, f"double({quoted(column)}) AS value").filter(
        "abs(value) < double('inf')"
    )
    initial_bin_sql = truncate_bits_sql("value", _FIRST_PASS_BITS)
    brackets_df = _compute_brackets(
        values_df.withColumn("position", F.lit(None).cast("double")),
        key,
        initial_bin_sql,
    )
    table = _materialize_brackets(groups_df.join(brackets_df, key, "left"), key)
    while table.totals["n_open"]:
        narrowed_df = _narrow_brackets(table, values_df).withColumnRenamed(
            "bracket", "narrowed"
        )
        updated_df = table.rows.join(narrowed_df, key, "left").withColumn(
            "bracket", F.coalesce("narrowed", "bracket")
        )
        table = _materialize_brackets(updated_df.drop("narrowed"), key)
    return table.derive(
        table.rows.withColumn("median", F.expr(_MEDIAN_SQL)).drop("bracket")
    )


def _materialize_brackets(groups_df: DataFrame, key: str) -> LookupTable:
    return LookupTable.store(
        groups_df, key, n_open=f"count(IF({_IS_UNRESOLVED_SQL}, 1, NULL))"
    )


def _narrow_brackets(table: LookupTable, values_df: DataFrame) -> DataFrame:
    """Narrow each unresolved bracket by re-binning the values that fall within it."""
    unresolved = table.derive(
        table.rows.filter(_IS_UNRESOLVED_SQL).select("*", "bracket.*"),
        size=table.totals["n_open"],
    )
    in_range_df = unresolved.attach(
        values_df, ["lo", "hi", "position"], "inner", "value"
    ).filter("value BETWEEN lo AND hi")
    return _compute_brackets(
        in_range_df, table.key, f"rint((value - lo) / (hi - lo) * {NARROWING_BINS})"
    )


def _compute_brackets(values_df: DataFrame, key: str, bin_sql: str) -> DataFrame:
    """Return the bracket containing ``position`` for each key, using the middle rank where ``position`` is null."""
    bins_df = values_df.groupBy(key, F.expr(f"{bin_sql} AS bin_no")).agg(
        *formulas_to_columns(
            {
                "n": "count(*)",
                "lo": "min(value)",
                "hi": "max(value)",
                "position": "max(position)",
            }
        )
    )
    bin_window = Window.partitionBy(key).orderBy("bin_no")
    cumulative_df = bins_df.select(
        "*",
        F.sum("n")
        .over(bin_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("reached"),
        F.sum("n")
        .over(
            bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("total"),
        F.lead("lo").over(bin_window).alias("next_lo"),
    ).withColumn(
        "position", F.expr("coalesce(position, (total - 1) / 2) - (reached - n)")
    )
    between_bins_sql = (
        "struct(hi AS lo, next_lo AS hi, 2L AS n, position - (n - 1) AS position)"
    )
    bracket_sql = f"IF(position > n - 1, {between_bins_sql}, struct(lo, hi, n, position)) AS bracket"
    return cumulative_df.filter("position >= 0 AND position < n").selectExpr(
        key, bracket_sql
    )
