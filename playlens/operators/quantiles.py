"""Exact column quantiles without collecting or sorting the values.

Spark's ``percentile`` holds all distinct values in one task, so it is only used for tables that are known to be small.
For other tables, each pass builds a bounded-size histogram per column with map-side aggregation and finds the bin
containing the quantile. If that bin does not determine the exact value, the next pass refines only that bin. Counts
and playtimes converge in one or two passes, and each additional pass narrows the range by a factor of 65,536.

The quantile ``q`` of ``n`` values is at the zero-based position ``q * (n - 1)``, with linear interpolation.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import (
    double_array_sql,
    truncate_bits_sql,
    formulas_to_columns,
    quoted,
)
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.session import PERCENTILE_VALUES, get_size_limit

# First-pass bins have a relative width of at most 0.4%.
_FIRST_PASS_BITS = 9
NARROWING_BINS = 65_536


@dataclass(frozen=True)
class ColumnQuantiles:
    """A column's value count and its quantiles in the requested order. Quantiles are ``None`` if it has no values."""

    n_values: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _Bracket:
    """Search interval for a quantile, which is at ``position`` among the ``n`` values from ``lo`` to ``hi``."""

    lo: float = -math.inf
    hi: float = math.inf
    n: float = math.inf
    position: Fraction = Fraction(0)

    @property
    def is_settled(self) -> bool:
        return self.lo == self.hi or self.n <= 2 or self.position in (0, self.n - 1)

    @property
    def value(self) -> float | None:
        """The exact quantile if the search has converged, otherwise an estimate."""
        if self.n == 0:
            return None
        if self.lo == self.hi or self.position == 0:
            return self.lo
        fraction = float(self.position / (self.n - 1))
        return (
            self.hi if fraction == 1 else (1 - fraction) * self.lo + fraction * self.hi
        )

    @property
    def bin_width(self) -> float:
        """Bin width for the next pass: infinite until the range is known, and 0 once each value can get its own bin."""
        return (
            0.0
            if self.n <= NARROWING_BINS
            else self.hi / NARROWING_BINS - self.lo / NARROWING_BINS
        )


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    weight: str = "1",
    rank_error: float = 0.0,
    for_gaps: bool = False,
) -> dict[str, ColumnQuantiles]:
    """Compute quantiles for all columns in shared passes. Rows are weighted by ``weight``; null and NaN are ignored.

    A search stops early once its bin holds at most a fraction ``rank_error`` of the values. Set ``for_gaps`` if the
    quantiles are only needed for imputation: columns with no missing values then keep their first-pass estimate.
    Each pass reads only the columns that still need refinement.
    """
    searches = list(product(columns, quantiles))
    if not searches:
        return {}
    # All searches on a column share its first-pass histogram. The histogram of the constant provides the row count.
    initial_searches = [
        (expr, _Bracket()) for expr in (*map(_finite_double_sql, columns), "1D")
    ]
    *histograms, row_count_histogram = _compute_histograms(
        rows, weight, initial_searches
    )
    initial_histograms = dict(zip(columns, histograms))
    n_values = {name: int(bins.n.sum()) for name, bins in initial_histograms.items()}
    brackets = [
        _find_bracket(initial_histograms[name], Fraction(str(q)) * (n_values[name] - 1))
        for name, q in searches
    ]

    def needs_refinement(search_idx: int) -> bool:
        bracket, (name, _) = brackets[search_idx], searches[search_idx]
        is_required = not for_gaps or n_values[name] < row_count_histogram.n.sum()
        return (
            is_required
            and not bracket.is_settled
            and bracket.n > rank_error * n_values[name]
        )

    while pending := list(filter(needs_refinement, range(len(searches)))):
        refined_histograms = _compute_histograms(
            rows,
            weight,
            [(_finite_double_sql(searches[i][0]), brackets[i]) for i in pending],
        )
        for search_idx, bins in zip(pending, refined_histograms):
            brackets[search_idx] = _find_bracket(bins, brackets[search_idx].position)

    results = {search: bracket.value for search, bracket in zip(searches, brackets)}
    return {
        name: ColumnQuantiles(
            n_values[name], tuple(results[name, q] for q in quantiles)
        )
        for name in columns
    }


def weighted_quantiles(
    table: LookupTable,
    columns: Sequence[str],
    quantiles: Sequence[float],
    rank_error: float = 0.0,
    for_gaps: bool = False,
) -> dict[str, ColumnQuantiles]:
    """Compute weighted quantiles, equivalent to ``column_quantiles`` on ``table`` joined to the rows it summarizes."""
    if not columns or table.size * len(columns) > get_size_limit(
        table.rows.sparkSession, PERCENTILE_VALUES
    ):
        return column_quantiles(
            table.rows, columns, quantiles, WEIGHT_COLUMN, rank_error, for_gaps
        )
    unpivot_sql = f"posexplode(array({', '.join(map(_finite_double_sql, columns))})) AS (column_no, value)"
    agg_exprs = {
        "n_values": f"sum({WEIGHT_COLUMN})",
        "quantiles": f"percentile(value, {double_array_sql(quantiles)}, {WEIGHT_COLUMN})",
    }
    quantiles_df = (
        table.rows.selectExpr(WEIGHT_COLUMN, unpivot_sql)
        .dropna()
        .groupBy("column_no")
        .agg(*formulas_to_columns(agg_exprs))
    )
    results = dict.fromkeys(columns, ColumnQuantiles(0, (None,) * len(quantiles)))
    for column_idx, n_values, values in quantiles_df.collect():
        results[columns[column_idx]] = ColumnQuantiles(n_values, tuple(values))
    return results


def _finite_double_sql(name: str) -> str:
    """Return SQL that casts a column to a finite double or null. Adding 0 normalizes negative zero."""
    return f"IF(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}) + 0D, NULL)"


def _compute_histograms(
    rows: DataFrame, weight: str, searches: Sequence[tuple[str, _Bracket]]
) -> list[pd.DataFrame]:
    """Return each expression's histogram within its bracket: ascending bins with total weight ``n`` and value range."""
    exprs, brackets = zip(*searches)
    unpivot_sql = f"posexplode(array({', '.join(exprs)})) AS (search_no, value)"
    values_df = rows.selectExpr(f"bigint({weight}) AS weight", unpivot_sql)
    lo, hi, width = (
        f"{double_array_sql(getattr(bracket, field) for bracket in brackets)}[search_no]"
        for field in ("lo", "hi", "bin_width")
    )
    bin_id_sql = f"""CASE {width} WHEN double('inf') THEN {truncate_bits_sql("value", _FIRST_PASS_BITS)} WHEN 0D THEN value
                 ELSE rint((value - {lo}) / {width}) END"""
    # Spark's fast aggregation hash map buckets keys by their low bits, which are 0 in all these bin IDs. XXH64 is a
    # permutation of the 64-bit values, so it distributes the bins evenly without merging any.
    bins = (
        values_df.where(f"value >= {lo} AND value <= {hi}")
        .groupBy("search_no", F.expr(f"xxhash64({bin_id_sql}) AS bin_key"))
        .agg(
            *formulas_to_columns(
                {"n": "sum(weight)", "lo": "min(value)", "hi": "max(value)"}
            )
        )
        .toArrow()
        .to_pandas()
        .sort_values("lo")
    )
    return [bins[bins.search_no == search_idx] for search_idx in range(len(searches))]


def _find_bracket(bins: pd.DataFrame, position: Fraction) -> _Bracket:
    """Return the bin containing ``position``, or the two adjacent values if it falls between bins."""
    if bins.empty:
        return _Bracket(n=0)
    n, lo, hi = (bins[field].tolist() for field in ("n", "lo", "hi"))
    offsets = list(accumulate(n, initial=0))
    bin_idx = bisect_right(offsets, position) - 1
    position -= offsets[bin_idx]
    if position <= n[bin_idx] - 1:
        return _Bracket(lo[bin_idx], hi[bin_idx], n[bin_idx], position)
    return _Bracket(hi[bin_idx], lo[bin_idx + 1], 2, position - (n[bin_idx] - 1))
