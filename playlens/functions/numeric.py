"""Null-safe arithmetic on columns.

Features are defined as ``name: SQL formula`` mappings, which read like their definitions and can be shared by batch
and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Added to a mean in a denominator to avoid division by zero.
EPSILON = 1e-6


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def formulas_to_columns(formulas: Mapping[str, str]) -> list[Column]:
    """Convert a ``name: SQL formula`` mapping to a list of aliased columns."""
    return [
        F.expr(f"{formula} AS {quoted(name)}") for name, formula in formulas.items()
    ]


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add or replace the columns of a ``name: SQL formula`` mapping in a single projection."""
    return (
        df.withColumns({name: F.expr(formula) for name, formula in formulas.items()})
        if formulas
        else df
    )


def double_literal(value: float | None) -> str:
    """Return an exact SQL literal for a double, which may be infinite or null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles, without loss of precision.

    Spark does not inline array constants in generated code, so rerunning a plan with different array values reuses
    the compiled code.
    """
    return _array_literal_sql([repr(float(value)) for value in values], "DOUBLE")


def int_array_sql(values: Iterable[int]) -> str:
    """Return SQL for an array of integers."""
    return _array_literal_sql(map(str, values), "INT")


def _array_literal_sql(elements: Iterable[str], element_type: str) -> str:
    """Build an array by splitting and casting one string, which keeps the expression tree small at any length."""
    return f"CAST(split('{','.join(elements)}', ',') AS ARRAY<{element_type}>)"


def truncate_bits_sql(value: str, bits: int) -> str:
    """Return SQL that reduces a number to ``bits`` significant bits, preserving sort order.

    The result serves as a histogram bin without knowing the value range. There are fewer than ``300 * 2 ** bits`` bins.
    Uses Veltkamp's splitting (Dekker 1971).
    """
    clamped = f"double(float(least(greatest({value}, -1e38), 1e38)))"
    scaled = f"({clamped} * {2 ** (53 - bits) + 1}D)"
    return f"({scaled} - ({scaled} - {clamped}))"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, because aggregates skip null but propagate NaN."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return with_formulas(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def zero_filled(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double: true becomes 1; false, null and NaN become 0."""
    return f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)"


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
