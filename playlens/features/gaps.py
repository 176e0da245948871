"""Missing value imputation: the column median for numbers, and a placeholder for strings."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from playlens.features.games import build_game_table
from playlens.functions.numeric import (
    double_literal,
    nan_to_null,
    quoted,
    with_formulas,
)
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.operators.quantiles import (
    ColumnQuantiles,
    column_quantiles,
    weighted_quantiles,
)
from playlens.session import run_in_parallel
from playlens.sources.schemas import ID_COLUMNS, get_present_columns

UNKNOWN_TEXT = "unknown"


def get_measure_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric columns other than IDs, the weight column and ``exclude``. Booleans are not numeric."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_columns
        if name not in (*ID_COLUMNS, WEIGHT_COLUMN, *exclude)
    ]


def compute_medians(
    df: DataFrame,
    lookup_tables: Sequence[LookupTable] = (),
    exclude: Collection[str] = (),
    rank_error: float = 0.0,
    for_gaps: bool = False,
) -> dict[str, ColumnQuantiles]:
    """Compute the median of each measure column. With ``for_gaps``, columns with no missing values get an estimate.

    For a column joined from one of the ``lookup_tables``, a weighted median is computed on that table instead, which
    is much cheaper.
    """
    measure_columns = get_measure_columns(df, exclude)
    base_columns = [
        name
        for name in measure_columns
        if not any(name in table.rows.columns for table in lookup_tables)
    ]
    jobs = [
        partial(
            column_quantiles,
            df,
            base_columns,
            [0.5],
            rank_error=rank_error,
            for_gaps=for_gaps,
        )
    ]
    for table in lookup_tables:
        jobs.append(
            partial(
                weighted_quantiles,
                table,
                get_present_columns(table.rows, measure_columns),
                [0.5],
                rank_error,
                for_gaps,
            )
        )
    return {
        name: median
        for result in run_in_parallel(df.sparkSession, *jobs)
        for name, median in result.items()
    }


def impute_missing_values(
    df: DataFrame, column_medians: Mapping[str, ColumnQuantiles]
) -> DataFrame:
    """Fill nulls in all string columns and in the columns of ``column_medians``, casting the latter to double."""
    fill_formulas = {}
    for name, dtype in df.dtypes:
        if name in column_medians:
            fill_formulas[name] = (
                f"coalesce(double({quoted(name)}), {double_literal(*column_medians[name].values)})"
            )
        elif dtype == "string":
            fill_formulas[name] = f"coalesce({quoted(name)}, '{UNKNOWN_TEXT}')"
    return with_formulas(df, fill_formulas)


def join_catalog_and_impute(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Join each review to its game's catalog columns and impute missing values."""

    def build_catalog_with_medians() -> tuple[LookupTable, dict[str, ColumnQuantiles]]:
        table = build_game_table(reviews, games, only=games.columns)
        return table, weighted_quantiles(table, get_measure_columns(table.rows), [0.5])

    (catalog, game_medians), review_medians = run_in_parallel(
        reviews.sparkSession,
        build_catalog_with_medians,
        lambda: compute_medians(reviews),
    )
    return impute_missing_values(
        catalog.attach(nan_to_null(reviews)), review_medians | game_medians
    )
