"""A snapshot of the enriched table with one row per game."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns, quoted
from playlens.operators.lookup import LookupTable


def build_game_snapshot(
    enriched: DataFrame, constant: Collection[str] = ()
) -> LookupTable:
    """Materialize one row per game, with the first non-null value of each column ordered by ``review_id``.

    Columns are resolved independently, so a row can combine values from several reviews. Since most columns are
    already imputed, each game's first review is selected in full, and only the columns that still contain nulls are
    aggregated. Columns listed as ``constant`` per game are never aggregated.
    """
    first_review_ids = LookupTable.store(
        enriched.groupBy("app_id").agg(F.min("review_id").alias("review_id")),
        "review_id",
    )
    count_formulas = {
        f"n_values_{name}": f"count({quoted(name)})" for name in enriched.columns
    }
    snapshot = LookupTable.store(
        enriched.join(first_review_ids.keys(), "review_id", "semi"),
        "app_id",
        **count_formulas,
    )

    columns = [name for name in enriched.columns if name != "app_id"]
    columns_with_nulls = [
        name
        for name in columns
        if name not in constant and snapshot.totals[f"n_values_{name}"] < snapshot.size
    ]
    if columns_with_nulls:
        first_non_null = {
            name: f"min_by({quoted(name)}, IF({quoted(name)} IS NULL, NULL, review_id))"
            for name in columns_with_nulls
        }
        filled_df = snapshot.rows.drop(*columns_with_nulls).join(
            enriched.groupBy("app_id").agg(*formulas_to_columns(first_non_null)),
            "app_id",
        )
        snapshot = LookupTable.store(filled_df, "app_id")
    return snapshot.derive(snapshot.rows.selectExpr("app_id", *map(quoted, columns)))
