"""Deduplicate records by keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the SQL expressions ``order_by``. Nulls count as oldest.

    This uses an aggregation, so a hot key is reduced to one row per task on the map side before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*map(F.expr, order_by)))
    return (
        df.groupBy(*key_columns)
        .agg(latest_record.alias("_newest"))
        .select(*key_columns, "_newest.*")
        .select(*df.columns)
    )
