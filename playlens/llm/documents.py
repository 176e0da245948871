"""Shared helpers for document DataFrames, which have at least ``doc_id`` and ``text`` columns.

Findings are keyed by the id plus a hash of the id and text, so they join back to the correct row even when ids are
null or duplicated.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.lookup import LookupTable
from playlens.sources.schemas import require_columns

ROW_KEY = ("doc_id", "row_hash")
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1


def row_key_columns() -> list[Column]:
    """Return the expressions that compute the ``ROW_KEY`` columns from a document row."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), F.xxhash64(doc_id, "text").alias("row_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``, with nulls filled."""
    require_columns(docs.columns, ["doc_id", "text"], "documents")
    return docs.select(*row_key_columns(), F.coalesce("text", F.lit("")).alias("text"))


def annotate(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    are_rare: bool = True,
) -> DataFrame:
    """Left-join ``findings`` to ``docs``, and add or replace the columns returned by ``build_columns``.

    ``findings`` is a materialized table of ``ROW_KEY`` and ``finding``. ``build_columns`` receives the finding, which
    is null for unmatched rows. Set ``are_rare`` when findings are expected to be sparse: they are then broadcast if
    their measured size allows it, which avoids shuffling the text.
    """
    temp_col = temp_column_name()
    lookup_df = findings.select(F.struct(*ROW_KEY, "finding").alias(temp_col))
    if are_rare and LookupTable.measure(findings, "row_hash").fits_broadcast(
        findings.columns
    ):
        lookup_df = F.broadcast(lookup_df)
    lookup_struct = F.col(temp_col)
    join_conditions = [
        doc_key == lookup_struct[key_name]
        for doc_key, key_name in zip(row_key_columns(), ROW_KEY)
    ]
    return (
        docs.join(lookup_df, join_conditions, "left")
        .withColumns(dict(build_columns(lookup_struct["finding"])))
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions of about ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, math.ceil(total_size / partition_size))
