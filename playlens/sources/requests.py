"""Parsing of the online request log, which stores liked games as a string of comma-separated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import parse_integer

WELL_FORMED = "well_formed"
EMPTY = "empty"
MALFORMED = "malformed"

_WHITESPACE = " \t\r\n"


def classify_requests(log_df: DataFrame) -> DataFrame:
    """Add ``kind`` and ``app_ids`` columns. ``app_ids`` holds the ids in order for well-formed requests, else null.

    A request is malformed if any of its tokens is not a 64-bit integer.
    """
    parsed_ids = F.transform(
        F.split("ids", ","),
        lambda token: parse_integer(F.btrim(token, F.lit(_WHITESPACE)), True),
    )
    kind = (
        F.when(F.col("ids").isNull() | (F.col("ids") == ""), EMPTY)
        .when(F.exists("app_ids", lambda app_id: app_id.isNull()), MALFORMED)
        .otherwise(WELL_FORMED)
    )
    classified_df = log_df.withColumn("app_ids", parsed_ids).withColumn("kind", kind)
    return classified_df.withColumn(
        "app_ids", F.when(F.col("kind") == WELL_FORMED, F.col("app_ids"))
    )


def deduplicate_requests(log_df: DataFrame) -> DataFrame:
    """Deduplicate and classify requests. Rows that share a ``request_id`` are assumed to be exact duplicates."""
    return classify_requests(log_df.distinct())


def explode_liked_ids(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, token_no, app_id)`` row for each id in the well-formed requests."""
    tokens = requests.selectExpr("request_id", "posexplode(app_ids) AS (place, app_id)")
    return tokens.selectExpr("request_id", "place + 1 AS token_no", "app_id")


def get_malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the malformed requests with their original columns."""
    return requests.filter(F.col("kind") == MALFORMED).drop("app_ids", "kind")
