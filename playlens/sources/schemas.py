"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from playlens.errors import SchemaError
from playlens.functions.numeric import quoted

LABEL = "is_recommended"
ID_COLUMNS = ("review_id", "user_id", "app_id")
PLATFORMS = ("win", "mac", "linux")
REVIEW_MEASURES = ("hours", "helpful", "funny")
CATALOG_MEASURES = ("positive_ratio", "user_reviews", "price_final", "discount")

REVIEWS = {
    "review_id": "bigint",
    "user_id": "bigint",
    "app_id": "bigint",
    "review_date": "string",
    "hours": "double",
    "helpful": "bigint",
    "funny": "bigint",
    LABEL: "boolean",
}
GAMES = {
    "app_id": "bigint",
    "title": "string",
    "win": "boolean",
    "mac": "boolean",
    "linux": "boolean",
    "positive_ratio": "bigint",
    "user_reviews": "bigint",
    "price_final": "double",
    "discount": "double",
}
TABLES = {
    "reviews": REVIEWS,
    "games": GAMES,
    "user_accounts": {
        "user_id": "bigint",
        "products": "bigint",
        "reviews_written": "bigint",
    },
    "games_metadata": {
        "app_id": "bigint",
        "description": "string",
        "tags": "array<string>",
    },
    "liked_games": {"request_id": "bigint", "app_id": "bigint"},
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "ids": "string",
    },
    "review_updates": {"update_id": "bigint", "changed_at": "timestamp_ntz", **REVIEWS},
    "review_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "catalog_lines": {
        "line_id": "bigint",
        "exported_at": "timestamp_ntz",
        "line": "string",
    },
    "metadata_lines": {"line_id": "bigint", "line": "string"},
}
OPTIONAL_COLUMNS = {"games": (*PLATFORMS, "discount")}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a ``name: type`` mapping to a Spark DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def get_required_columns(table: str) -> list[str]:
    """Return the required columns of an input table."""
    return [
        name for name in TABLES[table] if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def get_present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, deduplicated and in the given order."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in available]


def require_columns(
    actual: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaError`` if any required column is missing."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise SchemaError(
            f"Missing from {source_name}: {', '.join(missing)}. Columns found: {', '.join(actual)}."
        )
