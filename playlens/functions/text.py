"""Strict parsers for string columns. Each returns null for malformed input.

Spark's built-in casts are lenient and accept ``1e3``, ``yes`` and ``2020-1-5``, so a regex guards each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column, allow_plus: bool = False) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    sign = "[+-]?" if allow_plus else "-?"
    return F.when(text.rlike(rf"\A{sign}[0-9]++\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part as a finite double."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z") & (F.abs(value) < float("inf")), value
    )


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in exactly the format ``yyyy-MM-dd``."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


PARSER_BY_TYPE = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_day,
    "boolean": parse_flag,
    "string": lambda text: text,
}
