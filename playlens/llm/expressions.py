"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an integer array using ``combine``, starting from 0.

    Appending to an array copies it, so the elements are processed in blocks of about sqrt(n).
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(items) + 1, block_size),
            lambda start: F.slice(items, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        prefixes = F.slice(prefixes, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 1, F.size(block)),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
