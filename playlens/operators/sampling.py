"""Deterministic exact-size random sampling and random ordering.

Each review gets a seeded hash of its ID (the ``ticket`` column). The rows with the ``k`` smallest hashes form a uniform
sample without replacement. The ``k``-th smallest hash is found with histograms, so the sample itself is a plain filter:
no rows are sorted or shuffled, and the sample can be as large as the table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playlens.functions.chance import sampling_hash
from playlens.functions.numeric import formulas_to_columns, quoted
from playlens.session import get_task_count
from playlens.sources.schemas import LABEL
from playlens.sources.scratch import materialize
from playlens.sources.tables import create_small_table

_SORT_KEY_BITS = 64
_FIRST_PASS_BITS = 10
_LATER_PASS_BITS = 14
# Oversampling margin for a presample. It exceeds ten standard deviations at any sample size.
_SPARE_SHARE, _SPARE_ROWS = 0.05, 1000
# Materializing a larger fraction of the table would cost more than the scans it saves.
_MAX_PRESAMPLE_FRACTION = 0.2
_BIN_AGGREGATES = {
    "lo": "min(ticket)",
    "hi": "max(ticket)",
    "positive": f"count_if({LABEL})",
    "negative": f"count_if(NOT {LABEL})",
    "total": "count(*)",
}


@dataclass(frozen=True)
class ClassCounts:
    """Row counts of the positive and negative classes."""

    positive: int
    negative: int

    @property
    def total(self) -> int:
        return self.positive + self.negative

    @property
    def smaller(self) -> int:
        return min(self.positive, self.negative)


@dataclass(frozen=True)
class Sample:
    """The filter predicate that selects the sampled rows, and the class counts before and after sampling."""

    is_drawn: Column
    before: ClassCounts
    after: ClassCounts


class HashSampler:
    """Samples the labeled ``rows`` by hash. Samplers with a different seed or salt are independent."""

    def __init__(self, rows: DataFrame, seed: int, salt: str):
        self._ticket = sampling_hash("review_id", seed, salt)
        self._tickets = filter_labeled(rows).select(LABEL, self._ticket.alias("ticket"))
        self._bins = _count_bins(self._tickets, _SORT_KEY_BITS - _FIRST_PASS_BITS)
        self.counts = _sum_bins(self._bins)

    def uniform(self, size: int) -> Sample:
        """Sample ``size`` rows regardless of class, or all rows if there are fewer."""
        (bins,) = self._lowest(total=size)
        return Sample(
            F.col(LABEL).isNotNull() & self._is_within(bins),
            self.counts,
            _sum_bins(bins),
        )

    def balanced(self, max_per_class: int | None = None) -> Sample:
        """Sample each class down to the size of the minority class, capped at ``max_per_class``."""
        size = (
            self.counts.smaller
            if max_per_class is None
            else min(self.counts.smaller, max_per_class)
        )
        return self.by_class(ClassCounts(size, size))

    def stratified(self, size: int) -> Sample:
        """Sample ``size`` rows while preserving the class proportions, or all rows if there are fewer."""
        if self.counts.total <= size:
            return self.by_class(self.counts)
        n_positive = size * self.counts.positive // self.counts.total
        return self.by_class(ClassCounts(n_positive, size - n_positive))

    def by_class(self, sizes: ClassCounts) -> Sample:
        """Sample the given number of rows per class. With the same seed and salt, larger samples contain smaller ones."""
        positive_filter, negative_filter = map(
            self._is_within,
            self._lowest(positive=sizes.positive, negative=sizes.negative),
        )
        return Sample(
            F.when(F.col(LABEL), positive_filter)
            .when(~F.col(LABEL), negative_filter)
            .otherwise(False),
            self.counts,
            sizes,
        )

    def _is_within(self, bins: list[Row]) -> Column:
        return self._ticket <= bins[-1].hi if bins else F.lit(False)

    def _lowest(self, **sizes: int) -> list[list[Row]]:
        """For each count column, return the lowest bins whose counts sum to exactly the requested size.

        A boundary bin that exceeds the size is split by another pass over the hashes, shared by all count columns.
        """
        while True:
            selected_bins, bins_to_split = [], set()
            for count_col, size in sizes.items():
                cumulative_counts = list(
                    accumulate(
                        (bin_row[count_col] for bin_row in self._bins), initial=0
                    )
                )
                bins = self._bins[: bisect_left(cumulative_counts, size)]
                if (
                    bins
                    and cumulative_counts[len(bins)] > size
                    and bins[-1].lo < bins[-1].hi
                ):
                    bins_to_split.add(bins[-1])
                selected_bins.append(bins)
            if not bins_to_split:
                return selected_bins
            self._split(bins_to_split)

    def _split(self, bins: set[Row]) -> None:
        hashes_df = self._tickets.filter(
            " OR ".join(
                f"ticket BETWEEN {bin_row.lo} AND {bin_row.hi}" for bin_row in bins
            )
        )
        large_bins = [
            bin_row for bin_row in bins if bin_row.total > 2**_LATER_PASS_BITS
        ]
        shift = max(
            [
                0,
                *(
                    (bin_row.hi - bin_row.lo).bit_length() - _LATER_PASS_BITS
                    for bin_row in large_bins
                ),
            ]
        )
        refined_bins = _count_bins(hashes_df, shift)
        self._bins = sorted(
            [bin_row for bin_row in self._bins if bin_row not in bins] + refined_bins
        )


def filter_labeled(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return rows.filter(f"{LABEL} IS NOT NULL")


def count_classes(rows: DataFrame, weight: str = "1") -> ClassCounts:
    """Count the rows in each class, weighted by ``weight``."""
    sum_exprs = (
        f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"
        for condition in (LABEL, f"NOT {LABEL}")
    )
    return ClassCounts(*rows.selectExpr(*sum_exprs).first())


def presample(
    rows: DataFrame, size: int, n_labeled: int, seed: int, salt: str
) -> DataFrame:
    """Materialize a subset of ``rows`` containing the ``size`` smallest hashes, so sampling passes scan only that subset.

    Hashes are uniformly distributed, so the cutoff can be estimated from ``n_labeled``. Returns ``rows`` unchanged if
    the subset would not be much smaller, or if it has too few rows, which can happen with duplicate IDs.
    """
    target_size = math.ceil(max(size, 0) * (1 + _SPARE_SHARE)) + _SPARE_ROWS
    if target_size > _MAX_PRESAMPLE_FRACTION * n_labeled:
        return rows
    cutoff = 2**_SORT_KEY_BITS * target_size // n_labeled - 2 ** (_SORT_KEY_BITS - 1)
    presample_df = materialize(
        filter_labeled(rows).filter(sampling_hash("review_id", seed, salt) < cutoff)
    )
    return presample_df if presample_df.count() >= size else rows


def downsample_majority_class(rows: DataFrame, seed: int) -> DataFrame:
    """Downsample the majority class. Classes are balanced only in expectation, which needs one count and no histogram."""
    counts = count_classes(rows)
    if counts.positive == counts.negative:
        return filter_labeled(rows)
    if counts.smaller == 0:
        return rows.filter(F.lit(False))
    cutoff = 2**_SORT_KEY_BITS * counts.smaller // (
        counts.total - counts.smaller
    ) - 2 ** (_SORT_KEY_BITS - 1)
    is_minority_class = F.col(LABEL) == (counts.positive < counts.negative)
    return filter_labeled(rows).filter(
        is_minority_class | (sampling_hash("review_id", seed, "thinned") < cutoff)
    )


def add_random_row_numbers(
    rows: DataFrame, seed: int, salt: str = "order"
) -> DataFrame:
    """Add ``row_no``, each review's zero-based index in a uniformly random order.

    Rows are numbered within equal-width hash ranges, a few dozen per task, then offset by the row count of the
    preceding ranges.
    """
    spark = rows.sparkSession
    hash_col = sampling_hash("review_id", seed, salt)
    bucketed_df = rows.withColumn(
        "_range",
        F.shiftright(
            hash_col, _SORT_KEY_BITS - (16 * get_task_count(spark)).bit_length()
        ),
    )
    sizes = dict(sorted(bucketed_df.groupBy("_range").count().collect()))
    offsets_df = create_small_table(
        spark,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        "_range bigint, _start bigint",
    )
    return (
        bucketed_df.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy("_range").orderBy(hash_col)),
        )
        .join(F.broadcast(offsets_df), "_range")
        .selectExpr(*map(quoted, rows.columns), "_start + _place - 1 AS row_no")
    )


def _count_bins(hashes_df: DataFrame, shift: int) -> list[Row]:
    """Bin hashes by dropping their low ``shift`` bits, and return each bin's range and class counts, sorted ascending."""
    return sorted(
        hashes_df.groupBy(F.shiftright("ticket", shift))
        .agg(*formulas_to_columns(_BIN_AGGREGATES))
        .select(*_BIN_AGGREGATES)
        .collect()
    )


def _sum_bins(bins: list[Row]) -> ClassCounts:
    return ClassCounts(
        sum(bin_row.positive for bin_row in bins),
        sum(bin_row.negative for bin_row in bins),
    )
