"""Join a large, skewed fact table to a lookup table with one row per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from playlens.functions.numeric import formulas_to_columns, quoted
from playlens.operators.key_filter import KeyBloomFilter
from playlens.session import get_broadcast_limit, get_task_count
from playlens.sources.buckets import BucketSpec
from playlens.sources.scratch import materialize, materialize_in_buckets

# Optional lookup table column holding the number of fact rows for each key.
WEIGHT_COLUMN = "n_rows"

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_ROW_BYTES = 32
_FIELD_BYTES = 8
_SLICES_PER_TASK = 8
_ROWS_PER_BUCKET = 1_000_000
# A key cannot be split across buckets, so no key may exceed this many buckets' worth of rows or half the rows per core.
_MAX_BUCKETS_PER_KEY = 4


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``, together with its aggregate statistics (``totals``).

    The columns a join needs are broadcast if their measured size is within ``spark.playlens.broadcastBytes``.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its share of the rows.
    Hot keys are detected from ``measured``, the table before any filtering, because a key that was filtered out of the
    lookup table is still present in the fact table.
    """

    rows: DataFrame
    key: str
    totals: Mapping[str, Any]
    measured: DataFrame
    may_broadcast: bool = True
    sieve: KeyPrefilter | None = None

    @classmethod
    def measure(cls, rows: DataFrame, key: str, **totals: str) -> LookupTable:
        """Compute size statistics for an already materialized table, plus any extra aggregates ``totals``, in one pass."""
        return cls(
            rows,
            key,
            rows.agg(*formulas_to_columns(_size_expressions(rows) | totals))
            .first()
            .asDict(),
            rows,
        )

    @classmethod
    def store(
        cls, rows: DataFrame, key: str, buckets: BucketSpec | None = None, **totals: str
    ) -> LookupTable:
        """Materialize ``rows`` and ``measure`` the result. Pass ``buckets`` to preserve the input's bucketing."""
        return cls.measure(
            materialize_in_buckets(rows, buckets) if buckets else materialize(rows),
            key,
            **totals,
        )

    def derive(self, rows: DataFrame, **totals: Any) -> LookupTable:
        """Return a copy backed by ``rows``, which is this table after filtering or adding numeric columns.

        Statistics that are not overridden in ``totals`` are carried over as upper bounds.
        """
        return replace(self, rows=rows, totals={**self.totals, **totals}, sieve=None)

    def part(self, condition: str, **totals: Any) -> LookupTable:
        """Return the subset matching ``condition``, treated as a separately measured table with statistics ``totals``."""
        filtered_df = self.rows.filter(condition)
        return replace(self.derive(filtered_df, **totals), measured=filtered_df)

    def always_shuffled(self) -> LookupTable:
        """Return a copy with broadcasting disabled.

        Use this for tables that grow with the fact table, so that a small test run uses the same plan as the full job.
        """
        return replace(self, may_broadcast=False)

    @property
    def size(self) -> int:
        """The row count at the time the table was measured."""
        return self.totals["size"]

    def fits_broadcast(self, columns: Sequence[str] = ()) -> bool:
        """Return whether the join key and ``columns`` can be broadcast."""
        n_bytes = self.size * (_ROW_BYTES + _FIELD_BYTES * len(columns))
        if {self.key, *columns} & set(_variable_width_columns(self.rows)):
            n_bytes += self.totals["variable_bytes"]
        return self.may_broadcast and n_bytes <= get_broadcast_limit(
            self.rows.sparkSession
        )

    def attach(
        self,
        fact_df: DataFrame,
        columns: Sequence[str] | None = None,
        how: str = "left",
        salt_by: str = "review_id",
        reread: bool = False,
    ) -> DataFrame:
        """Join ``columns`` onto ``fact_df``. By default, all lookup columns except the weight column are added.

        ``salt_by`` is a column of ``fact_df`` whose values vary within a key. Set ``reread`` if the result will be read
        more than once: a shuffle join is then materialized to avoid repeating the shuffle.
        """
        if columns is None:
            columns = [
                name
                for name in self.rows.columns
                if name not in (self.key, WEIGHT_COLUMN)
            ]
        lookup_df = self.rows.selectExpr(*map(quoted, [self.key, *columns]))
        output_columns = list(map(quoted, [*fact_df.columns, *columns]))
        if self.fits_broadcast(columns):
            return fact_df.join(F.broadcast(lookup_df), self.key, how).selectExpr(
                *output_columns
            )
        joined_df = self._salted_join(fact_df, lookup_df, how, salt_by).selectExpr(
            *output_columns
        )
        return materialize(joined_df) if reread else joined_df

    def attach_in_buckets(
        self, fact_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Like ``attach``, for a fact table bucketed by the join key. The fact rows are not shuffled, sorted or copied.

        Each task holds one bucket's lookup rows in memory, which are fewer than that bucket's bounded number of fact
        rows. If the lookup table has the same bucketing, it is not shuffled either.
        """
        if self.fits_broadcast(columns):
            return self.attach(fact_df, columns)
        lookup_df = self.rows.selectExpr(*map(quoted, [self.key, *columns])).hint(
            "shuffle_hash"
        )
        return fact_df.join(lookup_df, self.key, "left").selectExpr(
            *map(quoted, [*fact_df.columns, *columns])
        )

    def buckets(self) -> BucketSpec | None:
        """Return a spec for bounded-size fact table buckets based on the weights, or ``None`` if a key is too hot."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_rows = self.totals["weight"]
        if self.totals["max_weight"] > min(
            _MAX_BUCKETS_PER_KEY * _ROWS_PER_BUCKET, n_rows / n_cores / 2
        ):
            return None
        return BucketSpec(
            self.key, n_cores * max(1, math.ceil(n_rows / _ROWS_PER_BUCKET / n_cores))
        )

    def narrowed_to(self, batch_df: DataFrame) -> LookupTable:
        """Filter a large lookup table to the keys in a small batch, to avoid shuffling the whole table."""
        if self.fits_broadcast(self.rows.columns):
            return self
        batch_keys = LookupTable.store(batch_df.select(self.key).distinct(), self.key)
        return LookupTable.store(
            self.rows.join(batch_keys.keys(), self.key, "semi"), self.key
        )

    def keys(self) -> DataFrame:
        """Return the key column, for joins with tables that also have unique keys and so need no salting."""
        keys_df = self.rows.select(self.key)
        return F.broadcast(keys_df) if self.fits_broadcast() else keys_df

    def broadcast_part(self, max_keys: int) -> LookupTable:
        """Return this table if it is small, or else a weighted sample of it whose keys can be broadcast."""
        if self.size <= max_keys and self.fits_broadcast():
            return self
        sample_size = min(
            max_keys, get_broadcast_limit(self.rows.sparkSession) // (2 * _ROW_BYTES)
        )
        stride = math.ceil((self.totals["weight"] + 1) / max(sample_size, 1))
        return self.derive(
            self.rows.filter(
                F.pmod(F.xxhash64(self.key), stride) < F.col(WEIGHT_COLUMN)
            ),
            size=sample_size,
        )

    def key_filter(self) -> KeyBloomFilter:
        """Build and materialize a Bloom filter of the keys, which can be broadcast even when the keys cannot."""
        bloom_filter = KeyBloomFilter.of(self.rows, self.key, self.size)
        return replace(bloom_filter, words=materialize(bloom_filter.words))

    def restrict(self, fact_df: DataFrame, reread: bool = False) -> DataFrame:
        """Return the fact rows whose key is in this table (a left semi join)."""
        return self.attach(fact_df, (), "left_semi", reread=reread)

    def among(self, other_keys_df: DataFrame) -> LookupTable:
        """Return this table with a Bloom prefilter for ``separate``, unless its keys can be broadcast.

        Every key in the fact table must be in either this table or ``other_keys_df``.
        """
        if self.fits_broadcast():
            return self
        bloom_filter = self.key_filter()
        return replace(
            self,
            sieve=KeyPrefilter(
                bloom_filter,
                LookupTable.store(
                    bloom_filter.passed(other_keys_df.select(self.key)), self.key
                ),
            ),
        )

    def separates_in_place(self) -> bool:
        """Return whether ``separate`` can run without shuffling any fact rows."""
        return (self.sieve.mistaken if self.sieve else self).fits_broadcast()

    def separate(self, fact_df: DataFrame, reread: bool = False) -> DataFrame:
        """Like ``restrict``, but shuffle few or no fact rows if a prefilter was built with ``among``.

        The Bloom filter's known false positives are removed with an anti join. If they are too large to broadcast, a
        second Bloom filter is built from them, and only the rows that pass both filters are joined.
        """
        if self.sieve is None:
            return self.restrict(fact_df, reread)
        candidates_df = self.sieve.wanted.passed(fact_df)
        false_positives = self.sieve.mistaken
        if false_positives.fits_broadcast():
            return false_positives.exclude(candidates_df)
        false_positive_filter = false_positives.key_filter()
        confirmed_df = false_positive_filter.rejected(candidates_df).filter(
            F.col(self.key).isNotNull()
        )
        return confirmed_df.union(
            self.restrict(false_positive_filter.passed(candidates_df), reread)
        )

    def sift(self, fact_df: DataFrame) -> DataFrame:
        """Approximate ``restrict`` without a shuffle. The result may include Bloom filter false positives."""
        return (
            self.restrict(fact_df)
            if self.fits_broadcast()
            else self.key_filter().passed(fact_df)
        )

    def exclude(self, fact_df: DataFrame) -> DataFrame:
        """Return the fact rows whose key is non-null and not in this table (a left anti join).

        The weights are ignored because they do not describe those rows.
        """
        unweighted = self.derive(self.rows.select(self.key))
        return unweighted.attach(
            fact_df.filter(F.col(self.key).isNotNull()), (), "left_anti"
        )

    def cluster(self, fact_df: DataFrame) -> DataFrame:
        """Like ``restrict``, but keep each key's rows contiguous. A hot key is split into runs across several tasks."""
        joined_df = self._salted_join(
            fact_df, self.rows.select(self.key), "left_semi", "review_id"
        )
        return joined_df.selectExpr(*map(quoted, fact_df.columns))

    def _salted_join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str, salt_by: str
    ) -> DataFrame:
        n_slices = _SLICES_PER_TASK * get_task_count(fact_df.sparkSession)
        is_balanced = (
            WEIGHT_COLUMN in self.rows.columns
            and self.totals["max_weight"] * n_slices <= self.totals["weight"]
        )
        if is_balanced and how != "left":
            return fact_df.join(lookup_df.hint("merge"), self.key, how)
        salt_column, salt_count_column = (
            _unique_column_name(name, fact_df, lookup_df)
            for name in ("_salt", "_salts")
        )
        hot_keys_df = F.broadcast(
            self._hot_keys(fact_df, n_slices).toDF(self.key, salt_count_column)
        )
        # Salt null keys too: they never match, but an outer join would send them all to one task.
        salt_count = F.expr(
            f"IF({self.key} IS NULL, {n_slices}, coalesce({salt_count_column}, 1))"
        )
        salted_df = fact_df.join(hot_keys_df, self.key, "left").withColumn(
            salt_column, F.pmod(F.hash(salt_by), salt_count)
        )
        replicated_df = lookup_df.join(hot_keys_df, self.key, "left").withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_df.drop(salt_count_column).join(
            replicated_df.drop(salt_count_column).hint("merge"),
            [self.key, salt_column],
            how,
        )

    def _hot_keys(self, fact_df: DataFrame, n_slices: int) -> DataFrame:
        """Return each key with more than ``1 / n_slices`` of the rows (fewer than ``n_slices`` keys) and its salt count."""
        if WEIGHT_COLUMN in self.rows.columns:
            counts_df = self.measured
            total_rows = F.lit(self.totals["weight"])
        else:
            counts_df = fact_df.groupBy(self.key).agg(F.count("*").alias(WEIGHT_COLUMN))
            total_rows = counts_df.agg(F.sum(WEIGHT_COLUMN)).scalar()
        salt_count = F.ceil(F.try_divide(WEIGHT_COLUMN, total_rows) * n_slices).cast(
            "int"
        )
        return counts_df.select(self.key, salt_count.alias("_salts")).filter(
            "_salts > 1"
        )


@dataclass(frozen=True)
class KeyPrefilter:
    """A Bloom filter of the target keys (``wanted``) and a table of its known false positives (``mistaken``)."""

    wanted: KeyBloomFilter
    mistaken: LookupTable


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _variable_width_columns(rows: DataFrame) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]


def _size_expressions(rows: DataFrame) -> dict[str, str]:
    length_exprs = [
        f"coalesce(sum(octet_length(string({quoted(name)}))), 0)"
        for name in _variable_width_columns(rows)
    ]
    agg_exprs = {"size": "count(*)", "variable_bytes": " + ".join(length_exprs) or "0"}
    if WEIGHT_COLUMN in rows.columns:
        agg_exprs |= {
            "weight": f"coalesce(sum({WEIGHT_COLUMN}), 0)",
            "max_weight": f"coalesce(max({WEIGHT_COLUMN}), 0)",
        }
    return agg_exprs
