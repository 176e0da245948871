"""A streaming activity filter that buffers rows until their key reaches a minimum row count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.numeric import formulas_to_columns, with_formulas
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.scratch import materialize
from playlens.streaming.batches import ResultLog

_COUNTS = ("n_before", WEIGHT_COLUMN)
# Cumulative row count of a key, up to and including the batch that recorded it.
_TOTAL = f"n_before + {WEIGHT_COLUMN}"


@dataclass(frozen=True)
class ThresholdResult:
    """The result of one batch: rows that passed, including previously buffered ones, and new rows to buffer."""

    passed: DataFrame
    waiting: DataFrame


class ActivityThresholdFilter:
    """Buffers the rows of a key until it has ``min_rows``, then emits them and all later rows.

    State is kept in two tables: ``counts`` per key, and the buffered rows in ``held``, fewer than ``min_rows`` per key.
    Unlike keyed streaming state, this never sends all rows of a hot key to one task. Neither table is rewritten on a
    schedule: stale counts and released rows are dropped when their batches are compacted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, key: str, min_rows: int):
        self.key = key
        self.min_rows = min_rows
        self.counts = ResultLog(
            spark, output_dir, f"counts_by_{key}", self._latest_counts
        )
        self.held = ResultLog(spark, output_dir, f"held_by_{key}", self._still_held)
        self._is_open = f"{_TOTAL} >= {min_rows}"

    def admit(
        self, df: DataFrame, batch_no: int, stored: bool = False
    ) -> ThresholdResult:
        """Update the counts with one batch and split its rows into ``passed`` and ``waiting``.

        The caller must write the waiting rows to ``held`` before the batch ends.

        Only state from earlier batches is read, so replaying a batch gives the same result. New and buffered rows are
        joined to the counts in a single join that salts hot keys. If the batch's keys can be broadcast, the state is
        scanned but not shuffled. Buffered rows are read only if the batch releases some.

        The joined rows are materialized, partitioned by whether they pass. If ``stored`` indicates that ``df`` is
        already materialized, it is rewritten only when the join requires a shuffle.
        """
        release_condition = (
            f"n_before BETWEEN 1 AND {self.min_rows - 1} AND {self._is_open}"
        )
        counts = self.counts.write(self._count(df, batch_no), batch_no)
        lookup = LookupTable.measure(
            counts, self.key, n_releasing=f"count_if({release_condition})"
        )
        candidates_df = df.selectExpr("*", "false AS is_held")
        if lookup.totals["n_releasing"]:
            candidates_df = candidates_df.unionByName(
                self.held.read(batch_no - 1).selectExpr("*", "true AS is_held")
            )
        joined_df = lookup.attach(candidates_df, _COUNTS, "inner").filter(
            f"NOT is_held OR ({release_condition})"
        )
        flagged_df = with_formulas(joined_df, {"is_open": self._is_open}).drop(*_COUNTS)
        if not (stored and lookup.fits_broadcast(_COUNTS)):
            flagged_df = materialize(flagged_df, split_by="is_open")
        passed_df = flagged_df.filter("is_open")
        waiting_df = flagged_df.filter("NOT is_open AND NOT is_held")
        return ThresholdResult(
            passed_df.select(*df.columns), waiting_df.select(*df.columns)
        )

    def _count(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Return each batch key's row count in this batch (the weight column) and in earlier ones (``n_before``).

        The batch is scanned once. After that, even a hot key has at most one row per batch range of the state.
        """
        key = self.key
        batch_counts = (
            df.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(*formulas_to_columns({WEIGHT_COLUMN: "count(*)", "n_before": "0L"}))
        )
        if not batch_no:
            return batch_counts
        lookup = LookupTable.store(batch_counts, key)
        prior_counts = self.counts.read(batch_no - 1)
        # Pre-filter only with a broadcast join: a shuffle join would move the whole state, just as the window does.
        if lookup.fits_broadcast():
            prior_counts = prior_counts.join(lookup.keys(), key, "semi")
        all_counts = lookup.rows.union(prior_counts.selectExpr(key, "0L", _TOTAL))
        return with_formulas(
            all_counts, {"n_before": f"max(n_before) OVER (PARTITION BY {key})"}
        ).filter(f"{WEIGHT_COLUMN} > 0")

    def _latest_counts(self, counts: DataFrame, _: str) -> DataFrame:
        return counts.groupBy(self.key).agg(
            *formulas_to_columns({WEIGHT_COLUMN: "0L", "n_before": f"max({_TOTAL})"})
        )

    def _still_held(self, held_df: DataFrame, batch_range: str) -> DataFrame:
        """Return the buffered rows whose key did not reach the threshold within ``batch_range``.

        Each key has few buffered rows, so the join needs no salting.
        """
        released_keys = self.counts.folders.read([batch_range]).filter(self._is_open)
        return held_df.join(released_keys, self.key, "anti").select(*held_df.columns)
