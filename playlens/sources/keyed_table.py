"""A Parquet table that supports upserts and deletes without a full rewrite (merge-on-read)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import StorageError
from playlens.operators.key_filter import KeyBloomFilter
from playlens.operators.latest import get_latest_records
from playlens.session import get_broadcast_limit
from playlens.sources import files
from playlens.sources.stages import read_manifest, read_stage, write_stage

MAX_CHANGE_SETS = 32
# The snapshot is rewritten only once the change sets reach this fraction of its size in bytes.
COMPACTION_RATIO = 0.25

_PARQUET_EXPANSION = 16
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_ALL_CHANGES = "all-changes"
_FOLDER_NAME = re.compile(r"(?P<number>\d{10})-(?P<kind>[a-z-]+)")


class KeyedTable:
    """A table with one row per integer ``key``, stored as a snapshot plus the change sets merged since.

    Every write goes to a new numbered folder that becomes visible only once committed, so a job can fail at any point
    without corrupting the table. The cost of a merge depends only on its own rows; change sets are applied on read. At
    ``MAX_CHANGE_SETS`` they are compacted into one change set, or into a new snapshot if they have grown large. Cleanup
    of obsolete folders is left to the storage retention policy. Concurrent writers are not supported.

    For each key, the row that ranks highest by the SQL expressions ``newest_by`` is kept, with ties going to the latest
    merge. Merges are therefore idempotent, and with ``newest_by`` their order does not matter.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, newest_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.newest_by = newest_by

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        write_stage(rows, self._folder(self._next_number(), _SNAPSHOT))

    def merge(
        self, changes: DataFrame, is_deleted: str = "false", cumulative: bool = False
    ) -> None:
        """Atomically upsert the rows of ``changes`` and delete those that match ``is_deleted``.

        ``cumulative`` changes contain the full diff from the snapshot and supersede earlier change sets.
        """
        number = self._next_number()
        change_set_df = changes.selectExpr(
            "*", f"{is_deleted} AS _deleted", f"{number} AS _merge_no"
        )
        write_stage(
            change_set_df,
            self._folder(number, _ALL_CHANGES if cumulative else _CHANGES),
        )
        if len(self._live_folders()[1]) >= MAX_CHANGE_SETS:
            self._compact()

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every committed write."""
        snapshot_path, change_paths = self._live_folders()
        latest_path = [*change_paths, snapshot_path][0]
        return (
            int(_FOLDER_NAME.fullmatch(latest_path.rpartition("/")[2])["number"])
            if latest_path
            else 0
        )

    def snapshot(self) -> DataFrame:
        """Read the latest snapshot without applying the change sets."""
        return read_stage(self.spark, self._live_folders()[0] or self.path)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        snapshot_path, change_paths = self._live_folders()
        if snapshot_path is None and not change_paths:
            raise StorageError(f"Nothing has been stored at {self.path}.")
        if not change_paths:
            return read_stage(self.spark, snapshot_path)
        changes = self._read_changes(change_paths)
        if snapshot_path is None:
            return self._resolve(changes)
        snapshot = read_stage(self.spark, snapshot_path)
        changed_keys = changes.select(self.key)
        unaffected_df = snapshot.limit(0)
        candidates_df = snapshot
        # Small key sets need no Bloom filter: Spark broadcasts them, so the snapshot is not shuffled anyway.
        if _PARQUET_EXPANSION * self._bytes(change_paths) > get_broadcast_limit(
            self.spark
        ):
            bloom_filter = KeyBloomFilter.of(
                changed_keys, self.key, changed_keys.count()
            )
            unaffected_df = bloom_filter.rejected(snapshot)
            candidates_df = bloom_filter.passed(snapshot)
        if self.newest_by:
            versioned_df = candidates_df.filter(
                f"{self.newest_by[0]} IS NOT NULL"
            ).join(changed_keys, self.key, "left_semi")
            changes = changes.unionByName(versioned_df, allowMissingColumns=True)
        unchanged_df = unaffected_df.unionByName(
            candidates_df.join(changed_keys, self.key, "left_anti")
        )
        return unchanged_df.union(self._resolve(changes).select(*snapshot.columns))

    def _compact(self) -> None:
        snapshot_path, change_paths = self._live_folders()
        if snapshot_path is None or self._bytes(
            change_paths
        ) >= COMPACTION_RATIO * self._bytes([snapshot_path]):
            self.replace(self.read())
        else:
            write_stage(
                self._newest(self._read_changes(change_paths)),
                self._folder(self._next_number(), _ALL_CHANGES),
            )

    def _read_changes(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(read_stage(self.spark, paths[0]).schema).parquet(
            *paths
        )

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(files.size(self.spark, path) for path in paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_latest_records(versions, [self.key], [*self.newest_by, "_merge_no"])

    def _resolve(self, versions: DataFrame) -> DataFrame:
        return (
            self._newest(versions)
            .filter("_deleted IS NOT TRUE")
            .drop("_deleted", "_merge_no")
        )

    def _folders(self) -> list[re.Match]:
        return [
            match
            for name in files.list_names(self.spark, self.path)
            if (match := _FOLDER_NAME.fullmatch(name))
        ]

    def _next_number(self) -> int:
        return max((int(folder["number"]) for folder in self._folders()), default=0) + 1

    def _folder(self, number: int, kind: str) -> str:
        return files.join_path(self.path, f"{number:010d}-{kind}")

    def _live_folders(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot, if any, and of the active change sets after it."""
        change_paths, has_all_changes = [], False
        for folder in reversed(self._folders()):
            path = files.join_path(self.path, folder[0])
            if (has_all_changes and folder["kind"] != _SNAPSHOT) or read_manifest(
                self.spark, path
            ) is None:
                continue
            if folder["kind"] == _SNAPSHOT:
                return path, change_paths
            change_paths.append(path)
            has_all_changes = folder["kind"] == _ALL_CHANGES
        return None, change_paths
