"""Review and catalog tables persisted in the output directory and maintained by incremental upserts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from playlens.features.changes import CATALOG_VERSION, REVIEW_VERSION, ChangeSet
from playlens.functions.numeric import with_formulas
from playlens.plans.workspace import Workspace
from playlens.sources.keyed_table import KeyedTable
from playlens.sources.stages import read_manifest, write_manifest
from playlens.sources.tables import has_table

# Merge key and version columns (timestamp, sequence number) of each table that accepts updates.
MERGED_TABLES = {
    "reviews": ("review_id", REVIEW_VERSION),
    "games": ("app_id", CATALOG_VERSION),
}


class MergedTable:
    """A base export merged with the latest update per key. ``origin`` is ``kept``, ``updated`` or ``inserted``.

    The export is only required for the first merge. If its files change later, all previously merged updates are
    reapplied on top of the new export, so no updates are lost.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.work, self.name = workspace, name
        self.key, self.newest_by = MERGED_TABLES[name]
        self._stored = KeyedTable(
            workspace.spark, workspace.path(f"current_{name}"), self.key, self.newest_by
        )

    def exists(self) -> bool:
        """Return whether the table has been initialized in the output directory."""
        return self._stored.version() > 0

    @cached_property
    def table(self) -> KeyedTable:
        """The persisted table, initialized from the export on first use and rebuilt if the export has changed."""
        spark, stored = self.work.spark, self._stored
        if self.exists() and not has_table(spark, self.work.data_dir, self.name):
            return stored
        manifest = {"inputs": self.work.fingerprints(self.name)}
        if read_manifest(spark, stored.path) != manifest:
            if self.exists():
                changes = self._since_export()
                stored.replace(
                    self._unversioned(changes.kept).unionByName(
                        changes.upserts(), allowMissingColumns=True
                    )
                )
            else:
                stored.replace(self._unversioned(self.work.export(self.name)))
            write_manifest(spark, stored.path, manifest)
        return stored

    def deliver(self, updates: DataFrame) -> None:
        """Upsert full-row updates. An older version never overwrites a newer one, even if it arrives out of order."""
        base_rows = self.table.read().filter("origin <> 'inserted'")
        self.table.merge(
            ChangeSet(base_rows, updates, self.key, self.newest_by).upserts()
        )

    def rows(self) -> DataFrame:
        """Return the current rows without the version and ``origin`` columns."""
        return self.table.read().drop(*self.newest_by, "origin")

    def changes_with(self, updates: DataFrame) -> ChangeSet:
        """Upsert ``updates`` and return the cumulative changes since the export, including earlier batches."""
        self.deliver(updates)
        return self._since_export()

    def _since_export(self) -> ChangeSet:
        # Parquet statistics can skip the export's rows with the origin filter, but not with the timestamp null check.
        updates = (
            self._stored.read()
            .filter(f"origin <> 'kept' AND {self.newest_by[0]} IS NOT NULL")
            .drop("origin")
        )
        return ChangeSet(self.work.export(self.name), updates, self.key, self.newest_by)

    def _unversioned(self, df: DataFrame) -> DataFrame:
        time_col, seq_col = self.newest_by
        return with_formulas(
            df,
            {
                time_col: "CAST(NULL AS TIMESTAMP_NTZ)",
                seq_col: "bigint(NULL)",
                "origin": "'kept'",
            },
        )
