"""Input and output locations for a job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlens.session import run_in_parallel
from playlens.sources import files
from playlens.sources.keyed_table import KeyedTable
from playlens.sources.scratch import make_scratch_folder
from playlens.sources.stages import read_manifest, write_manifest, write_stage
from playlens.sources.tables import read_table, find_table_path


class Workspace:
    """A job's input and output directories. The output defaults to a scratch directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or make_scratch_folder(spark)
        self._is_scratch = not output_dir
        self._tables: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        """Return an input table. Subclasses can override this to change how inputs are resolved."""
        return self.export(name)

    def export(self, name: str) -> DataFrame:
        """Read a table from the input directory and validate it against its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several input tables in parallel, validating all of them before any is processed."""
        return run_in_parallel(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.output_dir, name)

    def store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named output and return a DataFrame that reads it back."""
        return write_stage(rows, self.path(name), partition_by)

    def fingerprints(self, *tables: str) -> dict[str, str]:
        """Return a file fingerprint per input table. Empty for a scratch directory, which later runs never reuse."""
        if self._is_scratch:
            return {}
        for name in tables:
            if name not in self._fingerprints:
                self._fingerprints[name] = files.fingerprint(
                    self.spark, find_table_path(self.spark, self.data_dir, name)
                )
        return {name: self._fingerprints[name] for name in tables}

    def keyed_table(
        self,
        name: str,
        key: str,
        initializer: Callable[[], DataFrame],
        inputs: Sequence[str],
    ) -> KeyedTable:
        """Open a derived table for incremental updates, building it with ``initializer()`` if missing or stale."""
        table = KeyedTable(self.spark, self.path(name), key)
        manifest = {"inputs": self.fingerprints(*inputs)}
        if read_manifest(self.spark, table.path) != manifest:
            table.replace(initializer())
            write_manifest(self.spark, table.path, manifest)
        return table
