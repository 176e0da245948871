"""Intermediate tables in shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import StorageError
from playlens.session import is_local, settings
from playlens.sources import files
from playlens.sources.buckets import BucketSpec
from playlens.sources.stages import read_stage, write_stage

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Stored as a Spark local property so that it propagates to the threads a job starts.
_SCOPE_FOLDER = "playlens.scratchScope"

# Settings for steps that write large tables: clean up shuffle files after each write and use stronger compression.
LOW_DISK_USAGE_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# A task that writes two partitions sorts its rows first, unless it is allowed more than two concurrent writers.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise StorageError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Return a new empty folder in shared storage, deleted when its ``scratch_scope`` or else the application ends."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_FOLDER)
    return (
        files.unique_child_path(scope)
        if scope
        else files.make_temp_folder(spark, get_shared_folder(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Results that depend on them must be written before then."""
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_FOLDER)
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        spark.sparkContext.setLocalProperty(_SCOPE_FOLDER, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_FOLDER, outer_scope)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so that it is computed only once.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics. ``split_by``
    names a boolean column to partition by. It becomes the last column, and filters on it use partition pruning.
    """
    path = make_scratch_folder(df.sparkSession)
    return _write_partitioned(df, path, split_by) if split_by else _write(df, path)


def materialize_in_buckets(df: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Materialize a DataFrame that was computed per bucket, preserving its bucketing for shuffle-free joins."""
    path = make_scratch_folder(df.sparkSession)
    write_stage(df, path, buckets=buckets)
    return read_stage(df.sparkSession, path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the small result of disk-heavy steps and delete their intermediate data.

    Each step's shuffle files are deleted once its table is written, and those tables once the result is written.
    """
    path = make_scratch_folder(spark)
    with scratch_scope(spark), settings(spark, LOW_DISK_USAGE_OPTIONS):
        return _write(build_df(), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    with settings(df.sparkSession, _CONCURRENT_WRITER_OPTIONS):
        df.write.mode("append").partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
