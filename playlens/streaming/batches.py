"""Shared streaming utilities: the file source, checkpointing and idempotent sinks.

After a restart, Spark replays the last micro-batch with the same batch number and rows. Every sink used here is
idempotent under such a replay, which gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.errors import StorageError
from playlens.session import (
    SHUFFLE_PARTITIONS,
    settings,
    get_state_partitions,
    get_task_count,
)
from playlens.sources import files
from playlens.sources.schemas import TABLES, to_ddl
from playlens.sources.scratch import scratch_scope
from playlens.sources.stages import (
    BATCH_PREFIX,
    get_batch_folder,
    read_manifest,
    read_stage,
    write_manifest,
    write_stage,
)

MAX_FILES_PER_BATCH = 1_000
# Compaction fan-in: this many batches are merged into a range, this many ranges into a larger one, and so on.
RUNS_PER_MERGE = 32

_Compactor = Callable[[DataFrame, str], DataFrame]

_SALTS_PER_ID = 64
# State keys never expire, so state outgrows the heap. RocksDB keeps it on disk and uploads only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(to_ddl(TABLES[table]))
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Emit the first row for each id in the micro-batch in which it arrives. The state store holds only the ids.

    Rows are first deduplicated on a salted key, so that the duplicates of a hot id do not all land in one task.
    """
    salted_df = stream.withColumn("_salt", F.spark_partition_id() % _SALTS_PER_ID)
    return (
        salted_df.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )


def start(
    stream: DataFrame,
    output_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` on new or updated rows every ``interval``.

    Without an interval, the query processes all available input and stops. State is kept in RocksDB unless the session
    configures another provider. The session's own settings are left unchanged.
    """

    def handle_batch_in_scope(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handle_batch(batch_df, batch_no)

    checkpoint = files.join_path(output_dir, "checkpoint")
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch_in_scope)
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with _apply_default_settings(
        spark, {**_STATE_SETTINGS, SHUFFLE_PARTITIONS: str(get_task_count(spark))}
    ):
        return triggered_writer.start()


def start_deduplicated_query(
    stream: DataFrame,
    id_column: str,
    output_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query on the output of ``deduplicate_stream``, with ``get_state_partitions`` shuffle partitions.

    A query resumed from a checkpoint keeps its original partition count.
    """
    spark = stream.sparkSession
    with settings(spark, {SHUFFLE_PARTITIONS: str(get_state_partitions(spark))}):
        return start(
            deduplicate_stream(stream, id_column), output_dir, handle_batch, interval
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for settings the session has not set. A query copies them when it starts."""
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    try:
        for name in unset_names:
            spark.conf.set(name, defaults[name])
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


class BatchLog:
    """State for later batches to read, in one folder per micro-batch. A replayed batch overwrites its own folder."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark = spark
        self.path = files.join_path(output_dir, name)

    def write(self, rows: DataFrame, batch: int | str) -> DataFrame:
        """Write the rows of one batch and read them back."""
        return write_stage(rows, get_batch_folder(self.path, batch))

    def is_complete(self, batch: int | str) -> bool:
        """Return whether a batch has been committed."""
        return read_manifest(self.spark, get_batch_folder(self.path, batch)) is not None

    def read(self, batches: Sequence[int | str]) -> DataFrame:
        """Read the given batches."""
        folders = [get_batch_folder(self.path, batch) for batch in batches]
        return self.spark.read.schema(
            read_stage(self.spark, folders[0]).schema
        ).parquet(*folders)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read([self.last_complete()])

    def last_complete(self) -> int:
        """Return the number of the latest committed batch."""
        names = (
            name.removeprefix(BATCH_PREFIX)
            for name in files.list_names(self.spark, self.path)
        )
        for batch_no in sorted(
            (int(name) for name in names if name.isdigit()), reverse=True
        ):
            if self.is_complete(batch_no):
                return batch_no
        raise StorageError(f"No batch has been stored at {self.path} yet.")


class ResultLog:
    """An append-only table that a stream writes and other jobs read as a stage.

    Earlier batches are compacted into progressively larger ranges, so after a million batches a reader opens at most
    about a hundred folders, and each row has been rewritten at most three times. Cleanup of compacted folders is left
    to the storage retention policy. ``condense`` takes the rows and name of each new range and returns those to keep.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        condense: _Compactor | None = None,
    ):
        self.spark = spark
        self.folders = BatchLog(spark, output_dir, name)
        self.condense = condense or (lambda rows, _: rows)

    def write(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Append the rows of one batch, or overwrite them on replay, and read them back."""
        ranges = _get_batch_range_names(batch_no)
        to_compact = [
            name
            for name in _get_batch_range_names(max(batch_no - 1, 0))
            if name not in ranges
        ]
        if to_compact and not self.folders.is_complete(ranges[-2]):
            self.folders.write(
                self.condense(self.folders.read(to_compact), ranges[-2]), ranges[-2]
            )
        written_df = self.folders.write(rows, batch_no)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "n_batches": batch_no + 1,
            "runs": ranges,
        }
        write_manifest(self.spark, self.folders.path, manifest)
        return written_df

    def read(self, last_batch: int | None = None) -> DataFrame:
        """Read all batches up to and including ``last_batch``, which defaults to the latest committed one."""
        return self.folders.read(
            _get_batch_range_names(
                self.folders.last_complete() if last_batch is None else last_batch
            )
        )


def _get_batch_range_names(last_batch: int) -> list[str]:
    """Return the range names covering batches 0 to ``last_batch``. The last may be replayed, so it stays separate."""
    names = [str(last_batch)]
    stop = last_batch
    length = 1
    while stop:
        while stop % (length * RUNS_PER_MERGE) == 0:
            length *= RUNS_PER_MERGE
        names.append(f"{stop - length}-{stop - 1}" if length > 1 else str(stop - 1))
        stop -= length
    return names[::-1]


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()
