"""Stages: Parquet tables that pass data between jobs.

A stage's manifest is written after its data and acts as the commit marker: a folder without one is incomplete and is
never read. ``read_stage`` handles stages that were written in one go, patched later, or appended to by a stream.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playlens.errors import StorageError
from playlens.functions.numeric import nan_to_null
from playlens.sources import files
from playlens.sources.buckets import BucketSpec

MANIFEST = "_manifest.json"
# Name prefix of the folders that a stream appends to a stage.
BATCH_PREFIX = "batch_no="

_CODEC = "spark.sql.parquet.compression.codec"
_LARGE_PAGE_ROW_LIMIT = 60_000
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_|\w+=")


def write_stage(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    origin: Mapping[str, Any] | None = None,
    buckets: BucketSpec | None = None,
    encoding: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a stage, overwriting any existing one, and read it back.

    ``origin`` records lineage, so that a later run can tell whether the stage is stale. If ``df`` is already
    distributed into ``buckets``, they determine the layout instead of ``partition_by``. Files are compressed with
    Zstandard unless the session configures a codec. ``encoding`` holds additional Parquet writer options.
    """
    writer = _get_overwrite_writer(df, path).option(
        "compression", df.sparkSession.conf.get(_CODEC, "zstd")
    )
    writer = writer.options(**(encoding or {}))
    manifest = {"schema": df.schema.jsonValue(), "origin": origin}
    if buckets:
        buckets.write(writer, df.sparkSession, path)
        manifest["buckets"] = asdict(buckets)
    else:
        writer.partitionBy(*partition_by).parquet(path)
    write_manifest(df.sparkSession, path, manifest)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wide_table_parquet_options(
    unordered: Iterable[str], varied: Iterable[str]
) -> dict[str, str]:
    """Return Parquet options for a wide stage that disable per-value write work with no benefit to readers.

    ``unordered`` columns span their full range in every page, so min/max statistics would not allow page skipping.
    ``varied`` columns have too high a cardinality for dictionary encoding; large pages help compress them instead.
    """
    options = {
        "parquet.size.statistics.enabled": "false",
        "parquet.page.row.count.limit": str(_LARGE_PAGE_ROW_LIMIT),
    }
    options |= {
        f"parquet.column.statistics.enabled#{name}": "false" for name in unordered
    }
    return options | {f"parquet.enable.dictionary#{name}": "false" for name in varied}


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed stage with its recorded schema, or an external ``.parquet`` table."""
    manifest = read_manifest(spark, path)
    if (
        manifest is None
        and str(path).endswith(".parquet")
        and files.exists(spark, path)
    ):
        return nan_to_null(spark.read.parquet(path))
    if manifest is None or "schema" not in manifest:
        raise StorageError(
            f"There is no complete stage at {path}. Run the job that writes it first."
        )
    batch_paths = [get_batch_folder(path, name) for name in manifest.get("runs", ())]
    schema = StructType.fromJson(manifest["schema"])
    buckets = _buckets(manifest)
    df = (
        buckets.read(spark, path, schema)
        if buckets
        else spark.read.schema(schema).parquet(*(batch_paths or [path]))
    )
    if "patch" not in manifest:
        return df
    changes = read_stage(spark, _get_patch_folder(path, manifest["patch"]["number"]))
    unchanged_df = df.join(changes, manifest["patch"]["key"], "anti").select(
        *df.columns
    )
    return unchanged_df.union(changes.filter("NOT _deleted").select(*df.columns))


def patch_stage(
    changes: DataFrame, path: str, key: str, is_deleted: str, origin: Mapping[str, Any]
) -> None:
    """Atomically upsert and delete rows of a stage by ``key``, without rewriting the other rows.

    ``changes`` must contain the full diff from the originally written data, as it supersedes any earlier patch.
    """
    manifest = read_manifest(changes.sparkSession, path)
    patch = {
        "number": manifest.get("patch", {}).get("number", 0) + 1,
        "key": key,
        "origin": origin,
    }
    write_stage(
        changes.selectExpr("*", f"{is_deleted} AS _deleted"),
        _get_patch_folder(path, patch["number"]),
    )
    write_manifest(changes.sparkSession, path, manifest | {"patch": patch})


def get_batch_folder(path: str, name: int | str) -> str:
    """Return the path of a stage's micro-batch or compacted batch range."""
    return files.join_path(path, f"{BATCH_PREFIX}{name}")


def write_manifest(spark: SparkSession, path: str, manifest: Mapping[str, Any]) -> None:
    """Write the manifest that marks the folder at ``path`` as committed."""
    files.write_json(spark, files.join_path(path, MANIFEST), manifest)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the manifest of a committed folder, or ``None``."""
    return files.read_json(spark, files.join_path(path, MANIFEST))


def read_lineage(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the lineage recorded for a committed folder, or ``None``."""
    manifest = read_manifest(spark, path) or {}
    return manifest.get("patch", manifest).get("origin")


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec that ``read_stage`` uses for a stage, or ``None``."""
    return _buckets(read_manifest(spark, path) or {})


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, overwriting any existing output, and read it back."""
    _get_overwrite_writer(df, path).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def _buckets(manifest: Mapping[str, Any]) -> BucketSpec | None:
    """Return the manifest's bucket spec, if any. A patched stage has none because patch rows are not bucketed."""
    return (
        BucketSpec(**manifest["buckets"])
        if "buckets" in manifest and "patch" not in manifest
        else None
    )


def _get_patch_folder(path: str, number: int) -> str:
    return files.join_path(f"{files.join_path(path)}_patches", str(number))


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a complete or partial table. Refuse unrelated files and streaming output."""
    names = files.list_names(df.sparkSession, path)
    if any(name.startswith(BATCH_PREFIX) for name in names):
        raise StorageError(
            f"{path} is filled by a stream, and a batch job may not replace it. Choose another folder."
        )
    if MANIFEST not in names:
        unrelated = [name for name in names if not _SPARK_OUTPUT_PATTERN.match(name)]
        if unrelated:
            raise StorageError(
                f"{path} holds {unrelated[0]}, which is no part of a table. Choose another folder."
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
