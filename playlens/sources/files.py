"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def unique_child_path(folder: str) -> str:
    """Generate a unique path under ``folder``."""
    return join_path(folder, f"playlens-{uuid.uuid4().hex}")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Uses the JVM because PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document. Returns ``None`` if the file is missing, truncated or otherwise invalid."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = unique_child_path(parent)
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    folder = unique_child_path(parent)
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
