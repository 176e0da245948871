"""Bucketed Parquet datasets, which avoid a shuffle when grouping or joining on the bucket key.

Spark only supports bucketing through its catalog, so the directory is temporarily registered as an external table for
each read or write. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playlens.functions.numeric import quoted
from playlens.session import settings

# With concurrent output writers, a task writes rows in input order. Otherwise it first sorts them by bucket.
_PRESERVE_ROW_ORDER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout that stores all rows with the same ``key`` contiguously in one of ``count`` files."""

    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket and sort each partition by key."""
        return df.repartition(self.count, self.key).sortWithinPartitions(self.key)

    def write(self, writer: DataFrameWriter, spark: SparkSession, path: str) -> None:
        """Write rows partitioned by ``deal``, preserving their order. The output is readable by any Parquet reader.

        The writer's own sort is avoided: it would replace the radix sort in ``deal`` and hash two keys per comparison.
        """
        with _temp_catalog_table(spark) as table_name, settings(
            spark, _PRESERVE_ROW_ORDER_OPTIONS
        ):
            writer.bucketBy(self.count, self.key).saveAsTable(
                table_name, "parquet", path=str(path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the directory as a bucketed table so that Spark can use its partitioning."""
        escaped_path = str(path).replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"playlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
