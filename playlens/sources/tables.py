"""Read input tables from Parquet, CSV or JSON files and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.errors import ParameterError, SchemaError, StorageError
from playlens.functions.numeric import nan_to_null, with_formulas
from playlens.session import run_in_parallel
from playlens.sources import files
from playlens.sources.schemas import (
    TABLES,
    to_ddl,
    require_columns,
    get_required_columns,
)

# Tables whose CSV values may contain line breaks. Files of all other tables are splittable across tasks.
MULTI_LINE_TABLES = "spark.playlens.multiLineTables"

# Types that can be cast losslessly to each declared type.
_WIDENABLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "string": ("date",),
    "timestamp_ntz": ("timestamp",),
}
# Alternative table and column names used in exports.
_TABLE_ALIASES = {"reviews": "recommendations", "user_accounts": "users"}
_HEADER_ALIASES = {"date": "review_date"}
_STRICT_DOUBLE = """IF({name} IS NULL, NULL,
                       coalesce(try_cast({name} AS DOUBLE), raise_error('Not a number in {name}: ' || {name})))"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the declared tables from ``data_dir``."""
    return read_table_at(spark, find_table_path(spark, data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables in parallel. All are validated before any is processed."""
    return run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def find_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path: ``<table>.parquet``, ``.csv`` or ``.json``, either a file or a folder of files."""
    if table not in TABLES:
        raise ParameterError(
            f"table must be one of {', '.join(TABLES)}, not {table!r}."
        )
    for name in _candidate_file_names(table):
        if files.exists(spark, files.join_path(data_dir, name)):
            return files.join_path(data_dir, name)
    raise StorageError(
        f"{data_dir} holds none of {', '.join(_candidate_file_names(table))}."
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``data_dir`` contains the table in any supported format."""
    return any(
        files.exists(spark, files.join_path(data_dir, name))
        for name in _candidate_file_names(table)
    )


def _candidate_file_names(table: str) -> list[str]:
    return [
        stem + suffix
        for stem in (table, _TABLE_ALIASES.get(table))
        if stem
        for suffix in _READERS
    ]


def read_table_at(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table with its declared types, choosing the format by file extension. NaN becomes null."""
    if not files.exists(spark, path):
        raise StorageError(f"There is no {table} table at {path}.")
    return nan_to_null(
        _READERS.get(PurePosixPath(path).suffix, read_parquet)(spark, path, table)
    )


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files. Extra columns pass through."""
    return conform_to_schema(spark.read.parquet(path), table)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read RFC 4180 CSV files with headers. Columns are matched by name, and only undeclared types are inferred.

    Raises ``SchemaError`` immediately if the first header lacks a required column. A later file with a different
    header, or a value that does not match its type, fails at scan time.
    """
    declared_types = TABLES[table]
    is_multiline = table in spark.conf.get(MULTI_LINE_TABLES, "games").split(",")
    options = {"header": True, "escape": '"', "multiLine": is_multiline}
    header = spark.read.csv(path, **options).columns
    names = [_HEADER_ALIASES.get(name, name) for name in header]
    require_columns(names, get_required_columns(table), f"the header of {path}")
    inferred_types = (
        dict(spark.read.csv(path, inferSchema=True, **options).dtypes)
        if set(names) - set(declared_types)
        else {}
    )

    # Read doubles as strings and cast them: the CSV reader accepts only one spelling of NaN, while a cast accepts all.
    double_columns = [name for name in names if declared_types.get(name) == "double"]
    types = inferred_types | declared_types | dict.fromkeys(double_columns, "string")
    schema = to_ddl({raw_name: types[name] for raw_name, name in zip(header, names)})
    df = spark.read.csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST", **options
    ).toDF(*names)
    return with_formulas(
        df, {name: _STRICT_DOUBLE.format(name=name) for name in double_columns}
    )


def read_json(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read JSON Lines files, or files that each contain one JSON array of objects.

    Missing fields become null, and a malformed record fails the scan.
    """
    first_bracket = (
        spark.read.text(path)
        .selectExpr(r"regexp_substr(value, '[\\[{]')")
        .dropna()
        .first()
    )
    return spark.read.json(
        path,
        schema=to_ddl(TABLES[table]),
        mode="FAILFAST",
        multiLine=first_bracket == ("[",),
    )


_READERS = {".parquet": read_parquet, ".csv": read_csv, ".json": read_json}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Check that ``df`` has a table's required columns, and widen narrower types to the declared ones."""
    require_columns(df.columns, get_required_columns(table), table)
    declared_types = TABLES[table]
    mismatched_types = {
        name: dtype
        for name, dtype in df.dtypes
        if declared_types.get(name, dtype) != dtype
    }
    for name, dtype in mismatched_types.items():
        if dtype not in _WIDENABLE_TYPES.get(declared_types[name], ()):
            raise SchemaError(
                f"Column {name} of {table} must be {declared_types[name]}, not {dtype}."
            )
    return with_formulas(
        df,
        {name: f"CAST({name} AS {declared_types[name]})" for name in mismatched_types},
    )


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that has few partitions, so that expensive per-row work uses every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it needs no Python worker and its size is known."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
