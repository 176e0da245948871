"""Content-addressed web archive that deduplicates payloads by SHA-256 and stores them separately from record headers.

An archive consists of two Parquet tables. ``payloads`` has one row per digest. ``headers`` has one row per record, with
the raw header bytes and the payload digest. Joining them reconstructs every record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.errors import StorageError
from playlens.llm.warc import RECORD_END, get_header_field, split_records
from playlens.operators.lookup import LookupTable
from playlens.session import settings
from playlens.sources import files
from playlens.sources.scratch import LOW_DISK_USAGE_OPTIONS

_SCHEMAS = {
    "payloads": "digest binary, payload binary",
    "headers": "header binary, digest binary, is_inline boolean",
}


def store(records: DataFrame, path: str) -> None:
    """Append each ``record`` to the archive at ``path``, creating the archive if it does not exist.

    The job fails if a payload does not match the SHA-256 in its record header. The write is idempotent: already
    archived records are skipped and payloads are written before headers, so an interrupted call is safe to retry.
    Duplicate records within one call are all kept, null records are skipped, and other columns are ignored.
    """
    spark = records.sparkSession
    header = F.col("header")
    content = F.col("content")
    declared_digest = F.regexp_extract(
        get_header_field(header, "WARC-Payload-Digest"),
        "^(?i)sha-?256:([0-9a-f]{64})$",
        1,
    )
    parsed_df = split_records(records.select("record")).withColumns(
        {
            "declared": F.unhex(F.nullif(declared_digest, F.lit(""))),
            "computed": F.unhex(F.sha2(content, 256)),
            "is_inline": (F.length(content) > 0)
            | ~get_header_field(header, "WARC-Type").eqNullSafe("revisit"),
        }
    )
    verified_digest = _value_or_raise(
        F.col("computed"), F.coalesce("declared", "computed") == F.col("computed")
    )
    parsed_df = parsed_df.withColumn(
        "digest",
        F.when(F.col("is_inline"), verified_digest).otherwise(F.col("declared")),
    )

    payloads_df = (
        parsed_df.filter("is_inline")
        .groupBy("digest")
        .agg(F.first(content).alias("payload"))
    )
    headers_df = parsed_df.select("header", "digest", "is_inline")
    with settings(spark, LOW_DISK_USAGE_OPTIONS):
        for table_name, df, join_keys in (
            ("payloads", payloads_df, ["digest"]),
            ("headers", headers_df, ["header", "digest"]),
        ):
            if files.exists(spark, files.join_path(path, table_name)):
                existing_df = _read_archive_table(spark, path, table_name)
                df = df.join(
                    existing_df,
                    [
                        df[column].eqNullSafe(existing_df[column])
                        for column in join_keys
                    ],
                    "anti",
                )
            df.write.mode("append").parquet(files.join_path(path, table_name))


def restore_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record`` with its full ``payload``, resolving the references in revisit records.

    The job fails if a payload is missing or does not match its digest. The exception is a revisit record that declares
    no SHA-256 or whose original was never archived; its payload is null. The join is salted to handle hot digests.
    """
    if not files.exists(spark, files.join_path(path, "headers")):
        raise StorageError(f"There is no archive at {path}.")
    payload_lookup = LookupTable.measure(
        _read_archive_table(spark, path, "payloads"), "digest"
    )
    joined_df = payload_lookup.attach(
        _read_archive_table(spark, path, "headers"), salt_by="header"
    )
    is_valid = F.expr("coalesce(unhex(sha2(payload, 256)) = digest, NOT is_inline)")
    verified_df = joined_df.withColumn(
        "payload", _value_or_raise(F.col("payload"), is_valid)
    )
    record = F.concat(
        "header", F.expr("IF(is_inline, payload, X'')"), F.lit(RECORD_END)
    )
    return verified_df.select(record.alias("record"), "payload")


def _read_archive_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        files.join_path(path, table_name)
    )


def _value_or_raise(value: Column, is_valid: Column) -> Column:
    record_id = get_header_field(F.col("header"), "WARC-Record-ID")
    error_message = F.concat_ws(
        " ", F.lit("The payload does not match its digest in record"), record_id
    )
    return F.when(is_valid, value).otherwise(F.raise_error(error_message))
