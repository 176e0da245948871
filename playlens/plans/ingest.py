"""Jobs that load raw feeds into typed tables and publish the catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.errors import StorageError
from playlens.features.activity import cast_review_columns
from playlens.features.audit import summarize_by_month, review_period
from playlens.plans.loading import (
    load_catalog_lines,
    load_lines,
    load_requests,
    store_parsed,
)
from playlens.plans.workspace import Workspace
from playlens.ranking.reports import as_game_records
from playlens.sources import lines, requests
from playlens.sources.scratch import materialize
from playlens.sources.stages import write_json_records
from playlens.sources.tables import read_table, ensure_parallelism

logger = logging.getLogger(__name__)


def ingest_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw review CSV lines into a typed table and quarantine invalid lines with a rejection reason."""
    workspace = Workspace(spark, data_dir, output_dir)
    return load_lines(
        workspace, "review_lines", lines.parse_review_lines, "loaded_reviews"
    )


def ingest_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw catalog CSV lines into a typed table and quarantine invalid lines with a rejection reason."""
    return load_catalog_lines(Workspace(spark, data_dir, output_dir))


def ingest_game_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load descriptions and tags from JSON Lines into a typed table and quarantine invalid lines with a reason."""
    workspace = Workspace(spark, data_dir, output_dir)
    return load_lines(
        workspace, "metadata_lines", lines.parse_metadata_lines, "loaded_metadata"
    )


def ingest_metadata_document(
    spark: SparkSession, document_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load descriptions and tags from files with one JSON array each and quarantine invalid elements as JSON text."""
    documents = spark.read.text(document_path, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS document"
    )
    elements = materialize(lines.split_json_arrays(documents))
    if invalid_row := elements.filter("line IS NULL").first():
        raise StorageError(
            f"{invalid_row.file_name} at {document_path} is not one valid JSON array."
        )
    parsed = lines.parse_metadata_lines(ensure_parallelism(elements, "line_id")).drop(
        "line_id", "file_name"
    )
    return store_parsed(
        Workspace(spark, document_path, output_dir), parsed, "loaded_metadata_document"
    )


def ingest_export(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Load a table's CSV or JSON export, such as ``user_accounts``, into typed Parquet. Fail on a malformed record."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.store(f"exported_{table}", workspace.table(table))


def parse_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the id strings of logged requests into one row per liked id and quarantine malformed requests."""
    return requests.explode_liked_ids(
        load_requests(Workspace(spark, data_dir, output_dir))
    )


def review_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, skipped, rejected (by reason) and duplicate lines in each review file."""
    raw_lines = ensure_parallelism(
        read_table(spark, data_dir, "review_lines"), "line_id"
    )
    return lines.file_report(lines.parse_review_lines(raw_lines))


def review_stage_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reviews with parsed dates, partitioned by month, and return a summary of each partition."""
    workspace = Workspace(spark, data_dir, output_dir)
    typed_reviews = cast_review_columns(workspace.table("reviews"))
    with_month = typed_reviews.withColumn(
        "review_month", review_period(F.col("review_date"), "yyyy-MM")
    )
    # The rebalance hint writes each small partition as one file and splits skewed partitions across tasks.
    return summarize_by_month(
        workspace.store(
            "reviews_by_month",
            with_month.hint("rebalance", "review_month"),
            ["review_month"],
        )
    )


def publish_game_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the list of selectable games as JSON records and quarantine games with a null id or name."""
    workspace = Workspace(spark, data_dir, output_dir)
    records = as_game_records(workspace.table("games")).select("id", "name")
    is_valid = F.col("id").isNotNull() & F.col("name").isNotNull()
    rejected = workspace.store("game_list_quarantine", records.filter(~is_valid))
    logger.info("%d games lack an id or a name and are not listed", rejected.count())
    return write_json_records(records.filter(is_valid), workspace.path("game_list"))
