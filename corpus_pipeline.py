"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the previous stage's output, and the table directory. All stages except the last preserve
the input columns. The first stage drops null and empty texts, and the third removes duplicate rows. See the underlying
operators for how each handles such rows when used on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.decontamination import drop_contaminated
from playlens.llm.line_dedup import strip_common_lines
from playlens.llm.near_dedup import drop_near_duplicates
from playlens.llm.packing import pack_token_pieces
from playlens.llm.quality import calibrate_quality_rules
from playlens.llm.tables import default_tokenizer_path, read_corpus_table
from playlens.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, calibrated per language on ``labels``."""
    return calibrate_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No documents are dropped."""
    return strip_common_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Each row is a document chunk with its token IDs and position in a sequence."""
    return pack_token_pieces(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
