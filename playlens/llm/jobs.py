"""One job per operator. Each runs the operator on a full table with default settings and reports on every row.

Large outputs such as texts and token ids are reported as digests. The operators themselves return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    archive,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    quotations,
    warc,
)
from playlens.llm.main_text import extract_main_text
from playlens.llm.substring_dedup import remove_duplicate_substrings
from playlens.llm.tables import default_tokenizer_path, read_corpus_table
from playlens.sources.scratch import make_scratch_folder


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive each page as a WARC record, restore the archive, and summarize each restored record."""
    archive_dir = archive_dir or make_scratch_folder(spark)
    archive.store(
        warc.build_warc_records(read_corpus_table(spark, data_dir, "pages")),
        archive_dir,
    )
    header = F.col("header")
    return warc.split_records(archive.restore_archive(spark, archive_dir)).select(
        warc.parse_page_id(warc.get_header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc.get_header_field(header, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.get_header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, and report the number dropped per document."""
    deduped_df = line_dedup.drop_common_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, and count its emails, IP addresses, card numbers and phone numbers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.array_join(F.col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted text from messages, and format each conversation in reply order."""
    return quotations.build_threaded_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, and list the benchmark items that each one contains."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "array_min(leaks.n_edits) AS fewest_edits",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize the documents, pack them into sequences of up to 2,048 tokens, and report each piece's placement."""
    pieces_df = packing.pack_token_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset", "tier", "step_id", "rank")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        *placement_cols,
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the quality rules per language on the labelled documents, and apply them to every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        quality.calibrate_quality_rules(docs, labels)
        .judge(docs)
        .select("doc_id", *count_cols, "base_failed", "kept")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a wrapper for each host, and extract the main text of every page."""
    articles_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report the bytes removed per document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
