"""Tests for byte-exact WARC file and archive round trips and for corruption detection, using synthetic pages."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from playlens.llm import archive, warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 5
SMALL = "x" * 99
ROWS = [
    *(
        (page_id, f"http://example.com/{page_id}", LARGE)
        for page_id in (9, 3, 7, 7, None)
    ),
    (1, "http://example.com/a b\r\nWARC-Type: revisit", SMALL),
    (2, None, SMALL),
    (4, "http://example.com/é", None),
    (5, "", ""),
    (6, "http://example.com/long", "long " * 400_000),
]


def make_external_record(warc_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\ncontent-type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


EXTERNAL_RECORDS = [
    make_external_record(
        "warcinfo", "application/warc-fields", b"software: none\r\n\r\n"
    ),
    make_external_record(
        "response",
        "application/http",
        b"HTTP/1.0 200 OK\r\nX: \xe9\xf0\r\n\r\n" + bytes(range(256)),
    ),
    make_external_record("resource", "image/png", bytes(range(256))),
    make_external_record("request", "application/http", b"GET / HTTP/1.0\r\n"),
    make_external_record("revisit", "application/http", b""),
]


def collect_record_bytes(records_df):
    return sorted(bytes(row.record) for row in records_df.collect())


@pytest.fixture(scope="module")
def records(spark):
    generated_df = warc.build_warc_records(
        spark.createDataFrame(ROWS, PAGE_SCHEMA).withColumn("digest", F.lit("extra"))
    )
    return spark.createDataFrame(
        [(record,) for record in collect_record_bytes(generated_df) + EXTERNAL_RECORDS],
        "record binary",
    ).coalesce(2)


def test_only_large_duplicate_payloads_become_revisit_records(records):
    header = F.col("header")
    record_id, refers_to = (
        warc.parse_page_id(warc.get_header_field(header, name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    actual = (
        warc.split_records(records)
        .select(record_id, refers_to, warc.get_header_field(header, "WARC-Type"))
        .collect()
    )
    assert sorted(
        str(page_id) for page_id, refers_to, _ in actual if refers_to == 3
    ) == ["7", "7", "9", "None"]
    assert {page_id for page_id, _, warc_type in actual if warc_type == "response"} == {
        1,
        2,
        3,
        4,
        5,
        6,
        None,
    }


def test_archive_deduplicates_payloads_and_round_trips_exactly(
    spark, records, tmp_path, nothing_fits_in_memory
):
    archive.store(records.filter("length(record) % 2 = 0"), str(tmp_path))
    archive.store(
        records.union(spark.createDataFrame([(None,)], "record binary")), str(tmp_path)
    )
    restored_df = archive.restore_archive(spark, str(tmp_path))
    assert collect_record_bytes(restored_df) == collect_record_bytes(records)
    assert restored_df.filter(F.col("payload") == LARGE.encode()).count() == 5
    stored_payloads = spark.read.parquet(str(tmp_path / "payloads")).collect()
    assert len(stored_payloads) == 6 and all(
        hashlib.sha256(payload).digest() == digest
        for digest, payload in stored_payloads
    )


def test_reads_plain_and_gzipped_warc_files(spark, records, tmp_path):
    warc.write_warc_files(records, str(tmp_path / "files"), records_per_file=4)
    (tmp_path / "files" / "more.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    assert collect_record_bytes(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == sorted(collect_record_bytes(records) + EXTERNAL_RECORDS)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [(b"xxy", "does not match its digest"), (b"xx", "Damaged WARC")],
)
def test_store_rejects_corrupt_record(spark, records, tmp_path, damage, complaint):
    # Deliberately corrupt the payload.
    record = next(
        record for record in collect_record_bytes(records) if b"xxx" in record
    ).replace(b"xxx", damage, 1)
    with pytest.raises(Exception, match=complaint):
        archive.store(
            spark.createDataFrame([(record,)], "record binary"), str(tmp_path)
        )


def test_restore_detects_payload_corrupted_in_storage(spark, records, tmp_path):
    archive.store(records, str(tmp_path / "sound"))
    for table_name, overrides in (
        ("headers", {}),
        ("payloads", {"payload": F.lit(b"other")}),
    ):
        df = spark.read.parquet(str(tmp_path / "sound" / table_name))
        (df.withColumns(overrides) if overrides else df).write.parquet(
            str(tmp_path / "rotten" / table_name)
        )
    with pytest.raises(Exception, match="does not match its digest"):
        archive.restore_archive(spark, str(tmp_path / "rotten")).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive.store(
        warc.build_warc_records(spark.createDataFrame([], PAGE_SCHEMA)), str(tmp_path)
    )
    assert archive.restore_archive(spark, str(tmp_path)).collect() == []
