"""Build, parse, read and write WARC 1.1 records (ISO 28500) stored in a binary column."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns
from playlens.llm.arrays import CHUNK_BYTES
from playlens.llm.documents import temp_column_name
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.schemas import require_columns

# Below this size, a revisit reference takes more space than the payload it replaces.
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_END = b"\r\n\r\n"

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")


def build_warc_records(
    pages_df: DataFrame,
    fetched_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC ``record`` for each row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record and the others become revisit records that refer to it. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and whitespace in URLs is escaped. Duplicate rows produce identical records. A row with a null ID
    is deduplicated only against rows that have an ID.
    """
    require_columns(pages_df.columns, ["page_id", "url", "html"], "pages")
    df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    agg_exprs = {
        "first_id": f"min(IF(length(payload) >= {min_revisit_bytes}, page_id, NULL))",
        WEIGHT_COLUMN: "count(*)",
    }
    duplicates_df = (
        df.groupBy("digest")
        .agg(*formulas_to_columns(agg_exprs))
        .filter(f"{WEIGHT_COLUMN} > 1")
    )
    df = LookupTable.store(duplicates_df, "digest").attach(df, salt_by="page_id")

    def format_record_id(id_column: str) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", id_column, F.left("digest", F.lit(16))
        )

    is_revisit = F.expr("first_id IS NOT NULL AND NOT first_id <=> page_id")
    http_header = F.format_string(_HTTP_HEADER, F.length("payload"))
    content = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": F.lit(fetched_at),
        "WARC-Target-URI": _escape_url(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, format_record_id("first_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(content)).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), http_header
    )
    return df.select(
        F.concat(header.cast("binary"), content, F.lit(RECORD_END)).alias("record")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``build_warc_records``, or return null if there is none."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def split_records(records_df: DataFrame) -> DataFrame:
    """Replace the ``record`` column with its byte-exact ``header`` (including the HTTP header) and ``content``.

    Null records are skipped. A record with invalid framing fails the job so that it is not archived incorrectly.
    """
    temp_columns = [temp_column_name() for _ in range(3)]
    text, warc_header, header_end = map(F.col, temp_columns)
    record_length = F.length("record") - len(RECORD_END)
    declared_length = F.length(warc_header) + get_header_field(
        warc_header, "Content-Length"
    ).try_cast("bigint")
    is_valid = (
        warc_header.startswith("WARC/")
        & (declared_length == record_length)
        & text.endswith(_BLANK_LINE)
    )
    is_http = get_header_field(warc_header, "Content-Type").rlike(
        "^(?i)application/http"
    )
    http_header_end = F.least(
        F.position(F.lit(_BLANK_LINE), text, F.length(warc_header) + 1) + 3,
        record_length,
    )
    framing_error = F.raise_error(
        F.concat(F.lit("Damaged WARC record: "), F.left(text, F.lit(300)))
    )
    temp_exprs = (
        # ISO-8859-1 decodes one character per byte, so string positions equal byte offsets.
        F.decode("record", "ISO-8859-1"),
        F.left(text, F.locate(_BLANK_LINE, text) + 3),
        F.when(is_valid & is_http, http_header_end)
        .when(is_valid, F.length(warc_header))
        .otherwise(framing_error),
    )
    # The two generators (explode and inline) block predicate pushdown, which would re-evaluate these expressions per use.
    df = records_df.withColumn("record", F.explode(F.array_compact(F.array("record"))))
    for name, expr in zip(temp_columns, temp_exprs):
        df = df.withColumn(name, expr)
    header_and_content = F.struct(
        F.substring("record", 1, header_end),
        F.substring("record", header_end + 1, record_length - header_end),
    )
    split_df = df.drop("header", "content").select(
        "*", F.inline(F.array(header_and_content)).alias("header", "content")
    )
    return split_df.drop("record", *temp_columns)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing. HTTP header fields are ignored."""
    warc_header = F.substring_index(header.cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_warc_files(
    records_df: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write uncompressed WARC files to a new directory, using the record terminator as the text writer's line separator."""
    lines_df = records_df.select(
        F.expr(f"string(substring(record, 1, length(record) - {len(RECORD_END)}))")
    )
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a ``record`` column.

    A task holds an entire file in memory in its on-disk form.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(_read_files, "record binary")
    )


def _escape_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for record in _iter_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            records.append(record)
            n_bytes += len(record)
            if n_bytes >= CHUNK_BYTES:
                yield pa.record_batch({"record": records})
                records, n_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    for line in stream:
        header += line
        if line == b"\r\n":
            length_match = _CONTENT_LENGTH.search(header)
            block_size = int(length_match[1]) + len(RECORD_END) if length_match else 0
            if len(block := stream.read(block_size)) < block_size or not block.endswith(
                RECORD_END
            ):
                break
            yield header + block
            header = b""
    if header:
        raise ValueError(f"Damaged WARC record: {header[:300]!r}")
