"""Deduplicate lines across documents by probing a sharded minimal perfect hash index.

Lines are shuffled only as 128-bit hashes. Each shard's perfect hash indexes three arrays: a fingerprint that rejects
unindexed lines, the line's document frequency, and the id of the document that keeps it. The index is broadcast if its
measured size is small enough. Otherwise the probes are shuffled to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.arrays import lengths_to_offsets, find_runs, make_text_udf
from playlens.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    annotate,
    select_keyed_texts,
    compute_num_partitions,
    row_key_columns,
)
from playlens.llm.perfect_hash import PerfectHash
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.scratch import materialize_with_cleanup, materialize

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 500_000

_LINES_TYPE = "array<struct<line_no: int, hash: bigint, fingerprint: bigint>>"
_FILTERED_TEXT_TYPE = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
_ARRAY_TYPES = {
    "words": "<u8",
    "levels": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = f"shard bigint, {WEIGHT_COLUMN} bigint, " + ", ".join(
    f"{name} binary" for name in _ARRAY_TYPES
)


@dataclass(frozen=True)
class LineIndex:
    """The materialized index ``shards`` (about 20 bytes per line), with the shard count and total probe count."""

    shards: LookupTable
    n_shards: int
    n_probes: int


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_LINE_CHARS,
    shard_lines: int = SHARD_LINES,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the one with the largest ``doc_id``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and those
    shorter than ``min_chars`` code points are always kept. Every row is returned, with the filtered ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``, which overwrite existing columns of the same name.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the same id count as one
    document. Rows with a null id are not counted and never keep a common line. Texts are never truncated.
    """
    return _rewrite_documents(
        docs, ("text", "n_lines", "n_dropped"), min_documents, min_chars, shard_lines
    )


def strip_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines like ``drop_common_lines``, but update only the ``text`` column."""
    return _rewrite_documents(
        docs, ("text",), min_documents, MIN_LINE_CHARS, SHARD_LINES
    )


def build_line_index(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = MIN_LINE_CHARS,
    shard_lines: int = SHARD_LINES,
) -> LineIndex:
    """Index the lines found in at least ``min_documents`` documents, in shards of about ``shard_lines`` lines.

    Most lines occur in a single document. By default they are not stored: a fingerprint miss implies such a line.
    """
    index_stats = {}

    def build_shards() -> DataFrame:
        doc_id = F.nullif("doc_id", F.lit(NULL_ID_SENTINEL))
        counts_df = materialize(
            _explode_line_hashes(docs, min_chars)
            .groupBy("hash", "fingerprint")
            .agg(
                F.count_distinct(doc_id).alias("count"),
                F.max(doc_id).alias("keeper"),
                F.count("*").alias(WEIGHT_COLUMN),
            )
        )
        is_indexed = F.col("count") >= max(min_documents, 1)
        n_lines, n_probes = counts_df.agg(
            F.count_if(is_indexed), F.sum(WEIGHT_COLUMN)
        ).first()
        index_stats.update(
            n_shards=compute_num_partitions(n_lines, shard_lines),
            n_probes=n_probes or 0,
        )
        indexed_df = counts_df.filter(is_indexed).withColumn(
            "shard", F.pmod("hash", F.lit(index_stats["n_shards"]))
        )
        return indexed_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)

    shards_df = materialize_with_cleanup(docs.sparkSession, build_shards)
    return LineIndex(LookupTable.measure(shards_df, "shard"), **index_stats)


def _rewrite_documents(
    docs: DataFrame,
    output_cols: Sequence[str],
    min_documents: int,
    min_chars: int,
    shard_lines: int,
) -> DataFrame:
    def build_output_columns(filtered: Column) -> dict[str, Column]:
        return {name: filtered[name] for name in output_cols}

    index = build_line_index(docs, min(min_documents, 2), min_chars, shard_lines)
    if index.shards.fits_broadcast(list(_ARRAY_TYPES)):
        shards_by_id = {
            row["shard"]: row for row in index.shards.rows.toArrow().to_pylist()
        }
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
        n_shards = index.n_shards

        def probe_and_filter(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
            lines = _hash_lines(texts, min_chars)
            return _remove_lines(
                texts,
                _probe_broadcast_index(
                    broadcast_shards.value,
                    n_shards,
                    lines,
                    doc_ids.to_numpy(),
                    min_documents,
                ),
            )

        return docs.withColumns(
            build_output_columns(
                make_text_udf(probe_and_filter, _FILTERED_TEXT_TYPE)(
                    "text", row_key_columns()[0]
                )
            )
        )
    dropped_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _probe_partitioned_index(
            docs, index, min_documents, min_chars, shard_lines
        ),
    )
    return annotate(
        docs,
        dropped_df,
        lambda line_nos: build_output_columns(
            make_text_udf(_remove_lines, _FILTERED_TEXT_TYPE)("text", line_nos)
        ),
    )


def _explode_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    hash_lines_udf = make_text_udf(
        partial(_hash_lines, min_chars=min_chars), _LINES_TYPE
    )
    return select_keyed_texts(docs).select(*ROW_KEY, F.inline(hash_lines_udf("text")))


def _probe_partitioned_index(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int,
    min_chars: int,
    probes_per_task: int,
) -> DataFrame:
    """Return the line numbers to drop from each row.

    To limit skew, shards are replicated and probes salted so that no replica gets much more than ``probes_per_task``.
    """
    misses_per_shard = (index.n_probes - index.shards.totals["weight"]) / index.n_shards
    shards_df = index.shards.rows.withColumn(
        "n_copies", F.ceil((F.col(WEIGHT_COLUMN) + misses_per_shard) / probes_per_task)
    )
    replicas_df = shards_df.withColumn(
        "copy", F.expr("explode(sequence(0L, n_copies - 1))")
    )
    lines_df = _explode_line_hashes(docs, min_chars).withColumn(
        "shard", F.pmod("hash", F.lit(index.n_shards))
    )
    probes_df = index.shards.derive(shards_df).attach(
        lines_df, ["n_copies"], "inner", salt_by="row_hash"
    )
    probes_df = probes_df.withColumn(
        "copy", F.pmod(F.xxhash64("row_hash", "line_no"), "n_copies")
    )

    def probe_replica(probes: pa.Table, shard: pa.Table) -> pa.Table:
        keys = _stack_hash_keys(probes["hash"], probes["fingerprint"])
        is_dropped = _probe_shard(
            shard.to_pylist()[0], keys, probes["doc_id"].to_numpy(), min_documents
        )
        return probes.select([*ROW_KEY, "line_no"]).filter(pa.array(is_dropped))

    cogrouped = probes_df.groupBy("shard", "copy").cogroup(
        replicas_df.toDF(*replicas_df.columns).groupBy("shard", "copy")
    )
    dropped_df = cogrouped.applyInArrow(
        probe_replica, "doc_id bigint, row_hash bigint, line_no int"
    )
    return dropped_df.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("finding"))


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist())


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.ListArray:
    """For each text, return the line number and both 64-bit hash halves of every line of at least ``min_chars``."""
    line_nos, digests, offsets = [], [], [0]
    for lines in _split_lines(texts):
        for line_no, line in enumerate(lines):
            key = line.strip().lower()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_nos.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
        offsets.append(len(line_nos))
    hash_halves = np.frombuffer(b"".join(digests), "<i8")
    fields = [
        pa.array(line_nos, pa.int32()),
        pa.array(hash_halves[::2]),
        pa.array(hash_halves[1::2]),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["line_no", "hash", "fingerprint"])
    )


def _stack_hash_keys(hashes: pa.Array, fingerprints: pa.Array) -> np.ndarray:
    return np.column_stack([hashes.to_numpy(), fingerprints.to_numpy()]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _stack_hash_keys(lines["hash"], lines["fingerprint"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "words": perfect_hash.words,
        "levels": perfect_hash.levels,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(lines["count"].to_numpy(), 2**32 - 1)[slot_order],
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.table(
        {
            "shard": lines["shard"][:1],
            WEIGHT_COLUMN: [lines[WEIGHT_COLUMN].to_numpy().sum()],
            **serialized,
        }
    )


def _probe_shard(
    shard: Mapping[str, bytes],
    keys: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return a boolean mask of the probed lines that should be dropped from their documents."""
    arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in _ARRAY_TYPES.items()
    }
    slots = PerfectHash(arrays["words"], arrays["levels"]).slots(keys)
    is_indexed = (slots >= 0) & (arrays["fingerprints"][slots] == keys[:, 1])
    return (
        is_indexed
        & (arrays["counts"][slots] >= min_documents)
        & (arrays["keepers"][slots] != doc_ids)
    )


def _probe_broadcast_index(
    shards: Mapping[int, Mapping],
    n_shards: int,
    lines: pa.ListArray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> pa.ListArray:
    """Return the line numbers to drop from each text, using the full broadcast index."""
    line_nos, hashes, fingerprints = lines.values.flatten()
    offsets = lines.offsets.to_numpy()
    keys = _stack_hash_keys(hashes, fingerprints)
    line_doc_ids = doc_ids.repeat(np.diff(offsets))
    shard_ids = hashes.to_numpy() % n_shards
    shard_order = np.argsort(shard_ids)
    is_dropped = np.zeros(len(keys), bool)
    for start, length in zip(*find_runs(shard_ids[shard_order])):
        probe_indices = shard_order[start : start + length]
        if shard := shards.get(shard_ids[probe_indices[0]]):
            is_dropped[probe_indices] = _probe_shard(
                shard, keys[probe_indices], line_doc_ids[probe_indices], min_documents
            )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_dropped)[offsets], line_nos.filter(pa.array(is_dropped))
    )


def _remove_lines(texts: pa.Array, dropped: pa.ListArray) -> pa.StructArray:
    filtered_texts, n_lines, n_dropped = [], [], []
    for lines, line_nos in zip(_split_lines(texts), dropped.to_pylist()):
        dropped_line_nos = set(line_nos or ())
        filtered_texts.append(
            b"\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in dropped_line_nos
            )
        )
        n_lines.append(len(lines))
        n_dropped.append(len(dropped_line_nos))
    columns = [
        pa.array(filtered_texts, pa.binary()).view(pa.string()),
        pa.array(n_lines),
        pa.array(n_dropped),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
