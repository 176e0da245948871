"""Exact substring deduplication across documents using suffix arrays (based on Lee et al. 2022).

No corpus-wide suffix array is built. Candidate passages are partitioned by route to co-locate equal windows, and each
task splits its routes into shards of a few kilobytes. Equal windows are adjacent in a shard's suffix array, and only
those with the smallest ``doc_id`` are kept. A route too large for one shard spans several, and the windows kept in each
are deduplicated in a final pass. Hashes are used only for partitioning: every removal is based on an exact byte match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunks,
    run_lengths,
    run_starts,
    find_runs,
    make_text_udf,
)
from playlens.llm.documents import ROW_KEY, annotate
from playlens.llm.shared_passages import (
    BLOCK_BYTES,
    MAX_DOCS_PER_ROUTE,
    find_shared_passages,
    sliding_uint64_view,
)
from playlens.llm.suffix_array import build_suffix_arrays
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.session import get_task_count
from playlens.sources.scratch import materialize_with_cleanup, materialize

MIN_REPEAT_BYTES = 50

_MATCH_RESULT_SCHEMA = (
    "doc_id bigint, row_hash bigint, start bigint, end bigint, undecided binary"
)
_DEDUPED_TEXT_SCHEMA = (
    "struct<removed: array<struct<start: bigint, end: bigint>>, kept_bytes: binary>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. None of them affects the result.

    A task holds a block of ``block_bytes`` of text, or sorts ``batch_bytes`` of passages in shards of ``shard_bytes``.
    A substring found in more than ``route_documents`` documents is salted across several tasks.
    """

    block_bytes: int = BLOCK_BYTES
    route_documents: int = MAX_DOCS_PER_ROUTE
    batch_bytes: int = 1 << 20
    shard_bytes: int = 4 << 10


def remove_duplicate_substrings(
    docs: DataFrame,
    repeat_bytes: int = MIN_REPEAT_BYTES,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove every substring of at least ``repeat_bytes`` bytes that also occurs in a document with a smaller id.

    Text is compared as UTF-8 bytes. Matches never span documents and are computed on the original input, before any
    removal. Every row is returned with ``removed``, the merged removed spans as ``start`` and ``end`` byte offsets, and
    ``kept_bytes``, the remaining bytes. Existing columns with those names are overwritten. A span boundary may split a
    multi-byte character.

    Null text is treated as empty, and long text is processed in overlapping tiles. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are ordered last.
    """
    if repeat_bytes < 8:
        raise ParameterError(f"repeat_bytes must be at least 8, not {repeat_bytes}.")

    def build_output_columns(spans: Column) -> dict[str, Column]:
        deduped = make_text_udf(_remove_spans, _DEDUPED_TEXT_SCHEMA)("text", spans)
        return {name: deduped[name] for name in ("removed", "kept_bytes")}

    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, repeat_bytes, sizes)
    )
    return annotate(docs, spans, build_output_columns, are_rare=False)


def _find_duplicate_spans(
    docs: DataFrame, window: int, sizes: PartitionSizes
) -> DataFrame:
    """Return the spans to remove from each row that contains duplicates. Spans may overlap."""
    passages = find_shared_passages(
        docs, window, sizes.block_bytes, sizes.route_documents
    )
    # Set the partition count explicitly: suffix sorting costs far more per byte than Spark assumes when coalescing.
    partitioned = passages.repartition(get_task_count(docs.sparkSession), "route")
    match_results = materialize(
        partitioned.sortWithinPartitions("route", "passage", "doc_id").mapInArrow(
            _DuplicateDetector(window, sizes).judge, _MATCH_RESULT_SCHEMA
        )
    )
    unresolved = match_results.filter("undecided IS NOT NULL")
    shared_windows = (
        unresolved.groupBy("undecided")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias(WEIGHT_COLUMN),
        )
        .filter("first_id < last_id")
    )
    first_id_lookup = LookupTable.store(shared_windows, "undecided").always_shuffled()
    resolved = first_id_lookup.attach(
        unresolved, ["first_id"], "inner", salt_by="row_hash"
    )
    spans = match_results.filter("undecided IS NULL").unionByName(
        resolved.filter("doc_id > first_id").drop("first_id")
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("finding")
    )


@dataclass(frozen=True)
class _DuplicateDetector:
    window: int
    sizes: PartitionSizes

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in a partition's sorted passages, plus ``undecided`` windows for the final pass."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            is_duplicate = _duplicate_passage_mask(batch)
            lengths = pc.binary_length(batch["passage"]).to_numpy()
            yield _build_match_results(
                batch.filter(is_duplicate), 0, lengths[is_duplicate]
            )
            originals = batch.filter(~is_duplicate)
            lengths = lengths[~is_duplicate]
            for chunk in iter_chunks(lengths, self.sizes.batch_bytes // 8):
                buffer.append(originals[chunk])
                buffered_bytes += lengths[chunk].sum()
                if buffered_bytes >= self.sizes.batch_bytes:
                    yield from self._judge_shards(pa.concat_batches(buffer))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._judge_shards(pa.concat_batches(buffer))

    def _judge_shards(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flatten_bytes(passages["passage"])
        shard_lengths, is_cross_shard = self._shards(passages, offsets)
        byte_to_passage = np.arange(len(passages)).repeat(np.diff(offsets))

        suffix_array = build_suffix_arrays(data, shard_lengths)
        suffix_array = suffix_array[
            suffix_array + self.window <= offsets[byte_to_passage[suffix_array] + 1]
        ]
        group_starts = _find_window_boundaries(data, suffix_array, self.window)
        doc_ids = passages["doc_id"].to_numpy()[byte_to_passage[suffix_array]]
        is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, group_starts).repeat(
            run_lengths(group_starts, len(suffix_array))
        )

        duplicate_starts = np.sort(suffix_array[is_duplicate])
        first_idx, n_windows = find_runs(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        passage_idx = byte_to_passage[duplicate_starts[first_idx]]
        yield _build_match_results(
            passages,
            duplicate_starts[first_idx] - offsets[passage_idx],
            n_windows + self.window - 1,
            passage_idx,
        )

        retained_starts = np.sort(suffix_array[~is_duplicate])
        undecided_starts = retained_starts[
            is_cross_shard[byte_to_passage[retained_starts]]
        ]
        passage_idx = byte_to_passage[undecided_starts]
        windows = np.lib.stride_tricks.sliding_window_view(data, self.window)[
            undecided_starts
        ]
        undecided = to_binary_array(
            windows.ravel(), self.window * np.arange(len(undecided_starts) + 1)
        )
        yield _build_match_results(
            passages,
            undecided_starts - offsets[passage_idx],
            self.window,
            passage_idx,
            undecided,
        )

    def _shards(
        self, passages: pa.RecordBatch, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard lengths and a mask of passages whose route may extend beyond their shard."""
        route_starts, counts = find_runs(passages["route"].to_numpy())
        is_oversized = (
            offsets[route_starts + counts] - offsets[route_starts]
            > self.sizes.shard_bytes
        )
        placement_offsets = np.where(
            is_oversized.repeat(counts),
            offsets[:-1],
            offsets[route_starts].repeat(counts),
        )
        shard_starts = offsets[run_starts(placement_offsets // self.sizes.shard_bytes)]
        is_cross_shard = (
            is_oversized
            | passages["is_split"].to_numpy(zero_copy_only=False)[route_starts]
        )
        # The first and last routes may continue in adjacent batches.
        is_cross_shard[[0, -1]] = True
        return run_lengths(shard_starts, offsets[-1]), is_cross_shard.repeat(counts)


def _duplicate_passage_mask(passages: pa.RecordBatch) -> np.ndarray:
    """Flag sorted passages that equal a preceding one with a smaller id. They would only add duplicate suffixes."""
    group_starts, counts = find_runs(
        passages["passage"].dictionary_encode().indices.to_numpy()
    )
    doc_ids = passages["doc_id"].to_numpy()
    return doc_ids > doc_ids[group_starts].repeat(counts)


def _find_window_boundaries(
    data: np.ndarray, suffix_array: np.ndarray, window: int
) -> np.ndarray:
    """Return the suffix array indices where the first ``window`` bytes differ from those of the previous suffix."""
    words = sliding_uint64_view(data)
    matching_idx = np.arange(1, len(suffix_array))
    for shift in (window - 8, *range(0, window - 8, 8)):
        matching_idx = matching_idx[
            words[suffix_array[matching_idx] + shift]
            == words[suffix_array[matching_idx - 1] + shift]
        ]
    return np.delete(np.arange(len(suffix_array)), matching_idx)


def _build_match_results(
    passages: pa.RecordBatch,
    starts: np.ndarray | int,
    lengths: np.ndarray | int,
    passage_idx: np.ndarray | slice = slice(None),
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    """Convert spans within the passages at ``passage_idx`` to result rows with document-relative offsets."""
    starts = passages["start"].to_numpy()[passage_idx] + starts
    keys = {name: passages[name].to_numpy()[passage_idx] for name in ROW_KEY}
    undecided = pa.nulls(len(starts), pa.binary()) if undecided is None else undecided
    return pa.record_batch(
        {**keys, "start": starts, "end": starts + lengths, "undecided": undecided}
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove ``spans`` from each text and return the merged spans and the remaining bytes."""
    data, offsets = flatten_bytes(texts)
    text_idx = np.arange(len(texts)).repeat(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets[:-1] + np.arange(len(texts))
    starts, ends = (
        np.sort(padded_offsets[text_idx] + field.to_numpy())
        for field in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span] - padded_offsets[text_idx]
    ends = ends[np.roll(is_new_span, -1)] - padded_offsets[text_idx]

    boundaries = np.column_stack(
        [offsets[text_idx] + starts, offsets[text_idx] + ends]
    ).ravel()
    is_kept = (np.arange(len(boundaries) + 1) % 2 == 0).repeat(
        np.diff(boundaries, prepend=0, append=len(data))
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    kept_bytes = to_binary_array(
        data[is_kept], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    removed = pa.ListArray.from_arrays(
        span_offsets,
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        _SPANS_TYPE,
    )
    return pa.StructArray.from_arrays([removed, kept_bytes], ["removed", "kept_bytes"])
