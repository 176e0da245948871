"""Find candidate duplicate passages across documents and assign equal substrings the same shuffle key.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer, the shorter substring with the
lowest hash (Roberts et al. 2004), so equal windows have equal anchors and about ten consecutive windows share one. Each
text block sends its distinct anchors to hash buckets as eight-byte reports. For every anchor found in multiple
documents, the bucket returns a route: a shuffle key derived from the anchor's first occurrence. Adjacent anchors
usually get the same route, so their windows are extracted as long passages. Most text has only unique anchors and is
filtered out at this stage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    find_runs,
)
from playlens.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    compute_num_partitions,
    total_text_bytes,
)

BLOCK_BYTES = 4 << 20
MAX_DOCS_PER_ROUTE = 128

_BLOCKS_PER_BUCKET = 3
_TILES_PER_BLOCK = 8
_MAX_PASSAGE_WINDOWS = 1024
# Number of windows hashed at a time, chosen to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Anchor report layout: 40-bit hash, 8-bit document count within the block, 16-bit index of its 256-byte segment.
_HASH_BITS, _COUNT_BITS, _STRETCH_BITS = 40, 8, 16
_SEGMENT_BYTES = 256
# Answer layout: the report's index within its block and bucket, followed by a 38-bit route.
_ROUTE_BITS = 38

_PASSAGE_SCHEMA = "route bigint, is_split boolean, doc_id bigint, row_hash bigint, start bigint, passage binary"


def find_shared_passages(
    docs: DataFrame,
    window: int,
    block_bytes: int = BLOCK_BYTES,
    max_docs_per_route: int = MAX_DOCS_PER_ROUTE,
) -> DataFrame:
    """Return passages covering every window found in multiple documents, with their row keys and byte offsets.

    Equal windows have the same ``route``, unless their anchor occurs in more than ``max_docs_per_route`` documents.
    Such anchors are salted across several routes, which are flagged with ``is_split``.
    """
    n_blocks = max(
        compute_num_partitions(total_text_bytes(docs), block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    router = _Router(
        window, compute_num_partitions(n_blocks, _BLOCKS_PER_BUCKET), max_docs_per_route
    )
    tile_bytes = max(block_bytes // _TILES_PER_BLOCK, window)
    blocks = (
        select_keyed_texts(docs)
        .filter(F.octet_length("text") >= window)
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(0L, octet_length(text) - {window}L, {tile_bytes}L))"
            ),
        )
        .selectExpr(
            f"pmod(xxhash64(row_hash, start), {n_blocks}) AS block",
            *ROW_KEY,
            "start",
            f"substring(binary(text), int(start) + 1, {tile_bytes + window - 1}) AS data",
        )
        .repartition("block")
    )
    reports = blocks.groupBy("block").applyInArrow(
        lambda tiles: router.report(tiles),
        "bucket bigint, block bigint, reports binary",
    )
    routes = reports.groupBy("bucket").applyInArrow(
        lambda bucket_reports: router.answer(bucket_reports),
        "block bigint, bucket bigint, answers binary",
    )
    cogrouped = blocks.groupBy("block").cogroup(routes.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda tiles, answers: router.cut(tiles, answers), _PASSAGE_SCHEMA
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes at offset ``i``, read as a little-endian uint64."""
    return np.ndarray(
        max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,)
    )


class _Block:
    """A block's tiles, concatenated in deterministic order and split into runs of windows that share an anchor."""

    def __init__(self, tiles: pa.Table, window: int, n_buckets: int):
        self.tiles = tiles.sort_by(
            [(name, "ascending") for name in (*ROW_KEY, "start")]
        )
        self.data, self.offsets = flatten_bytes(self.tiles["data"])
        anchor_bytes = max(8, window * 2 // 3 // 8 * 8)
        words = sliding_uint64_view(self.data)

        anchor_positions = _anchor_positions(words, anchor_bytes, window)
        cross_tile_starts = self.offsets[1:-1] - window + 1
        anchor_positions[
            concat_ranges(
                cross_tile_starts, np.full(len(cross_tile_starts), window - 1)
            )
        ] = -1
        starts, lengths = find_runs(anchor_positions)
        is_within_tile = anchor_positions[starts] >= 0
        self.starts = starts[is_within_tile]
        self.n_windows = lengths[is_within_tile]
        self.positions = anchor_positions[self.starts]

        hashes = mix64(
            _combine_hashes(
                [words[self.positions + shift] for shift in range(0, anchor_bytes, 8)]
            )
        )
        buckets = (hashes >> _HASH_BITS) % np.uint64(n_buckets)
        self.anchors = buckets << _HASH_BITS | _low_bits(hashes, _HASH_BITS)

    def tile_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the tile containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _Router:
    window: int
    n_buckets: int
    route_documents: int

    def report(self, tiles: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, packed into one row per bucket."""
        block = _Block(tiles, self.window, self.n_buckets)
        order = block.anchors.argsort(kind="stable")
        anchors = block.anchors[order]
        doc_ids = block.tiles["doc_id"].to_numpy()[block.tile_at(block.starts)][order]
        group_starts = run_starts(anchors)
        is_new_document = np.zeros(len(anchors), np.uint64)
        is_new_document[group_starts] = is_new_document[run_starts(doc_ids)] = 1
        doc_counts = np.minimum(
            np.add.reduceat(is_new_document, group_starts), 2**_COUNT_BITS - 1
        )
        segments = _low_bits(
            (block.positions[order[group_starts]] // _SEGMENT_BYTES).astype(np.uint64),
            _STRETCH_BITS,
        )
        anchors = anchors[group_starts]
        reports = (anchors << _COUNT_BITS | doc_counts) << _STRETCH_BITS | segments
        buckets, packed = _pack_values_by_key(
            (anchors >> _HASH_BITS).astype(np.int64), reports
        )
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(tiles["block"][0], len(buckets)),
                "reports": packed,
            }
        )

    def answer(self, bucket_reports: pa.Table) -> pa.Table:
        """Assign routes to a bucket's anchors that occur in multiple documents, packed into one row per block."""
        bucket_reports = bucket_reports.sort_by("block")
        data, offsets = flatten_bytes(bucket_reports["reports"])
        reports = data.view(np.uint64)
        row_idx = np.arange(len(bucket_reports)).repeat(np.diff(offsets) // 8)
        blocks = bucket_reports["block"].to_numpy()[row_idx]
        hashes = reports >> (_COUNT_BITS + _STRETCH_BITS)
        order = hashes.argsort(kind="stable")
        group_starts, n_blocks = find_runs(hashes[order])
        n_documents = np.add.reduceat(
            _low_bits(reports >> _STRETCH_BITS, _COUNT_BITS)[order], group_starts
        )
        is_shared = n_documents > 1
        group_starts = group_starts[is_shared]
        n_blocks = n_blocks[is_shared]
        n_documents = n_documents[is_shared]

        first_idx = order[group_starts]
        shared_idx = order[concat_ranges(group_starts, n_blocks)]
        locations = blocks[first_idx].astype(np.uint64) << _STRETCH_BITS | _low_bits(
            reports[first_idx], _STRETCH_BITS
        )
        # Round up to a power of two so that anchors in the same passage usually get the same number of salts.
        n_salts = np.exp2(
            np.ceil(np.log2(np.maximum(n_documents / self.route_documents, 1)))
        ).astype(np.int64)
        n_salts = n_salts.repeat(n_blocks)
        salted_keys = mix64(locations).repeat(n_blocks) + (
            blocks[shared_idx] % n_salts
        ).astype(np.uint64)
        routes = _low_bits(salted_keys << 1 | (n_salts > 1), _ROUTE_BITS)
        answers = (shared_idx - offsets[row_idx[shared_idx]] // 8).astype(
            np.uint64
        ) << _ROUTE_BITS | routes

        block_order = shared_idx.argsort()
        block_ids, packed = _pack_values_by_key(
            blocks[shared_idx[block_order]], answers[block_order]
        )
        return pa.table(
            {
                "block": block_ids,
                "bucket": bucket_reports["bucket"][: len(block_ids)],
                "answers": packed,
            }
        )

    def cut(self, tiles: pa.Table, answers: pa.Table) -> pa.Table:
        """Extract a block's passages by merging adjacent windows that have the same route."""
        block = _Block(tiles, self.window, self.n_buckets)
        anchors, anchor_idx = np.unique(block.anchors, return_inverse=True)
        data, offsets = flatten_bytes(answers["answers"])
        bucket_starts = np.searchsorted(
            anchors, answers["bucket"].to_numpy().astype(np.uint64) << _HASH_BITS
        )
        routed_idx = bucket_starts.repeat(np.diff(offsets) // 8) + (
            data.view(np.uint64) >> _ROUTE_BITS
        ).astype(np.int64)
        routes = np.full(len(anchors), -1)
        routes[routed_idx] = _low_bits(data.view(np.uint64), _ROUTE_BITS)
        is_shared = routes[anchor_idx] >= 0
        starts = block.starts[is_shared]
        routes = routes[anchor_idx[is_shared]]
        stops = starts + block.n_windows[is_shared]

        is_passage_start = np.ones(len(starts), bool)
        is_passage_start[1:] = (routes[1:] != routes[:-1]) | (starts[1:] != stops[:-1])
        first_idx = is_passage_start.nonzero()[0]
        offset_in_passage = starts - starts[first_idx].repeat(
            run_lengths(first_idx, len(starts))
        )
        first_idx = np.union1d(
            first_idx, run_starts(offset_in_passage // _MAX_PASSAGE_WINDOWS)
        )
        stops = stops[first_idx + run_lengths(first_idx, len(starts)) - 1]
        starts = starts[first_idx]
        routes = routes[first_idx]

        lengths = stops - starts + self.window - 1
        tile_idx = block.tile_at(starts)
        return pa.table(
            {
                "route": routes,
                "is_split": (routes & 1).astype(bool),
                **{name: block.tiles[name].take(tile_idx) for name in ROW_KEY},
                "start": block.tiles["start"].to_numpy()[tile_idx]
                + starts
                - block.offsets[tile_idx],
                "passage": to_binary_array(
                    block.data[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
            }
        )


def _anchor_positions(words: np.ndarray, anchor_bytes: int, window: int) -> np.ndarray:
    """Return the start position of each window's lowest-hash substring. Ties go to the leftmost one."""
    n_windows = len(words) + 8 - window
    n_candidates = window - anchor_bytes + 1
    position_bits = (_CHUNK_SIZE + n_candidates).bit_length()
    positions = np.arange(_CHUNK_SIZE + n_candidates, dtype=np.uint64)
    anchor_positions = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _CHUNK_SIZE):
        n_hashes = min(_CHUNK_SIZE, n_windows - start) + n_candidates - 1
        chunk = words[start : start + n_hashes + anchor_bytes - 8].copy()
        hashes = _combine_hashes(
            [chunk[shift : shift + n_hashes] for shift in range(0, anchor_bytes, 8)]
        )
        rolling_min = hashes >> position_bits << position_bits | positions[:n_hashes]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor_positions[start : start + _CHUNK_SIZE] = _low_bits(
            rolling_min, position_bits
        ) + np.uint64(start)
    return anchor_positions


def _combine_hashes(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros_like(words[0])
    for word in words:
        hashes ^= hashes >> 29
        hashes += word
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & np.uint64(2**n_bits - 1)


def _pack_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct ``keys`` and each key's 64-bit ``values`` packed as binary. ``keys`` must be sorted."""
    group_starts, counts = find_runs(keys)
    return pa.array(keys[group_starts]), to_binary_array(
        values, 8 * lengths_to_offsets(counts)
    )
