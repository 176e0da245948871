"""Pack documents into training sequences of several context sizes (based on Yao et al. 2025).

Short documents do not benefit from a long context, so each is assigned to the shortest tier it fits in. Tiers are
packed from longest to shortest, and leftover space is filled from the shorter tiers. Sequences of the same tier and
similar attention cost are then batched into a training step, so that no rank becomes a straggler.

Documents are hash-partitioned into groups of bounded size. A single task tokenizes and packs each group, so token ids
are never shuffled and sources are mixed. The result depends only on row contents, except for heavily duplicated rows,
which are salted by their position in the input.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.errors import ParameterError
from playlens.llm.arrays import to_binary_array, lengths_to_offsets, release_memory
from playlens.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    select_keyed_texts,
    compute_num_partitions,
)
from playlens.llm.tokens import encode
from playlens.operators.lookup import LookupTable
from playlens.sources.scratch import materialize_with_cleanup

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
             tier bigint, step_id bigint, rank bigint, token_ids binary"""
# Number of low bits in sequence and step ids that hold the counter within a group.
_GROUP_SHIFT = 32
# Per-row overhead added to the text size, so that a group of empty texts is also bounded.
_ROW_BYTES = 64
# Duplicate rows are salted once their total size exceeds this fraction of a group.
_DUPLICATE_SKEW_SHARE = 0.125


@dataclass(frozen=True)
class PackingPlan:
    """Packing settings: ascending context sizes, the end-of-document token id, and the number of ranks per step.

    In each step, a rank gets as many sequences as add up to the length of the longest tier. ``group_bytes`` is the
    target text size of a group.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    n_ranks: int = 8
    group_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ParameterError(
                f"tiers must be positive and ascending, not {self.tiers}."
            )


class _Piece(NamedTuple):
    length: int
    doc: int
    start: int


def pack_token_pieces(
    docs: DataFrame, tokenizer_path: str, plan: PackingPlan = PackingPlan()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its source, placement and token ids.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and stored in ``token_ids``
    as little-endian 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``, which has context size
    ``tier`` and is assigned to ``rank`` in step ``step_id``. Every token belongs to exactly one piece, and at most one
    sequence per group is not full. A group's last step in each tier may be incomplete.

    A null or empty text yields only the end-of-document token. A text that exceeds the longest tier is split into full
    sequences and a remainder. Duplicate rows are all packed, a null id stays null, and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    grouped = _assign_groups(select_keyed_texts(docs), plan.group_bytes)
    pieces = grouped.groupBy("group").applyInArrow(
        lambda rows: _pack_group(rows, tokenizer_bc.value, plan), _PIECE_SCHEMA
    )
    return pieces.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)))


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to its tier and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "tier").agg(
        sorted_pieces.alias("pieces")
    )
    concat_ids_sql = (
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more))"
    )
    return sequences.selectExpr(
        "* EXCEPT (pieces)",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        f"rpad({concat_ids_sql}, int(4 * tier), X'{pad_id.to_bytes(4, 'little').hex()}') AS token_ids",
    )


def _assign_groups(texts: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each row a ``group`` by hash. Duplicates share a hash, so hot keys are salted first to avoid skew."""
    spark = texts.sparkSession
    n_bytes = F.sum(F.octet_length("text") + _ROW_BYTES).alias("n_bytes")
    sizes = texts.groupBy("row_hash").agg(F.count("*").alias("n_copies"), n_bytes)
    # All rows that do not have a hot key are aggregated under a null hash.
    hot_key = F.expr(
        f"IF(n_copies > 1 AND n_bytes > {_DUPLICATE_SKEW_SHARE * group_bytes}, row_hash, NULL) AS row_hash"
    )
    totals = materialize_with_cleanup(
        spark, lambda: sizes.groupBy(hot_key).agg(F.sum("n_bytes").alias("n_bytes"))
    )
    hot_keys = LookupTable.measure(
        totals,
        "row_hash",
        n_bytes="coalesce(sum(n_bytes), 0)",
        n_crowds="count(row_hash)",
    )
    if hot_keys.totals["n_crowds"]:
        skewed, unskewed = (
            texts.join(hot_keys.keys(), "row_hash", how) for how in ("semi", "anti")
        )
        # Materialize the salted hashes, so that a retried task assigns its rows to the same groups.
        salted = skewed.withColumn(
            "row_hash", F.xxhash64("row_hash", F.monotonically_increasing_id())
        )
        texts = unskewed.unionByName(materialize_with_cleanup(spark, lambda: salted))
    return texts.withColumn(
        "group",
        F.pmod(
            "row_hash",
            F.lit(compute_num_partitions(hot_keys.totals["n_bytes"], group_bytes)),
        ),
    )


def _pack_group(rows: pa.Table, tokenizer: Tokenizer, plan: PackingPlan) -> pa.Table:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    release_memory()
    rows = rows.sort_by([(name, "ascending") for name in ROW_KEY])
    ids, offsets = encode(tokenizer, rows["text"])
    ids = np.insert(ids, offsets[1:], plan.end_id)
    doc_tokens = np.diff(offsets) + 1
    release_memory()

    placements = []
    sequence_id = step_id = rows["group"][0].as_py() << _GROUP_SHIFT
    for tier, windows in _fill_tiers(doc_tokens.tolist(), plan.tiers).items():
        for step in _balance_steps(windows, plan.n_ranks, plan.tiers[-1] // tier):
            for rank, window in step:
                offset = 0
                for length, doc, start in window:
                    placements.append(
                        (
                            doc,
                            start,
                            length,
                            doc_tokens[doc],
                            sequence_id,
                            offset,
                            tier,
                            step_id,
                            rank,
                        )
                    )
                    offset += length
                sequence_id += 1
            step_id += 1
    # Once sorted by document and start, the pieces are contiguous slices of the token ids.
    doc_indices, starts, lengths, *other_columns = np.array(
        sorted(placements), np.int64
    ).T
    token_ids = to_binary_array(
        ids.astype("<u4", copy=False), 4 * lengths_to_offsets(lengths)
    )
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]
    return pa.table(
        [rows["doc_id"].take(doc_indices), starts, lengths, *other_columns, token_ids],
        column_names,
    )


def _fill_tiers(
    doc_tokens: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[_Piece]]]:
    """Bin-pack documents into the context windows of each tier.

    Each piece is queued in the sorted pool of the shortest tier it fits in. If no queued piece fits a window's
    remaining space, the shortest one is split and its prefix fills the window.
    """
    max_tier = tiers[-1]
    windows = {tier: [] for tier in tiers}
    pools = [[] for _ in tiers]

    def enqueue(piece: _Piece) -> None:
        insort(pools[bisect_left(tiers, piece.length)], piece)

    for doc, n_tokens in enumerate(doc_tokens):
        remainder_start = n_tokens - n_tokens % max_tier
        windows[max_tier] += (
            [_Piece(max_tier, doc, start)]
            for start in range(0, remainder_start, max_tier)
        )
        if remainder_start < n_tokens:
            enqueue(_Piece(n_tokens - remainder_start, doc, remainder_start))

    for tier, pool in zip(reversed(tiers), reversed(pools)):
        while pool:
            window, remaining = [], tier
            while remaining and any(pools):
                piece = _take_best_fit(pools, remaining)
                if piece is None:
                    length, doc, start = next(filter(None, pools)).pop(0)
                    piece = _Piece(remaining, doc, start)
                    enqueue(_Piece(length - remaining, doc, start + remaining))
                window.append(piece)
                remaining -= piece.length
            windows[tier].append(window)
    return windows


def _take_best_fit(pools: list[list[_Piece]], capacity: int) -> _Piece | None:
    """Pop the longest queued piece that fits ``capacity``, trying the window's own tier before the shorter ones."""
    for pool in reversed(pools):
        if n_fitting := bisect_left(pool, (capacity + 1,)):
            return pool.pop(n_fitting - 1)
    return None


def _attention_cost(window: list[_Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _balance_steps(
    windows: list[list[_Piece]], n_ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list]]]:
    """Batch windows of similar cost into steps, assigning each to the least loaded rank with a free slot."""
    by_cost = sorted(windows, key=_attention_cost, reverse=True)
    for start in range(0, len(by_cost), n_ranks * per_rank):
        loads = dict.fromkeys(range(n_ranks), 0)
        free_slots = [per_rank] * n_ranks
        step = []
        for window in by_cost[start : start + n_ranks * per_rank]:
            rank = min(loads, key=loads.get)
            step.append((rank, window))
            loads[rank] += _attention_cost(window)
            free_slots[rank] -= 1
            if not free_slots[rank]:
                del loads[rank]
        yield step
