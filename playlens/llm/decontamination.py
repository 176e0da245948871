"""Detect benchmark contamination in documents using approximate word-level matching.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, any document that
contains the item contains at least one piece exactly. Only the windows around these hits are verified, using Myers'
bit-parallel edit distance. There are no false negatives within the budget, and the search shuffles no document text.

Any ``k + 1`` disjoint pieces work, so they are chosen to avoid wording that many items share, such as a question stem.
Otherwise, every occurrence of that wording would trigger verification of all those items.

To catch partial matches, each line and each n-gram of ``PASSAGE_WORDS`` words is searched for in the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.errors import ParameterError
from playlens.llm.arrays import lengths_to_offsets, make_text_udf
from playlens.llm.documents import (
    ROW_KEY,
    annotate,
    select_keyed_texts,
    compute_num_partitions,
    total_text_bytes,
    temp_column_name,
)
from playlens.llm.edit_distance import best_match, build_symbol_masks
from playlens.llm.words import TokenizedTexts
from playlens.sources.schemas import require_columns
from playlens.sources.scratch import materialize_with_cleanup, materialize

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 5
PASSAGE_WORDS = 13
MIN_LINE_WORDS = 8
BLOCK_BYTES = 4 << 20

# Maximum seed length. Longer pieces are looked up by prefix, which can only add candidates for verification.
_SEED_WORDS = 8
# An n-gram of ``_SHARED_WORDS`` words is shared wording if it occurs more than ``_SHARED_TIMES`` times in a block.
_SHARED_WORDS, _SHARED_TIMES = 4, 16
# An n-gram of this length is boilerplate if more than ``_SHARED_TIMES`` distinct items in the benchmark contain it.
_BOILERPLATE_NGRAM_WORDS = 8
# Avoid shared wording only if each piece keeps this many item-specific words. Shorter pieces match by chance.
_MIN_PIECE_WORDS = 3
_LEAKS_TYPE = "array<struct<item_id: bigint, n_edits: bigint>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "n_edits": pa.int64()}))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array (each matched ``item_id`` with its minimum ``n_edits``) and a ``contaminated`` flag.

    An item matches if its word-level edit distance to a span of the text is at most ``error_rate`` times its length,
    ignoring case, punctuation and whitespace. Items shorter than ``min_item_words``, including null and empty ones, are
    skipped because they would match by chance. Identical items with different ids all match; duplicate items match
    once. Null and empty texts are clean, texts are never truncated, and rows are checked independently of their id.
    Both output columns overwrite existing columns of the same name. The benchmark is sent to tasks in blocks of about
    ``block_bytes``, with one document scan per block.

    An item is also reported, with null ``n_edits``, if only a passage matches: ``PASSAGE_WORDS`` consecutive words, or
    a line of at least ``MIN_LINE_WORDS`` words. Boilerplate, such as instructions common to many items, identifies no
    particular item. Most of a passage's words must therefore be non-boilerplate, and its edit budget is ``error_rate``
    times the number of those words.
    """

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "leaks": F.coalesce(finding, F.array().cast(_LEAKS_TYPE)),
            "contaminated": finding.isNotNull(),
        }

    return annotate(
        docs,
        _search_benchmark(docs, benchmark, error_rate, min_item_words, block_bytes),
        build_output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving the columns unchanged."""
    leaks_col = temp_column_name()
    leaks_df = _search_benchmark(
        docs, benchmark, error_rate, MIN_ITEM_WORDS, BLOCK_BYTES
    )
    return (
        annotate(docs, leaks_df, lambda finding: {leaks_col: finding})
        .filter(F.isnull(leaks_col))
        .drop(leaks_col)
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ParameterError(
            f"error_rate must be at least 0 and below 1, not {error_rate}."
        )
    require_columns(benchmark.columns, ["item_id", "text"], "benchmark")
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    items_df = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    n_blocks = compute_num_partitions(total_text_bytes(items_df), block_bytes)
    boilerplate_hashes = _find_boilerplate_ngrams(items_df) if n_blocks > 1 else None

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        leaks_udf = make_text_udf(
            PieceIndex(block_items, error_rate, min_words, boilerplate_hashes).leaks,
            _LEAKS_TYPE,
        )
        return materialize(
            texts_df.select(*ROW_KEY, F.explode(leaks_udf("text")).alias("leak"))
        )

    def search_all_blocks() -> DataFrame:
        leaks_df = reduce(DataFrame.union, map(search_block, range(n_blocks)))
        return leaks_df.groupBy(*ROW_KEY).agg(
            F.array_sort(F.collect_set("leak")).alias("finding")
        )

    return materialize_with_cleanup(spark, search_all_blocks)


def _find_boilerplate_ngrams(items_df: DataFrame) -> np.ndarray:
    """Return boilerplate n-gram hashes, counted over the whole benchmark so results do not depend on block size."""
    ngram_hash = F.explode(
        make_text_udf(_distinct_ngram_hashes, "array<bigint>")("text")
    ).alias("phrase")
    counts_df = (
        items_df.select("text").distinct().select(ngram_hash).groupBy("phrase").count()
    )
    return (
        counts_df.filter(F.col("count") > _SHARED_TIMES).toArrow()["phrase"].to_numpy()
    )


class PieceIndex:
    """Index of the pieces of a block's patterns, sorted by seed hash. Whole-item patterns precede passage patterns.

    If ``boilerplate_hashes`` is omitted, the block is assumed to be the whole benchmark.
    """

    def __init__(
        self,
        items: pa.Table,
        error_rate: float,
        min_words: int,
        boilerplate_hashes: np.ndarray | None = None,
    ):
        self.item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        self.words = TokenizedTexts.normalized(texts)
        item_spans = np.stack(
            [self.words.offsets[:-1], self.words.offsets[1:], self.words.counts]
        )
        self.firsts, self.stops, n_informative = np.hstack(
            [item_spans, _find_passages(texts, self.words, boilerplate_hashes)]
        )
        self.items = np.searchsorted(self.words.offsets, self.firsts, "right") - 1
        self.budgets = (n_informative * error_rate + 1e-9).astype(np.int64)

        item_lengths = np.r_[
            self.words.counts, self.words.counts[self.items[len(texts) :]]
        ]
        n_pieces = np.where(item_lengths >= max(min_words, 1), self.budgets + 1, 0)
        pattern_ids, starts, ends = _split_into_pieces(
            self.words, self.firsts, self.stops, n_pieces
        )
        seed_lengths = np.minimum(ends - starts, _SEED_WORDS)
        self.seed_lengths = set(seed_lengths.tolist())
        seeds = np.zeros(len(pattern_ids), np.uint64)
        for length, hashes in _rolling_hashes(self.words.ids, self.seed_lengths):
            seeds[seed_lengths == length] = hashes[starts[seed_lengths == length]]
        order = seeds.argsort()
        self.seeds = seeds[order]
        self.seed_patterns = pattern_ids[order]
        self.seed_starts = (starts - self.firsts[pattern_ids])[order]

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the items that each text matches, fully or partially, within their edit budgets."""
        words = TokenizedTexts.normalized(texts)
        ids = (
            pc.index_in(words.vocabulary, self.words.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        leaks_by_text = [{} for _ in range(len(texts))]
        for (text_idx, pattern_id), starts in sorted(
            self._hits(ids, words.offsets).items()
        ):
            if (item_idx := self.items[pattern_id]) in leaks_by_text[text_idx]:
                continue
            word_ids = ids[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            if (
                n_edits := self._verify(pattern_id, word_ids, sorted(starts))
            ) <= self.budgets[pattern_id]:
                leaks_by_text[text_idx][item_idx] = (
                    self.item_ids[item_idx],
                    n_edits if pattern_id == item_idx else None,
                )
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text], _LEAKS_ARROW_TYPE
        )

    def _hits(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, pattern) pair with a seed hit to the pattern's candidate start offsets, assuming no edits."""
        hits = defaultdict(set)
        for _, hashes in _rolling_hashes(ids, self.seed_lengths):
            positions = (
                pc.indices_nonzero(pc.is_in(hashes, pa.array(self.seeds)))
                .to_numpy()
                .astype(np.int64)
            )
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            low, high = (
                np.searchsorted(self.seeds, hashes[positions], side)
                for side in ("left", "right")
            )
            for text_idx, position, *seed_range in np.column_stack(
                [text_indices, positions - offsets[text_indices], low, high]
            ).tolist():
                for seed_idx in range(*seed_range):
                    hits[text_idx, self.seed_patterns[seed_idx]].add(
                        position - self.seed_starts[seed_idx]
                    )
        return hits

    def _verify(self, number: int, text: np.ndarray, starts: list[int]) -> int:
        """Return the minimum edit distance of pattern ``number`` near ``starts``, merging overlapping windows."""
        pattern = self.words.ids[self.firsts[number] : self.stops[number]].tolist()
        budget, windows = self.budgets[number], []
        for start in starts:
            low, high = max(start - budget, 0), start + len(pattern) + budget
            if windows and low <= windows[-1][1]:
                low = windows.pop()[0]
            windows.append((low, high))
        masks = build_symbol_masks(pattern)
        return min(
            best_match(masks, len(pattern), text[low:high].tolist())
            for low, high in windows
        )


def _find_passages(
    texts: pa.Array, words: TokenizedTexts, boilerplate_hashes: np.ndarray | None
) -> np.ndarray:
    """Return each passage's start offset, stop offset and number of non-boilerplate words."""
    if boilerplate_hashes is None:
        unique_hashes, counts = np.unique(
            _distinct_ngram_hashes(texts.unique()).flatten().to_numpy(),
            return_counts=True,
        )
        boilerplate_hashes = unique_hashes[counts > _SHARED_TIMES]
    ngram_starts, hashes = _hash_ngrams(words)
    is_informative = np.ones(len(words.ids), bool)
    is_informative[
        ngram_starts[np.isin(hashes, boilerplate_hashes), None]
        + np.arange(_BOILERPLATE_NGRAM_WORDS)
    ] = False

    window_starts = _ngram_starts(words, PASSAGE_WORDS)
    lines = TokenizedTexts.normalized(pc.split_pattern(texts, "\n").flatten())
    is_long = lines.counts >= MIN_LINE_WORDS
    starts = np.r_[window_starts, lines.offsets[:-1][is_long]]
    stops = np.r_[window_starts + PASSAGE_WORDS, lines.offsets[1:][is_long]]
    prefix_sums = lengths_to_offsets(is_informative)
    n_informative = prefix_sums[stops] - prefix_sums[starts]
    return np.stack([starts, stops, n_informative])[
        :, 2 * n_informative > stops - starts
    ]


def _ngram_starts(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return the start offsets of all n-grams of ``length`` words that do not cross a text boundary."""
    return (
        np.arange(len(words.ids)) + length <= words.offsets[1:].repeat(words.counts)
    ).nonzero()[0]


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and vocabulary-independent hash of each n-gram of ``_BOILERPLATE_NGRAM_WORDS`` words."""
    word_hashes = np.array(
        [
            xxhash.xxh64_intdigest(word.encode())
            for word in words.vocabulary.to_pylist()
        ],
        np.uint64,
    )
    ((_, hashes),) = _rolling_hashes(word_hashes[words.ids], [_BOILERPLATE_NGRAM_WORDS])
    starts = _ngram_starts(words, _BOILERPLATE_NGRAM_WORDS)
    return starts, hashes[starts].view(np.int64)


def _distinct_ngram_hashes(texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts.normalized(texts)
    starts, hashes = _hash_ngrams(words)
    bounds = np.searchsorted(starts, words.offsets)
    return pa.array(
        [np.unique(hashes[start:stop]) for start, stop in zip(bounds, bounds[1:])],
        pa.list_(pa.int64()),
    )


def _split_into_pieces(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, n_pieces: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each pattern evenly by its item-specific words, and return each piece's pattern id, start and end."""
    is_specific = _item_specific_word_mask(words)
    prefix_sums = lengths_to_offsets(is_specific)
    n_specific = is_specific.sum()
    # Positions of item-specific words, followed by all positions as a fallback for patterns with too few of them.
    positions = np.r_[is_specific.nonzero()[0], np.arange(len(is_specific))]
    has_enough_words = (
        prefix_sums[stops] - prefix_sums[starts] >= _MIN_PIECE_WORDS * n_pieces
    )
    pattern_ids = np.arange(len(n_pieces)).repeat(n_pieces)
    low, high = (
        np.where(has_enough_words, prefix_sums[bound], n_specific + bound)[pattern_ids]
        for bound in (starts, stops)
    )
    piece_idx = np.arange(len(pattern_ids)) - np.searchsorted(pattern_ids, pattern_ids)
    piece_starts, piece_stops = (
        low + (piece_idx + step) * (high - low) // n_pieces[pattern_ids]
        for step in (0, 1)
    )
    return pattern_ids, positions[piece_starts], positions[piece_stops - 1] + 1


def _item_specific_word_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag non-shared words, plus a margin of shared words that precede them or follow the last one in an item.

    The margin is too short to form a piece by itself.
    """
    prefix_sums = lengths_to_offsets(~_shared_word_mask(words))
    positions = np.arange(len(words.ids))
    margin = _MIN_PIECE_WORDS - 1
    starts = words.offsets[:-1].repeat(words.counts)
    ends = words.offsets[1:].repeat(words.counts)
    is_leading = (
        prefix_sums[np.minimum(positions + margin + 1, ends)] > prefix_sums[positions]
    )
    is_trailing = (prefix_sums[ends] == prefix_sums[positions]) & (
        prefix_sums[positions] > prefix_sums[np.maximum(positions - margin, starts)]
    )
    return is_leading | is_trailing


def _shared_word_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag the words covered by an n-gram that occurs more than ``_SHARED_TIMES`` times."""
    ((_, hashes),) = _rolling_hashes(words.ids, [_SHARED_WORDS])
    _, ngram_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = (counts[ngram_ids] > _SHARED_TIMES).nonzero()[0]
    is_shared = np.zeros(len(words.ids), bool)
    is_shared[starts[:, None] + np.arange(_SHARED_WORDS)] = True
    return is_shared


def _rolling_hashes(
    ids: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested n-gram length with the hash of the n-gram at every start position."""
    symbols = (ids + 2).astype(np.uint64)
    hashes = np.zeros(len(ids) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if length in lengths:
            yield length, hashes
