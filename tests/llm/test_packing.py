"""Test that packing round-trips token IDs exactly, fills sequences and balances steps across ranks."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlens.llm.packing import PackingPlan, pack_token_pieces, assemble_sequences
from playlens.llm.tokens import encode
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    random_text,
    with_edge_case_rows,
)

PLAN = PackingPlan(n_ranks=2, group_bytes=200_000)
FRAGMENTS = [
    *" \n\t.,'!7aZéß×\x00\x1c\x85\xa0 　語😀",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    " <",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def assert_same_ids(tokenizer, texts):
    ids, offsets = encode(tokenizer, pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    assert_same_ids(tokenizer, texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_path):
    other_tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_path).with_name("word_bpe_49k.json"))
    )
    assert_same_ids(other_tokenizer, ["Some words,  and more.", None, "again"])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return with_edge_case_rows(
        [random_text(rng, int(rng.lognormvariate(4, 1.2))) for _ in range(400)]
    )


@pytest.fixture(scope="module")
def pieces(spark, rows, tokenizer_path):
    return pack_token_pieces(
        make_documents(spark, rows), tokenizer_path, PLAN
    ).collect()


def group_pieces(pieces, *key_columns):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        groups[tuple(piece[column] for column in key_columns)].append(piece)
    return groups


def test_every_token_appears_in_exactly_one_piece(rows, pieces, tokenizer):
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected


def test_sequences_are_contiguous_with_at_most_one_partial_per_group(pieces):
    partial_counts = Counter()
    for (sequence_id, tier), sequence_pieces in group_pieces(
        pieces, "sequence_id", "tier"
    ).items():
        ends = np.cumsum([piece.length for piece in sequence_pieces]).tolist()
        assert [piece.offset for piece in sequence_pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= tier
        partial_counts[sequence_id >> 32] += ends[-1] < tier
    assert len(partial_counts) > 1 and max(partial_counts.values()) <= 1


def test_sequences_start_with_same_tier_piece_and_fill_from_shorter_tiers(pieces):
    assert {piece.tier for piece in pieces} == set(PLAN.tiers)
    assert all(
        2 * piece.length > piece.tier
        for piece in pieces
        if piece.offset == 0 and piece.tier > 512
    )
    assert any(piece.doc_tokens <= 512 for piece in pieces if piece.tier == 2048)


def test_ranks_in_a_step_have_equal_token_budget_and_similar_cost(pieces):
    cost_ratios = []
    for step_pieces in group_pieces(pieces, "step_id").values():
        assert len({piece.tier for piece in step_pieces}) == 1
        lengths_by_rank = [
            np.array([piece.length for piece in rank_pieces])
            for rank_pieces in group_pieces(step_pieces, "rank").values()
        ]
        assert all(lengths.sum() <= 2048 for lengths in lengths_by_rank)
        costs = [(lengths**2).sum() for lengths in lengths_by_rank]
        cost_ratios.append(min(costs) / max(costs))
    assert np.median(cost_ratios) > 0.95


def test_packing_is_independent_of_row_order(spark, rows, pieces, tokenizer_path):
    repacked_df = pack_token_pieces(
        make_documents(spark, rows[::-1]).repartition(5), tokenizer_path, PLAN
    )
    assert sorted_rows(repacked_df.collect()) == sorted_rows(pieces)


@pytest.mark.parametrize("row", [(7, "the same row again"), (None, None)])
def test_duplicate_rows_are_distributed_across_groups(spark, tokenizer_path, row):
    rows = [row] * 1500 + [(100 + i, "") for i in range(1500)]
    pieces = pack_token_pieces(
        make_documents(spark, rows), tokenizer_path, PackingPlan(group_bytes=20_000)
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 400
    )


def test_sequences_are_concatenated_and_padded(spark, tokenizer, tokenizer_path):
    pieces = pack_token_pieces(
        make_documents(spark, [(1, None), (2, "a b")]),
        tokenizer_path,
        PackingPlan(tiers=(6,)),
    )
    (sequence,) = assemble_sequences(pieces, pad_id=9).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [3, 1])
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *tokenizer.encode("a b").ids,
        1,
        1,
        9,
        9,
    ]
