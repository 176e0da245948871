"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force index of all windows."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm.shared_passages import find_shared_passages
from playlens.llm.substring_dedup import PartitionSizes, remove_duplicate_substrings
from playlens.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    sorted_rows,
    random_text,
    with_edge_case_rows,
)

TINY_WORK_SIZES = PartitionSizes(
    block_bytes=8000, route_documents=4, batch_bytes=4000, shard_bytes=300
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00aab\xff"), max_size=40).map(bytes), max_size=4
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    lengths = np.array([len(text) for text in texts], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


def brute_force_dedup(rows, window):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removed_mask[start : start + window] = b"\1" * window
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        )


def run_substring_dedup(docs, *args):
    rows = (
        remove_duplicate_substrings(docs, *args)
        .select("doc_id", "removed", "kept_bytes")
        .collect()
    )
    return sorted_rows(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    original = random_text(rng, 300)
    passage = random_text(rng, 40)
    texts = [apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(20)]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {passage} {random_text(rng, rng.randint(0, 30))}"
        for _ in range(60)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        "ab" * 900,
        "ba" * 30,
        "".join(rng.choices("ab", k=3000)),
    ]
    texts += [passage[:49], passage[:70], passage[30:], random_text(rng, 50)]
    rng.shuffle(texts)
    base_rows = with_edge_case_rows(texts, 5000)
    return [
        *base_rows,
        (1000, max((text or "" for _, text in base_rows), key=len)[7:-7]),
    ]


def test_dedup_matches_brute_force(spark, rows):
    assert run_substring_dedup(make_documents(spark, rows)) == sorted_rows(
        brute_force_dedup(rows, 50)
    )


@pytest.mark.parametrize("window", [13, 50])
def test_small_partition_sizes_do_not_change_result(
    spark, rows, nothing_fits_in_memory, window
):
    assert run_substring_dedup(
        make_documents(spark, rows), window, TINY_WORK_SIZES
    ) == sorted_rows(brute_force_dedup(rows, window))


def test_matches_use_original_input_and_do_not_cross_document_boundaries(spark):
    head, tail = "0123456789" * 3, "abcdefghij" * 3
    actual = run_substring_dedup(
        make_documents(
            spark, [(1, head), (2, tail), (3, head + tail), (4, f"<{head}{tail}>")]
        )
    )
    assert [spans for _, spans, _ in actual] == [[], [], [], [(1, 61)]]


def test_passage_shared_by_all_documents_does_not_skew_routes(spark):
    passages_df = find_shared_passages(
        make_documents(spark, [(doc_id, "z" * 50) for doc_id in range(600)]),
        50,
        2000,
        16,
    )
    assert passages_df.groupBy("route").count().agg({"count": "max"}).first()[0] < 100


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(make_documents(spark, [])) == []
