"""Tests that the perfect hash is collision-free and compact, and that line deduplication matches brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from playlens.llm.line_dedup import drop_common_lines, build_line_index
from playlens.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    random_text,
    with_edge_case_rows,
)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 100_000])
def test_perfect_hash_maps_each_key_to_unique_slot(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys).tolist()) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) < 4 * n_keys + 500


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def brute_force_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").encode().split(b"\n"):
            if doc_id is not None and len(line.strip().decode()) >= 20:
                doc_ids_by_line[line.strip().lower()].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids := doc_ids_by_line[line.encode().strip().lower()]) < 3
            or max(doc_ids) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    lines = [random_text(rng, rng.randint(1, 9)) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    lines += ["a line that is in most documents"] * 70
    formatters = (str, str, str.upper, " \t{}\r".format, "\N{NO-BREAK SPACE}{}".format)
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=9))
        for _ in range(90)
    ]
    return with_edge_case_rows(texts)


def run_line_dedup(docs_df, **options):
    result_df = drop_common_lines(docs_df, **options)
    return sorted_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "finding").collect()
    )


def test_broadcast_index_lookup_matches_brute_force(spark, rows):
    assert run_line_dedup(make_documents(spark, rows), shard_lines=20) == sorted_rows(
        brute_force_dedup(rows)
    )


def test_sharded_index_lookup_matches_brute_force(spark, rows, nothing_fits_in_memory):
    assert run_line_dedup(make_documents(spark, rows), shard_lines=20) == sorted_rows(
        brute_force_dedup(rows)
    )


def test_index_uses_about_twenty_bytes_per_line(spark):
    text = "\n".join(f"this is made-up line number {i}" for i in range(5000))
    index = build_line_index(
        make_documents(spark, [(1, text)]), min_documents=1, shard_lines=2000
    )
    assert (
        index.n_shards == 3
        and 20 * 5000 < index.shards.totals["variable_bytes"] < 21 * 5000
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(make_documents(spark, [])) == []
