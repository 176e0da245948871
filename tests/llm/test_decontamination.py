"""Tests for benchmark leak detection, checked against brute-force alignment of every item with every document."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from playlens.llm import decontamination
from playlens.llm.decontamination import (
    ERROR_RATE,
    MIN_ITEM_WORDS,
    PieceIndex,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    make_documents,
    edit_distance,
    apply_random_edits,
    sorted_rows,
    random_text,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_STEM = "which of the following statements is most likely true"


@pytest.fixture(scope="module")
def items():
    rng = random.Random(7)
    rows = list(
        enumerate(
            [
                *(random_text(rng, size) for size in (5, 9, 10, 24, 70)),
                "ka",
                "",
                None,
                "ka lo " * 6,
            ]
        )
    )
    return [*rows, rows[0], (50, rows[1][1]), (None, rows[2][1])]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(8)
    texts = [
        f"{random_text(rng, rng.choice([0, 9]))} {apply_random_edits(rng, text, len(text.split()) // 5 + extra_edits)} {random_text(rng, extra_edits + 1)}"
        for _, text in items
        if text and " " in text
        for extra_edits in (-1, 0, 0, 1, 2)
    ]
    return with_edge_case_rows([*texts, items[3][1][:60], items[3][1][60:]], 2000)


def ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def extract_passages(pattern, phrase_counts):
    """Yield each word 13-gram that lies mostly outside boilerplate phrases, with its maximum edit distance."""
    boilerplate_starts = [
        start
        for start, phrase in enumerate(ngrams(pattern, 8))
        if phrase_counts[phrase] > 16
    ]
    boilerplate_positions = {
        start + offset for start in boilerplate_starts for offset in range(8)
    }
    for start, passage in enumerate(ngrams(pattern, 13)):
        if (
            n_informative := len(set(range(start, start + 13)) - boilerplate_positions)
        ) >= 7:
            yield passage, n_informative // 5


def brute_force_matches(rows, items):
    patterns = {item_id: re.findall(r"\w+", text or "") for item_id, text in items}
    phrase_counts = Counter(
        phrase for pattern in patterns.values() for phrase in set(ngrams(pattern, 8))
    )
    for doc_id, text in rows:
        words = re.findall(r"\w+", text or "")
        distances = {
            item_id: edit_distance(pattern, words, True)
            for item_id, pattern in patterns.items()
            if len(pattern) >= 5
        }
        leaks = [
            (item_id, distance)
            for item_id, distance in distances.items()
            if 5 * distance <= len(patterns[item_id])
        ]
        for item_id in distances.keys() - dict(leaks).keys():
            if any(
                edit_distance(passage, words, True) <= max_edits
                for passage, max_edits in extract_passages(
                    patterns[item_id], phrase_counts
                )
            ):
                leaks.append((item_id, None))
        yield doc_id, sorted_rows(leaks), bool(leaks)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_leaks_match_brute_force(spark, rows, items, block_bytes):
    actual = find_leaks(
        make_documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    ).collect()
    expected = sorted_rows(brute_force_matches(rows, items))
    assert (
        sorted_rows(
            (row.doc_id, sorted_rows(row.leaks), row.contaminated) for row in actual
        )
        == expected
    )


def generate_questions(rng, count):
    """Generate items that share a question stem as their prefix, middle, suffix or nearly their entire text."""
    padding_sizes = [(0, 16), (8, 9), (17, 0), (0, 2)]
    return [
        (
            i,
            f"{random_text(rng, padding_sizes[i % 4][0])} {QUESTION_STEM} {random_text(rng, padding_sizes[i % 4][1])}",
        )
        for i in range(count)
    ]


def build_index(items):
    return PieceIndex(
        pa.table(list(map(list, zip(*items))), ["item_id", "text"]),
        ERROR_RATE,
        MIN_ITEM_WORDS,
    )


def test_leaks_of_items_with_shared_stem_match_brute_force():
    rng = random.Random(11)
    items = generate_questions(rng, 24)
    rows = [
        (item_id, f"{random_text(rng, 5)} {apply_random_edits(rng, text, n_edits)}")
        for item_id, text in items
        for n_edits in (1, 4, 5)
    ]
    actual = build_index(items).leaks(pa.array([text for _, text in rows])).to_pylist()
    expected = [leaks for _, leaks, _ in brute_force_matches(rows, items)]
    assert [
        sorted_rows(leak.values() for leak in leaks) for leaks in actual
    ] == expected


def test_shared_stem_alone_does_not_trigger_verification(monkeypatch):
    items = [
        item
        for item in generate_questions(random.Random(12), 400)
        if len(item[1].split()) > 20
    ]
    monkeypatch.setattr(
        decontamination, "best_match", lambda *_: pytest.fail("an item was verified")
    )
    assert build_index(items).leaks(
        pa.array([f"now {QUESTION_STEM} then"])
    ).to_pylist() == [[]]


def test_detects_partial_leak_of_passage_or_line():
    rng = random.Random(13)
    lines = [random_text(rng, size) for size in (9, 60, 5)]
    passage = " ".join(lines[1].split()[20:33])
    excerpts = [
        passage,
        apply_random_edits(rng, passage, 2),
        lines[0],
        lines[2],
        " ".join(lines),
    ]
    texts = pa.array(
        [
            f"{random_text(rng, 20)} {excerpt} {random_text(rng, 20)}"
            for excerpt in excerpts
        ]
    )
    actual = (
        build_index([(0, ""), (1, "\n".join(lines)), (2, "")]).leaks(texts).to_pylist()
    )
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == [
        *[[(1, None)]] * 3,
        [],
        [(1, 0)],
    ]


@pytest.mark.parametrize("block_bytes", [4000, 1 << 20])
def test_ignores_boilerplate_but_detects_passages_of_duplicate_items(
    spark, block_bytes
):
    rng = random.Random(14)
    instruction = random_text(rng, 20)
    duplicate_text = random_text(rng, 40)
    items = list(
        enumerate(
            [
                *(f"{instruction}\n{random_text(rng, 30)}" for _ in range(20)),
                *[duplicate_text] * 20,
            ]
        )
    )
    docs_df = make_documents(
        spark, [(0, instruction), (1, " ".join(duplicate_text.split()[:15]))]
    )
    actual = find_leaks(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in actual} == {
        0: [],
        1: list(range(20, 40)),
    }


def test_detects_leaks_regardless_of_formatting(spark, nothing_fits_in_memory):
    items_df = spark.createDataFrame(
        [(1, "Which river flows through the old town?"), (2, "哪条河流经老城")],
        ITEM_SCHEMA,
    )
    texts = [
        "“WHICH river—flows\nthrough the ＯＬＤ-town”",
        "请问哪条河流经老城呢",
        "which river is the longest",
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.schema == docs_df.schema and [
        row.doc_id for row in clean_df.collect()
    ] == [2]


def test_empty_benchmark_drops_no_documents(spark, rows):
    assert drop_contaminated(
        make_documents(spark, rows), spark.createDataFrame([], ITEM_SCHEMA)
    ).count() == len(rows)
