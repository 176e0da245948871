"""Test reconstruction of reply trees from quoted text. All messages are synthetic."""

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from playlens.llm.quotations import (
    strip_quotes,
    extract_quoted_passages,
    build_threaded_conversations,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import sorted_rows, random_text

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_thread(rng, n_turns):
    """Return each turn's parent, unquoted body and full text. Replies quote the whole parent or a rewrapped excerpt."""
    parents, bodies, texts = [None], [], []
    for turn in range(n_turns):
        bodies.append(
            f"{random_text(rng, 12)}. {random_text(rng, 12)}!\n{random_text(rng, 9)}"
        )
        if not turn:
            texts.append(bodies[0])
            continue
        parents.append(parent := rng.randrange(turn))
        quote = rng.choice(
            [
                texts[parent],
                textwrap.fill(
                    bodies[parent].split(". ")[0].replace("a", "A") + ".", 25
                ),
            ]
        )
        texts.append(
            f"On Monday, someone wrote:\n{textwrap.indent(quote, '> ')}\n\n{bodies[turn]}"
        )
    return parents, bodies, texts


def preorder(parents, turn=0, depth=0):
    yield turn, depth
    for child in (i for i, parent in enumerate(parents) if parent == turn):
        yield from preorder(parents, child, depth + 1)


def test_reconstructs_random_trees_in_preorder_with_quotes_stripped(spark, capsys):
    threads = [
        generate_thread(random.Random(conv_id % 8), 1 + conv_id)
        for conv_id in range(14)
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, (_, _, texts) in enumerate(threads)
        for turn, text in enumerate(texts)
    ]
    result_df = build_threaded_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("key", F.lit("extra"))
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_physical_plan(result_df, capsys)
    )
    messages_by_conv_id = {row.conv_id: row.messages for row in result_df.collect()}
    for conv_id, (parents, bodies, _) in enumerate(threads):
        expected = [
            (turn, "user", bodies[turn], parents[turn], turn > 0, depth)
            for turn, depth in preorder(parents)
        ]
        assert list(map(tuple, messages_by_conv_id[conv_id])) == expected


def test_long_conversation_is_split_into_parts_without_losing_reply_links(
    spark, nothing_fits_in_memory
):
    parents, _, texts = generate_thread(random.Random(15), 60)
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(1, None, "user", str(i)) for i in range(200)]
    parts = build_threaded_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), part_turns=8
    ).collect()
    assert max(len(row.messages) for row in parts) < 32
    actual = [
        (message.turn, message.reply_to) for row in parts for message in row.messages
    ]
    assert sorted_rows(actual) == sorted_rows(
        [*enumerate(parents), *[(None, None)] * 200]
    )


@pytest.mark.parametrize("spacing", [1, 1000])
def test_threading_is_independent_of_part_boundaries_and_turn_numbering(spark, spacing):
    parents, bodies, texts = generate_thread(random.Random(16), 40)
    for turn in (8, 16, 17):
        parents[turn], texts[turn] = turn - 1, bodies[turn]
    n_turns_by_conv_id = {None: 40, 1: 9, 2: 8}
    rows = [
        (conv_id, turn * spacing, "user", texts[turn])
        for conv_id, n_turns in n_turns_by_conv_id.items()
        for turn in range(n_turns)
    ]
    parts = (
        build_threaded_conversations(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), part_turns=8
        )
        .sort("part")
        .collect()
    )
    expected_reply_to = [None, *(parent * spacing for parent in parents[1:])]
    for conv_id, n_turns in n_turns_by_conv_id.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        actual = [
            (row.part, message.turn, message.reply_to, message.depth)
            for row in conv_parts
            for message in row.messages
        ]
        expected_order = enumerate(preorder(parents[:n_turns]))
        assert actual == [
            (position // 8, turn * spacing, expected_reply_to[turn], depth)
            for position, (turn, depth) in expected_order
        ]


def test_duplicate_turns_are_threaded_identically_with_and_without_splitting(spark):
    _, _, texts = generate_thread(random.Random(17), 60)
    messages_df = spark.createDataFrame(
        [(1, i // 20, "user", text) for i, text in enumerate(texts)] * 2, MESSAGE_SCHEMA
    )
    (unsplit_row,) = build_threaded_conversations(messages_df).collect()
    parts = (
        build_threaded_conversations(messages_df, part_turns=4).sort("part").collect()
    )
    assert [row.messages for row in parts] == [
        unsplit_row.messages[start : start + 4] for start in range(0, 60, 4)
    ]


def test_parses_quote_levels_and_preserves_code_blocks(spark):
    code_block = "```\n>>> 1 > 0\n```"
    text = F.lit(
        f"Kim wrote:\n> Sam wrote:\n> > first\n>> line\n > second\nmine\n{code_block}\n> third"
    )
    unquoted_text, passages = (
        spark.range(1).select(strip_quotes(text), extract_quoted_passages(text)).first()
    )
    assert unquoted_text == f"mine\n{code_block}"
    assert list(map(tuple, passages)) == [
        (2, "first\nline"),
        (1, "second"),
        (1, "third"),
    ]


def test_quotes_match_within_conversation_ignoring_case_punctuation_and_line_breaks(
    spark,
):
    root_text = "Is the bridge open, or closed?\r\n\r\nЁлка стоит у самого моста! 明日の朝は橋の前で皆さんと会いましょう。またね"
    quotes = [
        "IS THE BRIDGE\r\n> open or closed",
        "ёлка стоит —\n> у самого моста.",
        "明日の朝は橋の前で\n> 皆さんと会いましょう",
    ]
    rows = [
        (None, 0, "user", root_text),
        (None, 1, "user", "a: " * 50_000 + ">"),
        (7, 5, "user", f"> {quotes[0]}\nyes"),
    ]
    rows += [
        (None, turn, "user", f"> {quote}\nyes") for turn, quote in enumerate(quotes, 2)
    ]
    result_df = build_threaded_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).selectExpr("inline(messages)")
    assert sorted_rows(
        result_df.where("is_linked").select("turn", "reply_to").collect()
    ) == [(2, 0), (3, 0), (4, 0)]


def test_handles_null_duplicate_and_oversized_messages(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 0, "system", " a "),
        (1, 1, None, None),
    ]
    rows += [
        (1, 5, "user", "> nobody said this\n" * 20_000 + "so?"),
        (None, -1, "user", long_text),
        (2, None, "user", ""),
    ]
    result_df = build_threaded_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).select("conv_id", "part", "text")
    assert sorted_rows(result_df.collect()) == [
        (1, 0, "<|system|>\n a \n<|user|>\nhi\n<|unknown|>\n\n<|user|>\nso?\n"),
        (2, None, "<|user|>\n\n"),
        (None, -1, f"<|user|>\n{long_text}\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        build_threaded_conversations(
            spark.createDataFrame([], MESSAGE_SCHEMA)
        ).collect()
        == []
    )
