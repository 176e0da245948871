"""Reconstruct threaded conversations from messages that quote each other, using built-in Spark functions.

Quoted lines start with one ``>`` per nesting level. Quotes are often trimmed and rewrapped, so passages are matched on
the hashes of their sentences and lines, ignoring case, whitespace and punctuation. Each hash is joined to the earliest
message in its conversation that contains it as unquoted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns
from playlens.llm import trees
from playlens.llm.expressions import let
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.schemas import require_columns
from playlens.sources.scratch import materialize_with_cleanup, materialize

MAX_TURNS_PER_PART = 256
# Shorter sentences and lines are too ambiguous to match on, unless they make up the entire quote or message.
MIN_UNIT_CHARS = 16

# The d flag makes line feed the only line terminator. The next four patterns are only matched at the start of a line.
_LINE_START = "(?md)^"
# Lines inside a code fence are never quotes.
_CODE_FENCE = r"```(?s:.*?)^```"
_QUOTED_LINE = r"[ \t]*+>.*+\n?"
_UNQUOTED_LINE = r"(?![ \t]*+>).++"
_ATTRIBUTION = r"(?=(?:[^:\n]*+:)++[ \t\r]*+\n\s*+>).*\b(?:wrote|writes|said|schrieb|a écrit|escribió).*+\n"
_QUOTE_MARKER = r"(?:^|\G)[ \t]*+>"
_SAME_LEVEL_LINES = r"^(>++).*+(?:\n\1(?!>).*+)*+"
_OTHER_SENTENCE_TERMINATORS = "!?。！？"
# Everything except letters, digits, and line or sentence terminators. This form needs only one check per letter.
_IGNORED_CHARS = rf"\P{{L}}(?<![\p{{N}}\n.{_OTHER_SENTENCE_TERMINATORS}])"
_MESSAGE_SCHEMA = (
    "struct<turn: bigint, role: string, text: string, message_hash: bigint>"
)
_THREADED_MESSAGES_SCHEMA = f"array<struct<path: array<int>, reply_to: bigint, is_linked: boolean, message: {_MESSAGE_SCHEMA}>>"


def build_threaded_conversations(
    messages: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``messages`` in reply order and their chat-formatted ``text``.

    The input requires ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Quotes and attribution
    lines are stripped from each message. Its parent is the earlier turn it quotes at the shallowest level, with ties
    broken by most quoted characters and then by latest turn. If it quotes none, ``is_linked`` is false and its parent
    is the previous message. Messages are ordered depth-first, oldest reply first, and each includes its ``reply_to``
    and its ``depth`` in the thread.

    Links, depths and order are computed over the whole conversation, which is then split into rows of ``part_turns``
    messages to bound the row size. Part numbers start at the first turn divided by ``part_turns``. Identical rows are
    deduplicated, and rows with the same turn are ordered by role and text. A null text is treated as empty, a null role
    as ``unknown``, and a null ``conv_id`` as a regular conversation. Null turns form a separate thread with a null
    ``part`` and are never linked. Texts are never truncated.
    """
    require_columns(
        messages.columns, ["conv_id", "turn", "role", "text"], "conversations"
    )
    messages = messages.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    ).withColumn("message_hash", F.xxhash64("turn", "role", "text"))
    links = materialize_with_cleanup(
        messages.sparkSession, lambda: _resolve_quoted_turns(messages)
    )
    thread_key = F.struct("conv_id", F.isnull("turn").alias("lacks_turn")).alias("key")
    entries = messages.unionByName(links, allowMissingColumns=True).select(
        "*", thread_key
    )

    sizes = messages.groupBy(thread_key).agg(
        *formulas_to_columns({"first_turn": "min(turn)", WEIGHT_COLUMN: "count(*)"})
    )
    long_threads = LookupTable.store(
        sizes.filter(F.col(WEIGHT_COLUMN) > part_turns), "key"
    )
    if long_threads.size:
        entries = long_threads.attach(
            entries, ["first_turn", WEIGHT_COLUMN], salt_by="message_hash"
        )
        is_short = F.isnull(WEIGHT_COLUMN)
        max_thread_size = long_threads.totals["max_weight"]
        threaded = materialize_with_cleanup(
            messages.sparkSession,
            lambda: _thread_with_joins(entries.filter(~is_short), max_thread_size),
        )
        parts = _thread_in_single_row(entries.filter(is_short)).unionByName(
            _split_into_parts(threaded, part_turns)
        )
    else:
        parts = _thread_in_single_row(entries)
    part_sql = f"(first_turn - pmod(first_turn, {part_turns})) div {part_turns} + row_no AS part"
    conversations = parts.selectExpr("key.conv_id", part_sql, "messages")
    return conversations.withColumn(
        "text", F.array_join(F.transform("messages", _format_chat_turn), "")
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attribution lines. Text without quotes is returned unchanged."""
    unquoted = F.regexp_replace(
        text, f"{_LINE_START}(?:({_CODE_FENCE})|{_QUOTED_LINE}|{_ATTRIBUTION})", "$1"
    )
    trimmed = let(
        unquoted,
        lambda body: F.when(body == text, text).otherwise(
            F.btrim(body, F.lit(" \t\r\n"))
        ),
    )
    return F.when(text.contains(">"), trimmed).otherwise(text)


def extract_quoted_passages(text: Column) -> Column:
    """Return the ``level`` and ``passage`` of each block of consecutive lines quoted at the same nesting level."""
    quoted_text = F.regexp_replace(
        text, f"{_LINE_START}(?:{_CODE_FENCE}|{_ATTRIBUTION}|{_UNQUOTED_LINE})", ""
    )
    blocks = F.regexp_extract_all(
        F.regexp_replace(quoted_text, f"(?md){_QUOTE_MARKER}", ">"),
        F.lit(f"(?md){_SAME_LEVEL_LINES}"),
        0,
    )

    def parse_block(block: Column) -> Column:
        level = F.length(F.regexp_extract(block, "^>+", 0))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(block, "(?md)^>+ ?", "").alias("passage"),
        )

    return F.transform(blocks, parse_block)


def _format_chat_turn(message: Column) -> Column:
    return F.concat(
        F.lit("<|"), message["role"], F.lit("|>\n"), message["text"], F.lit("\n")
    )


def _split_match_units(passage: Column) -> Column:
    """Return a passage's distinct normalized sentences and lines, plus the full passage. Normalization runs only once."""

    def split_segments(text: Column) -> Column:
        lines = F.split(F.replace(text, F.lit(".")), "\n")
        return F.struct(
            lines.alias("lines"),
            F.split(F.replace(text, F.lit("\n")), r"\.").alias("sentences"),
        )

    def select_units(segments: Column) -> Column:
        long_units = F.filter(
            F.concat(segments["sentences"], segments["lines"]),
            lambda unit: F.length(unit) >= MIN_UNIT_CHARS,
        )
        return F.array_remove(
            F.array_union(long_units, F.array(F.array_join(segments["lines"], ""))), ""
        )

    normalized = F.regexp_replace(
        F.replace(F.lower(passage), F.lit(" ")), _IGNORED_CHARS, ""
    )
    with_periods = F.regexp_replace(
        F.replace(normalized, F.lit("\n\n"), F.lit(".\n")),
        f"[{_OTHER_SENTENCE_TERMINATORS}]",
        ".",
    )
    return let(let(with_periods, split_segments), select_units)


def _hash_quoted_units(messages: DataFrame) -> DataFrame:
    """Return the hash, length and nesting level of every unit that a message quotes."""
    passages = messages.filter(F.col("text").contains(">")).select(
        "*", F.inline(extract_quoted_passages(F.col("text")))
    )
    return passages.withColumn(
        "unit", F.explode(_split_match_units(F.col("passage")))
    ).selectExpr(
        "conv_id",
        "xxhash64(unit) AS unit_hash",
        "turn",
        "message_hash",
        "level",
        "length(unit) AS n_chars",
    )


def _hash_unquoted_units(messages: DataFrame, quoted_units: DataFrame) -> DataFrame:
    """Hash every unit of unquoted text. Conversations without quotes are skipped if the filter can be broadcast."""
    conv_hash = F.xxhash64("conv_id").alias("conv_hash")
    convs_with_quotes = LookupTable.store(
        quoted_units.select(conv_hash).distinct(), "conv_hash"
    )
    if convs_with_quotes.fits_broadcast():
        messages = convs_with_quotes.restrict(messages.select("*", conv_hash))
    unquoted_units = messages.withColumn(
        "unit", F.explode(_split_match_units(strip_quotes(F.col("text"))))
    )
    return unquoted_units.selectExpr("conv_id", "xxhash64(unit) AS unit_hash", "turn")


def _resolve_quoted_turns(messages: DataFrame) -> DataFrame:
    """Find the ``quoted_turn`` of each message that quotes an earlier one, without shuffling any text."""
    unit_cols = ("conv_id", "unit_hash")
    join_key = F.struct(*unit_cols).alias("key")
    with_turn = messages.filter("turn IS NOT NULL")
    quoted_units = materialize(_hash_quoted_units(with_turn))

    occurrences = _hash_unquoted_units(with_turn, quoted_units).union(
        quoted_units.select(*unit_cols, F.lit(None))
    )
    sources = occurrences.groupBy(*unit_cols).agg(
        *formulas_to_columns(
            {"source": "min(turn)", WEIGHT_COLUMN: "count_if(turn IS NULL)"}
        )
    )
    sources = LookupTable.store(
        sources.filter(f"{WEIGHT_COLUMN} > 0").select(
            join_key, "source", WEIGHT_COLUMN
        ),
        "key",
    )
    matched = sources.attach(
        quoted_units.select(join_key, "*").drop(*unit_cols),
        how="inner",
        salt_by="message_hash",
    )
    matched = matched.filter("source < turn")

    message_cols = ("conv_id", "turn", "message_hash")
    candidates = (
        matched.select("key.conv_id", "*")
        .groupBy(*message_cols, "level", "source")
        .agg(F.sum("n_chars").alias("n"))
    )
    return candidates.groupBy(*message_cols).agg(
        F.expr("max_by(source, struct(-level, n, source)) AS quoted_turn")
    )


def _unquoted_message() -> Column:
    """Build an entry's message struct with quotes stripped, or null if the entry is a link."""
    message = F.struct(
        "turn", "role", strip_quotes(F.col("text")).alias("text"), "message_hash"
    )
    return F.when(F.isnull("quoted_turn"), message).alias("message")


def _thread_in_single_row(entries: DataFrame) -> DataFrame:
    """Collect each short conversation into a single row and sort its messages into reply order."""
    link = F.when(
        F.col("quoted_turn").isNotNull(), F.struct("message_hash", "quoted_turn")
    )
    entries = entries.select("*", _unquoted_message())
    threads = entries.groupBy("key").agg(
        F.min("turn").alias("first_turn"),
        F.sort_array(F.collect_set("message")).alias("by_turn"),
        F.map_from_entries(F.collect_set(link)).alias("links"),
    )
    messages = _sort_by_reply_path(F.col("by_turn"), F.col("links"))
    return threads.select(
        "key", "first_turn", F.lit(0).alias("row_no"), messages.alias("messages")
    )


def _thread_with_joins(entries: DataFrame, max_thread_size: int) -> DataFrame:
    """Compute each message's ``reply_to``, ``depth`` and preorder ``place``, without any task holding a whole thread."""
    entries = entries.select("*", _unquoted_message())
    merged = entries.groupBy("key", "first_turn", "turn", "message_hash").agg(
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("message", "quoted_turn")
        )
    )
    merged = merged.select("key", "first_turn", "quoted_turn", "message.*")
    # Range partition bounds are sampled into a single process, so partition on only a prefix of the text.
    messages = trees.add_row_numbers(
        merged,
        ["key", "turn", "role", F.substring("text", 1, 256)],
        ["text", "message_hash"],
    )

    by_turn = messages.groupBy(
        F.struct("key", F.col("turn").alias("quoted_turn")).alias("source")
    )
    first_in_turn = LookupTable.store(
        by_turn.agg(F.min("no").alias("quoted_no")), "source"
    )
    replies = messages.filter("quoted_turn IS NOT NULL").select(
        "no", F.struct("key", "quoted_turn").alias("source")
    )
    previous = messages.selectExpr(
        "key", "no + 1 AS no", "no AS no_before", "turn AS turn_before"
    )
    nodes = messages.join(previous, ["key", "no"], "left").join(
        first_in_turn.attach(replies, salt_by="no"), "no", "left"
    )
    parent_exprs = {
        "parent": "coalesce(quoted_no, no_before)",
        "reply_to": "coalesce(quoted_turn, turn_before)",
    }
    nodes = materialize(
        nodes.select(F.col("no").alias("node"), *formulas_to_columns(parent_exprs))
    )
    return (
        messages.withColumnRenamed("no", "node")
        .join(nodes, "node")
        .join(trees.compute_preorder(nodes, max_thread_size), "node")
    )


def _split_into_parts(threaded: DataFrame, part_turns: int) -> DataFrame:
    output_struct = F.struct(
        "turn",
        "role",
        "text",
        "reply_to",
        F.col("quoted_turn").isNotNull().alias("is_linked"),
        "depth",
    )
    by_part = threaded.groupBy(
        "key", "first_turn", F.expr(f"place div {part_turns}").alias("row_no")
    )
    return by_part.agg(
        F.sort_array(F.collect_list(F.struct("place", output_struct.alias("shown"))))[
            "shown"
        ].alias("messages")
    )


def _sort_by_reply_path(by_turn: Column, links: Column) -> Column:
    """Sort a conversation's messages by their reply path from the root message."""

    def build_thread_struct(messages: Column) -> Column:
        return F.struct(
            messages.alias("messages"),
            messages["turn"].alias("turns"),
            links.alias("links"),
        )

    def compute_paths(thread: Column) -> Column:
        def append_node(acc: Column, message: Column) -> Column:
            index = F.size(acc)
            quoted_turn = F.try_element_at(thread["links"], message["message_hash"])
            parent = F.get(
                acc,
                F.coalesce(
                    F.array_position(thread["turns"], quoted_turn).cast("int"), index
                )
                - 1,
            )
            path = F.coalesce(F.concat(parent["path"], F.array(index)), F.array(index))
            reply_to = F.coalesce(quoted_turn, parent["message"]["turn"])
            return F.concat(
                acc,
                F.array(
                    F.struct(path, reply_to, quoted_turn.isNotNull(), message)
                ).cast(_THREADED_MESSAGES_SCHEMA),
            )

        return F.aggregate(
            thread["messages"], F.array().cast(_THREADED_MESSAGES_SCHEMA), append_node
        )

    def to_output_struct(node: Column) -> Column:
        return F.struct(
            *(node["message"][name].alias(name) for name in ("turn", "role", "text")),
            *(node[name].alias(name) for name in ("reply_to", "is_linked")),
            (F.size(node["path"]) - 1).alias("depth"),
        )

    return F.transform(
        F.sort_array(let(let(by_turn, build_thread_struct), compute_paths)),
        to_output_struct,
    )
