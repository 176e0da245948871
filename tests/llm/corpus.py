"""Helpers for generating synthetic text and document tables with edge-case rows."""

import random

import pyarrow as pa

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row_hash",
    "finding",
    "node",
    "start",
    "count",
    "n_rows",
    "_salt",
    "kept",
    "spans",
    "n_lines",
    "a.b",
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi ne su ta vé ri ßo pü".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[position : position + n_deleted] = [
            f"x{rng.randrange(10**6)}"
        ] * n_inserted
    return " ".join(tokens)


def with_edge_case_rows(texts: list[str], long_text_words: int = 30_000) -> list[tuple]:
    """Return (id, text) rows plus null, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    rng = random.Random(len(texts))
    rows = list(
        enumerate(
            [*texts, None, "", " \n\t ", "😀 𝔘 é", random_text(rng, long_text_words)]
        )
    )
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, random_text(rng, 80)),
        (None, None),
    ]


def make_documents(spark, rows: list[tuple], add_conflicting_columns: bool = True):
    """Build a documents DataFrame coalesced to three partitions. Omitted trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS * add_conflicting_columns:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Compute Levenshtein distance by dynamic programming. With ``anywhere``, match any substring of the text."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
