"""Fuzz tests comparing the line parsers with a pure-Python reference on thousands of lines.

The lines are synthetic: they start as valid records, and most are then randomly corrupted.
"""

import csv
import json
import random
import re
from datetime import date

from playlens.sources import requests
from tests.helpers import make_input_table, values

CORRUPTION_TOKENS = [
    *'",\\ \t-+.:{}[]019eE',
    '""',
    "\\u0041",
    "é",
    "٣",
    "null",
    "true",
    "NaN",
    "99999999999999999999",
]


def corrupt_records(*records, count=3000):
    rng = random.Random(7)
    for _ in range(count):
        line = rng.choice(records)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(["", rng.choice(CORRUPTION_TOKENS)])
                + line[position + rng.randrange(3) :]
            )
        yield line


def require_match(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def parse_integer(text, pattern=r"-?\d+"):
    if not -(2**63) <= int(require_match(pattern, text)) < 2**63:
        raise ValueError(text)
    return int(text)


def parse_decimal(text):
    return float(require_match(r"-?\d+(\.\d+)?", text))


def parse_date(text):
    return date.fromisoformat(require_match(r"\d{4}-\d\d-\d\d", text))


def parse_boolean(text):
    return require_match("true|false", text.lower()) == "true"


def parse_fields(fields, *parsers):
    texts = [
        field if parse is str else field.strip(" ")
        for field, parse in zip(fields, parsers, strict=True)
    ]
    return (
        parse_integer(texts[0]),
        *(parse(text) if text else None for text, parse in zip(texts[1:], parsers[1:])),
    )


def assert_matches_reference(actual, lines, parse):
    expected = []
    for line_no, line in enumerate(lines, 1):
        try:
            expected.append((line_no, *parse(line)))
        except (ValueError, csv.Error):
            continue
    assert len(lines) / 3 < len(expected) < len(lines) * 0.9
    assert [
        lines[line_no - 1]
        for line_no in {row[0] for row in actual} ^ {row[0] for row in expected}
    ] == []
    assert actual == expected


def test_request_id_parsing_matches_reference(spark):
    def parse(text):
        return (
            [
                parse_integer(token.strip(" \t\r\n"), r"[+-]?\d+")
                for token in text.split(",")
            ],
        )

    lines = list(corrupt_records("410, 2250", "+0012,\t-9223372036854775808\r\n,5"))
    classified = requests.classify_requests(
        make_input_table(spark, "api_requests", ids=lines)
    )
    assert_matches_reference(
        values(classified.dropna(subset="app_ids"), "request_id", "app_ids"),
        lines,
        parse,
    )
