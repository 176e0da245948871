"""Test PII detection against a Python regex reference implementation. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from playlens.llm.pii import find_personal_data, redact
from tests.helpers import get_physical_plan
from tests.llm.corpus import make_documents, sorted_rows, with_edge_case_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        )
        % 10
        == 0
    )


UNAMBIGUOUS_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in UNAMBIGUOUS_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if UNAMBIGUOUS_PII_RULES[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


def find_pii_spans(spark, *texts):
    return [
        row.spans
        for row in find_personal_data(make_documents(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    ]


def test_unambiguous_pii_matches_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [
        *"0123456789 .-+@_()😀é\n",
        "a@b.co",
        "x.y",
        "10.0.0.1",
        ".256",
        "0007",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 01"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    rows = with_edge_case_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "4111111111111111@example.com",
            "1.2.3.4 " * 5000,
        ]
    )
    result_rows = find_personal_data(make_documents(spark, rows)).collect()
    unambiguous_spans = (
        (
            row.doc_id,
            [span[:3] for span in row.spans if span.kind in UNAMBIGUOUS_PII_RULES],
        )
        for row in result_rows
    )
    assert sorted_rows(unambiguous_spans) == sorted_rows(
        (doc_id, brute_force_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = (
        "7" * 300_000 + ".1",
        "a" * 300_000 + "@",
        "+1" + " (" * 100_000,
        "1-" * 100_000,
        "x@y" + ".z" * 100_000,
    )
    assert [len(spans) for spans in find_pii_spans(spark, *texts)] == [0, 0, 0, 0, 1]


def test_ambiguous_pii_is_scored_by_checksum_and_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 now": [("iban", 0.9)],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "my SSN is 123-45-6789": [("ssn", 0.65)],
        "my SSN is 666-45-6789": [],
        "part 123-45-6789": [],
        "routing 123456780": [("routing_number", 0.65)],
        "routing 123456781": [],
        "call (555) 010-0199": [("local_number", 0.65)],
        "call about order 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4, and much later the client 192.0.2.7": [
            ("ip", 0.25),
            ("ip", 0.95),
        ],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in find_pii_spans(spark, *cases)
    ] == list(cases.values())


def test_context_window_extends_across_adjacent_matches(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": [5, 18],
        "phone: 030 1234567, 030 7654321": [7, 20],
        "123-45-6789, 234-56-7890 (SSN)": [0, 13],
        "SSN: " + "123-45-6789, " * 5: [5, 18, 31],
    }
    assert [
        [span.start for span in spans] for spans in find_pii_spans(spark, *cases)
    ] == list(cases.values())


def test_redaction_merges_overlapping_spans(spark):
    docs = make_documents(
        spark, [(1, "😀 1.2.3.4@example.com, 192.0.2.7!"), (2, "nothing"), (3, None)]
    )
    redacted_df = (
        find_personal_data(docs)
        .sort("doc_id")
        .select(redact(F.col("text"), F.col("spans")))
    )
    assert [row[0] for row in redacted_df.collect()] == [
        "😀 [EMAIL], [IP]!",
        "nothing",
        None,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(
            find_personal_data(make_documents(spark, [(1, "a")])), capsys
        ),
    )
    assert find_pii_spans(spark) == []
