"""Test quality metrics against plain Python, binomial bounds against exact sums, and thresholds on held-out documents."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from playlens.llm import binomial
from playlens.llm.quality import POOLED_STRATUM, calibrate_quality_rules
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    random_text,
    with_edge_case_rows,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(("k", "n"), [(0, 0), (0, 59), (3, 100), (40, 300), (299, 300)])
def test_binomial_cdf_matches_exact_sum(k, n):
    rate = Fraction(1, 20)
    exact_cdf = sum(
        math.comb(n, events) * rate**events * (1 - rate) ** (n - events)
        for events in range(k + 1)
    )
    assert binomial.binomial_cdf(k, n, 0.05) == pytest.approx(
        float(exact_cdf), rel=1e-9
    )


def test_clopper_pearson_upper_bound_matches_published_values():
    assert binomial.clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert binomial.clopper_pearson_upper_bound(5, 20, 0.025) == pytest.approx(
        0.4910, abs=1e-4
    )


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
        not base_failed,
    )


def test_only_base_rules_apply_without_labels(spark):
    rng = random.Random(10)
    fragments = [
        "a",
        "b",
        "é#",
        "<|>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(150)
    ] + ["a b", "c a b", "c a b c"]
    rows = with_edge_case_rows(
        [
            *texts,
            random_text(rng, 49),
            random_text(rng, 50),
            "x " * 25 + random_text(rng, 25),
        ]
    )
    docs = make_documents(spark, rows)
    evaluated_df = calibrate_quality_rules(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    ).judge(docs)
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = sorted_rows((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert sorted_rows(evaluated_df.select("doc_id", *columns).collect()) == expected


def sample(rng, n_docs_by_lang):
    """Generate synthetic rows and labels. High-quality code has as many symbols as low-quality prose."""
    rows, labels = [], []
    for lang, n_docs in n_docs_by_lang.items():
        for _ in range(n_docs):
            is_good, text = rng.random() < 0.75, words(rng, 60)
            symbols_per_word = (
                (lang == "code")
                if is_good
                else rng.choice([0, 1, 9] if lang != "code" else [0, 9])
            )
            text = " ".join(
                (
                    word + "#" * symbols_per_word
                    if is_good or symbols_per_word
                    else word.upper()
                )
                for word in text
            )
            labels.append((len(rows), int(is_good)))
            rows.append((len(rows), text, lang))
    return rows, labels


@pytest.fixture(scope="module")
def rules(spark):
    rows, labels = sample(
        random.Random(11), {"en": 500, "code": 400, "de": 110, None: 110}
    )
    labels_with_edge_cases = [*labels, labels[0], (None, 1), (1, None), (10**6, 0)]
    return calibrate_quality_rules(
        make_documents(spark, rows + [rows[0]] * 300),
        spark.createDataFrame(labels_with_edge_cases, LABEL_SCHEMA),
    )


def test_every_stratum_meets_false_rejection_bound_or_is_pooled(rules):
    limits_by_stratum = {row.stratum: row for row in rules.limits.rows.collect()}
    assert set(limits_by_stratum) == {
        '{"lang":"en"}',
        '{"lang":"code"}',
        POOLED_STRATUM,
    }
    for row in limits_by_stratum.values():
        assert row.n_good < 400
        assert (
            row.false_rejection_bound
            == binomial.clopper_pearson_upper_bound(
                row.n_false_rejections, row.n_good, 0.05 / 3
            )
            <= 0.05
        )


def test_false_rejection_bound_holds_on_held_out_documents(
    spark, rules, nothing_fits_in_memory
):
    rows, labels = sample(random.Random(12), {"en": 200, "code": 200, "unseen": 200})
    docs = make_documents(spark, rows)
    assert rules.keep(docs).schema == docs.schema
    kept_ids = {row.doc_id for row in rules.keep(docs).collect()}
    confusion_counts = Counter(
        (lang, quality, doc_id in kept_ids)
        for (doc_id, _, lang), (_, quality) in zip(rows, labels)
    )
    for lang in ("en", "code", "unseen"):
        assert (
            confusion_counts[lang, 1, False] <= 0.05 * confusion_counts[lang, 1, True]
        )
        assert confusion_counts[lang, 0, False] > confusion_counts[lang, 0, True]


def test_no_thresholds_apply_with_too_few_labels(spark):
    rows, labels = sample(random.Random(13), {"en": 60})
    docs = make_documents(spark, rows)
    assert (
        calibrate_quality_rules(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        .keep(docs)
        .count()
        == 60
    )
