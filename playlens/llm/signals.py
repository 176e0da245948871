"""Text quality signals and the heuristic filter rules built on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from playlens.functions.numeric import ratio_or_zero
from playlens.llm.arrays import make_text_udf
from playlens.llm.words import TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SIGNAL_COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs more than once",
    "n_shouted_words": "words whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_non_letters": "code points in words that are no letters",
}
# Each rule sets an upper bound on a ratio, given here as (numerator, denominator).
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "shouted_words": ("n_shouted_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
}


def count_signals(text: Column | str) -> Column:
    """Return a struct of ``SIGNAL_COUNTS`` computed over the full text. All counts are 0 for null text."""
    return make_text_udf(
        _count, f"struct<{', '.join(f'{name}: bigint' for name in SIGNAL_COUNTS)}>"
    )(text)


def rule_ratio(counts: Column, rule: str) -> Column:
    """Return the ratio checked by ``rule``, between 0 and 1."""
    numerator, denominator = RATIO_RULES[rule]
    return ratio_or_zero(counts[numerator], counts[denominator])


def fails_base_rules(counts: Column) -> Column:
    """Return whether the text is too short or mostly repetitive. Neither rule requires labeled data."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    has_non_alpha = ~pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    n_symbols, n_non_letters = np.zeros((2, len(vocabulary)), np.int64)
    n_symbols[has_non_alpha] = pc.count_substring_regex(
        vocabulary.filter(has_non_alpha), r"[#*$%&|<>]"
    )
    n_non_letters[has_non_alpha] = pc.count_substring_regex(
        vocabulary.filter(has_non_alpha), r"[^\pL\pM]"
    )
    word_signals = {
        "word_chars": lengths,
        "n_symbols": n_symbols,
        "n_non_letters": n_non_letters,
        "n_letterless_words": n_non_letters == lengths,
        "n_shouted_words": pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False),
    }
    counts = {
        name: words.sum_by_text(values[words.ids])
        for name, values in word_signals.items()
    }
    counts |= {
        "n_words": words.counts,
        "n_repeat_words": words.sum_by_text(_repeated_trigram_mask(words)),
        **_count_lines(texts),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in SIGNAL_COUNTS], list(SIGNAL_COUNTS)
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words in a trigram that repeats within the same text. Trigrams get exact ids rather than hashes."""
    ids = words.ids
    vocab_size = len(words.vocabulary)
    n_texts = len(words.counts)
    text_idx = np.arange(n_texts).repeat(words.counts)
    bigram_ids = _factorize(
        (ids[:-2] * vocab_size + ids[1:-1]) * n_texts + text_idx[:-2]
    )
    trigram_ids = _factorize(bigram_ids * vocab_size + ids[2:])
    is_within_text = text_idx[:-2] == text_idx[2:]
    starts = (
        is_within_text & (np.bincount(trigram_ids, is_within_text)[trigram_ids] > 1)
    ).nonzero()[0]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return dict(zip(("n_lines", "n_dup_lines"), np.array(counts, np.int64).T))
