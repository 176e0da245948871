"""Detect and redact personally identifiable information (PII) with built-in Spark functions and no shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower their score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm import checksums
from playlens.llm.expressions import let, exclusive_scan
from playlens.sources.schemas import require_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_CONTEXT_WEIGHT = 0.35
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
# Context words that suggest a nearby number is not PII.
_IMPERSONAL_WORDS = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
    "tracking",
    "dummy",
    "sample",
)
_SPANS_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII: its ``pattern``, validator, base ``score`` and ``context`` words.

    ``hint`` is a cheaper prefilter regex that must occur in every match. A ``certain`` kind is reported regardless of
    its score.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] | None
    score: float
    context: tuple[str, ...]
    certain: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_valid=None,
        score=0.85,
        context=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        is_valid=checksums.is_ip_address,
        score=0.6,
        context=("ip", "host", "client", "login", "address", "adresse"),
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9][ 0-9-]{11}",
        is_valid=checksums.is_card_number,
        score=0.7,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=checksums.is_phone_number,
        score=0.7,
        context=_PHONE_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{2})[A-Z0-9]{1,3})?)\b",
        hint="[A-Z][0-9]",
        is_valid=checksums.is_iban,
        score=0.9,
        context=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "local_number",
        r"(?<![\w.+-])(?:\(0?\d{2,4}\) ?|0\d{2,4}[ /-]|\d{3}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-]|\.\d)",
        hint="[0-9]{3}",
        is_valid=checksums.is_phone_number,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint="[0-9]{4}",
        is_valid=checksums.is_social_security_number,
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        hint="[0-9]{9}",
        is_valid=checksums.is_routing_number,
        score=0.3,
        context=("routing", "aba", "wire"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in ``text``, replacing any existing column of that name.

    A span has a ``kind``, a ``score``, and a ``start`` and exclusive ``end`` in code points. Spans are sorted by start
    and then in the order of ``recognizers``. Each kind uses its leftmost non-overlapping matches, and substrings of a
    match that fails validation are not retried. Spans of different kinds may overlap. A span whose kind is not
    ``certain`` is dropped if it scores below ``min_score`` or is covered by earlier spans.

    Null text is treated as empty, texts are never truncated, and rows are processed independently.
    """
    require_columns(docs.columns, ["text"], "documents")
    text = F.coalesce("text", F.lit(""))
    candidates = F.concat(
        *(
            _find_spans(text, recognizer, priority, min_score)
            for priority, recognizer in enumerate(recognizers)
        )
    )
    certain_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.certain
    ]

    def drop_covered_spans(spans: Column) -> Column:
        def null_if_covered(span: Column, max_prev_end: Column) -> Column:
            fields = (
                span[name].alias(name) for name in ("kind", "start", "end", "score")
            )
            return F.when(
                span["kind"].isin(certain_kinds) | (span["end"] > max_prev_end),
                F.struct(*fields),
            )

        return F.filter(
            F.zip_with(spans, _max_preceding_end(spans), null_if_covered),
            lambda span: span.isNotNull(),
        )

    return docs.withColumn("spans", let(F.sort_array(candidates), drop_covered_spans))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged, and null stays null."""

    def apply_masks(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_span(span: Column, max_prev_end: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_prev_end,
                F.concat(slice_text(max_prev_end, span["start"]), mask),
            )

        redacted_prefix = F.array_join(
            F.zip_with(spans, _max_preceding_end(spans), mask_span), ""
        )
        return F.concat(
            redacted_prefix, slice_text(F.array_max(spans["end"]), F.size(characters))
        )

    return F.when(F.size(spans) > 0, let(F.split(text, ""), apply_masks)).otherwise(
        text
    )


def _max_preceding_end(spans: Column) -> Column:
    """Return, for each of the sorted spans, the maximum end offset of the spans before it."""
    return exclusive_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def _find_spans(
    text: Column, recognizer: Recognizer, priority: int, min_score: float
) -> Column:
    """Find one recognizer's spans. Spark does not return match offsets, so they are summed from match and gap lengths."""

    def add_context(segments: Column) -> Column:
        """Add the context that each match and its gap provide to later matches (tails) and earlier ones (heads)."""
        matches = segments["matches"]
        gaps = segments["gaps"]
        width = F.lit(CONTEXT_CHARS)
        tails = F.transform(
            matches, lambda match, i: F.right(F.concat(F.get(gaps, i), match), width)
        )
        heads = F.transform(
            matches, lambda match, i: F.left(F.concat(match, F.get(gaps, i + 1)), width)
        )
        return segments.withField("tails", tails).withField("heads", heads)

    def build_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]
        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )

        def build_span(offset: Column, i: Column) -> Column:
            match = F.get(matches, i)
            gap_before = F.get(gaps, i)
            gap_after = F.get(gaps, i + 1)
            start = offset + F.length(gap_before)
            # Matches are never empty, so this many neighbors fill the context. A substring would rescan the text per span.
            n_preceding = F.least(i, F.lit(CONTEXT_CHARS))
            preceding = F.array_join(
                F.slice(segments["tails"], i - n_preceding + 1, n_preceding), ""
            )
            following = F.array_join(
                F.slice(segments["heads"], i + 2, CONTEXT_CHARS // 2), ""
            )
            score = _score_match(
                recognizer,
                F.concat(preceding, gap_before),
                F.concat(gap_after, following),
            )
            span = F.struct(
                start,
                F.lit(priority),
                start + F.length(match),
                F.lit(recognizer.kind),
                score,
            )
            return (
                F.when(recognizer.is_valid(match), span)
                if recognizer.is_valid
                else span
            )

        spans = F.transform(
            exclusive_scan(lengths, lambda acc, length: acc + length), build_span
        ).cast(_SPANS_TYPE)
        return F.filter(
            spans,
            lambda span: span["score"] >= (0 if recognizer.certain else min_score),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    segments = F.struct(
        matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
    )
    return F.when(
        text.rlike(recognizer.hint), let(let(segments, add_context), build_spans)
    ).otherwise(F.array().cast(_SPANS_TYPE))


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a match using the context words before and after it."""
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(CONTEXT_CHARS)),
        F.left(after, F.lit(CONTEXT_CHARS // 2)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b({'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    score = recognizer.score + _CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(_IMPERSONAL_WORDS)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)
