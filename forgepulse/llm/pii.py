"""Detect and redact personal data (PII), with built-in functions only and without a shuffle.

For each PII type, a regex finds candidate spans, a validator checks them, and context words raise
or lower their score. Distinctive types have a base score high enough to pass in any context.
Ambiguous types reach ``MIN_SCORE`` only near a supporting context word.
"""

import codecs
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.checksums import (
    has_digit_count,
    has_valid_octets,
    passes_luhn,
    passes_mod97,
)
from forgepulse.llm.expressions import let, empty_if_null, array_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.15

# Words that suggest that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "serial",
    "order",
    "invoice",
    "isbn",
    "checksum",
    "commit",
)

# Number of segments (matches and gaps) on each side of a span used to build its context.
_CONTEXT_SEGMENTS = 14


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. Texts that don't match the cheap ``hint`` prefilter are skipped."""

    kind: str
    pattern: str
    score: float
    context_words: Sequence[str]
    confirms: Callable[[Column], Column] = lambda _: F.lit(True)
    hint: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep Java's regex matching linear, and its stack depth
# constant, on long runs of characters.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.85,
    ("email", "e-mail", "mail", "contact"),
    hint="@",
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    0.65,
    ("ip", "address", "host", "server", "client"),
    has_valid_octets,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9]){15,}+",
    0.8,
    ("card", "credit", "debit", "visa", "mastercard", "amex"),
    lambda number: has_digit_count(number, 16, 19) & passes_luhn(number),
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    ("phone", "telephone", "tel", "mobile", "call", "fax"),
    lambda number: has_digit_count(number, 8, 15),
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
    0.85,
    ("iban", "account", "bank", "transfer"),
    passes_mod97,
)
SHORT_CARD = Recognizer(
    "short_card",
    r"[0-9](?:[ -]?[0-9]){12,}+",
    0.3,
    CARD.context_words,
    lambda number: has_digit_count(number, 13, 15) & passes_luhn(number),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    0.3,
    PHONE.context_words,
)
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.3,
    ("ssn", "social security"),
    lambda number: ~number.rlike("^(000|666|9)|-00-|-0000"),
)
SECRET = Recognizer(
    "secret",
    r"(?<![\w-])[\w-]{32,}+",
    0.25,
    ("token", "secret", "password", "key", "apikey", "bearer"),
    lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SHORT_CARD, LOCAL_PHONE, SSN, SECRET)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_data`` (spans from :func:`find_spans`) and ``redacted`` (the masked text).

    Results depend only on each row's text, so duplicate rows are kept and get identical results.
    An empty input gives an empty result. Existing columns with these two names are overwritten.
    """
    with_spans = docs.withColumn(
        "personal_data", find_spans(F.col("text"), recognizers, min_score)
    )
    return with_spans.withColumn(
        "redacted", redact(F.col("text"), F.col("personal_data"))
    )


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of all ``kind, start, end, score`` spans, ordered by recognizer, then start.

    Offsets are zero-based code points, with an exclusive end. Each recognizer takes its leftmost
    non-overlapping matches, and a match that fails validation is dropped without retrying its
    substrings. Spans of different types may overlap. A null or empty text has no spans.
    """
    text = empty_if_null(text)
    hints = sorted({recognizer.hint for recognizer in recognizers})

    def find_candidates(hint_matches: Column) -> Column:
        splits = [
            F.when(hint_matches[hints.index(r.hint)], _split_on_matches(text, r))
            for r in recognizers
        ]
        matched = F.filter(
            F.array(*splits), lambda cut: F.array_size(cut["pieces"]) > 1
        )
        return F.flatten(F.transform(matched, _candidates))

    def to_scored_span(candidate: Column) -> Column:
        score = F.coalesce(
            *(_score_candidate(candidate, recognizer) for recognizer in recognizers)
        )
        span_fields = [candidate[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(*span_fields, score.alias("score"))

    candidates = let(F.array(*(text.rlike(hint) for hint in hints)), find_candidates)
    return F.filter(
        F.transform(candidates, to_scored_span), lambda span: span["score"] >= min_score
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and take the tag of the earliest, with ties going to the longest.
    """

    def to_sortable_span(span: Column) -> Column:
        longer_first = (-span["end"]).alias("rank")
        other_fields = [span[name].alias(name) for name in ("end", "kind")]
        return F.struct(span["start"].alias("start"), longer_first, *other_fields)

    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substr(parts["utf32"], start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            covered_end = parts["reached"][index]
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= covered_end,
                F.concat(slice_text(covered_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(parts["reached"], -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(parts["spans"], render_gap_and_tag), ""), suffix
        )

    sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
    parts = F.struct(
        sorted_spans.alias("spans"),
        array_scan(sorted_spans["end"], F.greatest).alias("reached"),
        # A fixed-width encoding allows slicing by offset without scanning from the start.
        F.encode(text, "UTF-32").alias("utf32"),
    )
    return F.when(F.array_size(spans) > 0, let(parts, build_redacted_text)).otherwise(
        text
    )


def _split_on_matches(text: Column, recognizer: Recognizer) -> Column:
    """Split the text into ``pieces`` of alternating gaps and matches, with a gap at both ends."""
    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    pairs = F.zip_with(
        F.split(text, recognizer.pattern), matches, lambda a, b: F.array(a, b)
    )
    segments = F.array_compact(F.flatten(pairs))
    return F.struct(F.lit(recognizer.kind).alias("kind"), segments.alias("pieces"))


def _candidates(cut: Column) -> Column:
    segments = cut["pieces"]

    def build_candidate(index: Column, offsets: Column) -> Column:
        num_preceding = F.least(index, F.lit(_CONTEXT_SEGMENTS))
        before = F.array_join(
            F.slice(segments, index - num_preceding + 1, num_preceding), ""
        )
        after = F.array_join(F.slice(segments, index + 2, _CONTEXT_SEGMENTS), "")
        context_chars = F.lit(CONTEXT_CHARS)
        return F.struct(
            cut["kind"].alias("kind"),
            offsets[index].alias("start"),
            offsets[index + 1].alias("end"),
            segments[index].alias("value"),
            F.concat_ws(
                " ", F.right(before, context_chars), F.left(after, context_chars)
            ).alias("context"),
        )

    match_indexes = F.sequence(F.lit(1), F.array_size(segments) - 1, F.lit(2))
    return let(
        array_scan(F.transform(segments, lambda segment: F.length(segment)), add),
        lambda offsets: F.transform(
            match_indexes, lambda index: build_candidate(index, offsets)
        ),
    )


def _score_candidate(candidate: Column, recognizer: Recognizer) -> Column:
    """Return the candidate's score, or null if it is invalid or not of the recognizer's type."""

    def context_contains(words: Sequence[str]) -> Column:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
        return candidate["context"].rlike(pattern).cast("int") if words else F.lit(0)

    adjustment = CONTEXT_BOOST * context_contains(
        recognizer.context_words
    ) - CONTEXT_PENALTY * context_contains(NEGATIVE_CONTEXT_WORDS)
    score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
    validated_score = F.when(recognizer.confirms(candidate["value"]), score)
    return F.when(candidate["kind"] == recognizer.kind, validated_score)
