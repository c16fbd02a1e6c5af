"""Detects and redacts personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a checksum or range check validates them, and nearby context words raise
or lower their score. The logic is a single column expression, so it needs no shuffle. The patterns are
possessive and anchored at the start of a run, which keeps matching time linear and stack depth constant.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from outskirts.llm import checksums
from outskirts.llm.expressions import (
    find_all_matches,
    let,
    null_to_empty,
    cumulative_max,
    cumulative_sum,
)

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|isbn|order|invoice|serial|sku|tracking|part number"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `pattern` only runs on texts that match the cheap `trigger` prefilter. A match validated by `confirm`
    starts at `score`, gains `CONTEXT_WEIGHT` if a `context` word appears nearby, and loses the same amount
    if a `counter_context` word does. Both word lists are lowercase regex alternations.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    counter_context: str = _NEGATIVE_CONTEXT_WORDS


def _whole(pattern: str) -> str:
    """Wrap a pattern in boundary checks so it cannot match inside a longer number or word."""
    return (
        rf"(?<![0-9A-Za-z+])(?<![0-9][ .-])(?:{pattern})(?![0-9A-Za-z])(?![ .-][0-9])"
    )


_DIGIT_PATTERN = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta"
_HOST_CONTEXT_WORDS = "ip|ipv4|ipv6|address|host|client|server|login"
_PHONE_CONTEXT_WORDS = (
    "phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono"
)

# These base scores are high enough that negative context cannot push a validated match below `MIN_SCORE`.
HIGH_PRECISION_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        "e-?mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.9,
        _HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _DIGIT_PATTERN,
        r"[0-9](?:[ -]?[0-9])++",
        checksums.is_card_number,
        0.9,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        0.9,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_PRECISION_RECOGNIZERS,
    # The card and phone patterns above match adjacent numbers as a single number that is too long to validate.
    Recognizer(
        "embedded_card",
        _DIGIT_PATTERN,
        r"[2-6](?<![0-9]{2})[0-9]{3}(?:[0-9]{10,15}|( [0-9]{4}){3}|(-[0-9]{4}){3})(?![0-9])",
        checksums.is_card_number,
        0.9,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        _DIGIT_PATTERN,
        r"\+[0-9](?:[ ().-]*+[0-9]){9,14}(?![0-9])",
        isnotnull,
        0.9,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _DIGIT_PATTERN,
        checksums.IBAN_PATTERN,
        checksums.is_iban,
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        _DIGIT_PATTERN,
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![0-9A-Za-z:])",
        checksums.is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _DIGIT_PATTERN,
        _whole("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        checksums.is_social_security_number,
        0.6,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        _DIGIT_PATTERN,
        _whole(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,10}"
        ),
        checksums.is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        _DIGIT_PATTERN,
        _whole("[0-9]{9}"),
        checksums.is_routing_number,
        0.3,
        "routing|aba|rtn",
    ),
    Recognizer(
        "nhs_number",
        _DIGIT_PATTERN,
        _whole("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        checksums.is_nhs_number,
        0.3,
        "nhs|patient",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the `(kind, start, end, score)` of each match in `text` scoring at least `min_score`.

    Offsets are zero-based code points, with exclusive ends. Each recognizer finds its leftmost non-overlapping
    matches and drops those that fail validation. Spans are sorted by start, then by recognizer order. They may
    overlap, but only the kinds in `HIGH_PRECISION_RECOGNIZERS` are reported when nested inside another span.

    Each row is processed independently and in full, so duplicate rows and null ids have no effect. Null or
    empty text has no spans. An existing `spans` column is replaced and all others are preserved. Empty input
    gives empty output.
    """
    return docs.withColumn(
        "spans", _detect_spans(null_to_empty("text"), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that `detect_pii` finds in `text` with tags such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. All rows and other columns are preserved,
    and text with no spans, including null text, is unchanged. Empty input gives empty output.
    """
    text = col("text")
    spans = _detect_spans(null_to_empty("text"), recognizers, min_score)
    masked = let(
        spans,
        lambda detected: when(
            size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    by_trigger: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_trigger.setdefault(recognizer.trigger, []).append(
            _apply_recognizer(text, recognizer, rank)
        )
    candidates = [
        when(text.rlike(trigger), concat(*span_cols)).otherwise(_empty_spans())
        for trigger, span_cols in by_trigger.items()
    ]
    above_threshold = F.filter(
        concat(_empty_spans(), *candidates), lambda span: span["score"] >= min_score
    )
    deduplicated = let(sort_array(above_threshold), _drop_nested_spans)
    fields = ("kind", "start", "end", "score")
    return transform(
        deduplicated, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span, except for high-precision kinds. `spans` must be sorted."""
    exempt_kinds = [recognizer.kind for recognizer in HIGH_PRECISION_RECOGNIZERS]

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["kind"].isin(exempt_kinds)
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(cumulative_max(spans["end"]), filter_spans)


def _empty_spans() -> Column:
    return array().cast(_SPANS_SCHEMA)


def _apply_recognizer(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's matches as spans. Matches that fail validation get a null score."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            score = when(
                recognizer.confirm(matches[i]),
                let(lower(context), lambda lowered: _score(recognizer, lowered)),
            )
            return struct(
                end - length(matches[i]), lit(rank), end, lit(recognizer.kind), score
            )

        ends = cumulative_sum(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return transform(ends, build_span).cast(_SPANS_SCHEMA)

    def spans_or_empty(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return let(find_all_matches(text, recognizer.pattern), spans_or_empty)


def _score(recognizer: Recognizer, context_text: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context_text.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    evidence = contains_any(recognizer.context) - contains_any(
        recognizer.counter_context
    )
    return F.round(
        greatest(
            least(evidence * CONTEXT_WEIGHT + recognizer.score, lit(1.0)), lit(0.0)
        ),
        6,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted, non-empty `spans` in `text` with tags. Slices in UTF-32 for constant-time offset lookup."""

    def mask_tail(utf32: Column, max_ends: Column) -> Column:
        def tag_and_gap(span: Column, i: Column) -> Column:
            starts_group = span["start"] >= coalesce(get(max_ends, i - 1), lit(0))
            tag = when(
                starts_group, concat(lit("["), upper(span["kind"]), lit("]"))
            ).otherwise("")
            gap_end = coalesce(get(spans, i + 1)["start"] * 4, length(utf32))
            gap = substring(
                utf32, max_ends[i] * 4 + 1, greatest(gap_end - max_ends[i] * 4, lit(0))
            )
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
            padded_gap = decode(concat(encode(lit(" "), "UTF-32"), gap), "UTF-32")
            return concat(tag, substr(padded_gap, lit(2)))

        return array_join(transform(spans, tag_and_gap), "")

    max_ends_expr = cumulative_max(spans["end"])
    tail = let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends_expr, lambda max_ends: mask_tail(utf32, max_ends)),
    )
    return concat(left(text, spans[0]["start"]), tail)
