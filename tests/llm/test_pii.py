"""Tests for PII detection and redaction. All addresses and numbers are synthetic or public examples."""

import random

from outskirts.functions.sql import create_literal_df
from outskirts.llm.pii import HIGH_PRECISION_RECOGNIZERS, detect_pii, redact_pii
from tests.llm.brute_force import find_pii_spans
from tests.support import to_sorted_tuples

MASKING_CASES = {
    None: None,
    "": "",
    "Nothing here in 2025, version 2.0.": "Nothing here in 2025, version 2.0.",
    "😀 a@example.com\ufeff, é 10.0.0.1": "😀 [EMAIL]\ufeff, é [IP]",
    "4111111111111111@example.com and +378282246310005.": "[EMAIL] and [PHONE].",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "+1 (202) 555-0142 4111111111111111 4111111111111112": "[EMBEDDED_PHONE] [EMBEDDED_CARD] 4111111111111112",
    "Pay GB82 WEST 1234 5698 7654 32 NOW": "Pay [IBAN] NOW",
    "Pay GB83WEST12345698765432": "Pay GB83WEST12345698765432",
    "078-05-1120, never 666-05-1120": "[SSN], never 666-05-1120",
    "Serial 078-05-1120": "Serial 078-05-1120",
    "Call (202) 555-0142": "Call [LOCAL_PHONE]",
    "Sum (202) 555-0142": "Sum (202) 555-0142",
    "Routing 011000015, not 011000016": "Routing [ROUTING_NUMBER], not 011000016",
    "Population 011000015": "Population 011000015",
    "943 476 5919 is the NHS number": "[NHS_NUMBER] is the NHS number",
    "2001:db8::8a2e:370:7334 at 12:30:45": "[IPV6] at 12:30:45",
}


def make_texts_df(spark, texts):
    return create_literal_df(spark, "doc_id long, text string", enumerate(texts))


def test_redaction_uses_checksums_and_context(spark):
    assert to_sorted_tuples(redact_pii(make_texts_df(spark, MASKING_CASES))) == list(
        enumerate(MASKING_CASES.values())
    )


def test_overlapping_recognizers_report_each_number_once(spark):
    detected_df = detect_pii(
        make_texts_df(spark, ["4111 1111 1111 1111 or call +1 (202) 555-0142"])
    )
    assert to_sorted_tuples(detected_df.select("spans.kind")) == [(["card", "phone"],)]


def test_spans_match_brute_force_on_random_strings(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@@...+- ()019é😀",
        "255",
        "256",
        "1.1",
        "4111111111111111",
        "+1234567",
        "@x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    detected_rows = to_sorted_tuples(
        detect_pii(make_texts_df(spark, texts), HIGH_PRECISION_RECOGNIZERS),
        "doc_id",
        "spans",
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row[1]]
        for row in detected_rows
    ]
    assert spans == [find_pii_spans(text) for text in texts]
    assert len({span[0] for row in spans for span in row}) == 4


def test_context_adjusts_score_and_other_columns_are_preserved(spark):
    texts = [
        "server 10.0.0.1",
        "at 10.0.0.1",
        "at 10.0.0.1",
        "10.0.0.1 release",
        "server" + " " * 50 + "10.0.0.1",
    ]
    docs = create_literal_df(
        spark,
        "start int, text string, spans int",
        [(n, text, 0) for n, text in enumerate(texts)],
    )
    scores_df = detect_pii(docs, HIGH_PRECISION_RECOGNIZERS[1:2]).selectExpr(
        "start", "spans[0].score"
    )
    assert to_sorted_tuples(scores_df) == list(enumerate([1.0, 0.9, 0.9, 0.55, 0.9]))


def test_long_runs_and_many_spans_take_linear_time(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 200_000,
        "é a@b.c 1.1.1.1, " * 20_000,
    ]
    redacted = to_sorted_tuples(
        redact_pii(make_texts_df(spark, texts), HIGH_PRECISION_RECOGNIZERS)
    )
    assert redacted == list(
        enumerate([*texts[:2], "[EMAIL]", "é [EMAIL] [IP], " * 20_000])
    )
