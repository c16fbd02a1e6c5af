"""Test algorithm-dependent query columns against per-document reference implementations."""

import math
import random
import re
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.llm import queries
from outskirts.llm.corpus import read_table
from outskirts.llm.license_rules import RULES
from outskirts.llm.passages import encode_passages
from outskirts.llm.pii import RECOGNIZERS
from outskirts.llm.quality_classifier import fit_quality_model
from outskirts.llm.quality_rules import MIN_RULE_RECALL, FALSE_REJECTION_COSTS
from tests.llm import brute_force
from tests.llm.odd_corpus import read_column_by_id, write_corpus
from tests.llm.test_licenses import LICENSE_CASES
from tests.llm.test_pii import MASKING_CASES
from tests.llm.test_quality_rules import exact_binomial_cdf
from tests.support import assert_same_rows, to_sorted_tuples


def write_synthetic_corpus(output_dir, fragments, n_docs):
    """Write a corpus whose documents each join four random fragments. Return its directory and the texts."""
    rng = random.Random(0)
    texts = [
        rng.choice([" ", "; ", "\n" * 45]).join(rng.choices(fragments, k=4))
        for _ in range(n_docs)
    ]
    return write_corpus(output_dir, {"documents": list(enumerate(texts))}), texts


def reference_attention_score(model, text, use_attention):
    weights = model.weights
    embeddings = []
    logits = []
    for passage in encode_passages(pa.array([text], pa.string()))[0]:
        scaled = (passage - model.center) / model.scale * passage[0] ** 0.25
        embeddings.append(np.tanh(scaled @ weights["embed"] + weights["embed_bias"]))
        gated = np.tanh(embeddings[-1] @ weights["relevance"]) / (
            1 + np.exp(-embeddings[-1] @ weights["gate"])
        )
        logits.append(use_attention * gated @ weights["attend"])
    pooled = np.average(embeddings, axis=0, weights=np.exp(logits))
    return 1 / (
        1 + math.exp(-pooled @ weights["classify"] - weights["classify_bias"][0])
    )


def test_quality_scores_match_reference_forward_pass(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").filter(f"NOT ({queries.HELD_OUT})")
    model = fit_quality_model(read_table(spark, sample_dir, "documents"), labels)
    texts = read_column_by_id(sample_dir, "documents", "text")
    scores = dict(
        to_sorted_tuples(queries.quality_scores(spark, sample_dir), "doc_id", "score")
    )
    for use_attention in (True, False):
        expected = {
            doc_id: reference_attention_score(model, text, use_attention)
            for doc_id, text in texts.items()
        }
        assert (scores == pytest.approx(expected, abs=1e-6)) == use_attention


def compute_rule_ratios(text):
    """Return the ratio that each quality rule checks, or None if the text fails the base rules."""
    ((_, n_words, n_chars, n_symbols, n_dup_lines, n_repeats, base_failed),) = (
        brute_force.text_statistics({0: text})
    )
    if base_failed:
        return None
    n_lines = sum(
        bool(brute_force.split_on_whitespace(line)) for line in text.split("\n")
    )
    upper_ratio = sum(map(str.isupper, text)) / n_chars
    alpha_ratio = sum(map(str.isalpha, text)) / n_chars
    return (
        n_symbols / n_chars,
        upper_ratio,
        1 - alpha_ratio,
        n_words / n_chars,
        1 - n_words / n_chars,
        n_dup_lines / n_lines,
        n_repeats / n_words,
    )


def reference_proposed_cutoff(values, is_good, false_rejection_cost):
    bins = np.floor(values * 1000)
    best = (MIN_RULE_RECALL * (~is_good).sum(), math.inf)
    for lower, upper in pairwise(np.unique(bins)):
        above = bins >= upper
        best = max(
            best,
            (
                (above & ~is_good).sum()
                - false_rejection_cost * (above & is_good).sum(),
                (lower + upper + 1) / 2000,
            ),
        )
    return best[1]


def reference_validated_cutoffs(rows, n_strata):
    """Return the cutoffs with the highest gain on a stratum's holdout, among those that pass fixed-sequence testing."""
    ratios, is_good, in_proposal_split = map(np.array, zip(*rows))
    validated = []
    for cost in FALSE_REJECTION_COSTS:
        cutoffs = [
            reference_proposed_cutoff(values, is_good[in_proposal_split], cost)
            for values in ratios[in_proposal_split].T
        ]
        rejected = (ratios > cutoffs).any(axis=1) & ~in_proposal_split
        n_false_rejections = int((rejected & is_good).sum())
        if (
            n_strata
            * exact_binomial_cdf(
                n_false_rejections, int((is_good & ~in_proposal_split).sum())
            )
            > 0.05
        ):
            break
        validated.append((rejected.sum() - 2 * n_false_rejections, cost, cutoffs))
    return max(validated)[2] if validated else math.inf


def test_quality_verdicts_match_reference_calibration(spark, larger_dir):
    labels = read_column_by_id(larger_dir, "labels", "quality")
    columns = [
        "lang",
        "doc_id",
        "text",
        f"{draw('proposal', DEFAULT_SEED, 'doc_id')} < 1 / 3",
    ]
    docs = to_sorted_tuples(
        read_table(spark, larger_dir, "documents").selectExpr(*columns)
    )
    ratios = {doc_id: compute_rule_ratios(text) for _, doc_id, text, _ in docs}
    labelled = (row for row in docs if ratios[row[1]] and row[1] in labels)
    strata = {
        lang: [
            (ratios[doc_id], labels[doc_id] == 1, in_proposal_split)
            for _, doc_id, _, in_proposal_split in rows
        ]
        for lang, rows in groupby(labelled, lambda row: row[0])
    }
    cutoffs = {
        lang: reference_validated_cutoffs(rows, len(strata))
        for lang, rows in strata.items()
    }
    rejected_ids = {
        i
        for lang, i, *_ in docs
        if ratios[i] and np.greater(ratios[i], cutoffs.get(lang, math.inf)).any()
    }
    verdicts = dict(
        to_sorted_tuples(queries.quality_verdicts(spark, larger_dir), "doc_id", "kept")
    )
    assert rejected_ids and verdicts == {
        doc_id: bool(ratios[doc_id]) and doc_id not in rejected_ids for doc_id in ratios
    }


def scan_without_prefilter(text):
    """Return the license labels and score by running every rule and checking each match against all accepted ones."""
    normalized = f" {' '.join(brute_force.tokenize_words(text))} "
    matches = []
    accepted = []
    for rule in RULES:
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            matches.append(
                (
                    rule,
                    set(
                        range(
                            *(
                                normalized.count(" ", 0, offset)
                                for offset in match.span(match.lastgroup or 0)
                            )
                        )
                    ),
                )
            )
    for rule, positions in sorted(
        matches, key=lambda match: (-match[0].priority, -len(match[1]))
    ):
        competing = [
            (other, covered)
            for other, covered in accepted
            if not rule.pinned and not other.pinned
        ]
        if not any(
            positions <= covered
            or (positions & covered and other.priority > rule.priority)
            for other, covered in competing
        ):
            accepted.append((rule, positions))
    labelled_rules = {rule for rule, _ in accepted if rule.label}
    return ",".join(sorted({rule.label for rule in labelled_rules})), 1.0 - math.prod(
        1 - rule.confidence for rule in labelled_rules
    )


def test_license_labels_and_scores_match_scan_without_prefilter(spark, tmp_path):
    data_dir, texts = write_synthetic_corpus(
        tmp_path,
        [*dict(LICENSE_CASES), "not", "or later", "the MIT", "license 2.0"],
        300,
    )
    actual = queries.license_mentions(spark, data_dir).toArrow()
    expected = [
        (doc_id, *scan_without_prefilter(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(actual.select(["doc_id", "labels", "score"]), expected)
    assert actual["labels"] != actual["base_labels"]


def has_valid_weighted_checksum(number, weights, modulus):
    total = sum(
        int(digit) * weight
        for digit, weight in zip(re.findall("[0-9]", number), weights)
    )
    return total > 0 and total % modulus == 0


MATCH_VALIDATORS = {
    "embedded_card": lambda number: brute_force.find_pii_spans(number)
    == [("card", 0, len(number))],
    "embedded_phone": bool,
    "iban": lambda iban: int(
        "".join(str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4])
    )
    % 97
    == 1,
    "ipv6": lambda address: address.count("::") == 1
    and 3 <= len(re.findall("[^:]+", address)) <= 7,
    "ssn": lambda number: "000" < number[:3] < "900"
    and number[:3] != "666"
    and int(number[4:6]) * int(number[7:]),
    "local_phone": bool,
    "routing_number": lambda number: has_valid_weighted_checksum(
        number, [3, 7, 1] * 3, 10
    ),
    "nhs_number": lambda number: has_valid_weighted_checksum(
        number, range(10, 0, -1), 11
    ),
}


def all_personal_spans(text):
    spans = brute_force.find_pii_spans(text)
    for recognizer in (r for r in RECOGNIZERS if r.kind in MATCH_VALIDATORS):
        matches = list(re.finditer(recognizer.pattern, text))
        gaps = re.sub(recognizer.pattern, "\0", text).lower().split("\0")
        for match, (before, after) in zip(matches, pairwise(gaps)):
            context = re.sub(r"[\W\d_]", " ", f" {before[-40:]} {after[:40]} ")
            boost, penalty = (
                re.search(f" ({keywords}) ", context)
                for keywords in (recognizer.context, recognizer.counter_context)
            )
            if (
                MATCH_VALIDATORS[recognizer.kind](match[0])
                and recognizer.score + 0.35 * (bool(boost) - bool(penalty)) >= 0.5
            ):
                spans.append((recognizer.kind, *match.span()))
    spans.sort(key=lambda span: span[1])
    return [
        s
        for i, s in enumerate(spans)
        if s[0] not in MATCH_VALIDATORS or all(s[2] > other[2] for other in spans[:i])
    ]


def test_additional_pii_spans_match_reference_patterns_checksums_and_context(
    spark, tmp_path
):
    examples = list(filter(None, MASKING_CASES))
    mistyped = [text.replace(digit, "8") for text, digit in product(examples, "59")]
    data_dir, texts = write_synthetic_corpus(
        tmp_path, [*examples, *examples, *mistyped, "call", "invoice", "patient"], 400
    )
    expected = list(map(all_personal_spans, texts))
    serialized = [
        ",".join(":".join(map(str, span)) for span in spans) for spans in expected
    ]
    assert to_sorted_tuples(
        queries.personal_data(spark, data_dir), "doc_id", "spans"
    ) == list(enumerate(serialized))
    assert {span[0] for spans in expected for span in spans} >= MATCH_VALIDATORS.keys()
