"""Detects license statements using ordered signature rules (`license_rules`).

A single pass over the text finds keywords, and only rules whose keywords are all present are evaluated.
Overlapping matches are resolved by priority and containment.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from outskirts.llm.license_rules import RULES, LicenseRule
from outskirts.llm.words import ALPHANUMERIC, make_text_udf

_SCAN_SCHEMA = "n_words long, score double, matches array<struct<label: string, kind: string, start: long, end: long>>"
_WORD_TRANSLATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()


class LicenseMatch(NamedTuple):
    """A rule match covering the word range `[start, end)`."""

    start: int
    end: int
    rule: LicenseRule


def resolve_overlaps(matches: Iterable[LicenseMatch]) -> list[LicenseMatch]:
    """Resolve overlapping matches and return the remaining ones, sorted by position.

    Matches are processed by descending priority, then descending length, then input order. A match is
    dropped if it overlaps an accepted match of higher priority or is contained in any accepted match.
    Pinned rules are never dropped and never suppress others. Unlabeled rules only suppress other matches.
    """
    resolved, matches_by_word = [], defaultdict(list)
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        positions = range(match.start, match.end)
        if not match.rule.pinned:
            outranked = any(
                other.rule.priority > match.rule.priority
                for pos in positions
                for other in matches_by_word[pos]
            )
            if outranked or any(
                other.end >= match.end for other in matches_by_word[match.start]
            ):
                continue
            for pos in positions:
                matches_by_word[pos].append(match)
        if match.rule.label:
            resolved.append(match)
    return sorted(resolved, key=lambda match: (match.start, match.end))


class LicenseScanner:
    """Matches a list of license rules against individual texts."""

    def __init__(self, rules: Sequence[LicenseRule]):
        if not rules or not all(rule.keywords for rule in rules):
            raise ValueError("need at least one rule, and a keyword for each")
        self._rules = list(rules)
        self._by_first_keyword = defaultdict(list)
        keywords_by_variant = defaultdict(set)
        for index, rule in enumerate(rules):
            self._by_first_keyword[rule.keywords[0]].append(index)
            for keyword in rule.keywords:
                for variant in keyword.split("|"):
                    keywords_by_variant[variant].add(keyword)
        self._keywords = Automaton()
        for variant, keywords in keywords_by_variant.items():
            self._keywords.add_word(f" {variant}", keywords)
        self._keywords.make_automaton()

    def gated_rules(self, normalized_text: str) -> list[LicenseRule]:
        """Return the rules whose keywords all occur in the text, in order. Each word must be preceded by one space."""
        present = {
            keyword
            for _, keywords in self._keywords.iter(normalized_text)
            for keyword in keywords
        }
        indices = sorted(
            index
            for keyword in present
            for index in self._by_first_keyword.get(keyword, ())
        )
        return [
            self._rules[index]
            for index in indices
            if present.issuperset(self._rules[index].keywords)
        ]

    def _matches(self, normalized_text: str) -> Iterator[LicenseMatch]:
        hits = [
            (match.span(match.lastgroup or 0), rule)
            for rule in self.gated_rules(normalized_text)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
        ]
        space_offsets = (
            list(
                accumulate(
                    (len(word) + 1 for word in normalized_text[1:].split(" ")),
                    initial=0,
                )
            )
            if hits
            else []
        )
        return (
            LicenseMatch(
                bisect_left(space_offsets, start), bisect_left(space_offsets, end), rule
            )
            for (start, end), rule in hits
        )

    def scan(self, text: bytes) -> dict:
        """Scan a UTF-8 encoded text and return its `n_words`, `score` and `matches`."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        resolved = resolve_overlaps(
            self._matches(b" ".join([b"", *words, b""]).decode(errors="replace"))
        )
        no_license_prob = math.prod(
            1 - rule.confidence
            for rule in dict.fromkeys(match.rule for match in resolved)
        )
        matches = [
            dict(label=rule.label, kind=rule.kind, start=start, end=end)
            for start, end, rule in resolved
        ]
        return {
            "n_words": len(words),
            "score": 1.0 - no_license_prob,
            "matches": matches,
        }


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add a `licenses` struct column with the `n_words`, `matches` and `score` of each full text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so line
    breaks and comment markers are ignored. A match is `(label, kind, start, end)` in zero-based word
    offsets, with an exclusive end. The score combines the confidences of the distinct matched rules as
    independent evidence that the text states a license (noisy-OR), and is 0 if nothing matches.

    Rows are processed independently, and null text is treated as empty. Ties go to the earlier rule.
    An existing `licenses` column is replaced and all others are preserved. Empty input gives empty output.
    """
    scanner = LicenseScanner(rules)
    match_type = pa.struct(
        {
            "label": pa.string(),
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
    result_type = pa.struct(
        {"n_words": pa.int64(), "score": pa.float64(), "matches": pa.list_(match_type)}
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scanner.scan(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            result_type,
        )

    return docs.withColumn("licenses", make_text_udf(scan_batch, _SCAN_SCHEMA)("text"))
