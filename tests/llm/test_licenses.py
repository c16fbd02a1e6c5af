"""Tests for the license scanner: rules, keyword prefiltering, and resolution of overlapping matches."""

import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from outskirts.functions.sql import create_literal_df
from outskirts.llm.license_rules import PHRASE_KIND, RULES, LicenseRule
from outskirts.llm.licenses import (
    LicenseMatch,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.support import to_sorted_tuples

SCANNER = LicenseScanner(RULES)

# These license statements are synthetic test data.
LICENSE_CASES = [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa-4.0"]),
    ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa-3.0"]),
    ("Released under the MIT License. All rights reserved.", ["mit", "proprietary"]),
    ("the GNU Lesser General Public License, v2.1", ["lgpl-2.1"]),
    (
        "the GNU General Public License as published by\n * the Free Software Foundation; either version 2\n"
        " * of the License, or (at your option) any later version.",
        ["gpl-2.0-or-later"],
    ),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
    (
        "SPDX-License-Identifier: MIT OR Apache-2.0. Needs sed and curl.",
        ["mit", "apache-2.0"],
    ),
    (
        "SPDX-License-Identifier: (Made-1.0 OR GPL-2.0-or-later WITH Linux-syscall-note) AND BSD-3-Clause",
        ["gpl-2.0-or-later", "linux-syscall-note", "bsd-3-clause"],
    ),
    (
        "https://creativecommons.org/licenses/by-nd/4.0/ or GPLv2",
        ["cc-by-nd-4.0", "gpl-2.0"],
    ),
    ("This is not licensed under the GPL, but is GPL-compatible.", []),
    ("Er kam mit dem Zug, with a driving license and an apache helicopter.", []),
    ("Tous droits réservés.", ["proprietary"]),
]


@pytest.mark.parametrize(("text", "labels"), LICENSE_CASES)
def test_scan_returns_most_specific_license(text, labels):
    result = SCANNER.scan(text.encode())
    assert [
        match["label"] for match in result["matches"] if match["kind"] != PHRASE_KIND
    ] == labels
    assert (result["score"] > 0) == bool(labels)


def test_overlaps_are_resolved_by_priority_containment_and_order():
    def make_match(label, start, end, priority, pinned=False):
        return LicenseMatch(
            start, end, LicenseRule(label, ("k",), "", "", priority, 0.5, pinned)
        )

    matches = [
        make_match("inside", 1, 3, 1),
        make_match("long", 0, 4, 1),
        make_match("later twin", 0, 4, 1),
        make_match("overlapping peer", 3, 6, 1),
        make_match("outranked", 7, 20, 1),
        make_match(None, 9, 10, 2),
        make_match("pinned", 9, 10, 0, pinned=True),
    ]
    assert [match.rule.label for match in resolve_overlaps(matches)] == [
        "long",
        "overlapping peer",
        "pinned",
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(set(RULES)) == len(RULES) > 300
    for rule in RULES:

        @settings(
            max_examples=6,
            deadline=None,
            database=None,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.just(rule),
            st.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True),
        )
        def assert_passes_prefilter(rule, text):
            assert rule in SCANNER.gated_rules(f" {text} ")
            assert re.fullmatch(r"[0-9a-z\x80-\uffff]+( [0-9a-z\x80-\uffff]+)*", text)

        assert_passes_prefilter()


def test_prefilter_selects_no_rules_for_ordinary_text():
    assert SCANNER.gated_rules(" the river rose through the night ") == []


def test_scan_licenses_preserves_rows_and_other_columns(spark):
    docs = create_literal_df(
        spark,
        "text string, licenses int, score int",
        [("a MIT license", 0, 1)] * 2 + [(None, 0, 2)],
    )
    scanned_df = scan_licenses(docs).selectExpr("score AS own", "licenses.*")
    actual = to_sorted_tuples(
        scanned_df.select("own", "n_words", "matches.start", "matches.end")
    )
    assert actual == [(1, 3, [1, 1], [3, 3])] * 2 + [(2, 0, [], [])]
