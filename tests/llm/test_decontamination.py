"""Tests for benchmark decontamination: non-default settings and edge cases."""

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import decontamination
from outskirts.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.llm import brute_force
from tests.llm.odd_corpus import BENCHMARK_ITEM_WORDS, replace_words, generate_words
from tests.support import to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_windows_at_every_segment_offset_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 7)
    texts = {
        n: " ".join(
            [*generate_words(n + 50, n), *BENCHMARK_ITEM_WORDS[: 8 + n % 6], "a a a b"]
        )
        for n in range(30)
    }
    items = {1: " ".join(BENCHMARK_ITEM_WORDS), 2: "a a", 3: "b a", 4: "a a a b c"}
    docs = create_literal_df(spark, "doc_id long, text string", texts.items())
    overlap_df = find_benchmark_overlap(
        docs, create_literal_df(spark, ITEMS_SCHEMA, items.items())
    )
    expected = [row[:4] for row in brute_force.benchmark_overlap(texts, items)]
    assert (
        to_sorted_tuples(
            overlap_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)")
        )
        == expected
    )


def test_partial_containment_allows_edits_and_handles_null_and_duplicate_ids(spark):
    window = BENCHMARK_ITEM_WORDS[:10]
    rows = [(n, " ".join(replace_words(window, n))) for n in range(10)] + [
        (0, " ".join(replace_words(window, 2, 6)))
    ]
    rows += [(None, " ".join(window))] * 2
    docs = create_literal_df(spark, "doc_id long, text string", rows)
    overlap_df = find_benchmark_overlap(
        docs,
        create_literal_df(spark, ITEMS_SCHEMA, [(None, " ".join(window))]),
        containment=3 / 7,
    )
    expected = [(None, 10, [])] * 2 + [(0, 0, [])] + [(n, 10, []) for n in range(10)]
    assert to_sorted_tuples(overlap_df, "doc_id", "n_hit", "item_ids") == expected


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    rows = [
        (1, "a leak here", 0, 0),
        (1, "clean", 1, 1),
        (None, "leak", 0, 0),
        (None, None, 2, 2),
        (None, None, 2, 2),
    ]
    docs = create_literal_df(
        spark, "doc_id long, text string, text_hash int, row int", rows
    )
    clean_df = drop_contaminated(
        docs, create_literal_df(spark, ITEMS_SCHEMA, [(1, "Leak")])
    )
    assert clean_df.columns == docs.columns and to_sorted_tuples(
        clean_df
    ) == to_sorted_tuples([rows[1], *rows[3:]])


def test_uses_multiple_filters_when_benchmark_would_saturate_one(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_SLOTS", 64)
    item_words = generate_words(7, 1500)
    texts = {
        n: " ".join([*generate_words(n + 50, 500), *item_words[n * 70 : n * 70 + n]])
        for n in range(20)
    }
    docs = create_literal_df(spark, "doc_id long, text string", texts.items())
    search = decontamination._OverlapSearch(
        docs,
        create_literal_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))]),
        10,
        1.0,
    )
    assert to_sorted_tuples(search.found, "doc_id") == [(n,) for n in range(10, 20)]
    assert (
        search.places.filter("n_words IS NOT NULL").count() == 20
        and search.places.count() < 0.03 * 20 * 500
    )
