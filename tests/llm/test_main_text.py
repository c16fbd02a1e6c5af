"""Tests for main-text extraction and its minimum-cut solver. All pages are synthetic test data."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import block_graph, queries
from outskirts.llm.corpus import read_table
from outskirts.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from outskirts.llm.min_cut import min_cut_source_side
from tests.llm.layouts import FIRST_PARAGRAPH, LAYOUTS
from tests.llm.odd_corpus import write_corpus
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_only_main_content(page):
    assert extract_page_text(page) == LAYOUTS[page]


def test_fitted_weights_generalize_to_unseen_layouts(spark, sample_dir):
    weights = fit_block_classifier(read_table(spark, sample_dir, "pages"))
    assert weights != DEFAULT_WEIGHTS
    assert {page: extract_page_text(page, weights) for page in LAYOUTS} == LAYOUTS


@pytest.mark.parametrize("without", [None, "text features", "markup features", "edges"])
def test_page_texts_requires_all_features_and_graph_edges(
    spark, tmp_path, monkeypatch, without
):
    def fit_ablated_classifier(pages):
        weights = fit_block_classifier(pages)
        is_text_feature = np.arange(len(DEFAULT_WEIGHTS)) < len(
            block_graph.TEXT_WEIGHTS
        )
        return weights * {
            "text features": ~is_text_feature,
            "markup features": is_text_feature,
        }.get(without, 1)

    monkeypatch.setattr(queries, "fit_block_classifier", fit_ablated_classifier)
    if without == "edges":
        monkeypatch.setattr(block_graph, "ADJACENCY", 0)
        monkeypatch.setattr(block_graph, "KINSHIP", 0)
    data_dir = write_corpus(
        tmp_path,
        {"pages": [(page_id, None, page) for page_id, page in enumerate(LAYOUTS)]},
    )
    texts = to_sorted_tuples(queries.page_texts(spark, data_dir), "page_id", "text")
    assert (texts == list(enumerate(LAYOUTS.values()))) == (without is None)


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "a&amp;lt;b &lt;p&gt; &eacute;&#233;&#xE9; &nosuch;",
            "a&lt;b <p> ééé &nosuch;",
        ),
        (
            "  un<b>bro</b><span>ken</span>\n\t<i>words</i><br>here&nbsp; ",
            "unbroken words here",
        ),
        (
            "1 < 2 > 0 <a title='a>b' href=/x/>link</a> and more words",
            "1 < 2 > 0 link and more words",
        ),
        (
            "one<div>two</div>three</p>four<hr>five</span></section>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A\ufffd"),
        ('kept<p class="never closed', "kept"),
        (
            '<p>one <i aria-hidden="true">home</i> two <small style="display: none">no</small> three',
            "one two three",
        ),
        ('<p>one <b class="loud">two<p>three</b> four', "one two\nthree four"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(inside, text):
    assert extract_page_text(f"<article>{inside}") == text


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<span><p>x", "</div>x<p>", "<a href=x>x", '<p a="x', "<", "<ul><li>x"],
)
def test_deeply_nested_and_malformed_pages_take_linear_time(unit):
    assert extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>" + unit * 10_000
    ).startswith(FIRST_PARAGRAPH)


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-6, 6) for _ in range(8)]
    edges = [
        (a, b, rng.randint(0, 4))
        for a, b in rng.choices(list(combinations(range(8), 2)), k=12)
    ]

    def cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(
            terminal for terminal, label in zip(terminals, labels) if label
        ), sum(labels)

    assert tuple(min_cut_source_side(terminals, edges)) == min(
        product([False, True], repeat=8), key=cost
    )


def test_extract_main_text_preserves_rows_and_other_columns(spark):
    rows = [(1, "<article>a</article>", 7, 8)] * 2 + [(None, None, None, None)]
    pages = create_literal_df(
        spark, "page_id long, html string, text int, draw int", rows
    )
    extracted_df = extract_main_text(pages, fit_block_classifier(pages))
    assert to_sorted_tuples(extracted_df, "page_id", "text", "draw") == [
        (None, "", None),
        (1, "a", 8),
        (1, "a", 8),
    ]
