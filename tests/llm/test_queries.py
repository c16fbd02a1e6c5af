"""Compare corpus queries with brute-force references on sample, edge-case and empty tables."""

import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.llm import queries
from tests.llm import brute_force
from tests.llm.odd_corpus import read_column_by_id
from tests.support import assert_same_rows, to_sorted_tuples

QUERIES = [
    queries.repeated_substrings,
    queries.importance_sample,
    queries.whitened_embeddings,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.archive_records,
    queries.stored_token_ids,
    queries.page_texts,
    queries.quality_scores,
    queries.personal_data,
    queries.license_mentions,
    queries.bpe_digests,
]


@pytest.fixture(
    scope="module", params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"]
)
def data_dir(request, run):
    directory = request.getfixturevalue(request.param)
    selected_tests = {
        item.originalname
        for item in request.session.items
        if item.module is request.module
    }
    run.ahead(
        [query for query in QUERIES if f"test_{query.__name__}" in selected_tests],
        directory,
    )
    return directory


@pytest.fixture
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.fixture
def pages(data_dir):
    return read_column_by_id(data_dir, "pages", "html")


def test_archive_records(run, data_dir, pages):
    assert_same_rows(
        run(queries.archive_records, data_dir), brute_force.archive_records(pages)
    )


def test_stored_token_ids(run, data_dir, texts):
    assert_same_rows(
        run(queries.stored_token_ids, data_dir), brute_force.stored_token_ids(texts)
    )


def test_page_texts(run, data_dir, pages):
    urls = read_column_by_id(data_dir, "pages", "url")
    articles = {
        page_id: brute_force.extract_article_text(page)
        for page_id, page in pages.items()
    }
    expected = [
        (page_id, urls[page_id], text, len(text)) for page_id, text in articles.items()
    ]
    assert_same_rows(run(queries.page_texts, data_dir), expected)


def test_quality_scores(run, data_dir, texts):
    rows = to_sorted_tuples(run(queries.quality_scores, data_dir))
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(texts)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    labels = read_column_by_id(data_dir, "labels", "quality")
    correct = [
        labels[i] == predicted
        for i, held_out, _, predicted in rows
        if held_out and labels.get(i) is not None
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_personal_data(run, data_dir, texts):
    actual = to_sorted_tuples(run(queries.personal_data, data_dir))
    filtered = [
        (*row[:-1], ",".join(re.findall(r"\b(?:email|ip|card|phone):\d+:\d+", row[-1])))
        for row in actual
    ]
    assert_same_rows(filtered, brute_force.personal_data(texts))
    assert not [
        row for row in actual if row[-1] and not re.search("[0-9@]", texts[row[0]])
    ]


def test_quality_verdicts(run, data_dir, texts):
    actual = run(queries.quality_verdicts, data_dir)
    assert_same_rows(actual.drop("kept"), brute_force.text_statistics(texts))
    assert set(to_sorted_tuples(actual, "base_failed", "kept")) <= {
        (True, False),
        (False, True),
        (False, False),
    }


def test_license_mentions(run, data_dir, texts):
    actual = run(queries.license_mentions, data_dir)
    assert_same_rows(
        actual.drop(["labels", "score"]), brute_force.license_phrases(texts)
    )
    for phrases, labels, score in to_sorted_tuples(
        actual, "base_labels", "labels", "score"
    ):
        assert set(phrases.split(",")) <= {"", *labels.split(",")} and (
            0 < score <= 1 if labels else score == 0
        )


def test_benchmark_overlap(run, data_dir, texts):
    expected = brute_force.benchmark_overlap(
        texts, read_column_by_id(data_dir, "benchmark", "text")
    )
    assert_same_rows(run(queries.benchmark_overlap, data_dir), expected)


def test_bpe_digests(run, data_dir, texts):
    assert_same_rows(run(queries.bpe_digests, data_dir), brute_force.bpe_digests(texts))


def test_near_duplicate_groups(run, data_dir, texts):
    assert_same_rows(
        run(queries.near_duplicate_groups, data_dir),
        brute_force.near_duplicate_groups(texts),
    )


def test_repeated_substrings(run, data_dir, texts):
    assert_same_rows(
        run(queries.repeated_substrings, data_dir),
        brute_force.repeated_substrings(texts),
    )


def test_whitened_embeddings(run, data_dir):
    actual = run(queries.whitened_embeddings, data_dir)
    expected = brute_force.whitened_embeddings(
        read_column_by_id(data_dir, "embeddings", "embedding")
    )
    assert_same_rows(actual.drop("identity_error"), expected)
    assert all(0 < error < 1e-12 for error in actual["identity_error"].to_pylist())


def test_importance_sample(run, data_dir, texts):
    expected = brute_force.importance_sample(
        texts, pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    )
    assert_same_rows(run(queries.importance_sample, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.repeated_substrings,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        ),
        (
            queries.importance_sample,
            "doc_id long, n_features long, weight long, score long, rank long",
        ),
        (
            queries.whitened_embeddings,
            "vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double",
        ),
    ],
)
def test_output_schema_is_independent_of_input_data(run, data_dir, query, columns):
    actual = run(query, data_dir).schema
    expected = to_arrow_schema(StructType.fromDDL(columns))
    assert (actual.names, actual.types) == (expected.names, expected.types)
