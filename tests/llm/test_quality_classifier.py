"""Tests for the quality classifier: the attention network, passage encoding, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions.sql import create_literal_df, with_columns
from outskirts.llm import queries
from outskirts.llm.attention import forward, compute_gradients, init_weights, train
from outskirts.llm.corpus import read_table
from outskirts.llm.passages import encode_passages
from outskirts.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.odd_corpus import TEXTS, read_column_by_id, generate_words
from tests.support import to_sorted_tuples


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape) / 2
        for name, value in init_weights(5, 0, rng).items()
    }
    passages = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def loss(name, delta):
        probability = forward(
            weights | {name: weights[name] + delta}, passages, offsets
        ).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in compute_gradients(weights, passages, offsets, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_attention_focuses_on_single_outlier_passage_in_bag():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(12_000, 4))
    offsets = np.arange(0, 12_001, 20)
    labels = np.arange(600) % 2
    outlier_indices = offsets[:-1][labels == 0] + rng.integers(20, size=300)
    passages[outlier_indices, 0] += 7
    output = forward(
        train(passages[:8000], offsets[:401], labels[:400], seed=1), passages, offsets
    )
    assert ((output.probability >= 0.5) == labels)[400:].mean() > 0.97
    assert np.median(output.attention[outlier_indices[200:]]) > 0.5


def test_passage_encoding_covers_text_and_is_independent_of_batching():
    batched, offsets = encode_passages(pa.array(TEXTS))
    per_text = [encode_passages(pa.array([text], pa.string()))[0] for text in TEXTS]
    assert np.array_equal(batched, np.vstack(per_text)) and np.isfinite(batched).all()
    assert (np.diff(offsets).min(), np.diff(offsets).max()) == (1, round(30_000 / 64))


def test_held_out_documents_are_classified_correctly(spark, larger_dir):
    labels = read_column_by_id(larger_dir, "labels", "quality")
    predictions = to_sorted_tuples(
        queries.quality_scores(spark, larger_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in predictions
                    if labels.get(doc_id) == label
                ]
            )
            > 0.94
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, monkeypatch):
    def read_with_flipped_labels(session, data_dir, name):
        df = read_table(session, data_dir, name)
        return (
            with_columns(df, quality=f"if({queries.HELD_OUT}, 1 - quality, quality)")
            if name == "labels"
            else df
        )

    baseline = to_sorted_tuples(queries.quality_scores(spark, sample_dir))
    monkeypatch.setattr(queries, "read_table", read_with_flipped_labels)
    assert to_sorted_tuples(queries.quality_scores(spark, sample_dir)) == baseline


def test_drops_documents_with_trailing_junk(spark):
    junk = " ".join(f"{word}$$$" for word in generate_words(0, 64))
    rows = [
        (n, " ".join(generate_words(n, 640)) + f" {junk}" * (n % 2), 1 - n % 2)
        for n in range(80)
    ]
    docs = create_literal_df(spark, "doc_id long, text string, quality int", rows)
    model = fit_quality_model(
        docs, docs.filter("doc_id < 60"), max_documents=50, max_passages=450
    )
    assert to_sorted_tuples(drop_low_quality(docs, model), "doc_id") == [
        (n,) for n in range(0, 80, 2)
    ]


def test_ignores_invalid_labels_and_preserves_other_columns(spark):
    rows = [(1, "a", "x", 5)] * 2 + [(2, None, None, 6)]
    docs = create_literal_df(
        spark, "doc_id long, text string, score string, good int", rows
    )
    labels = create_literal_df(
        spark,
        "doc_id long, quality int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (None, 0)],
    )
    scored_df = score_quality(docs, fit_quality_model(docs, labels))
    assert to_sorted_tuples(scored_df, "good", "score") == [
        (5, round(2 / 3, 9))
    ] * 2 + [(6, round(2 / 3, 9))]
