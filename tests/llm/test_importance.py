"""Tests for importance resampling: hashed n-gram features, bisection with ties, and the sample distribution."""

import random
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import importance
from outskirts.llm.importance import HashedNgrams, compute_kl_divergences, resample
from outskirts.llm.top_scores import find_kth_smallest, rank_top_fraction
from outskirts.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.odd_corpus import TEXTS
from tests.support import to_sorted_tuples, work_done

DOCS_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize(("longest", "stretch"), [(1, 5), (2, 1), (2, 1 << 18), (4, 7)])
def test_features_are_independent_of_chunk_size(monkeypatch, longest, stretch):
    monkeypatch.setattr(importance, "_STRETCH_BYTES", stretch)
    for text in TEXTS[:25]:
        word_counts, buckets = zip(
            *HashedNgrams(longest, 977).of((text or "").encode())
        )
        assert sum(word_counts) == len(brute_force.tokenize_words(text))
        assert sorted(np.concatenate(buckets)) == sorted(
            brute_force.hash_ngram_features(text, longest, 977)
        )


@pytest.mark.parametrize(
    "share", [Fraction(1, 1000), Fraction(1, 4), Fraction(1, 2), Fraction(1)]
)
def test_cutoff_is_exact_with_tied_scores_and_duplicate_rows(spark, share):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (rng.choice([0, 0, 5, rng.randint(-9, 9)]), rng.randint(-40, 40) * 2**57)
        for _ in range(600)
    ]
    ranked = to_sorted_tuples(
        rank_top_fraction(
            create_literal_df(session, "score long, doc_id long", rows), share
        )
    )
    expected_ranking = enumerate(sorted(rows, key=lambda row: (-row[0], row[1])), 1)
    assert ranked == to_sorted_tuples(
        (*row, rank if rank <= share * 600 else None) for rank, row in expected_ranking
    )


def test_bisection_runs_few_counts_and_shuffles_no_input_rows(spark):
    df = materialize(
        spark.range(-(2**16), 2**16).selectExpr("id DIV 256 * 1000000007 AS id")
    )
    with work_done(spark) as metrics:
        assert find_kth_smallest(df, "id", 300) == (-254 * 1000000007, 257)
    assert metrics["shuffled"] <= 8 * 10


def test_resample_favors_target_like_documents_without_excluding_others(spark):
    def generate_text(seed, topic):
        return " ".join(
            random.Random(seed).choices(
                ["the", "of", f"{topic}a", f"{topic}b"], [9, 9, 1, 1], k=200
            )
        )

    docs = create_literal_df(
        spark, DOCS_SCHEMA, [(n, generate_text(n, n % 2)) for n in range(400)]
    )
    target = create_literal_df(
        spark, "text string", [(generate_text(-n, 1),) for n in range(1, 200)]
    )
    sampled_ids = to_sorted_tuples(
        resample(docs, target, share=0.29).filter("rank > 0"), "doc_id"
    )
    assert (
        len(sampled_ids) == 116
        and 0.65 < sum(doc_id % 2 for (doc_id,) in sampled_ids) / 116 < 1
    )


def test_resample_handles_edge_case_rows_and_empty_target(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None), (3, ""), (4, "a")]
    docs = create_literal_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS score", "2 AS rank", "3 AS weight", "4 AS row"
    )
    resampled_df = resample(docs, docs.filter("false"), share=1, min_words=2)
    actual_df = resampled_df.selectExpr(
        "doc_id", "n_features", "weight = 0", "score IS NULL", "rank"
    )
    assert to_sorted_tuples(actual_df) == [
        (None, 3, False, True, None),
        (1, 3, False, False, 1),
        (1, 3, False, False, 2),
        (2, 0, True, False, None),
        (3, 0, True, False, None),
        (4, 1, False, False, None),
    ]


def test_resampling_reduces_kl_divergence_from_target(spark):
    def bucket_distribution(texts):
        counts = (
            np.bincount(
                [crc32(word.encode()) % 97 for text in texts for word in text.split()],
                minlength=97,
            )
            + 1
        )
        return counts / counts.sum()

    rng = random.Random(0)
    features = HashedNgrams(1, 97)
    texts = [
        " ".join(f"t{n % 4}w{rng.randrange(9)}" for _ in range(30)) for n in range(240)
    ]
    docs = create_literal_df(spark, DOCS_SCHEMA, [*enumerate(texts[:200]), (-1, None)])
    target = create_literal_df(spark, DOCS_SCHEMA, enumerate(texts[200::4]))
    sample = materialize(resample(docs, target, features=features))
    sampled_texts = [
        texts[doc_id]
        for doc_id, rank in to_sorted_tuples(sample, "doc_id", "rank")
        if rank
    ]
    target_dist = bucket_distribution(texts[200::4])
    kl_before, kl_after = (
        sum(target_dist * np.log(target_dist / bucket_distribution(subset)))
        for subset in (texts[:200], sampled_texts)
    )
    assert (
        compute_kl_divergences(docs, sample, target, features)
        == pytest.approx((kl_before, kl_after))
        and kl_after < kl_before / 2
    )
    assert compute_kl_divergences(
        docs.limit(0), sample.limit(0), target.limit(0), features
    ) == (0, 0)
