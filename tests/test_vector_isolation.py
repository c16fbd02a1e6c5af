"""Tests for kNN outlier ranking of vectors: correctness against a brute-force reference, and cutoff pruning."""

import numpy as np
import pytest

from outskirts.cli import main
from outskirts.kernels.vectors import knn_distances
from outskirts.operators.vector_isolation import find_top_vector_outliers
from outskirts.plans.outliers_sql import VECTOR_ISOLATION_RANKING
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    to_sorted_tuples,
    pairwise_vector_distances,
    make_vectors_df,
)


def reference_ranking(vectors, m, n):
    scores = np.sort(pairwise_vector_distances(vectors, vectors))[:, m]
    return [
        (rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(np.argsort(-scores, kind="stable")[:n], 1)
    ]


@pytest.mark.parametrize("offset", [0, 1e4, 1e9])
@pytest.mark.parametrize(("k", "reach"), [(4, np.inf), (9, 0.1), (9, 0), (500, np.inf)])
def test_knn_distances_are_exact_with_duplicates_and_near_ties(offset, k, reach):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 3, (300, 5)) * 0.1 + offset
    vectors = np.vstack(
        [
            np.zeros((20, 5)),
            np.nextafter(lattice, lattice + rng.integers(-1, 2, lattice.shape)),
        ]
    )
    expected = np.sort(
        np.hstack(
            [pairwise_vector_distances(vectors, vectors), np.full((320, k), np.inf)]
        )
    )[:, :k]
    assert np.array_equal(
        knn_distances(vectors, vectors, k, reach),
        np.where(expected < reach, expected, np.inf),
    )


def test_cutoff_prunes_most_block_visits_on_unclustered_data(spark, visits):
    vectors = np.random.default_rng(1).normal(size=(1200, 16))
    assert to_sorted_tuples(
        find_top_vector_outliers(make_vectors_df(spark, vectors), 4, 10)
    ) == reference_ranking(vectors, 4, 10)
    assert 0 < sum(visits) < 1200


@pytest.mark.usefixtures("visits")
def test_ties_among_duplicate_vectors_are_broken_by_id(spark):
    vectors = np.vstack(
        [np.full((150, 3), 9e8), np.random.default_rng(2).integers(0, 4, (40, 3))]
    )
    expected = reference_ranking(vectors, 3, 45)
    assert to_sorted_tuples(
        find_top_vector_outliers(make_vectors_df(spark, vectors), 3, 45)
    ) == expected and expected[-1] == (45, 4, 0)


@pytest.mark.usefixtures("visits")
def test_ranking_is_exact_when_neighbor_count_exceeds_block_size(spark):
    vectors = np.random.default_rng(3).standard_cauchy((160, 3))
    assert to_sorted_tuples(
        find_top_vector_outliers(make_vectors_df(spark, vectors), 70, 3)
    ) == reference_ranking(vectors, 70, 3)


def test_vectors_of_different_dimensions_are_ranked_together_but_are_not_neighbors(
    spark,
):
    vectors = [[0.0], [1.0], [3.0], [0.0, 0.0], [3.0, 4.0], [9.0, 9.0, 9.0]]
    expected = [(1, 3, 5), (2, 4, 5), (3, 2, 2), (4, 0, 1), (5, 1, 1)]
    assert (
        to_sorted_tuples(
            find_top_vector_outliers(make_vectors_df(spark, vectors), 1, 10)
        )
        == expected
    )


def test_cli_writes_ranking(spark, odd_dir, tmp_path):
    main(
        [
            "vector-isolation",
            f"{odd_dir}/embeddings.parquet",
            "5",
            "100",
            "--output",
            str(tmp_path),
        ]
    )
    stored = spark.read.parquet(f"{tmp_path}/ranking").toArrow()
    assert_same_rows(stored, run_duckdb_query(odd_dir, VECTOR_ISOLATION_RANKING))
