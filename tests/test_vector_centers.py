"""Tests for k-center clustering of vectors against a reference farthest-first traversal and the optimal radius."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from outskirts.cli import main
from outskirts.kernels.vectors import nearest_targets, farthest_first_vectors
from outskirts.operators import vector_centers
from outskirts.operators.vector_centers import (
    choose_vector_centers,
    describe_vector_clusters,
)
from outskirts.plans.clustering import vector_kcenter
from tests.support import to_sorted_tuples, pairwise_vector_distances, make_vectors_df


def reference_centers(vectors, k):
    center_indices = [0]
    while (
        len(center_indices) < k
        and (
            min_distances := pairwise_vector_distances(
                vectors, vectors[center_indices]
            ).min(axis=1)
        ).max()
        > 0
    ):
        center_indices.append(int(min_distances.argmax()))
    return center_indices


@pytest.mark.parametrize("offset", [0, 1e4, 1e9])
def test_center_selection_and_assignment_are_exact_with_near_ties(offset):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 3, (400, 5)) * 0.1 + offset
    vectors = np.vstack(
        [
            np.zeros(5),
            np.nextafter(lattice, lattice + rng.integers(-1, 2, lattice.shape)),
        ]
    )
    center_indices, _ = farthest_first_vectors(vectors, 30)
    distances, (nearest, min_distances) = pairwise_vector_distances(
        vectors, vectors[center_indices]
    ), nearest_targets(vectors, vectors[center_indices])
    assert center_indices == reference_centers(vectors, 30)
    assert np.array_equal(nearest, distances.argmin(axis=1)) and np.array_equal(
        min_distances, distances.min(axis=1)
    )


def test_query_matches_reference_when_input_fits_in_one_bucket(spark, sample_dir):
    rows = to_sorted_tuples(
        pq.read_table(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    center_indices = reference_centers(vectors, 50)
    distances = pairwise_vector_distances(vectors, vectors[center_indices])
    member_distances = [
        distances.min(axis=1)[distances.argmin(axis=1) == i]
        for i in range(len(center_indices))
    ]
    expected = [
        (i + 1, ids[center_idx], len(member_distances[i]), member_distances[i].max())
        for i, center_idx in enumerate(center_indices)
    ]
    assert (
        to_sorted_tuples(
            vector_kcenter(spark, sample_dir),
            "pick",
            "center_id",
            "size",
            "cluster_radius",
        )
        == expected
    )


def test_coreset_tree_finds_every_cluster_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_centers, "BUCKET_ELEMENTS", 800)
    rng = np.random.default_rng(1)
    labels = np.repeat(
        np.arange(12), [1000, 900, 600, 300, 100, 50, 30, 10, 5, 3, 1, 1]
    )
    vectors = (
        rng.normal(0, 100, (12, 8))[labels]
        + rng.uniform(-1, 1, (3000, 8)) * (labels > 0)[:, None]
    )
    centers = choose_vector_centers(make_vectors_df(spark, vectors), 12)
    assert sorted(labels[centers.ids]) == list(range(12))
    assert (
        choose_vector_centers(make_vectors_df(spark, vectors).repartition(5), 12)
        == centers
    )


def test_optimal_radius_lies_within_reported_bounds(spark):
    vectors = np.random.default_rng(2).normal(size=(25, 4))
    vectors_df = make_vectors_df(spark, vectors)
    distances = pairwise_vector_distances(vectors, vectors)
    centers = choose_vector_centers(vectors_df, 3)
    ((lower_bound, radius),) = set(
        to_sorted_tuples(
            describe_vector_clusters(centers.assign(vectors_df), centers),
            "least_radius",
            "radius",
        )
    )
    optimal_radius = min(
        distances[list(subset)].min(axis=0).max()
        for subset in combinations(range(25), 3)
    )
    assert lower_bound <= optimal_radius <= radius == 2 * lower_bound


def test_cli_drops_invalid_vectors_and_caps_centers_at_distinct_count(spark, tmp_path):
    vectors = [
        None,
        [],
        [1.0],
        [0.0, None],
        [np.nan, 0.0],
        [0.0, 0.0],
        [3.0, 4.0],
        [-0.0, 0.0],
        [1e30, 0.0],
    ]
    make_vectors_df(spark, vectors).write.parquet(f"{tmp_path}/in")
    main(
        [
            "vector-clusters",
            f"{tmp_path}/in",
            "5",
            "--column",
            "vector",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/assignments")) == [
        (5, 5, 0),
        (6, 6, 0),
        (7, 5, 0),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/centers")) == [
        (1, 5, np.inf, [0, 0]),
        (2, 6, 5, [3, 4]),
    ]


def test_empty_table_has_no_clusters_and_mixed_dimensions_are_rejected(
    spark, empty_dir
):
    assert vector_kcenter(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="one length"):
        choose_vector_centers(make_vectors_df(spark, [[0.0], [0.0, 1.0]]), 2)
