"""Test local outlier factors against a brute-force reference and check their shuffle volume."""

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.operators.neighbors import compute_local_outlier_factors
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    make_points_df,
    work_done,
)


@pytest.mark.parametrize("chunk_neighbors", [300, 500_000])
def test_factors_are_exact_across_blocks_and_chunks(
    spark, monkeypatch, chunk_neighbors
):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 250)
    monkeypatch.setattr(
        "outskirts.operators.neighbors.CHUNK_NEIGHBORS", chunk_neighbors
    )
    rng = np.random.default_rng(0)
    coords = rng.permutation(
        np.unique(np.round(10 * rng.standard_cauchy((2_500, 2))) + 0.0, axis=0)
    )
    distances = pairwise_distances(coords, coords)
    knn_indices = np.argsort(distances, kind="stable")[:, 1:6]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    mean_reach_dist = np.maximum(knn_distances, knn_distances[knn_indices, -1]).mean(
        axis=1
    )
    expected = zip(
        range(len(coords)),
        knn_distances[:, -1],
        (mean_reach_dist[:, None] / mean_reach_dist[knn_indices]).mean(axis=1),
    )
    assert_same_rows(
        compute_local_outlier_factors(make_points_df(spark, coords), 5), expected
    )


def test_most_neighbor_edges_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 20_000)
    points_df = make_points_df(spark, np.random.default_rng(0).random((80_000, 2)))
    with work_done(spark) as metrics:
        assert compute_local_outlier_factors(points_df, 5).toArrow().num_rows == 80_000
    assert metrics["shuffled"] < 5 * 80_000


def test_scored_locations_are_read_twice_and_joined_once(spark, monkeypatch):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 100_000)
    points_df = spark.range(0, 210_000, 1, 4).selectExpr(
        "id AS point_id", "hash(id) + 0D AS x", "hash(id, 1) + 0D AS y"
    )
    with work_done(spark) as metrics:
        assert compute_local_outlier_factors(points_df, 5).toArrow().num_rows == 210_000
    # Building the index reads the points three times and shuffles them twice.
    assert metrics["read"] < 6.5 * 210_000 and metrics["shuffled"] < 3.5 * 210_000


@pytest.mark.parametrize("block_rows", [2, 2_000])
def test_duplicate_rows_and_null_id_at_existing_location_do_not_affect_factors(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", block_rows)
    collinear_rows = [
        (point_id, x, 0.0)
        for point_id, x in enumerate([0.0, 1.0, 3.0, 7.0, 15.0, 31.0])
    ]
    rows = [*collinear_rows, *collinear_rows, (None, 3.0, 0.0), (9, -0.0, 0.0)]
    points_df = create_literal_df(spark, "point_id long, x double, y double", rows)
    expected = [
        (0, 1.0, 1.0),
        (1, 1.0, 1.0),
        (2, 2.0, 2.0),
        (3, 4.0, 2.0),
        (4, 8.0, 2.0),
        (5, 16.0, 2.0),
    ]
    assert_same_rows(compute_local_outlier_factors(points_df, 1), expected)
    assert (
        compute_local_outlier_factors(points_df, 6).isEmpty()
        and compute_local_outlier_factors(points_df.limit(0), 1).isEmpty()
    )
