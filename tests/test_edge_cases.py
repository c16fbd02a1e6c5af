"""Operator edge cases and boundary conditions, each tested on a few points."""

import pytest

from outskirts.operators.grid import classify_cells, cell_counts
from outskirts.operators.kcenter import choose_centers
from outskirts.operators.neighbors import (
    compute_local_outlier_factors,
    find_nearest_inliers,
    count_neighbors,
    compute_knn_distances,
)
from outskirts.operators.outliers import find_exact_outliers
from outskirts.operators.sites import extend_sites
from tests.support import make_points_df, to_sorted_tuples


@pytest.mark.parametrize(("other", "d"), [((3, 4), 5.0), ((0.03, 0.04), 0.05)])
def test_point_at_exactly_distance_d_is_not_a_neighbor(spark, other, d):
    points_df = make_points_df(spark, [(0, 0), other])
    assert to_sorted_tuples(count_neighbors(points_df, d)) == [(0, 0), (1, 0)]
    assert to_sorted_tuples(
        find_exact_outliers(points_df, d, 1), "point_id", "neighbors"
    ) == [(0, 0), (1, 0)]


def test_coincident_points_are_neighbors(spark):
    points_df = make_points_df(spark, [(1, 1)] * 3 + [(9, 9)] * 2)
    assert to_sorted_tuples(
        find_exact_outliers(points_df, 1.0, 2), "point_id", "neighbors"
    ) == [(3, 1), (4, 1)]


def test_negative_coordinates_map_to_negative_cells(spark):
    points_df = make_points_df(spark, [(-0.1, -0.1), (0.1, 0.1), (-0.0, 0.0)])
    assert to_sorted_tuples(cell_counts(points_df, 1.0)) == [(-1, -1, 1), (0, 0, 2)]


def test_rejects_distance_too_small_for_coordinates(spark):
    with pytest.raises(Exception, match="the distance is too small"):
        classify_cells(make_points_df(spark, [(1e9, 0)]), 1e-12, 1).collect()


@pytest.mark.parametrize(
    ("d", "m"), [(0.0, 1), (float("inf"), 1), (1.0, 0), (1.0, 2.5)]
)
def test_operators_validate_arguments(spark, d, m):
    with pytest.raises(ValueError, match="must be"):
        find_exact_outliers(make_points_df(spark, [(0, 0)]), d, m)


def test_farthest_point_ties_are_broken_by_smallest_id(spark):
    points_df = make_points_df(spark, [(0, 0), (1, 0), (-1, 0)])
    centers = choose_centers(points_df, k=2, buckets=1)
    assert (list(centers.ids), centers.radius(points_df)) == ([0, 1], 1)


def test_extend_sites_starts_from_smallest_id_when_no_sites_exist(spark):
    points_df = make_points_df(spark, [(0, 0), (3, 4)])
    sites_df = points_df.filter("false").withColumnRenamed("point_id", "site_id")
    assert to_sorted_tuples(extend_sites(points_df, sites_df, 5)) == [
        (1, 0, 0, 0, 5),
        (2, 1, 3, 4, 0),
    ]


def test_too_few_points_return_nulls_or_no_rows(spark):
    points_df = make_points_df(spark, [(0, 0), (0, 0), (3, 4)])
    assert to_sorted_tuples(compute_knn_distances(points_df, 3)) == [
        (0, 0, None),
        (1, 0, None),
        (2, 5, None),
    ]
    assert to_sorted_tuples(find_nearest_inliers(points_df, 1.0, 3)) == [
        (point_id, None, None) for point_id in range(3)
    ]
    assert compute_local_outlier_factors(points_df, 2).isEmpty()
