"""Verify by brute force the guarantees of point queries that have no single correct output."""

import math

import numpy as np
import pytest

from outskirts.plans import clustering, neighbors, outliers, streams
from outskirts.plans.common_sql import POINTS
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    run_duckdb_query,
    reference_farthest_first,
    to_sorted_tuples,
)

QUERIES = [
    neighbors.neighbor_count_estimates,
    clustering.kcenter_many_centers,
    clustering.kcenter_with_outliers,
    clustering.radius_cover,
    streams.stream_kcenter,
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request, run):
    path = request.getfixturevalue(request.param)
    run.ahead(QUERIES, path)
    return path


def read_points(data_dir):
    table = run_duckdb_query(
        data_dir, f"WITH {POINTS} SELECT * FROM p ORDER BY point_id"
    )
    return table["point_id"].to_numpy(), to_coordinates(table)


def to_coordinates(table):
    return np.column_stack([table["x"].to_numpy(), table["y"].to_numpy()])


def count_neighbors(coords, d):
    return np.concatenate(
        [
            (pairwise_distances(chunk, coords) < d).sum(axis=1) - 1
            for chunk in np.array_split(coords, 100)
        ]
    )


def assert_distinct_input_points(table, id_column, ids, coords):
    assert set(to_sorted_tuples(table, id_column, "x", "y")) <= set(zip(ids, *coords.T))
    assert len(set(to_sorted_tuples(table, "x", "y"))) == table.num_rows


def assert_exact_clusters(centers, ids, coords):
    centers = centers.sort_by("center_id")
    assert_distinct_input_points(centers, "center_id", ids, coords)
    distances = pairwise_distances(coords, to_coordinates(centers))
    nearest = distances.argmin(axis=1)
    expected = [
        (center_id, (nearest == index).sum(), distances[nearest == index, index].max())
        for index, center_id in enumerate(centers["center_id"].to_pylist())
    ]
    assert_same_rows(
        to_sorted_tuples(centers, "center_id", "points", "radius"), expected
    )


def area_under_curve(scores, labels):
    pair_signs = np.sign(scores[labels][:, None] - scores[~labels][None, :])
    return (pair_signs.mean() + 1) / 2


def test_neighbor_estimates_are_bounded_by_exact_counts(run, data_dir):
    ids, coords = read_points(data_dir)
    estimates = run(neighbors.neighbor_count_estimates, data_dir).sort_by("point_id")
    assert estimates["point_id"].to_pylist() == list(ids)
    assert (count_neighbors(coords, 18) <= estimates["est_neighbors"].to_numpy()).all()
    assert (estimates["est_neighbors"].to_numpy() <= count_neighbors(coords, 22)).all()


def test_outlier_share_is_exact_when_all_points_are_sampled(run, data_dir):
    ids, coords = read_points(data_dir)
    expected = [
        (d, len(ids), len(ids), (count_neighbors(coords, d) < 5).mean())
        for d in (1, 2, 4, 8)
    ]
    assert_same_rows(run(outliers.outlier_share_estimate, data_dir), expected)


def test_outlier_share_estimate_is_within_sampling_error(run, larger_dir):
    ids, coords = read_points(larger_dir)
    (d, num_points, sample_size, share), *other_rows = to_sorted_tuples(
        run(outliers.outlier_share_estimate, larger_dir)
    )
    true_share = (count_neighbors(coords, d) < 5).mean()
    assert (num_points, sample_size) == (len(ids), 10_000)
    assert abs(share - true_share) <= 4 * math.sqrt(
        true_share * (1 - true_share) / sample_size
    )
    assert all(row[3] <= share for row in other_rows)


def test_many_centers_radius_is_within_four_times_farthest_first(run, data_dir):
    ids, coords = read_points(data_dir)
    centers = run(clustering.kcenter_many_centers, data_dir)
    reference_centers, reference_radius = reference_farthest_first(coords, 1000)
    assert centers.num_rows == len(reference_centers)
    assert max(centers["radius"].to_pylist()) <= 4 * reference_radius
    assert_exact_clusters(centers, ids, coords)


def test_radius_cover_covers_all_points_with_separated_centers(run, data_dir):
    centers = run(clustering.radius_cover, data_dir)
    assert_exact_clusters(centers, *read_points(data_dir))
    assert max(centers["radius"].to_pylist()) < 5
    assert not count_neighbors(to_coordinates(centers), 5).any()


def test_streaming_kcenter_satisfies_radius_bound(run, data_dir):
    ids, coords = read_points(data_dir)
    centers = run(streams.stream_kcenter, data_dir)
    ((num_points, radius_bound),) = set(
        to_sorted_tuples(centers, "points", "radius_bound")
    )
    assert_distinct_input_points(centers, "center_id", ids, coords)
    assert (centers.num_rows, num_points) == (50, len(ids))
    assert (
        pairwise_distances(coords, to_coordinates(centers)).min(axis=1).max()
        <= radius_bound
        <= 4 * reference_farthest_first(coords, 50)[1]
    )


def test_kcenter_with_outliers_excludes_exactly_the_farthest_points(run, data_dir):
    ids, coords = read_points(data_dir)
    result = run(clustering.kcenter_with_outliers, data_dir)
    is_center = np.array(result["role"].to_pylist()) == "center"
    assert is_center.sum() == 50
    assert_distinct_input_points(result.filter(is_center), "point_id", ids, coords)

    nearest_distances = pairwise_distances(
        coords, to_coordinates(result.filter(is_center))
    ).min(axis=1)
    radius = np.sort(nearest_distances)[-1 - len(ids) // 100]
    assert set(result["radius"].to_pylist()) == {radius}
    assert sorted(result.filter(~is_center)["point_id"].to_pylist()) == list(
        ids[nearest_distances > radius]
    )
    assert radius <= reference_farthest_first(coords, 50)[1]


def test_classifier_holdout_auc_is_comparable_to_neighbor_count_baseline(
    run, larger_dir
):
    ids, coords = read_points(larger_dir)
    predictions = run(outliers.anomaly_classifier, larger_dir).sort_by("point_id")
    labels_sql = "SELECT point_id, arg_max(is_anomaly, review_id) FROM point_reviews WHERE is_anomaly NOTNULL GROUP BY 1"
    labels = dict(to_sorted_tuples(run_duckdb_query(larger_dir, labels_sql)))
    splits = [
        "unlabelled" if point_id not in labels else "train" if point_id % 5 else "test"
        for point_id in ids
    ]
    assert to_sorted_tuples(predictions, "point_id", "split") == list(zip(ids, splits))

    is_test = np.array(splits) == "test"
    test_labels = np.array([labels[point_id] for point_id in ids[is_test]])
    scores = predictions["score"].to_numpy()
    assert 0 <= scores.min() and scores.max() <= 1
    baseline_auc = area_under_curve(-count_neighbors(coords, 1)[is_test], test_labels)
    assert area_under_curve(scores[is_test], test_labels) >= baseline_auc - 0.03


@pytest.mark.parametrize("query", [*QUERIES, outliers.anomaly_classifier])
def test_empty_input_returns_no_rows(run, empty_dir, query):
    assert run(query, empty_dir).num_rows == 0
