"""Check the NumPy kernels against brute-force references on inputs with many ties."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.kernels.batches import chunks, rebatch_by_group
from outskirts.kernels.boxtree import BoxTree
from outskirts.kernels.cells import neighborhood_sums
from outskirts.kernels.centers import (
    FINEST_LEVEL,
    NearestCenterIndex,
    k_center_with_outliers,
    farthest_first,
    grid_downsample,
)
from outskirts.kernels.components import label_components
from tests.support import pairwise_distances, reference_farthest_first

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


@st.composite
def place_sets(draw):
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    std_devs = [draw(st.sampled_from([0, 0.3, 3, 30])) for _ in "xy"]
    coords = rng.normal(0, std_devs, (draw(st.integers(1, 700)), 2)).round(
        draw(st.sampled_from([0, 1, 9]))
    )
    return coords + draw(st.sampled_from([0, 0, 9e8]))


@deterministic_settings
@given(place_sets(), place_sets(), st.sampled_from([0.05, 0.5, 1.0, 5.0, 1e10]))
def test_tree_range_counts_match_brute_force(coords, probes, d):
    tree = BoxTree(*coords.T)
    assert list(tree.hits(*probes.T, d)) == list(
        (pairwise_distances(coords, probes) < d).sum(axis=1)[tree.order]
    )


@deterministic_settings
@given(place_sets(), place_sets(), st.integers(1, 40))
def test_tree_returns_nearest_neighbors_in_distance_order(coords, probes, k):
    distances = pairwise_distances(probes, coords)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :k]
    probe_idx, neighbor_idx, knn_distances = BoxTree(*coords.T).nearest(*probes.T, k)
    assert np.array_equal(neighbor_idx, expected.ravel())
    assert np.array_equal(knn_distances, distances[probe_idx, neighbor_idx])


def test_tree_covers_dense_cluster_with_linear_number_of_ranges():
    coords = np.random.default_rng(0).random((20_000, 2)) / 10
    num_ranges = sum(
        len(probe_idx) for probe_idx, *_ in BoxTree(*coords.T).cover(*coords.T, 1.0)
    )
    assert num_ranges <= 4 * len(coords)


@deterministic_settings
@given(place_sets(), place_sets())
def test_nearest_center_breaks_ties_by_lowest_index(centers, coords):
    sq_distances = ((coords[:, None] - centers[None]) ** 2).sum(axis=2)
    center_idx, min_sq_distances = NearestCenterIndex(*centers.T)(*coords.T)
    assert np.array_equal(center_idx, sq_distances.argmin(axis=1)) and np.array_equal(
        min_sq_distances, sq_distances.min(axis=1)
    )


@deterministic_settings
@given(place_sets(), st.integers(1, 30))
def test_farthest_first_matches_reference(coords, k):
    center_idx, radii = farthest_first(*coords.T, np.full(len(coords), np.inf), k)
    assert (list(center_idx), radii[-1]) == reference_farthest_first(coords, k)


@deterministic_settings
@given(place_sets(), st.integers(4, 100))
def test_grid_downsample_uses_finest_level_within_cell_limit(coords, max_cells):
    level, representative_idx, cell_idx = grid_downsample(
        *coords.T, FINEST_LEVEL, max_cells
    )
    assert (
        len(representative_idx) <= max_cells
        and (abs(coords - coords[representative_idx][cell_idx]) <= 2.0**level).all()
    )
    assert (
        level == FINEST_LEVEL
        or len(np.unique(np.floor(coords / 2.0 ** (level - 1)), axis=0)) > max_cells
    )


def test_k_center_ignores_low_weight_outliers():
    x = np.array([0, 1, 2, 100, 101, 102, 5000, -7000], float)
    weights = np.array([10, 10, 10, 10, 10, 10, 1, 1], float)
    assert sorted(k_center_with_outliers(x, np.zeros(8), weights, k=2, spare=2)) == [
        1,
        4,
    ]


@deterministic_settings
@given(place_sets())
def test_neighborhood_sums_match_brute_force(coords):
    cells = coords.astype(int)
    cell_sizes = np.arange(len(cells)) % 7
    chebyshev_distances = abs(cells[:, None] - cells[None]).max(axis=2)
    assert np.array_equal(
        neighborhood_sums(*cells.T, cell_sizes, (1, 3)),
        [(chebyshev_distances <= radius) @ cell_sizes for radius in (1, 3)],
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 59), st.integers(0, 59)), max_size=80))
def test_components_are_labeled_by_smallest_node_id(edges):
    expected = list(range(60))
    for a, b in edges:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if label == high else label for label in expected]
    assert (
        list(label_components(*np.array(edges, int).reshape(-1, 2).T, 60)) == expected
    )


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_chunks_preserve_all_rows(lengths, chunk_size):
    batches = list(
        chunks(
            (pa.record_batch({"n": np.arange(length)}) for length in lengths),
            chunk_size,
        )
    )
    assert [n for batch in batches for n in batch["n"].to_pylist()] == [
        n for size in lengths for n in range(size)
    ]
    assert all(batch.num_rows == chunk_size for batch in batches[:-1]) and all(
        batch.num_rows for batch in batches
    )


def test_rebatch_by_group_never_splits_a_group():
    keys = [None] * 7_000 + [key for key in "abcdefgh" for _ in range(9_001)]
    batches = rebatch_by_group(pa.table({"key": keys}).to_batches(10_000), ["key"])
    groups = [
        batch.filter(group_ids == group_id)["key"].to_pylist()
        for batch, group_ids in batches
        for group_id in np.unique(group_ids)
    ]
    assert [(set(group), len(group)) for group in groups] == [
        ({key}, keys.count(key)) for key in [None, *"abcdefgh"]
    ]
