"""Test the spanning tree against all-pairs Kruskal's algorithm on layouts with many ties and rounding errors."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.kernels import cones
from outskirts.kernels.blocks import BlockIndex, BlockDirectory
from outskirts.kernels.boxtree import BoxTree
from outskirts.operators import spanning_forest
from outskirts.operators.point_index import PointIndex
from outskirts.operators.spanning_forest import minimum_spanning_forest
from outskirts.operators.spanning_tree import (
    _search_local_block,
    find_candidate_edges,
    single_linkage_clusters,
    spanning_tree,
)
from outskirts.plans import neighbors
from outskirts.plans.common_sql import POINTS
from tests.support import run_duckdb_query, make_points_df, to_sorted_tuples, work_done


def kruskal(edges):
    """Return the minimum spanning forest as `(id_a, id_b, weight)` tuples, given edges sorted by weight."""
    parent, forest = {}, []

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for weight, a, b in edges:
        if find_root(a) != find_root(b):
            parent[find_root(a)] = find_root(b)
            forest.append((a, b, weight))
    return sorted(forest)


def reference_spanning_tree(points):
    """Compute the minimum spanning tree of sorted `(point_id, x, y)` rows from all pairs of distinct locations."""
    id_by_location = {}
    for point_id, x, y in points:
        id_by_location.setdefault((x, y), point_id)
    ids, (x, y) = (
        np.array(list(id_by_location.values()), int),
        np.array(list(id_by_location)).reshape(-1, 2).T,
    )
    a, b = np.triu_indices(len(ids), 1)
    squared_distances = (x[a] - x[b]) * (x[a] - x[b]) + (y[a] - y[b]) * (y[a] - y[b])
    order = np.argsort(squared_distances, kind="stable")
    edges = zip(
        squared_distances[order].tolist(),
        ids[a[order]].tolist(),
        ids[b[order]].tolist(),
    )
    return [(a, b, math.sqrt(weight)) for a, b, weight in kruskal(edges)]


def generate_point_layouts():
    rng = np.random.default_rng(0)
    positions = np.arange(60.0)
    angles = np.linspace(0, 2 * np.pi, 140, endpoint=False)
    lines = [
        np.column_stack([positions * dx, positions * dy])
        for dx, dy in [(1, 0), (0, 1), (1, 1), (1, -1), (-2, 1)]
    ]
    near_duplicates = (
        rng.integers(1, 5, (150, 2)) * 0.1 + rng.integers(0, 3, (150, 2)) * 2.0**-54
    )
    return {
        "lattice": rng.integers(-9, 9, (300, 2)),
        "rows": np.concatenate(lines),
        "ring and hub": np.vstack(
            [np.column_stack([np.cos(angles), np.sin(angles)]), [0, 0]]
        ),
        "all scales": rng.standard_cauchy((300, 2))
        * 10.0 ** rng.integers(-30, 6, (300, 1)),
        "ties from afar": rng.random((240, 2)) * [1e-9, 1e-6]
        + np.repeat([[0, 0], [9e8, 0], [0, 7]], 80, 0),
        "twins a last bit apart": np.vstack(
            [near_duplicates, near_duplicates + [0, 300]]
        ),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_spanning_tree_and_linkage_profile_match_reference(run, request, tables):
    data_dir = request.getfixturevalue(tables)
    run.ahead([neighbors.point_spanning_tree, neighbors.linkage_profile], data_dir)
    expected = reference_spanning_tree(
        to_sorted_tuples(
            run_duckdb_query(data_dir, f"WITH {POINTS} SELECT point_id, x, y FROM p")
        )
    )
    assert to_sorted_tuples(run(neighbors.point_spanning_tree, data_dir)) == expected
    cuts_by_threshold = {
        2.0**level: [length for *_, length in expected if length >= 2.0**level]
        for level in range(-3, 9)
    }
    expected_profile = [
        (d, len(cut_lengths) + 1, min(cut_lengths, default=None))
        for d, cut_lengths in cuts_by_threshold.items()
        if expected
    ]
    assert (
        to_sorted_tuples(run(neighbors.linkage_profile, data_dir)) == expected_profile
    )


@pytest.mark.parametrize("layout", generate_point_layouts())
def test_edges_are_exact_across_many_blocks(spark, monkeypatch, layout):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 20)
    coords = (
        np.random.default_rng(1)
        .permutation(generate_point_layouts()[layout])
        .astype(float)
    )
    expected = reference_spanning_tree(
        (point_id, x, y) for point_id, (x, y) in enumerate(coords.tolist())
    )
    assert to_sorted_tuples(spanning_tree(make_points_df(spark, coords))) == expected


@pytest.mark.parametrize(
    ("places", "links"),
    [([(1, 1)] * 3, []), ([(0, 0), (3, 4), (-0.0, 0)], [(0, 1, 5)])],
)
def test_handles_one_or_two_distinct_locations(spark, places, links):
    assert to_sorted_tuples(spanning_tree(make_points_df(spark, places))) == links


def test_every_offset_lies_in_a_cone_that_overlaps_its_bounding_box():
    dx, dy = np.random.default_rng(0).integers(-20, 20, (2, 2000)) / 7
    in_cone = cones.cone_membership(dx, dy)
    assert in_cone.any(axis=0).all()
    for cone in range(cones.NUM_CONES):
        intersects, is_contained = cones.overlap(
            np.full(len(dx), cone), (dx - 0.1, dx), (dy, dy + 0.3)
        )
        assert (
            (intersects >= in_cone[cone]).all()
            and (in_cone[cone] >= is_contained).all()
            and is_contained.any()
        )


def test_cone_search_prunes_distant_tied_points():
    tree = BoxTree(np.full(50_000, 9e8), np.random.default_rng(0).random(50_000))
    origin, (cone,) = np.zeros(1), np.flatnonzero(
        cones.cone_membership(np.ones(1), np.zeros(1))
    )
    visited_rows = np.concatenate(
        [
            rows
            for _, rows, _ in tree.facing(
                origin, origin, np.array([cone]), origin, origin + np.inf
            )
        ]
    )
    assert visited_rows.min() == 0 and len(visited_rows) <= 4


def test_dense_cluster_and_long_diagonal_yield_about_one_candidate_edge_per_location(
    spark,
):
    dense_df = spark.range(40_000).selectExpr(
        "id AS point_id", "id % 200 / 1e4D AS x", "id div 200 / 1e4D AS y"
    )
    diagonal_df = spark.range(40_000, 80_000).selectExpr(
        "id AS point_id", "double(id) AS x", "double(id) AS y"
    )
    assert (
        80_000
        <= find_candidate_edges(PointIndex(dense_df.union(diagonal_df))).count()
        < 1.5 * 80_000
    )


@pytest.mark.parametrize("broadcast_bytes", [48 << 20, -1])
def test_spanning_forest_matches_kruskal_in_logarithmic_rounds(
    spark, monkeypatch, broadcast_bytes
):
    rounds = []
    original_lightest = spanning_forest._lightest
    monkeypatch.setattr(
        spanning_forest,
        "_lightest",
        lambda edges: rounds.append(1) or original_lightest(edges),
    )
    monkeypatch.setattr(spanning_forest, "TASK_EDGES", 3)
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    # The path's weights limit each round to pairwise merges. A separate graph adds ties, self-loops and duplicate edges.
    path_edges = [
        (float((node & -node).bit_length()), node - 1, node) for node in range(1, 64)
    ]
    random_edges = list(
        map(
            tuple,
            np.random.default_rng(0).integers(100, [103, 190, 190], (400, 3)).tolist(),
        )
    )
    edges_df = create_literal_df(
        spark,
        "weight double, id_a long, id_b long",
        path_edges + random_edges + random_edges[:50],
    )
    assert to_sorted_tuples(minimum_spanning_forest(edges_df)) == kruskal(
        sorted(path_edges + random_edges)
    )
    assert len(rounds) == math.log2(64 / 4)


@pytest.mark.parametrize(("entries", "strips"), [(60_000, 1), (2_000, 1_000)])
def test_block_search_memory_is_bounded_regardless_of_neighboring_block_count(
    entries, strips
):
    x, y = np.random.default_rng(0).random((2, entries))
    block = BlockIndex(
        pa.record_batch(
            dict(
                point_id=np.arange(entries),
                x=x,
                y=y * (strips == 1),
                weight=[1] * entries,
            )
        )
    )
    local_box = dict(
        block=0, min_x=0.0, min_y=0.0, max_x=1.0, max_y=1.0, weight=entries
    )
    strip_boxes = [
        local_box | dict(block=n, min_x=-1e6, min_y=n + 1.0, max_x=1e6, max_y=n + 1.0)
        for n in range(1, strips + 1)
    ]
    directory = BlockDirectory(pa.Table.from_pylist([local_box, *strip_boxes]))
    tracemalloc.start()
    try:
        result = _search_local_block(0, block, directory, trusted_from=0.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(result["linked"].to_pylist()) == entries - 1
    assert peak_bytes < 30e6


def test_single_linkage_clustering_has_bounded_shuffle_volume(spark, monkeypatch):
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", 100_000)
    # Runs of 100 locations separated by gaps. Points after the first 40,000 duplicate the location of point 150.
    position_expr = "if(id < 40000, id, 150)"
    points_df = spark.range(42_000).selectExpr(
        "id AS point_id",
        f"double({position_expr} + {position_expr} div 100) AS x",
        "0D AS y",
    )
    tree_df = spark.range(1, 40_000).selectExpr(
        "id - 1 AS id_a", "id AS id_b", "if(id % 100 = 0, 2D, 1D) AS distance"
    )
    with work_done(spark) as metrics:
        actual = to_sorted_tuples(single_linkage_clusters(points_df, tree_df, 2.0))
    assert actual == [
        (point_id, point_id // 100 * 100 if point_id < 40_000 else 100)
        for point_id in range(42_000)
    ]
    assert metrics["shuffled"] < 4.5 * 42_000


def test_only_block_boundary_edges_need_global_merging(spark, monkeypatch):
    rounds = []
    original_lightest = spanning_forest._lightest
    monkeypatch.setattr(
        spanning_forest,
        "_lightest",
        lambda edges: rounds.append(1) or original_lightest(edges),
    )
    points_df = make_points_df(
        spark, np.random.default_rng(0).normal(0, 1, (60_000, 2))
    )
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 60_000)
    single_block_tree = to_sorted_tuples(spanning_tree(points_df))
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 7_500)
    monkeypatch.setattr(spanning_forest, "TASK_EDGES", 10_000)
    assert (
        to_sorted_tuples(spanning_tree(points_df)) == single_block_tree
        and len(single_block_tree) == 59_999
    )
    assert not rounds
