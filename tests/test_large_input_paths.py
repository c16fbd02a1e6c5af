"""Force the code paths for very large or skewed input by lowering size limits, and check them against brute force."""

from importlib import import_module

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df, with_columns
from outskirts.operators import grid_coreset
from outskirts.operators.components import contract_edges, merge_partial_components
from outskirts.operators.cover import compute_radius_cover
from outskirts.operators.joins import lookup, salted_join
from outskirts.operators.peeling import peel_outliers
from outskirts.operators.ranking import (
    find_kth_largest_values,
    lookup_rows_by_position,
    top_per_group,
    with_position,
)
from outskirts.operators.traversal import farthest_first_traversal
from outskirts.plans import (
    clustering,
    grid,
    items,
    maintenance,
    neighbors,
    outliers,
    streams,
)
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    run_duckdb_query,
    reference_farthest_first,
    make_points_df,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("small_limits")


@pytest.mark.parametrize(
    "query",
    [
        outliers.outlier_sweep,
        outliers.vector_outliers,
        outliers.vector_isolation_ranking,
        grid.hierarchical_heavy_cells,
        neighbors.distance_pairs,
        neighbors.neighbor_counts,
        neighbors.incoming_point_outliers,
        neighbors.neighbor_distances,
        neighbors.density_clusters,
        neighbors.emerging_clusters,
        neighbors.linkage_clusters,
        clustering.site_coverage,
        clustering.site_selection,
        clustering.site_plan,
        clustering.radius_outliers_per_set,
        maintenance.daily_coreset_merge,
        maintenance.outlier_status_changes,
        streams.stream_item_load,
        streams.stream_daily_outliers,
        streams.stream_arrival_outliers,
        items.stream_prefix,
        items.frequent_item_settling,
        items.frequent_item_spells,
        items.frequent_item_changes,
    ],
)
def test_limits_do_not_change_the_result(spark, odd_dir, query):
    sql = getattr(import_module(f"{query.__module__}_sql"), query.__name__.upper())
    assert_same_rows(query(spark, odd_dir).toArrow(), run_duckdb_query(odd_dir, sql))


@pytest.mark.parametrize("size", [600, 4000])
def test_traversal_matches_reference_for_skewed_groups(spark, size):
    coords = np.random.default_rng(size).integers(0, 40, (size, 2)).astype(float)
    group_ids = np.where(
        np.arange(size) % 3, np.arange(size) % 3, 3 + np.arange(size) % 23
    )
    points_df = with_columns(
        make_points_df(spark, coords),
        g="if(point_id % 3 > 0, point_id % 3, 3 + point_id % 23)",
    )
    actual_df = farthest_first_traversal(points_df, 8, ["g"]).selectExpr(
        "g", "picks.point_id", "element_at(picks, -1).radius"
    )
    expected = []
    for group_id in np.unique(group_ids):
        center_idx, radius = reference_farthest_first(coords[group_ids == group_id], 8)
        expected.append(
            (group_id, list(np.flatnonzero(group_ids == group_id)[center_idx]), radius)
        )
    assert to_sorted_tuples(actual_df) == expected


def test_traversal_stops_early_for_large_group_with_few_distinct_locations(spark):
    centers = (
        farthest_first_traversal(
            make_points_df(spark, [(0, 0), (3, 4), (-0.0, 0)] * 200), 5
        )
        .first()
        .picks
    )
    assert [(center.point_id, center.radius) for center in centers] == [(0, 5), (1, 0)]


def test_long_paths_across_partitions_form_one_component_each(spark):
    edges_df = spark.range(300).selectExpr("id AS a", "id + 2 AS b").repartition(4)
    labels = dict(to_sorted_tuples(merge_partial_components(contract_edges(edges_df))))
    assert sorted(labels) == list(range(302)) and labels[0] != labels[1]
    assert all(label == labels[node % 2] for node, label in labels.items())


def test_peeling_removes_chain_across_tiles_and_passes(spark):
    chain = [(0.9 * step, 0) for step in range(-7, 20)]
    removed = to_sorted_tuples(
        peel_outliers(make_points_df(spark, chain), d=1.0, m=2),
        "point_id",
        "removed_in",
    )
    assert removed == [
        (point_id, 1 + min(point_id, 26 - point_id)) for point_id in range(27)
    ]


def test_radius_cover_is_valid_with_few_candidates_per_pass(spark):
    coords = np.random.default_rng(0).normal(0, 1.5, (1500, 2))
    centers = np.array(
        to_sorted_tuples(
            compute_radius_cover(make_points_df(spark, coords), 1.0), "x", "y"
        )
    )
    assert pairwise_distances(coords, centers).min(axis=1).max() < 1
    assert (pairwise_distances(centers, centers) < 1).sum() == len(centers)


def test_incremental_grid_coreset_matches_full_build(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(0).standard_cauchy((3000, 2))
    )
    full_coreset = to_sorted_tuples(grid_coreset.build_coreset(points_df, 3))
    partial_coreset_df = grid_coreset.build_coreset(points_df.filter("x < 1"), 3)
    assert (
        to_sorted_tuples(
            grid_coreset.build_coreset(
                points_df.filter("x >= 1"), 3, partial_coreset_df
            )
        )
        == full_coreset
    )
    assert len(full_coreset) <= 96 and sum(row[-1] for row in full_coreset) == 3000


@pytest.mark.parametrize("join", [salted_join, lookup])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, join, how):
    skewed_df = spark.range(400).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id % 20 AS key", "id AS value")
    assert to_sorted_tuples(
        join(skewed_df, lookup_df, ["key"], how, spread="id")
    ) == to_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_positions_are_correct_for_keys_of_any_magnitude(spark):
    keys = sorted(
        {
            sign * (2**bits + offset)
            for sign in (1, -1)
            for bits in range(0, 63, 3)
            for offset in range(3)
        }
    )
    df = create_literal_df(
        spark, "g int, key long", [(g, key) for g in (1, 2) for key in keys[g:]]
    )
    expected = [
        (g, key, position) for g in (1, 2) for position, key in enumerate(keys[g:])
    ]
    assert to_sorted_tuples(with_position(df, ["g"], "key")) == expected
    positions_df = create_literal_df(
        spark,
        "g int, position long",
        [(1, 0), (1, 60), (1, 61), (2, 9), (2, 999), (3, 0)],
    )
    actual = to_sorted_tuples(
        lookup_rows_by_position(df, ["g"], "key", positions_df), "g", "position", "key"
    )
    assert actual == [
        (g, position, keys[g + position])
        for g, position in [(1, 0), (1, 60), (1, 61), (2, 9)]
    ]


@pytest.mark.parametrize("k", [3, 70])
def test_top_per_group(spark, k):
    top_df = top_per_group(
        spark.range(0, 1000, 1, 5).selectExpr("id % 2 AS g", "id"), ["g"], "id DESC", k
    )
    assert to_sorted_tuples(top_df, "g", "place", "id") == [
        (g, n + 1, 998 + g - 2 * n) for g in (0, 1) for n in range(k)
    ]


def test_order_statistics_are_exact(spark):
    values = (
        [0.0] * 50
        + [1 + step * 2.0**-52 for step in range(200)]
        + [1.5] * 50
        + [1e-300, 3e9]
    )
    ranks = [1, 2, 51, 52, 53, 200, 252, 253, 302]
    actual = find_kth_largest_values(
        create_literal_df(spark, "v double", zip(values)), "v", ranks
    )
    assert actual == [sorted(values, reverse=True)[rank - 1] for rank in ranks]
