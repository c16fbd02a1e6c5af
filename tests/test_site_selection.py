"""Test greedy site selection against a brute-force reference over all points and sites."""

import numpy as np
import pytest

from outskirts.operators import site_selection
from outskirts.operators.site_selection import compute_coverage_regions, select_sites
from outskirts.sources.scratch import materialize
from tests.support import (
    pairwise_distances,
    make_points_df,
    to_sorted_tuples,
    work_done,
)


def make_sites_df(spark, coords):
    return make_points_df(spark, coords).withColumnRenamed("point_id", "site_id")


def reference_greedy_selection(points, sites, k, radius):
    coverage = pairwise_distances(points, sites) < radius
    selections = []
    while len(selections) < k and coverage.any():
        best_site = coverage.sum(axis=0).argmax()
        marginal_gain = coverage[:, best_site].sum()
        coverage = coverage[~coverage[:, best_site]]
        selections.append(
            (len(selections) + 1, best_site, marginal_gain, len(coverage))
        )
    return selections


@pytest.mark.parametrize(("shortlist", "k"), [(64, 12), (64, 500), (6, 30)])
def test_selection_matches_reference_with_ties_coincident_sites_and_boundary_points(
    spark, monkeypatch, shortlist, k
):
    monkeypatch.setattr(site_selection, "SHORTLIST", shortlist)
    rng = np.random.default_rng(k)
    points = rng.integers(-30, 30, (900, 2)).astype(float)
    sites = rng.integers(-6, 6, (200, 2)) * 4.0
    selections = to_sorted_tuples(
        select_sites(make_points_df(spark, points), make_sites_df(spark, sites), k, 5.0)
    )
    assert selections == reference_greedy_selection(points, sites, k, 5.0)
    assert (
        sum(row[2] for row in selections) + selections[-1][3] == 900
        and selections[-1][3] > 0
        and len(selections) < 200
    )


def test_coverage_regions_exclude_boundary_and_keep_first_coincident_site(spark):
    points = [(3, 4), (0, 0), (0, 0), (-3, 0), (90, 0)]
    sites = [(0, 0), (-0.0, 0), (-6, 0)]
    regions_df = compute_coverage_regions(
        make_points_df(spark, points), make_sites_df(spark, sites), 5.0
    )
    assert to_sorted_tuples(regions_df) == [([], 2), ([0], 2), ([0, 2], 1)]


@pytest.mark.parametrize(
    ("points", "sites"), [([], [(0, 0)]), ([(0, 0)], []), ([(3, 4)], [(0, 0)])]
)
def test_selects_no_sites_when_no_point_can_be_covered(spark, points, sites):
    assert select_sites(
        make_points_df(spark, points), make_sites_df(spark, sites), 3, 5.0
    ).isEmpty()


def test_points_are_read_once_and_not_shuffled(spark):
    coord_exprs = [
        "if(id % 3 = 0, 5D, id % 700) AS x",
        "if(id % 3 = 0, 5D, id div 700) AS y",
    ]
    points_df = materialize(
        spark.range(490_000).selectExpr("id AS point_id", *coord_exprs)
    )
    sites_df = make_sites_df(spark, np.random.default_rng(0).uniform(0, 700, (300, 2)))
    with work_done(spark) as metrics:
        assert select_sites(points_df, sites_df, 40, 30.0).count() == 40
    assert 490_000 <= metrics["read"] < 1.05 * 490_000 and metrics["shuffled"] < 10_000
