"""Test site swaps and their upper bound against exhaustive search, and check the site plan job's output."""

from itertools import combinations, product

import numpy as np
import pytest

from outskirts.cli import main
from outskirts.jobs.site_plan import run_site_plan
from outskirts.operators.site_selection import compute_coverage_regions
from outskirts.operators.site_swaps import swap_sites
from outskirts.sources.reports import read_report
from outskirts.sources.scratch import materialize
from tests.support import pairwise_distances, make_points_df, to_sorted_tuples
from tests.test_site_selection import make_sites_df


def materialize_coverage_regions(spark, points, sites, radius):
    return materialize(
        compute_coverage_regions(
            make_points_df(spark, points), make_sites_df(spark, sites), radius
        )
    )


def count_covered_points(coverage, selected_sites):
    return coverage[:, list(selected_sites)].any(axis=1).sum()


def reference_swaps(coverage, selected_sites):
    steps = [
        (0, None, None, selected_sites, count_covered_points(coverage, selected_sites))
    ]
    while True:
        candidates = [
            (
                len(steps),
                closed,
                opened,
                new_sites := sorted({*selected_sites, opened} - {closed}),
                count_covered_points(coverage, new_sites),
            )
            for opened, closed in product(range(coverage.shape[1]), selected_sites)
        ]
        best_swap = max(candidates, key=lambda step: step[-1])
        if best_swap[-1] <= steps[-1][-1]:
            return steps
        steps.append(best_swap)
        selected_sites = best_swap[3]


@pytest.mark.parametrize(("seed", "count"), [(0, 60), (1, 400)])
def test_each_step_applies_best_swap_and_upper_bound_holds(spark, seed, count):
    rng = np.random.default_rng(seed)
    grid_sites = rng.permutation(list(product(range(-8, 9, 4), repeat=2)))[:15]
    points = rng.integers(-12, 13, (count, 2)).astype(float)
    sites = np.array([(90.0, 90.0), *grid_sites])
    coverage = pairwise_distances(points, sites) < 5
    actual = to_sorted_tuples(
        swap_sites(
            materialize_coverage_regions(spark, points, sites, 5.0), [3, 0, 1, 2, 3]
        )
    )
    assert [step[:-1] for step in actual] == reference_swaps(
        coverage, [0, 1, 2, 3]
    ) and len(actual) > 2
    optimum = max(
        count_covered_points(coverage, selected_sites)
        for selected_sites in combinations(range(len(sites)), 4)
    )
    assert actual[-1][-2] <= optimum <= actual[-1][-1] < coverage.any(axis=1).sum()


def test_upper_bound_is_tight_for_disjoint_coverage_areas(spark):
    sites = [(10 * site_id, 0) for site_id in range(5)]
    points = [site for site_id, site in enumerate(sites) for _ in range(site_id + 1)]
    actual = to_sorted_tuples(
        swap_sites(materialize_coverage_regions(spark, points, sites, 1.0), [0, 4])
    )
    assert actual == [(0, None, None, [0, 4], 6, 9), (1, 0, 3, [3, 4], 9, 9)]


def test_cli_swaps_out_redundant_first_site(spark, tmp_path):
    points = (
        [(-3, 0)] * 2
        + [(-1, 0)] * 3
        + [(1, 0)] * 3
        + [(3, 0)] * 2
        + [(3.5, 0), (float("nan"), 0)]
    )
    make_points_df(spark, points).write.parquet(f"{tmp_path}/points")
    make_sites_df(spark, [(-2, 0), (0, 0), (2, 0), (2, 0)]).write.parquet(
        f"{tmp_path}/sites"
    )
    main(
        [
            "plan-sites",
            f"{tmp_path}/points",
            f"{tmp_path}/sites",
            "2",
            "1.5",
            "--output",
            f"{tmp_path}/plan",
        ]
    )
    reports = {
        name: read_report(spark, f"{tmp_path}/plan/{name}")
        for name in ("picks", "swaps", "points", "sites")
    }
    assert to_sorted_tuples(reports["picks"]) == [(1, 1, 6, 5), (2, 0, 2, 3)]
    assert to_sorted_tuples(reports["swaps"]) == [
        (0, None, None, [0, 1], 8, 10),
        (1, 1, 2, [0, 2], 10, 10),
    ]
    assignments = to_sorted_tuples(
        reports["points"], "site_id", "distance", "is_covered"
    )
    assert assignments == [(0, 1, True)] * 5 + [(2, 1, True)] * 5 + [(2, 1.5, False)]
    assert to_sorted_tuples(reports["sites"]) == [(0, 5, 0, 1), (2, 5, 1, 1.5)]


def test_opens_no_sites_when_all_points_are_out_of_range(spark, tmp_path):
    points_df = make_points_df(spark, [(3, 4), (9, 9)])
    sites_df = make_sites_df(spark, [(0, 0)])
    assert to_sorted_tuples(
        run_site_plan(points_df, sites_df, 3, 5.0, output=str(tmp_path))
    ) == [(None, 0, 2, None)]
