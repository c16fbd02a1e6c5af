"""Test operators with inputs or arguments that exceed the size of their summaries."""

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions.sql import create_literal_df, with_columns
from outskirts.jobs.daily_summaries import DailyCoresets
from outskirts.operators import grid_coreset
from outskirts.operators.comparison import sweep_methods
from outskirts.operators.robust_centers import (
    choose_robust_centers,
    build_weighted_summary,
)
from outskirts.operators.sampling import reservoir, select_reservoir_members
from outskirts.operators.sweeps import sweep_radii
from outskirts.sources.catalog import SCHEMAS
from outskirts.sources.scratch import materialize
from tests.support import (
    pairwise_distances,
    reference_farthest_first,
    to_sorted_tuples,
    work_done,
)


def materialize_points(spark, coords):
    table = pa.table(
        {"point_id": np.arange(len(coords)), "x": coords[:, 0], "y": coords[:, 1]}
    )
    return materialize(spark.createDataFrame(table))


@pytest.mark.parametrize("noise_reach", [1e3, 1e9])
def test_robust_centers_recover_planted_clusters_missed_by_farthest_first(
    spark, noise_reach
):
    rng = np.random.default_rng(0)
    n = 210_000
    num_noise = 2_100
    k = 10
    angle = rng.uniform(0, 2 * np.pi, n)
    radius = np.sqrt(rng.uniform(0, 1, n))
    coords = (
        rng.uniform(-100, 100, (k, 2))[np.arange(n) % k]
        + (radius * [np.cos(angle), np.sin(angle)]).T
    )
    coords[:num_noise] = rng.uniform(-noise_reach, noise_reach, (num_noise, 2))
    points_df = materialize_points(spark, coords)

    def covering_radius(centers):
        return np.sort(pairwise_distances(coords, centers).min(axis=1))[-num_noise - 1]

    summary = build_weighted_summary(points_df, k, 0.01).toArrow()
    assert sum(summary["weight"].to_pylist()) == n and summary.num_rows <= 256 * k
    centers = choose_robust_centers(points_df, k, 0.01)
    assert len(centers) == k and covering_radius(coords[centers.ids]) <= 1.3
    assert covering_radius(coords[reference_farthest_first(coords, k)[0]]) > 10


def test_large_k_meets_radius_bound_when_coreset_merges_locations(spark):
    coords = np.random.default_rng(0).normal(0, 50, (40_000, 2))
    points_df = materialize_points(spark, coords)
    assert grid_coreset.build_coreset(points_df, 100).count() <= 3_200
    centers = grid_coreset.choose_many_centers(points_df, 100)
    radius = pairwise_distances(coords, coords[centers.ids]).min(axis=1).max()
    assert (
        len(set(centers.ids)) == 100
        and radius <= 1.5 * reference_farthest_first(coords, 100)[1]
    )


def test_audit_of_1000_days_is_exact_without_quadratic_shuffle(spark, tmp_path):
    coords = np.random.default_rng(0).normal(0, 9, (6_000, 2)).round() * np.linspace(
        1, 2, 6_000
    )[:, None].round(1)
    points_df = with_columns(
        materialize_points(spark, coords),
        day="date_add(DATE '2020-01-01', int(point_id div 6))",
    )
    (coresets := DailyCoresets(spark, str(tmp_path), k=4)).store(points_df)
    with work_done(spark) as metrics:
        audit_rows = to_sorted_tuples(coresets.audit(points_df))
    coreset_ids, expected = [], []
    for start in range(0, 6_000, 6):
        coreset_ids += sorted(
            start + i for i in reference_farthest_first(coords[start : start + 6], 4)[0]
        )
        center_ids = [
            coreset_ids[i] for i in reference_farthest_first(coords[coreset_ids], 4)[0]
        ]
        expected.append(
            (
                6,
                center_ids,
                pairwise_distances(coords[: start + 6], coords[center_ids])
                .min(axis=1)
                .max(),
            )
        )
    assert [row[1:] for row in audit_rows] == expected and metrics[
        "shuffled"
    ] < 20 * len(coreset_ids)


def test_sweep_result_is_unchanged_when_centers_exceed_collect_limit(
    spark, monkeypatch
):
    points_df = materialize_points(
        spark, np.random.default_rng(0).normal(0, 9, (300, 2))
    )
    runs_df = create_literal_df(
        spark, SCHEMAS["point_runs"], [(1, None, 2, 120, 3), (2, None, 2, 2**31 - 1, 3)]
    )
    expected = to_sorted_tuples(sweep_radii(points_df, runs_df))
    monkeypatch.setattr("outskirts.operators.joins.COLLECT_ROWS", 100)
    monkeypatch.delattr("outskirts.operators.kcenter.Centers.from_rows")
    assert to_sorted_tuples(sweep_radii(points_df, runs_df)) == expected and [
        row[2] for row in expected
    ] == [120, 300]


@pytest.fixture
def arrivals(spark):
    return spark.range(60_000).selectExpr(
        "id AS seq", "1L AS port", "id % 7 AS item", "60000L AS n"
    )


def test_large_reservoir_selects_same_members_without_sorting(spark, arrivals):
    with work_done(spark) as metrics:
        members = to_sorted_tuples(
            select_reservoir_members(
                with_columns(arrivals, slots=40_000), ["port"], "slots"
            ),
            "seq",
        )
    assert (
        members == to_sorted_tuples(reservoir(arrivals, ["port"], 40_000), "seq")
        and metrics["shuffled"] < 6_000
    )


def test_sweep_with_tiny_phi_does_not_shuffle_input_rows(spark, arrivals, monkeypatch):
    monkeypatch.setattr("outskirts.operators.joins.COLLECT_ROWS", 50)
    runs_df = create_literal_df(
        spark, SCHEMAS["item_runs"], [(1, 1, None, 1e-9, 1e-10, 0.1)]
    )
    with work_done(spark) as metrics:
        actual = to_sorted_tuples(
            sweep_methods(arrivals.drop("n"), ["port"], runs_df),
            "method",
            "held",
            "reported",
            "correct",
        )
    assert (
        actual == [("exact", 7, 7, 7), ("reservoir", 60_000, 7, 7), ("sticky", 7, 7, 7)]
        and metrics["shuffled"] < 6_000
    )
