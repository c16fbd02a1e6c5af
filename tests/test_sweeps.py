"""Tests for the distance parameter sweep: correctness against a brute-force reference, and shuffle volume."""

import math

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.operators.sweeps import sweep_distances
from tests.support import (
    pairwise_distances,
    make_points_df,
    to_sorted_tuples,
    work_done,
)


def make_runs_df(spark, param_grid):
    return create_literal_df(
        spark,
        "run_id long, d double, m int",
        [(run_id, *params) for run_id, params in enumerate(param_grid)],
    )


def reference_totals(coords, d, m):
    cells = np.floor(coords / (d / (2 * math.sqrt(2))))
    cell_distances = np.maximum(*(abs(index[:, None] - index) for index in cells.T))
    n3, n7, exact_counts = (
        mask.sum(axis=1)
        for mask in (
            cell_distances <= 1,
            cell_distances <= 3,
            pairwise_distances(coords, coords) < d,
        )
    )
    return (
        len(np.unique(cells, axis=0)),
        (exact_counts <= m).sum(),
        (n7 <= m).sum(),
        ((n7 > m) & (n3 <= m)).sum(),
    )


@pytest.mark.parametrize(("scale", "offset"), [(1.0, 0.0), (4e-6, -9.9e8)])
def test_totals_are_exact_within_blocks_and_across_block_boundaries(
    spark, monkeypatch, scale, offset
):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 250)
    coords = (4 * np.random.default_rng(0).standard_cauchy((2_000, 2))).round(
        1
    ) * scale + offset
    coords[:100] = coords[100]
    param_grid = [
        (d * scale, m) for d in (0.25, 0.5, 1.0, 4.0, 1e6) for m in (1, 4)
    ] + [(scale, 2**31 - 1), (1e-6, 2)]
    expected = [
        (run_id, True, *reference_totals(coords, *params))
        for run_id, params in enumerate(param_grid)
    ]
    assert (
        to_sorted_tuples(
            sweep_distances(
                make_points_df(spark, coords), make_runs_df(spark, param_grid)
            )
        )
        == expected
    )


def test_points_are_not_shuffled_once_per_distance(spark, monkeypatch):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 20_000)
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", 0)
    points_df = make_points_df(
        spark, np.random.default_rng(0).uniform(0, 280, (80_000, 2))
    )
    with work_done(spark) as metrics:
        assert (
            len(
                sweep_distances(
                    points_df,
                    make_runs_df(spark, [(d, 3) for d in (0.25, 0.5, 1.0, 2.0)]),
                ).collect()
            )
            == 4
        )
    assert metrics["shuffled"] < 3 * 80_000
