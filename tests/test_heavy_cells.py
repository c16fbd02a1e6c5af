"""Check hierarchical heavy cells against a recursive reference implementation over the raw points."""

import numpy as np
import pytest

from outskirts.functions.geometry import CELLS_PER_DISTANCE
from outskirts.operators import heavy_cells
from outskirts.operators.heavy_cells import hierarchical_heavy_cells
from tests.support import make_points_df, to_sorted_tuples, work_done


def reference_heavy_cells(coords, d, phi, top_level):
    heavy_rows = []

    def count_residual(cells, level):
        """Record the heavy cells at or below this level and return the number of points outside all of them."""
        if level < 0:
            return len(cells)
        total_residual = 0
        for cell in np.unique(cells >> level, axis=0):
            members = cells[(cells >> level == cell).all(axis=1)]
            if (residual := count_residual(members, level - 1)) >= phi * len(coords):
                heavy_rows.append((level, *cell, len(members), residual))
            else:
                total_residual += residual
        return total_residual

    count_residual(np.floor(coords / (d / CELLS_PER_DISTANCE)).astype(int), top_level)
    return sorted(heavy_rows)


@pytest.mark.parametrize(
    ("phi", "top_level", "cells_per_scan"),
    [(0.01, 32, 1 << 21), (0.07, 9, 100), (1e-9, 4, 1 << 21), (0.02, 0, 1)],
)
def test_nested_multiscale_clusters_match_reference(
    spark, monkeypatch, phi, top_level, cells_per_scan
):
    monkeypatch.setattr(heavy_cells, "CELLS_PER_SCAN", cells_per_scan)
    rng = np.random.default_rng(0)
    nested_clusters = rng.normal(size=(400, 2)) * 10.0 ** rng.integers(
        -1, 8, (400, 1)
    ) + [3, -40]
    coords = np.vstack(
        [nested_clusters, np.full((158, 2), 7.5), np.full((42, 2), -70.0)]
    )
    actual = to_sorted_tuples(
        hierarchical_heavy_cells(make_points_df(spark, coords), 1.0, phi, top_level)
    )
    assert actual == reference_heavy_cells(coords, 1.0, phi, top_level)
    assert 0 < sum(row[-1] for row in actual) <= 600


def test_no_heavy_cells_when_all_quadrants_are_below_threshold(spark):
    assert hierarchical_heavy_cells(
        make_points_df(spark, [(1, 1), (-1, 1)]), 1.0, 0.6, 63
    ).isEmpty()


def test_sparse_points_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(heavy_cells, "CELLS_PER_SCAN", 1 << 12)
    coord_exprs = [
        "if(id % 3 = 0, 5D, id % 1000) AS x",
        "if(id % 3 = 0, 5D, id div 1000) AS y",
    ]
    with work_done(spark) as metrics:
        actual = to_sorted_tuples(
            hierarchical_heavy_cells(
                spark.range(1_000_000).selectExpr(*coord_exprs), 1.0, 0.1, 12
            )
        )
    assert actual[0] == (0, 14, 14, 333_335, 333_335) and metrics["shuffled"] < 20_000
