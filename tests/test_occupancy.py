"""Check nested grid occupancy against independent per-level counts, and bound its shuffle size."""

import math

import numpy as np
import pytest

from outskirts.operators.grid import compute_occupancy
from tests.support import make_points_df, to_sorted_tuples, work_done


def reference_occupancy(coords, levels):
    for level in levels:
        _, cell_sizes = np.unique(
            np.floor(coords / (2.0**level / (2 * math.sqrt(2)))),
            axis=0,
            return_counts=True,
        )
        yield level, len(cell_sizes), (cell_sizes == 1).sum(), cell_sizes[
            cell_sizes <= 5
        ].sum(), cell_sizes.max()


@pytest.mark.parametrize("levels", [range(-3, 9), range(2, 3), range(-8, 70, 13)])
def test_occupancy_matches_reference_at_every_level(spark, levels):
    coords = np.random.default_rng(0).standard_cauchy((3_000, 2)).round(1)
    assert to_sorted_tuples(
        compute_occupancy(make_points_df(spark, coords), levels, 5)
    ) == list(reference_occupancy(coords, levels))


def test_cells_are_not_shuffled_once_per_level(spark):
    coords = np.random.default_rng(0).uniform(-100, 100, (40_000, 2))
    levels = range(-3, 9)
    with work_done(spark) as metrics:
        assert to_sorted_tuples(
            compute_occupancy(make_points_df(spark, coords), levels, 5)
        ) == list(reference_occupancy(coords, levels))
    assert metrics["shuffled"] < 2.5 * 40_000
