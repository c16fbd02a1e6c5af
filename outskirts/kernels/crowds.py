"""Downsampling of dense clusters that preserves neighbor counts up to a threshold."""

import math
from itertools import product

import numpy as np

from outskirts.kernels.boxtree import first_k_sorted_mask

# Limit how often cells are halved, so that the geometric margins below stay far above distance rounding error.
_MAX_SUBDIVISIONS = 36
_MAX_EXACT_INTEGER = 2.0**52


def first_k_per_value_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first `k` occurrences of each value."""
    order = np.argsort(values, kind="stable")
    mask = np.empty(len(values), bool)
    mask[order] = first_k_sorted_mask(values[order], k)
    return mask


def grid_cell_keys(x: np.ndarray, y: np.ndarray, cell_size: float) -> np.ndarray:
    """Encode each point's grid cell as a complex number that sorts and compares like the (column, row) pair."""
    return np.floor(x / cell_size) + 1j * np.floor(y / cell_size)


def neighbor_coreset_mask(x: np.ndarray, y: np.ndarray, d: float, k: int) -> np.ndarray:
    """Return a mask of points that preserves, for any location, the count of points closer than `d`, capped at `k`.

    The first `k` points in each cell of side at most `d / 8` are always kept and represent the cell for
    nearby queries. Any other point is dropped if, in this or a finer grid, each of the four cells two steps
    away diagonally contains at least `k` points, since all points of one such cell are closer to a distant
    query. This reduces a dense cluster to its boundary.
    """
    cell_size = 2.0 ** math.floor(math.log2(d / 8))
    keep_mask = first_k_per_value_mask(x + 1j * y, k)
    is_representative = first_k_per_value_mask(grid_cell_keys(x, y, cell_size), k)
    dense_rows = np.flatnonzero(keep_mask)
    for _ in range(_MAX_SUBDIVISIONS):
        if not (keep_mask & ~is_representative)[dense_rows].any():
            break
        cells, cell_ids, counts = np.unique(
            grid_cell_keys(x[dense_rows], y[dense_rows], cell_size),
            return_inverse=True,
            return_counts=True,
        )
        dense_cells = cells[(counts >= k) & (np.abs(cells) < _MAX_EXACT_INTEGER)]
        is_interior = np.all(
            [
                np.isin(cells + complex(*offset), dense_cells)
                for offset in product((-2, 2), repeat=2)
            ],
            axis=0,
        )
        keep_mask[dense_rows[is_interior[cell_ids]]] = False
        dense_rows = dense_rows[counts[cell_ids] > k]
        cell_size = cell_size / 2
    return keep_mask | is_representative
