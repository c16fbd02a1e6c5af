"""Sums over square neighborhoods of a sparse grid."""

from collections.abc import Sequence

import numpy as np


def neighborhood_sums(
    i: np.ndarray, j: np.ndarray, size: np.ndarray, reaches: Sequence[int]
) -> np.ndarray:
    """For each radius in `reaches` and each cell, sum the sizes of the cells within that Chebyshev distance.

    With cells sorted by column and row, each column of a neighborhood is one range query on a prefix sum.
    """
    height = np.ptp(j) + 2 * max(reaches) + 1
    order = np.argsort(i * height + j)
    sorted_keys = (i * height + j)[order]
    prefix_sums = np.concatenate([[0], np.cumsum(size[order])])
    sums = np.zeros((len(reaches), len(sorted_keys)), np.int64)
    for total, radius in zip(sums, reaches):
        column_centers = (
            sorted_keys + offset * height for offset in range(-radius, radius + 1)
        )
        total[order] = sum(
            prefix_sums[np.searchsorted(sorted_keys, center + radius, "right")]
            - prefix_sums[np.searchsorted(sorted_keys, center - radius)]
            for center in column_centers
        )
    return sums


def compress_coordinates(indices: np.ndarray, radius: int) -> np.ndarray:
    """Renumber column or row indices from 0, preserving gaps up to `radius` and capping longer ones at `radius + 1`."""
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    return np.cumsum(
        np.minimum(np.diff(unique_indices, prepend=unique_indices[0]), radius + 1)
    ).astype(np.int64)[inverse]
