"""Exact distance queries on equal-length vectors, accelerated by matrix multiplication.

A matrix product approximates every squared distance within a known rounding error bound. The few
pairs that remain ambiguous are recomputed element-wise.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from outskirts.kernels.batches import build_list_array, records

# Maximum number of pairs, or elements of their difference vectors, held in memory at once.
_MAX_CHUNK_ELEMENTS = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def rowwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between corresponding rows of `a` and `b`, summing the squares sequentially."""
    return np.sqrt(np.cumsum(np.square(a - b), axis=1)[:, -1])


def _relative_error_bound(vectors: np.ndarray) -> float:
    """Return a conservative bound on the rounding error of a squared distance, relative to the two squared norms."""
    return (vectors.shape[1] + 8) * 2.0**-49


def approx_squared_distances(
    probes: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield `(rows, sq_dist, error)` per chunk of probes: squared distances to all targets and their error bound."""
    targets, origin = targets - targets[0], targets[0]
    target_sq_norms = np.square(targets).sum(axis=1)
    chunk_size = max(_MAX_CHUNK_ELEMENTS // len(targets), 1)
    for start in range(0, len(probes), chunk_size):
        chunk = probes[start : start + chunk_size] - origin
        probe_sq_norms = np.square(chunk).sum(axis=1, keepdims=True)
        sq_dist = (-2 * chunk) @ targets.T
        sq_dist += target_sq_norms
        sq_dist += probe_sq_norms
        error = (probe_sq_norms + target_sq_norms.max()) * _relative_error_bound(
            targets
        ) + np.finfo(float).tiny
        yield slice(start, start + len(chunk)), sq_dist, error


def count_neighbors(probes: np.ndarray, targets: np.ndarray, d: float) -> np.ndarray:
    """Count the targets strictly closer than `d` to each probe, as measured by `rowwise_distances`."""
    counts = np.zeros(len(probes), np.int64)
    for rows, sq_dist, error in approx_squared_distances(probes, targets):
        is_definite = sq_dist < d * d - error
        is_candidate = sq_dist <= d * d + error
        counts[rows] = np.count_nonzero(is_definite, axis=1)
        probe_idx, target_idx = np.nonzero(is_candidate ^ is_definite)
        for pairs in np.array_split(
            np.arange(len(probe_idx)),
            len(probe_idx) * targets.shape[1] // _MAX_CHUNK_ELEMENTS + 1,
        ):
            is_neighbor = (
                rowwise_distances(
                    probes[rows][probe_idx[pairs]], targets[target_idx[pairs]]
                )
                < d
            )
            np.add.at(counts[rows], probe_idx[pairs][is_neighbor], 1)
    return counts


def _exact_pair_distances(
    probes: np.ndarray, targets: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `(probe_idx, target_idx, distances)` for the pairs in `pair_mask`, sorted by probe, distance, target."""
    probe_idx, target_idx = np.nonzero(pair_mask)
    chunks = np.array_split(
        np.arange(len(probe_idx)),
        len(probe_idx) * targets.shape[1] // _MAX_CHUNK_ELEMENTS + 1,
    )
    distances = np.concatenate(
        [
            rowwise_distances(probes[probe_idx[pairs]], targets[target_idx[pairs]])
            for pairs in chunks
        ]
    )
    order = np.lexsort((distances, probe_idx))
    return probe_idx[order], target_idx[order], distances[order]


def knn_distances(
    probes: np.ndarray,
    targets: np.ndarray,
    k: int,
    max_dist: np.ndarray | float = np.inf,
):
    """Return each probe's `k` smallest exact distances strictly below `max_dist`, sorted and padded with infinity."""
    unique_targets, counts = np.unique(targets, axis=0, return_counts=True)
    targets = np.repeat(unique_targets, counts.clip(max=k), axis=0)
    max_dist = np.broadcast_to(max_dist, len(probes))[:, None]
    nearest = np.full((len(probes), k), np.inf)
    kth = min(k, len(targets)) - 1
    for rows, sq_dist, error in approx_squared_distances(probes, targets):
        threshold = np.minimum(
            np.partition(sq_dist, kth)[:, kth, None] + error, np.square(max_dist[rows])
        )
        probe_idx, _, distances = _exact_pair_distances(
            probes[rows], targets, sq_dist <= threshold + error
        )
        rank = np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx)
        nearest[rows][probe_idx[rank < k], rank[rank < k]] = distances[rank < k]
    return np.where(nearest < max_dist, nearest, np.inf)


def nearest_targets(
    probes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each probe's nearest target and the exact distance to it. Ties go to the earlier target."""
    nearest = np.zeros(len(probes), np.int64)
    min_dist = np.zeros(len(probes))
    for rows, sq_dist, error in approx_squared_distances(probes, targets):
        probe_idx, target_idx, distances = _exact_pair_distances(
            probes[rows], targets, sq_dist <= sq_dist.min(axis=1)[:, None] + 2 * error
        )
        first_pair = np.searchsorted(probe_idx, np.arange(len(sq_dist)))
        nearest[rows], min_dist[rows] = target_idx[first_pair], distances[first_pair]
    return nearest, min_dist


def farthest_first_vectors(
    vectors: np.ndarray, k: int
) -> tuple[list[int], list[float]]:
    """Select up to `k` centers by farthest-first traversal, starting from the first row.

    Returns their rows and each one's distance to the nearest previous center. Ties go to the earlier row.
    A dot-product lower bound prunes most rows whose distance a new center cannot reduce.
    """
    centered = vectors - vectors[0]
    sq_norms = np.square(centered).sum(axis=1)
    min_dist = np.full(len(vectors), np.inf)
    centers, center_dists = [], []
    while len(centers) < k and min_dist[farthest := int(min_dist.argmax())] > 0:
        centers.append(farthest)
        center_dists.append(float(min_dist[farthest]))
        lower_bound = (sq_norms + sq_norms[farthest]) * (
            1 - _relative_error_bound(vectors)
        ) - 2 * (centered @ centered[farthest])
        rows = np.flatnonzero(lower_bound <= np.square(min_dist) + np.finfo(float).tiny)
        min_dist[rows] = np.minimum(
            min_dist[rows], rowwise_distances(vectors[rows], vectors[farthest])
        )
    return centers, center_dists


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot, up to rounding error, and the distance to that pivot."""
    nearest = np.concatenate(
        [
            sq_dist.argmin(axis=1)
            for _, sq_dist, _ in approx_squared_distances(vectors, pivots)
        ]
    )
    return nearest, rowwise_distances(vectors, pivots[nearest])


class PivotCells(NamedTuple):
    """The Voronoi cell of each pivot: the covering radius of its vectors, and the first and last block they occupy."""

    pivots: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def in_reach(
        self,
        vectors: np.ndarray,
        home_blocks: np.ndarray,
        search_radii: np.ndarray,
        block_offsets: range,
    ) -> Iterator[tuple]:
        """Yield `(rows, candidates)` per chunk of vectors: the cells that may contain a neighbor of each vector.

        Only cells with a block whose distance from the vector's home block is in `block_offsets` are included.
        A vector's neighbors lie within its search radius, d. By the triangle inequality, a cell is pruned if
        its bounding ball is more than d away, or if its pivot is more than 2d farther than the nearest pivot.
        Each candidate is `(cell, low, high)`, where `low` and `high` bound a neighbor's distance to the pivot.
        """
        for rows, sq_dist, error in approx_squared_distances(vectors, self.pivots):
            d = search_radii[rows, None]
            # A neighbor's pivot assignment also has rounding error, which grows with its distance from this vector.
            padded_radius = d + 6 * np.sqrt(
                error + _relative_error_bound(vectors) * d * d
            )
            pivot_dists = np.sqrt(sq_dist.clip(0))
            is_candidate = (
                pivot_dists
                <= np.minimum(self.radii, pivot_dists.min(axis=1, keepdims=True) + d)
                + padded_radius
            )
            blocks_after = self.last - home_blocks[rows, None]
            blocks_before = home_blocks[rows, None] - self.first
            in_block_range = (
                np.maximum(blocks_after, blocks_before) >= block_offsets.start
            ) & (-np.minimum(blocks_after, blocks_before) < block_offsets.stop)
            row, cell = indices = np.nonzero(is_candidate & in_block_range)
            candidates = records(
                cell=cell,
                low=pivot_dists[indices] - padded_radius[row, 0],
                high=pivot_dists[indices] + padded_radius[row, 0],
            )
            yield rows, build_list_array(
                np.bincount(row, minlength=len(pivot_dists)), candidates
            )
