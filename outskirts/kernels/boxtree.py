"""A vectorized k-d tree that processes a whole batch of probes (query points) at once.

Distances to boxes use the same formula as distances to points. Floating-point operations are
monotonic, so the bounds hold exactly and the results match a brute-force search.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from outskirts.kernels import cones

_LEAF_SIZE = 16
# Traverse this many (probe, node) pairs at a time to bound memory and keep the working set in cache.
_MAX_FRONTIER_SIZE = 4096


class _TreeLevel:
    """The nodes at one depth, as arrays indexed by `(slot, parent)`. Empty slots are NaN and never match.

    The child in a slot is node `first[parent] + slot`, and node n bounds the entries from
    `starts[n]` up to `starts[n + 1]`.
    """

    def __init__(
        self, parent_starts: np.ndarray, starts: np.ndarray, edges: list[np.ndarray]
    ):
        self.starts = starts
        self.first = np.searchsorted(starts, parent_starts)
        node = self.first[:-1] + np.arange(np.diff(self.first).max())[:, None]
        node[node >= self.first[1:]] = -1
        self.left, self.bottom, self.right, self.top = (
            np.append(reducer.reduceat(edge, starts[:-1]), np.nan)[node]
            for reducer, edge in zip(
                (np.minimum, np.minimum, np.maximum, np.maximum), edges
            )
        )
        self.diagonal = np.sqrt(
            (self.right - self.left) ** 2 + (self.top - self.bottom) ** 2
        )
        self.only_points = not (self.diagonal > 0).any()

    def squared_gap(
        self, parent: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        squares = []
        for low, high, coord in (
            (self.left, self.right, x),
            (self.bottom, self.top, y),
        ):
            closest = low.take(parent, 1)
            if not self.only_points:
                np.minimum(
                    np.maximum(closest, coord, out=closest),
                    high.take(parent, 1),
                    out=closest,
                )
            closest -= coord
            squares.append(np.square(closest, out=closest))
        return np.add(*squares, out=squares[0])

    def farthest(self, box_idx: tuple, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        dx = np.maximum(x - self.left[box_idx], self.right[box_idx] - x)
        dy = np.maximum(y - self.bottom[box_idx], self.top[box_idx] - y)
        return np.sqrt(dx * dx + dy * dy)


class BoxTree:
    """A balanced tree over at least one entry: points, or boxes if `right` and `top` are given.

    Entries are indexed in tree order; `order` maps these indices back to the input rows.
    """

    def __init__(self, left: np.ndarray, bottom: np.ndarray, right=None, top=None):
        size = len(left)
        x_rank, y_rank = (np.argsort(np.argsort(edge)) for edge in (left, bottom))
        self.order = np.arange(size)
        self._of_points = right is None
        splits = [np.array([0, size])]
        while size > _LEAF_SIZE * (num_nodes := len(splits[-1]) - 1):
            width, height = (
                np.maximum.reduceat(edge, splits[-1][:-1])
                - np.minimum.reduceat(edge, splits[-1][:-1])
                for edge in (left[self.order], bottom[self.order])
            )
            node = np.repeat(np.arange(num_nodes), np.diff(splits[-1]))
            split_axis_rank = np.where(
                (width >= height)[node], x_rank[self.order], y_rank[self.order]
            )
            self.order = self.order[np.argsort(node * size + split_axis_rank)]
            splits.append(np.arange(2 * num_nodes + 1) * size // (2 * num_nodes))
        edges = (
            (left, bottom, left, bottom)
            if right is None
            else (left, bottom, right, top)
        )
        edges = [edge[self.order] for edge in edges]
        self._x, self._y = edges[:2]
        level_starts = [splits[0], *splits[:0:-2][::-1], np.arange(size + 1)]
        self._levels = [
            _TreeLevel(parent_starts, starts, edges)
            for parent_starts, starts in pairwise(level_starts)
        ]

    def _walk(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray, should_stop
    ) -> Iterator[tuple]:
        """Traverse nodes within `radius`, yielding `(level, probe, node, squared distance, stopped)` where a descent ends."""
        stack = [(0, np.arange(len(x)), np.zeros(len(x), int))]
        while stack:
            depth, probe, parent = stack.pop()
            if len(probe) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, probe[_MAX_FRONTIER_SIZE:], parent[_MAX_FRONTIER_SIZE:])
                )
                probe = probe[:_MAX_FRONTIER_SIZE]
                parent = parent[:_MAX_FRONTIER_SIZE]
            level = self._levels[depth]
            sq_dist = level.squared_gap(parent, x[probe], y[probe])
            in_range_idx = np.flatnonzero(np.sqrt(sq_dist) <= radius[probe])
            slot = in_range_idx // max(len(probe), 1)
            pair_idx = in_range_idx - slot * len(probe)
            probe, parent = probe[pair_idx], parent[pair_idx]
            node = level.first[parent] + slot
            stopped = should_stop(level, slot, parent, probe)
            if level is self._levels[-1]:
                yield level, probe, node, sq_dist.take(in_range_idx), stopped
            else:
                if stopped.any():
                    yield level, probe[stopped], node[stopped], sq_dist.take(
                        in_range_idx[stopped]
                    ), stopped[stopped]
                    probe, node = probe[~stopped], node[~stopped]
                stack.append((depth + 1, probe, node))

    def cover(self, x: np.ndarray, y: np.ndarray, d: float) -> Iterator[tuple]:
        """Yield `(probe, start, stop, is_contained)` for the ranges of entries strictly closer than `d` to a probe.

        In a contained range all points are that close to the probe and to each other, so a dense cluster
        is reported in bulk instead of pair by pair. Other ranges are single boxes partly within `d`.
        """

        def is_fully_contained(
            level: _TreeLevel, slot: np.ndarray, parent: np.ndarray, probe: np.ndarray
        ) -> np.ndarray:
            if level.only_points:
                return np.ones(len(probe), bool)
            is_contained = level.diagonal[slot, parent] < d
            small_idx = np.flatnonzero(is_contained)
            is_contained[small_idx] = (
                level.farthest(
                    (slot[small_idx], parent[small_idx]),
                    x[probe[small_idx]],
                    y[probe[small_idx]],
                )
                < d
            )
            return is_contained

        for level, probe, node, _, is_contained in self._walk(
            x, y, np.full(len(x), np.nextafter(d, 0)), is_fully_contained
        ):
            yield probe, level.starts[node], level.starts[node + 1], is_contained

    def touching(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield `(probe, entry, squared distance)` for the entries at most `radius` away."""
        for _, probe, entry, sq_dist, _ in self._walk(
            x, y, radius, lambda _, slot, *__: np.zeros(len(slot), bool)
        ):
            yield probe, entry, sq_dist

    def hits(self, x: np.ndarray, y: np.ndarray, d: float) -> np.ndarray:
        """Count the probes strictly closer than `d` to each point in the tree."""
        count_deltas = np.zeros(len(self.order) + 1, np.int64)
        for _, start, stop, _ in self.cover(x, y, d):
            np.add.at(count_deltas, start, 1)
            np.add.at(count_deltas, stop, -1)
        return np.cumsum(count_deltas[:-1])

    def nearest(
        self, x: np.ndarray, y: np.ndarray, k: int, radius=np.inf, squared: bool = False
    ) -> tuple:
        """Return sorted `(probe, row, distance)` arrays for each probe's `k` nearest input rows within `radius`.

        Ties go to the earlier row. With `squared`, squared distances are compared and returned.
        """
        matches = self.touching(x, y, np.minimum(radius, self.reach_of(x, y, k)))
        candidates = (
            (probe, self.order[entry], sq_dist if squared else np.sqrt(sq_dist))
            for probe, entry, sq_dist in matches
        )
        return streaming_k_nearest(candidates, k, len(x))

    def facing(
        self,
        x: np.ndarray,
        y: np.ndarray,
        cone: np.ndarray,
        min_sq_dist: np.ndarray,
        radius: np.ndarray,
    ) -> Iterator:
        """Yield `(probe, row, squared distance)` for the input rows that may hold the nearest point in a probe's cone.

        Excludes the probe's own location and squared distances below `min_sq_dist`. `radius` is tightened
        in place by every visited box that lies fully inside the cone. If all points in a box are at the
        same distance after rounding, only its first row is yielded.
        """
        candidates = []
        first_rows = {
            level: np.minimum.reduceat(self.order, level.starts[:-1])
            for level in self._levels
        }

        def collect_or_prune(
            level: _TreeLevel, slot: np.ndarray, parent: np.ndarray, probe: np.ndarray
        ) -> np.ndarray:
            dx = (
                level.left[slot, parent] - x[probe],
                level.right[slot, parent] - x[probe],
            )
            dy = (
                level.bottom[slot, parent] - y[probe],
                level.top[slot, parent] - y[probe],
            )
            closest_sq = np.clip(0, *dx) ** 2 + np.clip(0, *dy) ** 2
            farthest_sq = (
                np.maximum(-dx[0], dx[1]) ** 2 + np.maximum(-dy[0], dy[1]) ** 2
            )
            overlaps, is_contained = cones.overlap(cone[probe], dx, dy)
            overlaps &= np.any([*dx, *dy], axis=0) & (farthest_sq >= min_sq_dist[probe])
            is_contained &= overlaps & (closest_sq >= min_sq_dist[probe])
            np.minimum.at(
                radius, probe[is_contained], np.sqrt(farthest_sq[is_contained])
            )
            is_tied = (
                is_contained
                & (closest_sq == farthest_sq)
                & (closest_sq > 0)
                & self._of_points
            )
            is_candidate = overlaps if level is self._levels[-1] else is_tied
            idx = np.flatnonzero(is_candidate & (np.sqrt(closest_sq) <= radius[probe]))
            candidates.append(
                (
                    probe[idx],
                    first_rows[level][level.first[parent[idx]] + slot[idx]],
                    closest_sq[idx],
                )
            )
            return is_candidate | ~overlaps

        for _ in self._walk(x, y, radius, collect_or_prune):
            yield from candidates
            candidates.clear()

    def around(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield `(probe * NUM_CONES + cone, row, squared distance)` for non-coincident points within `radius`."""
        for probe, entry, sq_dist in self.touching(x, y, radius):
            dx = self._x[entry] - x[probe]
            dy = self._y[entry] - y[probe]
            cone, pair_idx = np.nonzero(
                cones.cone_membership(dx, dy) & ((dx != 0) | (dy != 0))
            )
            yield probe[pair_idx] * cones.NUM_CONES + cone, self.order[
                entry[pair_idx]
            ], sq_dist[pair_idx]

    def locate(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return an entry near each probe by greedily descending to the closest child."""
        return self._descend(x, y, self._levels)

    @staticmethod
    def _descend(x: np.ndarray, y: np.ndarray, levels: list[_TreeLevel]) -> np.ndarray:
        node = np.zeros(len(x), int)
        for level in levels:
            node = level.first[node] + np.fmin(
                level.squared_gap(node, x, y), np.inf
            ).argmin(0)
        return node

    def reach_of(self, x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on the k-th nearest neighbor distance, using the entries around a nearby leaf."""
        size = len(self.order)
        leaf_starts = self._levels[-1].first
        if size < k:
            return np.full(len(x), np.inf)
        node = self._descend(x, y, self._levels[:-1])
        window_size = min(size, 2 * k + _LEAF_SIZE)
        start = np.clip(
            (leaf_starts[node] + leaf_starts[node + 1] - window_size) // 2,
            0,
            size - window_size,
        )
        dx, dy = (
            np.lib.stride_tricks.sliding_window_view(entry_coords, window_size)[start]
            - probe_coords[:, None]
            for entry_coords, probe_coords in ((self._x, x), (self._y, y))
        )
        return np.sqrt(np.sort(dx * dx + dy * dy)[:, k - 1])


def streaming_k_nearest(candidates: Iterable[tuple], k: int, num_probes: int) -> tuple:
    """Return the `k` nearest rows per probe from a stream of `(probe, row, distance)` arrays, using bounded memory."""
    buffer = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    num_buffered = 0
    for batch in candidates:
        buffer.append(batch)
        if (num_buffered := num_buffered + len(batch[0])) > 4 * k * num_probes:
            buffer = [_k_nearest_per_probe(buffer, k)]
            num_buffered = 0
    return _k_nearest_per_probe(buffer, k)


def _k_nearest_per_probe(candidates: list[tuple], k: int) -> tuple:
    """Return the top `k` per probe from `(probe, row, distance)` arrays, ordered by distance and then row."""
    probe, row, distance = map(np.concatenate, zip(*candidates))
    # Sorting on one integer key at a time is several times faster than `np.lexsort`.
    sort_key = probe * len(probe) + np.unique(distance, return_inverse=True)[1]
    sorted_idx = np.argsort(
        np.unique(sort_key, return_inverse=True)[1] * (row.max(initial=0) + 1) + row
    )
    top_k_idx = sorted_idx[first_k_sorted_mask(probe[sorted_idx], k)]
    return probe[top_k_idx], row[top_k_idx], distance[top_k_idx]


def first_k_sorted_mask(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask that selects the first `k` occurrences of each value in a sorted array."""
    return np.concatenate(
        [np.ones(min(k, len(groups)), bool), groups[k:] != groups[:-k]]
    )
