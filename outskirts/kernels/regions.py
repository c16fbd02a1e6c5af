"""Spatial partitioning of the plane into compact regions, balanced on a sample of locations."""

import numpy as np


def _split_coordinates(
    split_on_x: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinate along the split axis, and the other coordinate as a tiebreaker."""
    return np.where(split_on_x, x, y), np.where(split_on_x, y, x)


class KdTreePartitioner:
    """Partitions the plane into the `count` leaves of a k-d tree of the given `depth`.

    Requires at least `count` distinct sample locations. Each region is split at the median of its longer
    axis, so an elongated region becomes shorter rather than thinner.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int):
        self.count, self._cuts = 1 << depth, []
        for num_nodes in (1 << level for level in range(depth)):
            bounds = np.arange(2 * num_nodes + 1) * len(x) // (2 * num_nodes)
            starts, midpoints, node = (
                bounds[:-1:2],
                bounds[1::2],
                np.repeat(np.arange(num_nodes), np.diff(bounds[::2])),
            )
            width, height = (
                np.maximum.reduceat(axis, starts) - np.minimum.reduceat(axis, starts)
                for axis in (x, y)
            )
            primary, secondary = _split_coordinates((width >= height)[node], x, y)
            order = np.lexsort((secondary, primary, node))
            self._cuts.append(
                (
                    width >= height,
                    primary[order[midpoints]],
                    secondary[order[midpoints]],
                )
            )
            x, y = x[order], y[order]

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the region index of each location, including locations outside the sample."""
        node = np.zeros(len(x), np.int64)
        for split_on_x, split_value, tiebreaker in self._cuts:
            primary, secondary = _split_coordinates(split_on_x[node], x, y)
            node = 2 * node + np.where(
                primary == split_value[node],
                secondary >= tiebreaker[node],
                primary > split_value[node],
            )
        return node
