"""Center selection and nearest-center assignment within one block of points."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from outskirts.kernels.boxtree import BoxTree

# Up to this many centers, a brute-force scan is faster than a tree search.
_BRUTE_FORCE_MAX_CENTERS = 256

# Grid cells have side 2 ** level. The finest level separates all distinct locations, and the coarsest
# covers every valid coordinate with four cells.
FINEST_LEVEL, COARSEST_LEVEL = -900, 31

_MIN_RADIUS = 1e-12
_POINTS_PER_BOX = 128


def squared_distances_to_center(
    x: np.ndarray, y: np.ndarray, center_x: float, center_y: float
) -> np.ndarray:
    """Return the squared distances to one center, rounded exactly like the SQL expression."""
    dx, dy = x - center_x, y - center_y
    dx *= dx
    dy *= dy
    dx += dy
    return dx


def farthest_first(
    x: np.ndarray, y: np.ndarray, min_sq_dist: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `k` centers by farthest-first traversal and return their rows and the covering radius after each.

    `min_sq_dist` is each point's squared distance to the nearest existing center, or infinity if there
    is none. Ties go to the earlier row.
    """
    centers, radii = [], []
    farthest = min_sq_dist.argmax()
    while len(centers) < k and min_sq_dist[farthest] > 0:
        centers.append(farthest)
        min_sq_dist = np.minimum(
            min_sq_dist, squared_distances_to_center(x, y, x[farthest], y[farthest])
        )
        farthest = min_sq_dist.argmax()
        radii.append(min_sq_dist[farthest])
    return np.array(centers, int), np.sqrt(radii)


def propose_center_candidates(
    x, y, min_sq_dist, k: int, predicted: list[tuple[float, float]], quota: int
) -> Iterator[tuple]:
    """For each step of a predicted traversal, yield the rows farthest from the centers selected so far.

    Yields `(rows, squared_distances)` with at most `quota + 1` rows, always including the one that the
    traversal would select from this block. Once `predicted` is exhausted, the block's own farthest points are used.
    """
    for step in range(k):
        farthest = min_sq_dist.argmax()
        if min_sq_dist[farthest] == 0:
            return
        top_rows = (
            np.argpartition(min_sq_dist, -min(quota, len(min_sq_dist)))[-quota:]
            if min_sq_dist[farthest] < np.inf
            else [farthest]
        )
        rows = np.union1d(top_rows, [farthest])
        yield rows, min_sq_dist[rows]
        min_sq_dist = np.minimum(
            min_sq_dist,
            squared_distances_to_center(
                x,
                y,
                *(
                    predicted[step]
                    if step < len(predicted)
                    else (x[farthest], y[farthest])
                ),
            ),
        )


class NearestCenterIndex:
    """Nearest-center lookup by squared distance. Ties go to the earlier center."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y = x, y
        self._tree = BoxTree(x, y) if len(x) > _BRUTE_FORCE_MAX_CENTERS else None

    def __call__(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest center and the squared distance to it."""
        if self._tree is not None:
            return self._tree.nearest(x, y, 1, squared=True)[1:]
        nearest = np.zeros(len(x), int)
        min_sq_dist = np.full(len(x), np.inf)
        for index, center in enumerate(zip(self.x, self.y)):
            sq_dist = squared_distances_to_center(x, y, *center)
            np.putmask(nearest, sq_dist < min_sq_dist, index)
            np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
        return nearest, min_sq_dist


def grid_downsample(
    x: np.ndarray, y: np.ndarray, level: int, max_cells: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Find the finest grid, at `level` or coarser, in which the points occupy at most `max_cells` cells.

    Returns the grid level, the first row in each cell and the cell index of each row.
    """

    def compute_cell_keys(grid_level: int) -> np.ndarray:
        return np.floor(np.ldexp(x, -grid_level)) + 1j * np.floor(
            np.ldexp(y, -grid_level)
        )

    def is_within_limit(grid_level: int) -> bool:
        return (
            np.count_nonzero(np.diff(np.sort(compute_cell_keys(grid_level))))
            < max_cells
        )

    if not is_within_limit(level):
        level += bisect_left(range(level, COARSEST_LEVEL), True, key=is_within_limit)
    _, first_rows, cell_ids = np.unique(
        compute_cell_keys(level), return_index=True, return_inverse=True
    )
    return level, first_rows, cell_ids


def _greedy_cover(
    tree: BoxTree, x, y, weight, k: int, radius: float, expansion: int
) -> tuple[list[int], int]:
    """Greedily select up to `k` maximum-weight discs, each time removing the points within `expansion * radius`.

    Returns the center rows and the total uncovered weight.
    """

    def sum_disc_weights(rows: np.ndarray) -> np.ndarray:
        deltas = np.zeros(len(x) + 1)
        for probe, start, stop, _ in tree.cover(x[rows], y[rows], radius):
            weights = weight[rows[probe]]
            deltas += np.bincount(start, weights, len(deltas)) - np.bincount(
                stop, weights, len(deltas)
            )
        return np.cumsum(deltas[:-1])

    uncovered, centers = np.arange(len(x)), []
    disc_weights = sum_disc_weights(uncovered)
    while len(centers) < k and len(uncovered):
        centers.append(center := int(disc_weights.argmax()))
        covered = (
            np.sqrt(
                squared_distances_to_center(
                    x[uncovered], y[uncovered], x[center], y[center]
                )
            )
            <= expansion * radius
        )
        disc_weights -= sum_disc_weights(uncovered[covered])
        uncovered = uncovered[~covered]
    return centers, int(weight[uncovered].sum())


def k_center_with_outliers(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    k: int,
    spare: int,
    expansion: int = 1,
) -> np.ndarray:
    """Return up to `k` rows, at distinct locations, that cover all but a weight of `spare` within a small radius.

    Binary-searches the radius of a greedy maximum-weight disc cover (Charikar et al., 2001). An `expansion`
    of 3 gives their approximation guarantee, while 1 is usually tighter in practice. Any remaining centers
    are selected by farthest-first traversal.
    """
    tree = BoxTree(x, y)
    x = x[tree.order]
    y = y[tree.order]
    weight = weight[tree.order]
    centers, radii = farthest_first(x, y, np.full(len(x), np.inf), k)
    lower, upper = 0.0, radii[-1]
    while upper > max(lower * 1.02, _MIN_RADIUS):
        radius = np.sqrt(lower * upper) if lower else upper / 4
        candidates, uncovered_weight = _greedy_cover(
            tree, x, y, weight, k, radius, expansion
        )
        if uncovered_weight <= spare:
            centers, upper = np.array(candidates), radius
        else:
            lower = radius
    extra_centers, _ = farthest_first(
        x, y, NearestCenterIndex(x[centers], y[centers])(x, y)[1], k - len(centers)
    )
    return tree.order[np.concatenate([centers, extra_centers])]


class DatedBoxIndex:
    """Groups dated points into small bounding boxes, so that most point-to-center distance checks can be pruned."""

    def __init__(self, x: np.ndarray, y: np.ndarray, day: np.ndarray):
        order = BoxTree(x, y).order
        self._x = x[order]
        self._y = y[order]
        self._day = day[order]
        num_boxes = 1 << (len(x) // _POINTS_PER_BOX).bit_length()
        self._cuts = np.arange(num_boxes + 1) * len(x) // num_boxes
        self._left, self._bottom, self._first_day = (
            np.minimum.reduceat(values, self._cuts[:-1])
            for values in (self._x, self._y, self._day)
        )
        self._right, self._top = (
            np.maximum.reduceat(values, self._cuts[:-1])
            for values in (self._x, self._y)
        )

    def raise_gaps(
        self, center_index: NearestCenterIndex, days: range, max_sq_dist: np.ndarray
    ) -> None:
        """Update `max_sq_dist` in place for each of `days`.

        Each entry is raised to the largest squared nearest-center distance of any point dated up to that day.
        """
        boxes = np.flatnonzero(self._first_day < days.stop)
        dx = np.maximum(
            center_index.x - self._left[boxes, None],
            self._right[boxes, None] - center_index.x,
        )
        dy = np.maximum(
            center_index.y - self._bottom[boxes, None],
            self._top[boxes, None] - center_index.y,
        )
        upper_bound = (dx * dx + dy * dy).min(axis=1)
        # Scan the boxes with the highest upper bounds first, since their points prune nearly all other boxes.
        for batch in np.split(np.argsort(-upper_bound), [8]):
            candidate_boxes = boxes[batch[upper_bound[batch] > max_sq_dist[days.start]]]
            if len(candidate_boxes):
                rows = np.concatenate(
                    [
                        np.arange(self._cuts[box], self._cuts[box + 1])
                        for box in candidate_boxes
                    ]
                )
                rows = rows[self._day[rows] < days.stop]
                np.maximum.at(
                    max_sq_dist,
                    np.maximum(self._day[rows], days.start),
                    center_index(self._x[rows], self._y[rows])[1],
                )
        np.maximum.accumulate(
            max_sq_dist[days.start : days.stop], out=max_sq_dist[days.start : days.stop]
        )
