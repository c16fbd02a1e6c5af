"""Task-side views of the two-level point index: the bounding boxes of all blocks, and the entries of one block."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from outskirts.kernels.batches import to_numpy_columns, build_list_array, records
from outskirts.kernels.boxtree import BoxTree, first_k_sorted_mask, streaming_k_nearest
from outskirts.kernels.components import label_components
from outskirts.kernels.cones import NUM_CONES

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

_ENTRY_BATCH_SIZE = 4_096
# At uniform density, a disc with this many points has at least one in about 90% of the cones.
_POINTS_IN_DISC = 16


def _prefix_sums(weights: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(weights)])


def _min_distance_per_probe(
    candidates: Iterable[tuple], num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `(probe, row, distance)` to each probe's minimum distance (infinite if none) and the first row at it."""
    min_distance = np.full(num_probes, np.inf)
    nearest_row = np.zeros(num_probes, int)
    for probe, row, distance in candidates:
        nearest_row[probe[distance < min_distance[probe]]] = np.iinfo(int).max
        np.minimum.at(min_distance, probe, distance)
        is_min = distance == min_distance[probe]
        np.minimum.at(nearest_row, probe[is_min], row[is_min])
    return min_distance, nearest_row


class BlockDirectory:
    """An index of block bounding boxes that routes each probe (query point) to the blocks it must search."""

    def __init__(self, boxes: pa.Table):
        self._tree, (self._by_row,) = BoxTree(
            *to_numpy_columns(boxes, *BBOX_COLUMNS)
        ), to_numpy_columns(boxes, "block")
        self.blocks, weights = to_numpy_columns(
            boxes.take(self._tree.order), "block", "weight"
        )
        self._weight_before = _prefix_sums(weights)

    def home(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a block near each probe, not necessarily the nearest."""
        return self.blocks[self._tree.locate(x, y)]

    def touching(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield `(probe, block)` for the blocks at most `radius` away."""
        return (
            (probe, self.blocks[entry])
            for probe, entry, _ in self._tree.touching(x, y, radius)
        )

    def reaches_out(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray | float, home_block: int
    ) -> np.ndarray:
        """Return whether a block other than `home_block` is at most `radius` away from each probe."""
        radius = np.full(len(x), radius, float)
        for probe, block in self.touching(x, y, radius):
            # A negative radius stops the tree traversal for that probe.
            radius[probe[block != home_block]] = -1
        return radius < 0

    def facing(
        self,
        x: np.ndarray,
        y: np.ndarray,
        cone: np.ndarray,
        min_sq_dist: np.ndarray,
        radius: np.ndarray,
        at_most: int | None,
    ) -> tuple:
        """Return `(probe, block)` for blocks that may hold a cone's nearest point, nearest first, and the new radii."""
        radius = radius.copy()
        probe, row, sq_dist = streaming_k_nearest(
            self._tree.facing(x, y, cone, min_sq_dist, radius),
            at_most or len(self.blocks),
            len(x),
        )
        in_range = np.sqrt(sq_dist) <= radius[probe]
        return probe[in_range], self._by_row[row[in_range]], radius

    def within(self, x: np.ndarray, y: np.ndarray, d: float) -> Iterator[tuple]:
        """Yield `(probe, block, weight)` for the blocks closer than `d`.

        A dense group of blocks that is fully in range is reported as its first block and its total
        weight. A block that still has to be searched is reported with weight 0.
        """
        for probe, start, stop, is_contained in self._tree.cover(x, y, d):
            yield probe, self.blocks[start], (
                self._weight_before[stop] - self._weight_before[start]
            ) * is_contained


class BlockIndex:
    """A spatial index over the entries `(point_id, x, y, weight)` of one block."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries.sort_by("point_id")
        self._ids, self._x, self._y, self._weights = to_numpy_columns(
            self.entries, "point_id", "x", "y", "weight"
        )
        self._tree = BoxTree(self._x, self._y)
        self._weight_before = _prefix_sums(self._weights[self._tree.order])

    def pieces(self) -> list[np.ndarray]:
        """Split the row indices of `entries` into spatially compact batches small enough to query at once."""
        return np.split(
            self._tree.order,
            range(_ENTRY_BATCH_SIZE, len(self._ids), _ENTRY_BATCH_SIZE),
        )

    def weight_within(self, x: np.ndarray, y: np.ndarray, d: float) -> np.ndarray:
        """Return the total weight of the entries strictly closer than `d` to each probe."""
        unique_locations, inverse = np.unique(x + 1j * y, return_inverse=True)
        total_weight = np.zeros(len(unique_locations), np.int64)
        for probe, start, stop, _ in self._tree.cover(
            unique_locations.real, unique_locations.imag, d
        ):
            np.add.at(
                total_weight,
                probe,
                self._weight_before[stop] - self._weight_before[start],
            )
        return total_weight[inverse]

    def nearest(
        self, x: np.ndarray, y: np.ndarray, radius: np.ndarray, k: int, squared: bool
    ) -> tuple:
        """Return each probe's `k` nearest `(distance, point_id)` within `radius`, and the tightened radius.

        An entry counts as `weight` neighbors.
        """
        probe, row, distance = self._tree.nearest(x, y, k, radius, squared)
        repeated_idx = np.repeat(np.arange(len(row)), np.minimum(self._weights[row], k))
        top_k_idx = repeated_idx[first_k_sorted_mask(probe[repeated_idx], k)]
        neighbor_counts = np.bincount(probe[top_k_idx], minlength=len(x))
        kth_distance = distance[top_k_idx][
            np.cumsum(neighbor_counts)[neighbor_counts == k] - 1
        ]
        radius = radius.copy()
        radius[neighbor_counts == k] = (
            np.sqrt(kth_distance) if squared else kth_distance
        )
        return (
            build_list_array(
                neighbor_counts,
                records(
                    distance=distance[top_k_idx], point_id=self._ids[row[top_k_idx]]
                ),
            ),
            radius,
        )

    def nearest_in_cone(
        self,
        x: np.ndarray,
        y: np.ndarray,
        cone: np.ndarray,
        min_sq_dist: np.ndarray,
        radius: np.ndarray,
    ):
        """Return the squared distance (infinite if none) and id of the nearest entry in each probe's cone.

        Ties go to the smallest id. See `BoxTree.facing` for the search bounds.
        """
        sq_dist, row = _min_distance_per_probe(
            self._tree.facing(x, y, cone, min_sq_dist, radius.copy()), len(x)
        )
        return sq_dist, self._ids[row]

    def nearest_in_all_cones(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute `nearest_in_cone` for every row of `entries` and every cone, returning row indices instead of ids.

        One small radius query per entry resolves most of its cones; only the empty ones are searched individually.
        """
        sq_dists, nearest_rows = (
            np.empty((len(self._ids), NUM_CONES), dtype) for dtype in (float, np.int32)
        )
        for batch_rows in self.pieces():
            x, y = self._x[batch_rows], self._y[batch_rows]
            radius = self._tree.reach_of(x, y, _POINTS_IN_DISC)
            best_sq_dist, best_row = _min_distance_per_probe(
                self._tree.around(x, y, radius), len(batch_rows) * NUM_CONES
            )
            for search_radius in (3 * radius, radius + np.inf):
                probe, cone = np.divmod(
                    empty_cones := np.flatnonzero(best_sq_dist == np.inf), NUM_CONES
                )
                candidates = self._tree.facing(
                    x[probe],
                    y[probe],
                    cone,
                    np.zeros(len(empty_cones)),
                    search_radius[probe],
                )
                best_sq_dist[empty_cones], best_row[empty_cones] = (
                    _min_distance_per_probe(candidates, len(empty_cones))
                )
            sq_dists[batch_rows], nearest_rows[batch_rows] = best_sq_dist.reshape(
                -1, NUM_CONES
            ), best_row.reshape(-1, NUM_CONES)
        return sq_dists, nearest_rows

    def parts(
        self, probe_ids: np.ndarray, x: np.ndarray, y: np.ndarray, d: float
    ) -> pa.Table:
        """Return the connected components `(node, part)` of the probes and entries linked by edges shorter than `d`."""
        nodes, node_idx = np.unique(
            np.concatenate([probe_ids, self._ids[self._tree.order]]),
            return_inverse=True,
        )
        root = np.arange(len(nodes))
        for probe, start, _, _ in self._tree.cover(x, y, d):
            root = label_components(
                root[node_idx[probe]],
                root[node_idx[len(probe_ids) + start]],
                len(nodes),
            )[root]
        is_linked = np.bincount(root)[root] > 1
        return pa.table({"node": nodes[is_linked], "part": nodes[root[is_linked]]})
