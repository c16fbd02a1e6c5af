"""The inverse of k-center: given a radius, find well-separated centers that cover all points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.arguments import validate_distance
from outskirts.functions.sql import aggregate, union_by_name
from outskirts.kernels.batches import to_numpy_columns
from outskirts.kernels.boxtree import BoxTree
from outskirts.operators.joins import measure_size
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    PROBE_DISTANCE,
    as_probes,
    top_k_per_clique,
    deduplicate_locations,
    distance_join,
)
from outskirts.operators.tiling import apply_per_tile, replicate_to_overlapping_tiles
from outskirts.sources.scratch import materialize

CANDIDATES_PER_SQUARE = 16
# Grid squares whose indices are congruent modulo 3 on both axes are more than one radius apart.
_NUM_PHASES = 9
_TILE_SIDE_IN_RADII = 64


def compute_radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Return `(center_id, x, y, points, radius)` for centers that are at least `radius` apart, with every
    point closer than `radius` to a center. Points are assigned to their nearest center (ties: smallest id).

    Each pass selects greedily from a few uncovered candidates per grid square. Every pass adds a
    center near each square that still has uncovered points, and only a bounded number fit there, so
    the number of passes does not grow with the data. It is usually two.
    """
    validate_distance(radius=radius)
    locations = uncovered = materialize(deduplicate_locations(points))
    centers_per_pass = []
    while True:
        centers_per_pass.append(
            as_probes(materialize(_select_separated_centers(uncovered, radius)))
        )
        uncovered = materialize(
            distance_join(
                uncovered, measure_size(centers_per_pass[-1]), radius, how="left_anti"
            )
        )
        if uncovered.isEmpty():
            break
    assignments = aggregate(
        distance_join(
            locations, measure_size(union_by_name(*centers_per_pass)), radius
        ),
        ["point_id", "weight"],
        f"min(struct({PROBE_DISTANCE} AS distance, probe_id, probe_x, probe_y)) AS center",
    )
    return aggregate(
        assignments,
        ["center.probe_id AS center_id", "center.probe_x AS x", "center.probe_y AS y"],
        "sum(weight) AS points",
        "max(center.distance) AS radius",
    )


def _select_separated_centers(locations: DataFrame, radius: float) -> DataFrame:
    """Select centers in nine phases. In its phase, each grid square selects its first uncovered candidate."""

    def select_tile_centers(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in (*CLIQUE_KEYS, "place")])
        x, y, i, j, interior = to_numpy_columns(
            tile, "x", "y", *CLIQUE_KEYS, "interior"
        )
        tree = BoxTree(x, y)
        square_ids = np.concatenate(
            [[0], np.cumsum((np.diff(i) != 0) | (np.diff(j) != 0))]
        )
        covered = np.zeros(len(x), bool)
        selected = np.zeros(len(x), bool)
        for phase in range(_NUM_PHASES):
            eligible_rows = np.flatnonzero((i % 3 * 3 + j % 3 == phase) & ~covered)
            center_rows = eligible_rows[
                np.unique(square_ids[eligible_rows], return_index=True)[1]
            ]
            selected[center_rows] = True
            covered[tree.order] |= tree.hits(x[center_rows], y[center_rows], radius) > 0
        return tile.select(["point_id", "x", "y"]).filter(selected & interior)

    candidates = top_k_per_clique(
        locations.drop("weight"), radius, CANDIDATES_PER_SQUARE, "xxhash64(point_id)"
    )
    tiled = replicate_to_overlapping_tiles(
        candidates, _TILE_SIDE_IN_RADII * radius, 2 * _NUM_PHASES * radius
    )
    return apply_per_tile(
        tiled, select_tile_centers, "point_id long, x double, y double"
    )
