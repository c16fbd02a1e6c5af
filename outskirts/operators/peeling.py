"""Iterative outlier removal (k-core peeling), repeated until every remaining point has enough remaining neighbors."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.sql import aggregate, with_columns, over_clause, union_by_name
from outskirts.kernels.batches import to_numpy_columns
from outskirts.kernels.boxtree import BoxTree
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    as_probes,
    top_k_per_clique,
    distance_join,
)
from outskirts.operators.tiling import apply_per_tile, replicate_to_overlapping_tiles
from outskirts.sources.scratch import materialize

WAVES_PER_PASS = 16
_TILE_SIDE_IN_DISTANCES = 96


def peel_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return `(point_id, removed_in, neighbors)`: each removed point, its removal round and its neighbor count then.

    Points in a clique of more than `m` mutual neighbors can never be removed, so only the other points
    are processed. These are sparse, and are peeled on overlapping tiles, several rounds per pass.
    """
    points = points.selectExpr("point_id", "x", "y")
    capped_cliques = with_columns(
        top_k_per_clique(points, d, m + 1), size=f"count(*) {over_clause(CLIQUE_KEYS)}"
    )
    probes = as_probes(
        capped_cliques.filter(f"size <= {m}").selectExpr("point_id", "x", "y")
    )
    remaining = aggregate(
        distance_join(points, probes, d),
        ["probe_id AS point_id", "probe_x AS x", "probe_y AS y"],
        "count(*) - 1 AS neighbors",
    )
    removed_dfs = []
    for first_round in count(1, WAVES_PER_PASS):
        state = materialize(
            _run_peeling_rounds(
                remaining, d, m, range(first_round, first_round + WAVES_PER_PASS)
            )
        )
        removed_dfs.append(
            state.filter("removed_in > 0").selectExpr(
                "point_id", "removed_in", "neighbors"
            )
        )
        remaining = state.filter("removed_in = 0").drop("removed_in")
        if remaining.filter(f"neighbors < {m}").isEmpty():
            return union_by_name(*removed_dfs)


def _run_peeling_rounds(
    remaining: DataFrame, d: float, m: int, rounds: range
) -> DataFrame:
    def peel_tile(tile: pa.Table) -> pa.Table:
        tree = BoxTree(*to_numpy_columns(tile, "x", "y"))
        ids, x, y, neighbors, is_interior = to_numpy_columns(
            tile.take(tree.order), "point_id", "x", "y", "neighbors", "interior"
        )
        removed_in = np.zeros(len(ids), np.int32)
        for round_number in rounds:
            removal_mask = (removed_in == 0) & (neighbors < m)
            if not removal_mask.any():
                break
            removed_in[removal_mask] = round_number
            neighbors = neighbors - tree.hits(x[removal_mask], y[removal_mask], d) * (
                removed_in == 0
            )
        state = {
            "point_id": ids,
            "x": x,
            "y": y,
            "neighbors": neighbors,
            "removed_in": removed_in,
        }
        return pa.table(state).filter(is_interior)

    tiled_points = replicate_to_overlapping_tiles(
        remaining, _TILE_SIDE_IN_DISTANCES * d, (len(rounds) + 0.5) * d
    )
    return apply_per_tile(
        tiled_points,
        peel_tile,
        "point_id long, x double, y double, neighbors long, removed_in int",
    )
