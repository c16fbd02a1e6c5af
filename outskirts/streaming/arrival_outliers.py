"""Alerts for points that are exact outliers on arrival."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import aggregate, union_by_name
from outskirts.kernels.batches import to_numpy_columns
from outskirts.kernels.boxtree import BoxTree
from outskirts.kernels.crowds import (
    grid_cell_keys,
    neighbor_coreset_mask,
    first_k_per_value_mask,
)
from outskirts.operators.grid import TILE_KEYS
from outskirts.operators.joins import measure_size
from outskirts.operators.proximity import CLIQUES_PER_DISTANCE, as_probes, distance_join
from outskirts.operators.ranking import top_per_group
from outskirts.operators.tiling import replicate_to_overlapping_tiles
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import KeyedTable
from outskirts.streaming.job import StreamJob
from outskirts.streaming.state import pre_aggregate, apply_with_state

# Tile side length and margin width, in multiples of the distance d.
_TILE_SIDE, _MARGIN = 32, 1.01
_POINT_SCHEMA = "point_id long, x double, y double"
# One record per point in a tile or its margin. `neighbors` is exact for this tile's outliers, otherwise at least m.
_STATE_DTYPE = np.dtype(
    [("point_id", "<i8"), ("x", "<f8"), ("y", "<f8"), ("neighbors", "<i8")]
)


class ArrivalOutliers(StreamJob):
    """Emits `(point_id, earlier_neighbors, cleared_by)` for each point with fewer than `m` earlier neighbors.

    `cleared_by` is the point that became its `m`-th neighbor, or null while it is still an outlier.
    Batches must arrive in `point_id` order. A tile's state holds its points, with dense regions pruned to
    their boundary, and identifies the candidates that had too few neighbors before a batch. Only the first
    `m` points in a cell of mutual neighbors can qualify, so candidates are sparse and joining them to the
    batch takes linear time.
    """

    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path)
        validate_distance(d=d)
        validate_count(m=m)
        self.d, self.m = float(d), m
        schema = "point_id long, earlier_neighbors long, cleared_by long"
        self.alerts = KeyedTable(spark, f"{path}/alerts", ["point_id"], schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union new points with candidates that may raise or clear an alert; `known` counts neighbors from earlier batches."""
        points_df = stream_df.where(is_valid_point()).selectExpr(
            "bigint(point_id) AS point_id", "x + 0D AS x", "y + 0D AS y"
        )
        pruned_df = pre_aggregate(
            points_df, partial(_prune_chunk, d=self.d, m=self.m), _POINT_SCHEMA
        )
        tiled_df = replicate_to_overlapping_tiles(
            pruned_df, _TILE_SIDE * self.d, _MARGIN * self.d
        )
        update_state = partial(_update_tile_state, d=self.d, m=self.m)
        return union_by_name(
            points_df,
            apply_with_state(
                tiled_df,
                TILE_KEYS,
                _STATE_DTYPE,
                update_state,
                f"{_POINT_SCHEMA}, known long, known_earlier long",
            ),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        new_points_df = materialized_df.where("known IS NULL").select(
            "point_id", "x", "y"
        )
        probes_df = as_probes(materialized_df.where("known >= 0"))
        # A new point matches itself. The self-match sorts last and keeps points with no neighbors in the result.
        pairs_df = distance_join(new_points_df, measure_size(probes_df), self.d)
        pairs_df = pairs_df.selectExpr(
            "probe_id",
            "known",
            "known_earlier",
            "nullif(point_id, probe_id) AS neighbor",
        )
        alerts_df = aggregate(
            top_per_group(pairs_df, ["probe_id"], "neighbor NULLS LAST", self.m),
            ["probe_id AS point_id"],
            "max(known_earlier) + count_if(neighbor < probe_id) AS earlier_neighbors",
            f"max(if(known + place = {self.m}, neighbor, NULL)) AS cleared_by",
        )
        self.alerts.upsert(alerts_df.where(f"earlier_neighbors < {self.m}"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _prune_chunk(points: pa.Table, d: float, m: int) -> pa.Table:
    """Prune a chunk to its coreset. A point is within `d` of itself, so counts must be preserved up to `m + 1`."""
    points = points.sort_by("point_id")
    return points.filter(
        neighbor_coreset_mask(*to_numpy_columns(points, "x", "y"), d, m + 1)
    )


def _prune_records(points: np.ndarray, d: float, m: int) -> np.ndarray:
    points = points[np.argsort(points["point_id"])]
    return points[neighbor_coreset_mask(points["x"], points["y"], d, m + 1)]


def _count_within(probes: np.ndarray, points: np.ndarray, d: float) -> np.ndarray:
    if not len(probes) or not len(points):
        return np.zeros(len(probes), np.int64)
    tree = BoxTree(probes["x"], probes["y"])
    return tree.hits(points["x"], points["y"], d)[np.argsort(tree.order)]


def _count_earlier_neighbors(
    outliers: np.ndarray, points: np.ndarray, d: float
) -> np.ndarray:
    """Count each outlier's neighbors with a smaller id. Outliers have few neighbors, so enumerating pairs is cheap."""
    counts = np.zeros(len(outliers), np.int64)
    if len(outliers):
        tree = BoxTree(outliers["x"], outliers["y"])
        radii = np.full(len(points), np.nextafter(d, 0))
        for point_idx, entry_idx, _ in tree.touching(points["x"], points["y"], radii):
            outlier_idx = tree.order[entry_idx]
            np.add.at(
                counts,
                outlier_idx,
                points["point_id"][point_idx] < outliers["point_id"][outlier_idx],
            )
    return counts


def _update_tile_state(
    _: tuple, held: np.ndarray, pieces: Iterator[pd.DataFrame], d: float, m: int
) -> tuple:
    """Merge a batch into the tile state `held`. Emit the outliers it clears and its new points that may be outliers."""
    new_points = np.empty(0, _STATE_DTYPE)
    held = held.copy()
    for chunk in pieces:
        columns = [
            chunk["point_id"],
            chunk["x"],
            chunk["y"],
            np.where(chunk["interior"], 0, m),
        ]
        new_points = _prune_records(
            np.concatenate([new_points, np.rec.fromarrays(columns, _STATE_DTYPE)]), d, m
        )

    outlier_idx = np.flatnonzero(held["neighbors"] < m)
    added_counts = _count_within(held[outlier_idx], new_points, d)
    cleared_outliers = held[
        outlier_idx[held["neighbors"][outlier_idx] + added_counts >= m]
    ]
    held["neighbors"][outlier_idx] += added_counts

    new_points["neighbors"][
        ~first_k_per_value_mask(
            grid_cell_keys(new_points["x"], new_points["y"], d / CLIQUES_PER_DISTANCE),
            m,
        )
    ] = m
    first_in_cell_idx = np.flatnonzero(new_points["neighbors"] < m)
    new_points["neighbors"][first_in_cell_idx] = _count_within(
        new_points[first_in_cell_idx], held, d
    )
    candidate_idx = np.flatnonzero(new_points["neighbors"] < m)
    probes = np.concatenate([cleared_outliers, new_points[candidate_idx]])
    known_earlier = np.concatenate(
        [
            _count_earlier_neighbors(cleared_outliers, held, d),
            new_points["neighbors"][candidate_idx],
        ]
    )
    new_points["neighbors"][candidate_idx] += (
        _count_within(new_points[candidate_idx], new_points, d) - 1
    )

    output = {name: probes[name] for name in ("point_id", "x", "y")}
    output |= {"known": probes["neighbors"], "known_earlier": known_earlier}
    return _prune_records(np.concatenate([held, new_points]), d, m), output
