"""Mergeable, bounded-size coreset for k-center clustering, with one weighted point per grid cell.

Uses the finest grid with a power-of-two cell side in which the points occupy at most
32 * k cells. The next finer grid has more, and k discs cannot cover that many cells unless their
radius is at least 0.64 cell diagonals. A farthest-first traversal of the coreset is therefore within 2 + 1.55
times the optimal radius. The grids are nested, so coresets can be merged in any order without adding error.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.arguments import validate_count
from outskirts.functions.sql import union_by_name
from outskirts.kernels.batches import to_numpy_columns, chunks
from outskirts.kernels.centers import FINEST_LEVEL, farthest_first, grid_downsample
from outskirts.operators.kcenter import Centers

SCHEMA = "level long, point_id long, x double, y double, weight long"
CELLS_PER_CENTER = 32
MERGED_PER_TASK = 64
_CHUNK_ROWS = 100_000


def build_coreset(
    points: DataFrame, k: int, previous_coreset: DataFrame | None = None
) -> DataFrame:
    """Build the coreset of `points` in one scan and merge in `previous_coreset`, if given. Only coresets are shuffled."""
    validate_count(k=k)

    def merge_coresets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coreset_batches = []
        for chunk in chunks(batches, _CHUNK_ROWS):
            table = pa.Table.from_batches(
                [*coreset_batches, *chunk.to_batches()]
            ).sort_by("point_id")
            levels, ids, x, y, weights = to_numpy_columns(table, *table.column_names)
            level, first_indices, cell_indices = grid_downsample(
                x, y, int(levels.max()), CELLS_PER_CENTER * k
            )
            cell_weights = np.zeros(len(first_indices), np.int64)
            np.add.at(cell_weights, cell_indices, weights)
            coreset_batches = [
                pa.record_batch(
                    [
                        np.full(len(first_indices), level),
                        ids[first_indices],
                        x[first_indices],
                        y[first_indices],
                        cell_weights,
                    ],
                    table.schema,
                )
            ]
        yield from coreset_batches

    weighted_points = points.selectExpr(
        f"{FINEST_LEVEL}L AS level", "point_id", "x", "y", "1L AS weight"
    )
    partial_coresets = weighted_points.mapInArrow(merge_coresets, SCHEMA)
    if previous_coreset is not None:
        partial_coresets = union_by_name(partial_coresets, previous_coreset)
    num_partitions = points.rdd.getNumPartitions() + 1
    while (num_partitions := ceil(num_partitions / MERGED_PER_TASK)) > 1:
        partial_coresets = partial_coresets.repartition(
            num_partitions, "point_id"
        ).mapInArrow(merge_coresets, SCHEMA)
    return partial_coresets.repartition(1).mapInArrow(merge_coresets, SCHEMA)


def choose_coreset_centers(coreset: DataFrame, k: int) -> DataFrame:
    """Run a farthest-first traversal of a coreset and return `(center_id, x, y, points, radius_bound)`.

    `radius_bound` is an upper bound on the covering radius of the original points.
    """

    def select_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CELLS_PER_CENTER * k + 1):
            levels, ids, x, y, weights = to_numpy_columns(
                chunk.sort_by("point_id"), *chunk.column_names
            )
            center_indices, radii = farthest_first(x, y, np.full(len(x), np.inf), k)
            cell_diagonal = (
                0.0 if levels[0] == FINEST_LEVEL else np.ldexp(np.sqrt(2), levels[0])
            )
            stats = {"points": weights.sum(), "radius_bound": radii[-1] + cell_diagonal}
            centers = {
                "center_id": ids[center_indices],
                "x": x[center_indices],
                "y": y[center_indices],
            }
            yield pa.record_batch(
                centers
                | {
                    name: np.full(len(center_indices), value)
                    for name, value in stats.items()
                }
            )

    return coreset.coalesce(1).mapInArrow(
        select_centers,
        "center_id long, x double, y double, points long, radius_bound double",
    )


def choose_many_centers(points: DataFrame, k: int) -> Centers:
    """Choose `k` centers in one scan, at a cost per point that does not depend on `k`."""
    centers = choose_coreset_centers(build_coreset(points, k), k).selectExpr(
        "center_id AS point_id", "x", "y"
    )
    return Centers.from_rows(centers.toArrow(), order="point_id")
