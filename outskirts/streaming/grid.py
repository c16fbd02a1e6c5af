"""Grid-based outlier detection on a stream of points `(x, y, observed_at)`. Points never expire."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import cell_class, is_valid_point
from outskirts.functions.sql import aggregate, schema_ddl, with_columns, union_by_name
from outskirts.kernels.cells import neighborhood_sums
from outskirts.operators.grid import (
    NEIGHBORHOOD_RADIUS,
    TILE_KEYS,
    TILE_BITS,
    replicate_to_tiles,
    with_cell,
)
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import KeyedTable
from outskirts.streaming.job import StreamJob
from outskirts.streaming.state import pre_aggregate, apply_with_state

_PADDED_TILE_WIDTH = (1 << TILE_BITS) + 2 * NEIGHBORHOOD_RADIUS
# One record per non-empty cell in a tile or its margin, indexed from the corner of the padded tile.
_STATE_DTYPE = np.dtype([("i", "u1"), ("j", "u1"), ("size", "<i8")])
_TOTAL_COLUMNS = ("points", "cells", "sure", "uncertain")


def compute_cell_changes(
    points_df: DataFrame, d: float, m: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a changelog `(i, j, size, n3, n7, cell_class, sign)` of the grid cells for a stream of points.

    For each cell that grew, and each candidate outlier cell whose neighborhood grew, a batch emits the new
    row with `sign` 1 and retracts the previous row, if any, with `sign` -1. A tile's state holds only the
    point counts of its cells and margin, so its size is bounded regardless of point density.
    """
    cell_keys = [*group_cols, "i", "j"]

    def count_points_per_cell(table: pa.Table) -> pa.Table:
        return (
            table.group_by(cell_keys, use_threads=False)
            .aggregate([([], "count_all")])
            .rename_columns([*cell_keys, "size"])
        )

    def update_tile_state(
        key: tuple, state: np.ndarray, chunks: Iterator[pd.DataFrame]
    ) -> tuple:
        left, bottom = (
            (int(tile) << TILE_BITS) - NEIGHBORHOOD_RADIUS
            for tile in key[: len(TILE_KEYS)]
        )
        old_sizes, new_sizes = np.zeros(
            (2, _PADDED_TILE_WIDTH, _PADDED_TILE_WIDTH), np.int64
        )
        old_sizes[state["i"], state["j"]] = new_sizes[state["i"], state["j"]] = state[
            "size"
        ]
        for chunk in chunks:
            np.add.at(
                new_sizes,
                (chunk["i"].to_numpy() - left, chunk["j"].to_numpy() - bottom),
                chunk["size"].to_numpy(),
            )
        i, j = np.nonzero(new_sizes)
        old_stats, new_stats = (
            np.vstack(
                [
                    size[i, j],
                    neighborhood_sums(i, j, size[i, j], (1, NEIGHBORHOOD_RADIUS)),
                ]
            )
            for size in (old_sizes, new_sizes)
        )
        is_interior = (np.minimum(i, j) >= NEIGHBORHOOD_RADIUS) & (
            np.maximum(i, j) < _PADDED_TILE_WIDTH - NEIGHBORHOOD_RADIUS
        )
        changed_idx = np.flatnonzero(
            is_interior
            & (
                (old_stats[0] != new_stats[0])
                | ((old_stats[1] <= m) & (old_stats[2] != new_stats[2]))
            )
        )
        retracted_idx = changed_idx[old_stats[0, changed_idx] > 0]
        output_idx, (size, n3, n7) = np.concatenate(
            [changed_idx, retracted_idx]
        ), np.hstack([new_stats[:, changed_idx], old_stats[:, retracted_idx]])
        sign = np.repeat([1, -1], [len(changed_idx), len(retracted_idx)])
        output = dict(
            zip(group_cols, key[len(TILE_KEYS) :]),
            i=i[output_idx] + left,
            j=j[output_idx] + bottom,
            size=size,
            n3=n3,
            n7=n7,
        )
        return np.rec.fromarrays([i, j, new_stats[0]], _STATE_DTYPE), output | {
            "sign": sign
        }

    cells_df = with_cell(points_df, d).select(*cell_keys)
    sizes_schema = f"{schema_ddl(cells_df, cell_keys)}, size long"
    tiled_df = replicate_to_tiles(
        pre_aggregate(cells_df, count_points_per_cell, sizes_schema)
    )
    changes_df = apply_with_state(
        tiled_df,
        [*TILE_KEYS, *group_cols],
        _STATE_DTYPE,
        update_tile_state,
        f"{sizes_schema}, n3 long, n7 long, sign long",
    )
    return with_columns(changes_df, cell_class=cell_class(m))


class _GridJob(StreamJob):
    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path)
        validate_distance(d=d)
        validate_count(m=m)
        self.d, self.m = d, m


class GridOutliers(_GridJob):
    """Maintains `(i, j, size, n3, n7, cell_class)` for the cells currently classified as 'sure' or 'uncertain'."""

    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path, d, m)
        schema = "i long, j long, size long, n3 long, n7 long, cell_class string"
        self.suspects = KeyedTable(spark, f"{path}/suspects", ["i", "j"], schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_cell_changes(
            stream_df.where(is_valid_point()), self.d, self.m
        ).where("cell_class != 'inlier'")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        self.suspects.upsert(
            changes_df.where("sign > 0").drop("sign"),
            batch_id,
            clear=changes_df.where("sign < 0"),
        )

    def result(self) -> DataFrame:
        return self.suspects.read()


class DailyOutliers(_GridJob):
    """Maintains `(day, points, cells, sure, uncertain)`, computed independently per day. Late points update their own day."""

    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path, d, m)
        totals_schema = ", ".join(f"{name} long" for name in _TOTAL_COLUMNS)
        self.days = KeyedTable(
            spark, f"{path}/days", ["day"], f"day date, {totals_schema}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        points_df = with_columns(
            stream_df.where(f"{is_valid_point()} AND observed_at IS NOT NULL"),
            day="unix_date(date(observed_at))",
        )
        return compute_cell_changes(points_df, self.d, self.m, ["day"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        class_delta_exprs = (
            f"if(cell_class = '{name}', sign * size, 0) AS {name}"
            for name in ("sure", "uncertain")
        )
        deltas_df = batch_df.selectExpr(
            "date_from_unix_date(day) AS day",
            "sign * size AS points",
            "sign AS cells",
            *class_delta_exprs,
        )
        combined_df = union_by_name(
            self.days.read(before=batch_id), with_columns(deltas_df, revised="true")
        )
        daily_totals_df = aggregate(
            combined_df,
            ["day"],
            *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
            "any(revised) AS revised",
        )
        self.days.upsert(daily_totals_df.where("revised").drop("revised"), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
