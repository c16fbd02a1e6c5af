"""Run several iterations of a local algorithm in one pass, using overlapping tiles.

If an iteration only reads points within distance d, a tile with a margin (halo) of h * d can run h
iterations independently and still be correct in its interior. The input must have bounded density,
like the output of `top_k_per_clique`, so that tile size is bounded too.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.sql import with_columns, literal
from outskirts.operators.grid import TILE_KEYS


def replicate_to_overlapping_tiles(
    points: DataFrame, tile_size: float, margin: float
) -> DataFrame:
    """Replicate each point to every tile within `margin`; `interior` marks the tile that contains it."""

    def tile_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / {literal(tile_size)})"

    for tile_key, axis in zip(TILE_KEYS, "xy"):
        first_tile, last_tile = (
            tile_index(f"{axis} {sign} {literal(margin)}") for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {tile_key}"
        )
    return with_columns(
        points, interior=f"tile_i = {tile_index('x')} AND tile_j = {tile_index('y')}"
    )


def apply_per_tile(
    tiled_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each tile."""
    return tiled_df.groupBy(*TILE_KEYS).applyInArrow(func, schema)
