"""Data skipping: read only the zones of a stored table that a batch touches.

A zoned table (see `sources.tables`) is clustered by zone. A filter on a list of zones is pushed down
to the Parquet reader, which skips the row groups and pages of all other zones.
"""

from pyspark.sql import DataFrame

from outskirts.functions.geometry import cell_index
from outskirts.functions.sql import literal
from outskirts.operators.grid import TILE_BITS
from outskirts.operators.joins import collect_if_small, prefilter_by_keys, store
from outskirts.operators.proximity import BLOCK_KEYS, BLOCK_BITS
from outskirts.sources.tables import ZONE, PruningFn

# A batch touching more zones than this does a full scan and filters out the other zones before any shuffle.
LISTED_ZONES = 5_000
NUM_KEY_ZONES = 65_536


def key_zone(*columns: str) -> str:
    """Return the zone expression for a key with few rows. Zone cardinality is low enough for Parquet dictionary encoding."""
    return f"pmod(xxhash64({', '.join(columns)}), {NUM_KEY_ZONES})"


def cell_zone(i: str = "i", j: str = "j", bits: int = TILE_BITS) -> str:
    """Return the zone expression for a grid cell: the hash of its tile."""
    return f"xxhash64(shiftright({i}, {bits}), shiftright({j}, {bits}))"


def point_zone(d: float) -> str:
    """Return the zone expression for the cell that contains a point."""
    return cell_zone(cell_index("x", d), cell_index("y", d))


BLOCK_ZONE = cell_zone(*BLOCK_KEYS, bits=TILE_BITS - BLOCK_BITS)


def build_zone_filter(
    df: DataFrame, zone_expr: str, prefiltered: bool = False
) -> PruningFn:
    """Build a filter that keeps at least the zones present in the materialized `df`.

    With too many zones for an IN list, filtering only reduces the shuffle. If the table is already
    `prefiltered` by a finer key, those zones are not worth materializing and the filter is a no-op.
    """
    zones = df.selectExpr(f"{zone_expr} AS {ZONE}").distinct()
    collected_zones = collect_if_small(zones, LISTED_ZONES)
    if collected_zones is None:
        if prefiltered:
            return lambda table: table
        stored_zones = store(zones)
        return lambda table: prefilter_by_keys(table, stored_zones, [ZONE])
    in_list = ", ".join(map(literal, collected_zones[ZONE].to_pylist()))
    return lambda table: table.filter(f"{ZONE} IN ({in_list})" if in_list else "false")
