"""Distance joins, implemented as equi-joins on blocks of grid cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from outskirts.functions.geometry import cell_index, distance
from outskirts.functions.sql import (
    SqlArgument,
    aggregate,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.operators.grid import NEIGHBORHOOD_RADIUS, TILE_KEYS, replicate_to_tiles
from outskirts.operators.joins import SizedFrame, with_size_bound, lookup, store
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import materialize_with_metrics

# A block of 8x8 cells is 2.8 * d wide, so a disc of radius d intersects three blocks on average.
BLOCK_BITS = 3
_MAX_BLOCKS_IN_RANGE = 4
BLOCK_KEYS = ("block_i", "block_j")

# A clique is a square of side d / 1.5. Any two points in it are closer than d, with a margin for rounding error.
CLIQUES_PER_DISTANCE = 1.5
CLIQUE_KEYS = ("clique_i", "clique_j")

_CELL_METRICS = {"count": "count(*)", "points": "nvl(sum(size), 0)"}


@dataclass(frozen=True)
class MaterializedCells:
    """Materialized cells `(i, j, size)`, with the cell count and the total point count."""

    rows: DataFrame
    count: int
    points: int


def materialize_cells(cells: DataFrame) -> MaterializedCells:
    """Materialize `cells` to the shared scratch directory, collecting cell and point counts in the same pass."""
    materialized_df, metrics = materialize_with_metrics(cells, **_CELL_METRICS)
    return MaterializedCells(materialized_df, **metrics)


def deduplicate_locations(points: DataFrame) -> DataFrame:
    """Deduplicate points by location into `(point_id, x, y, weight)`, with the smallest id and the count as weight."""
    location_keys = ["x + 0D AS x", "y + 0D AS y"]
    return aggregate(
        points, location_keys, "min(point_id) AS point_id", "count(*) AS weight"
    )


def join_location_results(
    points: DataFrame, location_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-location results back to the points on `x` and `y`."""
    return lookup(
        points,
        store(location_results.drop("point_id")),
        ["x", "y"],
        how,
        spread="point_id",
    )


def _block_index_sql(coordinate: str, d: SqlArgument) -> str:
    return f"shiftright({cell_index(coordinate, d)}, {BLOCK_BITS})"


def with_block(
    points: DataFrame, d: SqlArgument, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the keys of the block that contains each point."""
    return with_columns(
        points, block_i=_block_index_sql(x, d), block_j=_block_index_sql(y, d)
    )


def replicate_to_nearby_blocks(
    df: DataFrame, d: SqlArgument, x: str = "x", y: str = "y"
) -> DataFrame:
    """Replicate each row to every block that could contain a point closer to it than `d`."""
    for block_key, coordinate in zip(BLOCK_KEYS, (x, y)):
        first_block, last_block = (
            _block_index_sql(f"{coordinate} {sign} {literal(d)}", d) for sign in "-+"
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS {block_key}"
        )
    return df


def with_cell_block(cells: DataFrame) -> DataFrame:
    """Add the keys of the block that contains each cell."""
    return with_columns(
        cells,
        block_i=f"shiftright(i, {BLOCK_BITS})",
        block_j=f"shiftright(j, {BLOCK_BITS})",
    )


def get_neighboring_blocks(cells: DataFrame) -> DataFrame:
    """Return the distinct blocks that contain the points in `cells` or could contain their neighbors."""
    return (
        replicate_to_tiles(cells, BLOCK_BITS)
        .select(*TILE_KEYS)
        .toDF(*BLOCK_KEYS)
        .distinct()
    )


def as_probes(points: DataFrame) -> DataFrame:
    """Rename `point_id`, `x` and `y` to avoid column name collisions when joining to other points."""
    return points.withColumnsRenamed(
        {"point_id": "probe_id", "x": "probe_x", "y": "probe_y"}
    )


PROBE_DISTANCE = distance("x", "y", "probe_x", "probe_y")


def distance_join(
    points: DataFrame,
    probes: DataFrame | SizedFrame,
    d: SqlArgument,
    by: Sequence[str] = (),
    how: str = "inner",
    *,
    crowded: bool = False,
) -> DataFrame:
    """Join points to the probes (see `as_probes`) that are strictly closer than `d`.

    The probes are broadcast if they are small enough. Otherwise the points are shuffled once and skewed
    blocks are split. The cost is linear when the probe density is bounded. If it is not, the cost grows
    with the number of pairs; set `crowded` to split blocks by pair count.
    """
    probes = store(probes) if isinstance(probes, DataFrame) else probes
    join_keys = [*BLOCK_KEYS, *by]
    join_condition = f"{PROBE_DISTANCE} < {literal(d)}"
    replicated_probes = with_size_bound(
        probes.count * _MAX_BLOCKS_IN_RANGE,
        replicate_to_nearby_blocks(probes.rows, d, "probe_x", "probe_y"),
    )
    keyed_probes = with_size_bound(
        probes.count, with_block(probes.rows, d, "probe_x", "probe_y")
    )
    if how == "inner" and keyed_probes.is_small and not replicated_probes.is_small:
        # Replication would make the probes too large to broadcast, so replicate the points instead.
        return lookup(
            replicate_to_nearby_blocks(points, d),
            keyed_probes,
            join_keys,
            condition=join_condition,
        ).drop(*BLOCK_KEYS)
    joined = lookup(
        with_block(points, d),
        replicated_probes,
        join_keys,
        how,
        spread="point_id",
        condition=join_condition,
        crowded=crowded,
    )
    return joined.drop(*BLOCK_KEYS)


def get_probes_in_cells(
    points: DataFrame,
    cells: DataFrame | MaterializedCells,
    d: SqlArgument,
    by: Sequence[str] = (),
) -> SizedFrame:
    """Return the points in `cells` as probes, with their cell's columns other than `i`, `j` and `size`.

    `cells` must be materialized and include `size`. The cell is matched by a filter within the block rather
    than a join key, so this join and a later `distance_join` on the same points can share any shuffle.
    """
    if isinstance(cells, DataFrame):
        cells = MaterializedCells(
            cells, *cells.selectExpr(*_CELL_METRICS.values()).first()
        )
    keyed_cells = with_size_bound(cells.count, with_cell_block(cells.rows.drop("size")))
    same_cell_condition = (
        f"{cell_index('x', d)} - i = 0 AND {cell_index('y', d)} - j = 0"
    )
    matched_points = lookup(
        with_block(points, d),
        keyed_cells,
        [*BLOCK_KEYS, *by],
        spread="point_id",
        condition=same_cell_condition,
    )
    return with_size_bound(
        cells.points, as_probes(matched_points.drop(*BLOCK_KEYS, "i", "j"))
    )


def count_neighborhoods_at(target_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute `(i, j, n3, n7)` from `cells` for the distinct `target_cells`, which need not contain points.

    Intended for a few target cells in a large grid. Targets with an empty neighborhood are omitted.
    """
    tile_exprs = [
        f"shiftright({index}, {BLOCK_BITS}) AS {name}"
        for index, name in zip("ij", TILE_KEYS)
    ]
    other_cells = cells.selectExpr(*tile_exprs, "i AS other_i", "j AS other_j", "size")
    pairs = other_cells.join(
        replicate_to_tiles(target_cells, BLOCK_BITS), list(TILE_KEYS)
    )
    pairs = with_columns(
        pairs, steps="greatest(abs(i - other_i), abs(j - other_j))"
    ).filter(f"steps <= {NEIGHBORHOOD_RADIUS}")
    return aggregate(
        pairs, ["i", "j"], "sum(if(steps <= 1, size, 0)) AS n3", "sum(size) AS n7"
    )


def with_clique(points: DataFrame, d: SqlArgument) -> DataFrame:
    """Add the keys of each point's clique, a grid square in which all points are mutual neighbors."""
    return with_columns(
        points,
        **{
            name: cell_index(axis, d, CLIQUES_PER_DISTANCE)
            for name, axis in zip(CLIQUE_KEYS, "xy")
        },
    )


def top_k_per_clique(
    points: DataFrame, d: float, k: int, order_by: str = "point_id"
) -> DataFrame:
    """Return the first `k` points of each clique (see `with_clique`), with their rank in `place`."""
    return top_per_group(with_clique(points, d), CLIQUE_KEYS, order_by, k)


def find_pairs_within_distance(points: DataFrame, d: float) -> DataFrame:
    """Return all pairs of locations closer than `d`, as `(id_a, id_b, distance, point_pairs)`.

    `point_pairs` is the number of point pairs that a row represents. All pairs of points at the
    same location are collapsed into a single row with `id_a = id_b`.
    """
    sized_locations = store(deduplicate_locations(points))
    locations = sized_locations.rows
    probes = as_probes(locations.withColumnRenamed("weight", "probe_weight"))
    location_pairs = distance_join(
        locations, with_size_bound(sized_locations.count, probes), d, crowded=True
    ).filter("probe_id < point_id")
    return union_by_name(
        location_pairs.selectExpr(
            "probe_id AS id_a",
            "point_id AS id_b",
            f"{PROBE_DISTANCE} AS distance",
            "probe_weight * weight AS point_pairs",
        ),
        locations.filter("weight > 1").selectExpr(
            "point_id AS id_a",
            "point_id AS id_b",
            "0D AS distance",
            "weight * (weight - 1) div 2 AS point_pairs",
        ),
    )
