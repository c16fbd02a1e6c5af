"""Sparse grid that bounds neighbor counts without computing distances.

Let `n3` and `n7` be the point counts of the 3x3 and 7x7 neighborhoods of a cell. Each point in the cell has between
`n3 - 1` and `n7 - 1` neighbors (Knorr, Ng and Tucakov, 2000). `d` and `m` may name columns in `by`.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.geometry import cell_class, cell_index, is_valid_point
from outskirts.functions.sql import (
    SqlArgument,
    aggregate,
    schema_ddl,
    explode_literals,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import (
    to_numpy_columns,
    rebatch_by_group,
    with_numpy_columns,
)
from outskirts.kernels.cells import neighborhood_sums
from outskirts.operators.joins import lookup, store
from outskirts.operators.ranking import top_per_group

NEIGHBORHOOD_RADIUS = 3
TILE_BITS = 6
TILE_KEYS = ("tile_i", "tile_j")
# Target number of cells per task when rolling up to coarser levels.
CELLS_PER_TASK = 250_000

_OVERFLOW_ERROR_SQL = (
    "raise_error('the distance is too small to number the cells of these coordinates')"
)


def with_cell(points: DataFrame, d: SqlArgument) -> DataFrame:
    """Add the cell index `(i, j)` of each point."""
    return with_columns(points, i=cell_index("x", d), j=cell_index("y", d))


def cell_counts(points: DataFrame, d: SqlArgument, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-empty cells as `(i, j, size)`. Partial aggregation collapses dense cells before the shuffle."""
    return aggregate(with_cell(points, d), [*by, "i", "j"], "count(*) AS size")


def smallest_cells(cells: DataFrame, k: int) -> DataFrame:
    """Return the `k` cells with the fewest points (ties: smaller `i`, then `j`), with their rank in `place`."""
    return top_per_group(cells, [], "size, i, j", k)


def replicate_to_tiles(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Replicate each cell to every tile its 7x7 neighborhood overlaps. Most cells overlap only their own tile."""
    for tile_key, index_col in zip(TILE_KEYS, "ij"):
        min_index, max_index = (
            f"coalesce(try_add({index_col}, {offset}), {_OVERFLOW_ERROR_SQL})"
            for offset in (-NEIGHBORHOOD_RADIUS, NEIGHBORHOOD_RADIUS)
        )
        tiles_sql = f"sequence(shiftright({min_index}, {tile_bits}), shiftright({max_index}, {tile_bits}))"
        cells = cells.selectExpr("*", f"explode({tiles_sql}) AS {tile_key}")
    return cells


def with_tile_neighborhood_counts(
    tiled_cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `n3` and `n7` to the cells of each tile, given the output of `replicate_to_tiles`.

    The number of cells per tile is bounded regardless of point density, which prevents task skew. The neighborhood
    sums use NumPy prefix sums, which take a quarter of the time of a join or a window function.
    """
    partition_keys = [*TILE_KEYS, *by]

    def add_neighborhood_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, group_index in rebatch_by_group(batches, partition_keys):
            tile_i, tile_j, i, j, size = to_numpy_columns(
                cells, *TILE_KEYS, "i", "j", "size"
            )
            in_own_tile = (i >> TILE_BITS == tile_i) & (j >> TILE_BITS == tile_j)
            # Offset the tiles of a batch along the i axis so that their neighborhoods cannot overlap.
            offset_i = i - (tile_i << TILE_BITS) + (group_index << TILE_BITS + 1)
            n3, n7 = neighborhood_sums(
                offset_i,
                j - (tile_j << TILE_BITS),
                size,
                reaches=(1, NEIGHBORHOOD_RADIUS),
            )
            yield from with_numpy_columns(cells, n3=n3, n7=n7).filter(
                in_own_tile
            ).to_batches()

    schema = f"{schema_ddl(tiled_cells, tiled_cells.columns)}, n3 long, n7 long"
    return (
        tiled_cells.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .mapInArrow(add_neighborhood_counts, schema)
    )


def with_neighborhood_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `n3` and `n7` to every cell, in one shuffle of about 1.2 rows per cell."""
    return with_tile_neighborhood_counts(replicate_to_tiles(cells), by).drop(*TILE_KEYS)


def classify_cells(
    points: DataFrame, d: SqlArgument, m: SqlArgument, by: Sequence[str] = ()
) -> DataFrame:
    """Classify the non-empty cells and return `(i, j, size, n3, n7, cell_class)`.

    Points in a 'sure' cell are outliers, points in an 'inlier' cell are not, and points in an
    'uncertain' cell may be either.
    """
    return with_columns(
        with_neighborhood_counts(cell_counts(points, d, by), by),
        cell_class=cell_class(m),
    )


def summarize_cell_classes(
    classified_cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate classified cells into counts of `points`, `cells`, `sure` points and `uncertain` points."""
    return aggregate(
        classified_cells,
        by,
        "coalesce(sum(size), 0) AS points",
        "count(*) AS cells",
        "coalesce(sum(size) FILTER (WHERE cell_class = 'sure'), 0) AS sure",
        "coalesce(sum(size) FILTER (WHERE cell_class = 'uncertain'), 0) AS uncertain",
    )


def label_points(df: DataFrame, d: float, m: int) -> DataFrame:
    """Add `i`, `j` and `cell_class` to every row. Rows without valid coordinates get the class 'invalid'."""
    valid_points = df.filter(is_valid_point())
    candidate_cells = (
        classify_cells(valid_points, d, m)
        .filter("cell_class != 'inlier'")
        .selectExpr("i", "j", "cell_class")
    )
    labelled_points = lookup(
        with_cell(valid_points, d),
        store(candidate_cells),
        ["i", "j"],
        "left",
        spread="point_id",
    )
    return union_by_name(
        with_columns(labelled_points, cell_class="coalesce(cell_class, 'inlier')"),
        with_columns(
            df.filter(f"{is_valid_point()} IS NOT TRUE"), cell_class="'invalid'"
        ),
    )


def compute_occupancy(points: DataFrame, levels: range, sparse_size: int) -> DataFrame:
    """Compute cell occupancy statistics for each distance `2 ** level`.

    Returns `cells`, `single_cells`, `sparse_points` (points in cells of size at most `sparse_size`) and the
    `largest` size. The grids are nested, so the points are aggregated once and coarser cells are rolled up from the
    finest. Partitioning by tile co-locates several levels, which are then summed without another shuffle, and
    the tiles become the input cells for the next levels. The number of tasks scales with the point count.
    """
    spark = points.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, points.count() // CELLS_PER_TASK
    )
    cells = cell_counts(points, 2.0 ** levels[0])
    size_dfs = [spark.sql(f"SELECT {explode_literals(levels)} AS level, 0L AS size")]
    for base_level in range(levels[0], levels[-1] + 1, TILE_BITS):
        tiled_cells = with_columns(
            cells,
            **{
                tile_key: f"shiftright({index_col}, {TILE_BITS})"
                for tile_key, index_col in zip(TILE_KEYS, "ij")
            },
        )
        tiled_cells = tiled_cells.repartition(num_partitions, *TILE_KEYS)
        if tile_levels := [
            level for level in levels if 0 <= level - base_level < TILE_BITS
        ]:
            group_keys = [
                *TILE_KEYS,
                "level",
                *(
                    f"shiftright({index_col}, int(level - {base_level}))"
                    for index_col in "ij"
                ),
            ]
            level_sizes = aggregate(
                with_columns(tiled_cells, level=explode_literals(tile_levels)),
                group_keys,
                "sum(size) AS size",
            )
            size_dfs.append(level_sizes.select("level", "size"))
        # Read the same columns as above so that both aggregations reuse one shuffle.
        tile_index_exprs = (
            f"shiftright(min({index_col}), {TILE_BITS}) AS {index_col}"
            for index_col in "ij"
        )
        cells = aggregate(
            tiled_cells, TILE_KEYS, *tile_index_exprs, "sum(size) AS size"
        ).drop(*TILE_KEYS)
    return aggregate(
        union_by_name(*size_dfs),
        ["int(level) AS level"],
        "count_if(size > 0) AS cells",
        "count_if(size = 1) AS single_cells",
        f"sum(if(size <= {sparse_size}, size, 0)) AS sparse_points",
        "max(size) AS largest",
    )


def find_frequent_cells(points: DataFrame, d: float, phi: float) -> DataFrame:
    """Find and profile the cells that contain at least a fraction `phi` of the points.

    Returns `size`, `share`, the number of distinct `locations`, the `top_location_points` and the
    number of `data_sets` (distinct values of `set_id`).
    """
    num_points = points.count()
    frequent_cells = cell_counts(points, d).filter(
        f"size >= {literal(phi * num_points)}"
    )
    matched_points = lookup(
        with_cell(points, d), frequent_cells, ["i", "j"], "left_semi", spread="point_id"
    )
    # Compute two grouping sets per cell in one pass: by location, and by data set with null x and y.
    stacked_points = matched_points.selectExpr(
        "i", "j", "stack(2, x, y, NULL, NULL, NULL, set_id) AS (x, y, set_id)"
    )
    group_counts = aggregate(
        stacked_points, ["i", "j", "x", "y", "set_id"], "count(x) AS points"
    )
    return aggregate(
        group_counts,
        ["i", "j"],
        "sum(points) AS size",
        f"sum(points) / {literal(float(max(num_points, 1)))} AS share",
        "count(x) AS locations",
        "max(points) AS top_location_points",
        "count(set_id) AS data_sets",
    )
