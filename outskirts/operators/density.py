"""Density-based clustering of inliers, the complement of outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.operators import grid
from outskirts.operators.components import contract_edges, merge_partial_components
from outskirts.operators.joins import measure_size
from outskirts.operators.outliers import find_exact_outliers
from outskirts.operators.point_index import PointIndex
from outskirts.operators.proximity import (
    PROBE_DISTANCE,
    as_probes,
    distance_join,
    join_location_results,
)
from outskirts.operators.searches import find_partial_components
from outskirts.sources.scratch import materialize

# Edges between adjacent cells are contracted in tiles of 256x256 cells.
_TILE_BITS = 8


def find_density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """Cluster points with DBSCAN (Ester et al., 1996) and return `(point_id, kind, cluster_id)`.

    A 'core' point has at least `m` neighbors. Each connected component of core points forms a cluster,
    identified by its smallest point id. An outlier is a 'border' point of the cluster of its nearest core
    neighbor, or 'noise' with a null cluster if it has none.
    """
    points = points.selectExpr("point_id", "x", "y")
    outliers = materialize(find_exact_outliers(points, d, m).drop("neighbors"))
    core_index = PointIndex(points, without=outliers)
    components = merge_partial_components(
        find_partial_components(core_index, d)
    ).withColumnRenamed("node", "point_id")
    core_points = core_index.entries().join(
        components.hint("merge"), "point_id", "left"
    )
    core_points = materialize(
        core_points.selectExpr(
            "point_id", "x", "y", "coalesce(component, point_id) AS cluster_id"
        )
    )
    border_points = aggregate(
        distance_join(core_points, measure_size(as_probes(outliers)), d),
        ["probe_id AS point_id"],
        f"min_by(cluster_id, struct({PROBE_DISTANCE}, point_id)) AS cluster_id",
    )
    non_core_points = outliers.join(border_points, "point_id", "left")
    return union_by_name(
        with_columns(join_location_results(points, core_points), kind="'core'"),
        with_columns(non_core_points, kind="if(cluster_id IS NULL, 'noise', 'border')"),
    ).selectExpr("point_id", "kind", "cluster_id")


def find_dense_regions(points: DataFrame, d: float, m: int) -> DataFrame:
    """Find connected regions of inlier cells, where adjacent cells share a side or a corner.

    Returns the first cell `(i, j)` of each region, its number of `cells` and `points`, and the
    bounding box of its points.
    """
    bbox_fields = [(bound, axis) for axis in "xy" for bound in ("min", "max")]
    cells = aggregate(
        grid.with_cell(points, d),
        ["i", "j"],
        "count(*) AS size",
        "min(point_id) AS node",
        *(f"{bound}({axis}) AS {bound}_{axis}" for bound, axis in bbox_fields),
    )
    dense_cells = materialize(
        grid.with_neighborhood_counts(cells).filter(f"n3 > {m}").drop("n3", "n7")
    )
    forward_neighbors = dense_cells.selectExpr(
        "node AS a",
        "stack(4, i, j + 1, i + 1, j - 1, i + 1, j, i + 1, j + 1) AS (i, j)",
    )
    edges = forward_neighbors.join(
        dense_cells.selectExpr("node AS b", "i", "j").hint("merge"), ["i", "j"]
    )
    tile_keys = [expr(f"shiftright({index}, {_TILE_BITS})") for index in "ij"]
    regions = merge_partial_components(
        contract_edges(edges.repartition(*tile_keys).sortWithinPartitions(*tile_keys))
    )
    return aggregate(
        dense_cells.join(regions.hint("merge"), "node", "left"),
        ["coalesce(component, node) AS region"],
        "min(struct(i, j)) AS first_cell",
        "count(*) AS cells",
        "sum(size) AS points",
        *(f"{bound}({bound}_{axis}) AS {bound}_{axis}" for bound, axis in bbox_fields),
    ).selectExpr("first_cell.*", "* EXCEPT (region, first_cell)")
