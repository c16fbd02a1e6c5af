"""Operators for sites `(site_id, x, y)`, which are predefined rather than computed centers."""

from pyspark.sql import DataFrame

from outskirts.functions.sql import aggregate, with_columns
from outskirts.operators.joins import collect_if_small
from outskirts.operators.kcenter import Centers
from outskirts.operators.point_index import PointIndex
from outskirts.operators.searches import find_nearest
from outskirts.operators.traversal import explode_picks, farthest_first_traversal


def assign_nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return `(point_id, x, y, site_id, squared)` with each point's nearest site, or null if there are no sites.

    Ties are broken by smallest id. A small set of sites is broadcast; a large one is searched through an index.
    """
    points = points.selectExpr("point_id", "x", "y")
    sites = sites.selectExpr("site_id AS point_id", "x", "y")
    site_rows = collect_if_small(sites)
    if site_rows is not None:
        assigned = Centers.from_rows(site_rows, order="point_id").assign(points)
        return assigned.selectExpr(
            "point_id", "x", "y", "center_id AS site_id", "squared"
        )
    neighbors = find_nearest(PointIndex(sites), 1, points, squared=True)
    return neighbors.selectExpr(
        "point_id",
        "x",
        "y",
        "nearest[0].point_id AS site_id",
        "nearest[0].distance AS squared",
    )


def summarize_site_coverage(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return `(site_id, points, radius, mean_distance, farthest_id)` over the points assigned to each site."""
    site_stats = aggregate(
        assign_nearest_site(points, sites),
        ["site_id"],
        "count(*) AS points",
        "sqrt(max(squared)) AS radius",
        "avg(sqrt(squared)) AS mean_distance",
        "min_by(point_id, struct(-squared, point_id)) AS farthest_id",
    )
    # A null-safe join key stops the optimizer from repeating the nearest-site search to filter out nulls.
    site_stats = site_stats.withColumnRenamed("site_id", "serving_id")
    all_sites = sites.selectExpr("site_id").join(
        site_stats, site_stats.serving_id.eqNullSafe(sites.site_id), "left"
    )
    return with_columns(all_sites, points="coalesce(points, 0)").drop("serving_id")


def extend_sites(points: DataFrame, sites: DataFrame, additions: int) -> DataFrame:
    """Return new centers `(pick, point_id, x, y, radius)`, each at the point farthest from all sites and earlier picks."""
    return explode_picks(
        farthest_first_traversal(
            assign_nearest_site(points, sites),
            additions,
            gap="coalesce(squared, double('inf'))",
        )
    )
